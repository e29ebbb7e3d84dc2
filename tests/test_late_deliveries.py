"""Deliveries that come late or out of order: which bar is trusted, what changed, and how silver follows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from equilake.operators import cleanse, statistics, strategies
from equilake.plans import lake as lake_jobs, layers

DAY = dt.datetime(2024, 6, 3)
BRONZE = ("source string, ingestion_timestamp timestamp_ntz, data_timestamp timestamp_ntz, sequence_id bigint, symbol string, open_price double, "
          "high_price double, low_price double, close_price double, volume bigint, value double, bid_price double, ask_price double, is_valid boolean")


def landed(source, close, arrived=DAY, volume=10):
    return (source, arrived, DAY, None, "AAA", close, close, close, close, volume, None, None, None, True)


@pytest.mark.parametrize("sources", [("ZZZ", "AAA"), ("AAA", "ZZZ"), ("AAB", "AA", "AAA"), ("TCBS", "AAA")])
def test_equal_rows_of_other_sources_take_the_first_name(spark, sources):
    rows = spark.createDataFrame([landed(s, 5.0) for s in sources], BRONZE).coalesce(1)
    [bar] = cleanse.clean_daily_bars(rows).collect()
    assert bar.source == ("TCBS" if "TCBS" in sources else min(sources))


def test_only_changed_values_are_restated(spark):
    later = DAY + dt.timedelta(days=1, minutes=1)

    def changes(*rows):
        return [tuple(r)[2:] for r in cleanse.restated_bars(spark.createDataFrame(rows, BRONZE)).collect()]

    assert changes(landed("SSI", 5.0), landed("SSI", 5.0, later)) == []
    assert changes(landed("TCBS", 5.0), landed("SSI", 6.0, later)) == [("changed", "TCBS", 5.0, 10, "SSI", 6.0, 10, later)]
    assert changes(landed("SSI", 5.0), landed("TCBS", 6.0, later)) == []
    assert changes(landed("SSI", 5.0, later)) == [("added", None, None, None, "SSI", 5.0, 10, later)]


def test_signals_are_scored_at_the_next_close(spark):
    bars = spark.createDataFrame([("AAA", dt.date(2024, 6, d), c) for d, c in ((3, 9.0), (4, 11.0), (10, 20.0))], "symbol string, trade_date date, close double")
    asked = [("AAA", 3, "BUY", 10.0), ("AAA", 3, "BUY", 10.0), ("AAA", 3, "SELL", 10.0), ("AAA", 5, "BUY", 10.0), ("AAA", 10, "BUY", 10.0),
             ("BBB", 3, "BUY", 10.0), ("AAA", 2, "HOLD", 10.0), ("AAA", 2, "SELL", 0.0), ("AAA", 2, "SELL", 10.0)]
    signals = spark.createDataFrame([("s", a, dt.datetime(2024, 6, d, 14), k, p) for a, d, k, p in asked],
                                    "strategy_name string, symbol string, timestamp timestamp_ntz, signal_type string, market_price double")
    scored = strategies.score_signals(signals, bars)
    found = sorted((r.symbol, r.trade_date.day, r.signal_type, r.exit, None if r.pnl is None else round(r.pnl, 9)) for r in scored.where("exit is not null").collect())
    assert found == [("AAA", 2, "SELL", 9.0, 0.1), ("AAA", 3, "BUY", 11.0, 0.1), ("AAA", 3, "BUY", 11.0, 0.1), ("AAA", 3, "SELL", 11.0, -0.1), ("AAA", 5, "BUY", 20.0, 1.0)]
    days = {r.trade_date.day: r for r in strategies.strategy_performance(scored).collect()}
    assert (days[3].signals, days[3].scored, round(days[3].hit_rate, 9), round(days[3].var_5pct, 9)) == (4, 3, round(2 / 3, 9), -0.08)
    assert (days[10].signals, days[10].scored, days[10].hit_rate, days[10].var_5pct) == (1, 0, None, None)
    assert days[2].volatility is None


def files(folder):
    return {os.path.join(d, n) for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def test_silver_follows_bronze_and_late_deliveries(spark, tmp_path):
    source, root, table, seen = data_dir("sf0.001"), str(tmp_path), str(tmp_path / "silver"), str(tmp_path / "seen")
    for name in ("listings", "market_messages", "vendor_payloads"):
        os.symlink(os.path.join(source, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    bronze = spark.read.parquet(os.path.join(source, "bronze_prices.parquet"))
    late = F.to_date("ingestion_timestamp") > F.to_date("data_timestamp")
    landing = str(tmp_path / "bronze_prices.parquet")

    def follow():
        query = layers.follow_bronze(spark, root, table, seen)
        query.awaitTermination()
        assert query.exception() is None
        return query

    def stored():
        return spark.read.parquet(table).select(*layers.SILVER_COLUMNS)

    bronze.where(~late).write.parquet(landing)
    follow()
    assert stored().exceptAll(layers.silver_bars(spark, root)).isEmpty()
    bronze.where(late).write.mode("append").parquet(landing)
    whole = layers.silver_bars(spark, root)
    assert not whole.exceptAll(stored()).isEmpty()
    # Refreshing the restated bars alone, and following the new files, lead to the same table.
    layers.refresh_restated(spark, root, table)
    assert whole.exceptAll(stored()).isEmpty() and stored().exceptAll(whole).isEmpty()
    follow()
    before = files(table)
    assert whole.exceptAll(stored()).isEmpty() and stored().count() == whole.count()
    assert not [p for p in follow().recentProgress if p.numInputRows]
    assert files(table) == before


def test_statistics_of_a_month_come_from_those_of_its_days(spark, tmp_path):
    root, path = data_dir("odd"), str(tmp_path / "statistics")
    split = dt.date(2024, 6, 14)
    lake_jobs.record_statistics(spark, root, path, end=split)
    days = lake_jobs.record_statistics(spark, root, path, start=split)  # the day itself is counted anew, not twice
    whole = lake_jobs.table_statistics(spark, root)
    found = statistics.period_statistics(days, ["year", "month"]).select(*whole.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect()))
    year = statistics.period_statistics(days, ["year"])
    bronze = spark.read.parquet(os.path.join(root, "bronze_prices.parquet"))
    assert {r.year: r.distinct_symbols for r in year.collect()} == {r.year: r.n for r in bronze.groupBy("year").agg(F.count_distinct("symbol").alias("n")).collect()}
