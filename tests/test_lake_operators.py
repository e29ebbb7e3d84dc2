"""Cleansing, sessions, message checks, history and table changes on small made-up rows."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from equilake.functions.columns import trading_session
from equilake.operators import cleanse, history as hist, messages as msg, tables as tb
from equilake.plans import bars, layers, tables as table_jobs
from equilake.sources import lake

BRONZE = (
    "source string, ingestion_timestamp timestamp_ntz, data_timestamp timestamp_ntz, sequence_id bigint, symbol string, "
    "open_price double, high_price double, low_price double, close_price double, volume bigint, value double, "
    "bid_price double, ask_price double, is_valid boolean"
)
D = dt.datetime(2024, 3, 1)
T1, T2 = dt.datetime(2024, 3, 1, 16), dt.datetime(2024, 3, 1, 17)


def test_cleanse_repairs_and_prefers_source(spark):
    rows = [
        ("TCBS", T2, D, 9, "abc", 10.0, 12.0, 9.0, 11.0, 100, None, None, None, True),
        ("SSI", T1, D, 1, " ABC ", float("nan"), 10.0, 12.0, 11.0, -5, None, None, None, True),
        ("SSI", T1, D, None, "ABC", 1.0, 1.0, 1.0, 99.0, 1, None, None, None, True),
        ("SSI", T2, D, 2, "XYZ", 5.0, 6.0, 4.0, float("nan"), 1, None, None, None, True),
        ("SSI", T2, D, 3, "QQQ", 5.0, 6.0, 4.0, 0.0, 1, None, None, None, True),
        ("SSI", T2, D, 4, "INV", 5.0, 6.0, 4.0, 5.0, 1, None, None, None, False),
    ]
    out = cleanse.clean_daily_bars(spark.createDataFrame(rows, BRONZE)).collect()
    assert len(out) == 1
    r = out[0]
    # SSI wins over TCBS; among SSI rows the one with a sequence id wins.
    assert (r.symbol, r.source, r.open, r.high, r.low, r.close, r.volume) == ("ABC", "SSI", 11.0, 11.0, 11.0, 11.0, 0)
    again = cleanse.clean_daily_bars(
        spark.createDataFrame(rows, BRONZE).unionByName(spark.createDataFrame(rows, BRONZE))
    ).collect()
    assert again == out


def test_session_boundaries(spark):
    times = ["09:00:00", "11:30:00", "11:30:01", "12:00:00", "13:00:00", "14:44:59.999999", "14:45:00", "15:00:00", "15:00:00.000001", "08:59:59"]
    df = spark.createDataFrame([(f"2024-12-02 {t}",) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("ts"))
    got = [r[0] for r in df.select(trading_session(F.col("ts"))).collect()]
    assert got == ["MORNING", "MORNING", "AFTER_HOURS", "AFTER_HOURS", "AFTERNOON", "AFTERNOON", "ATC", "ATC", "AFTER_HOURS", "AFTER_HOURS"]


BUS = "topic string, kafka_partition int, kafka_offset bigint, message_key string, message_value string, broker_time timestamp_ntz"


def test_validate_messages_codes(spark):
    # Made-up bus records for the test, each with one kind of defect.
    def env(**kw):
        base = {"source": "ssi", "symbol": "ABC", "timestamp": "2024-12-02T09:00:00.123456", "message_type": "tick",
                "data": {"close_price": 10.5, "volume": 100}}
        base.update(kw)
        return json.dumps(base)

    b = dt.datetime(2024, 12, 2, 9, 0, 1)
    rows = [
        ("market.ticks", 0, 0, "ABC", env(), b),
        ("market.ticks", 0, 1, "ABC", '{"source": "ssi", "symb', b),
        ("market.ticks", 0, 2, "ABC", env(symbol="abcde", trace=1), b),
        ("market.ticks", 0, 3, "ABC", env(data={"close_price": "10", "volume": -1}), b),
        ("trading.signals", 0, 4, "ABC", env(message_type="signal", data={"action": "buy", "confidence": 1.5}), b),
        ("risk.events", 0, 5, None, env(message_type="risk", symbol="PORTFOLIO", data={"event_type": "X", "severity": "LOW"}), b),
        ("market.ticks", 0, 6, "ABC", None, b),
    ]
    out = {r.kafka_offset: r for r in msg.validate_messages(spark.createDataFrame(rows, BUS)).collect()}
    assert out[0].valid and out[0].errors == []
    assert out[1].errors == ["unparsable"] and out[1].message_type is None
    assert out[2].errors == ["extra:trace", "pattern:symbol"]
    assert out[3].errors == ["range:volume", "type:close_price"]
    assert out[4].errors == ["enum:action", "range:confidence"]
    assert out[5].errors == ["enum:event_type", "enum:source"]
    assert out[6].errors == ["unparsable"]
    routed = {r.kafka_offset: r.status for r in msg.route_messages(spark.createDataFrame(rows, BUS)).collect()}
    assert routed == {0: "processed", 1: "failed", 2: "processed", 3: "processed", 4: "processed", 5: "processed", 6: "failed"}


HIST = "_version bigint, _committed_at timestamp_ntz, _op string, symbol string, date date, close_price double, volume bigint, data_source string"


def _history(spark):
    d1, d2 = dt.date(2024, 10, 1), dt.date(2024, 10, 2)
    def t(v):
        return dt.datetime(2024, 11, 1) + dt.timedelta(days=v)

    rows = [
        (0, t(0), "insert", "ABC", d1, 10.0, 1, "SSI"),
        (0, t(0), "insert", "ABC", d2, 11.0, 1, "SSI"),
        (1, t(1), "update", "ABC", d1, 10.5, 1, "SSI"),
        (2, t(2), "delete", "ABC", d2, None, None, None),
        (3, t(3), "insert", "ABC", d2, 12.0, 2, None),
        (4, t(4), "update", "ABC", d1, 10.5, 1, "SSI"),
    ]
    return spark.createDataFrame(rows, HIST)


def test_history_reads_and_restore(spark):
    h = _history(spark)
    at2 = {(r.symbol, r.date): r.close_price for r in hist.as_of_version(h, 2).collect()}
    assert at2 == {("ABC", dt.date(2024, 10, 1)): 10.5}
    assert hist.as_of_timestamp(h, dt.datetime(2024, 10, 1)).count() == 0
    vh = {r._version: r.rows_after for r in hist.version_history(h).collect()}
    assert vh == {0: 2, 1: 2, 2: 1, 3: 2, 4: 2}
    comp = hist.restore_changes(h, 2)
    restored = h.unionByName(comp.select(*h.columns))
    assert sorted(map(tuple, hist.as_of_version(restored, 99).drop("_version").collect())) == sorted(
        map(tuple, hist.as_of_version(h, 2).drop("_version").collect())
    )
    feed = [(r._version, r.change_type) for r in hist.change_feed(h, 1, 2).collect()]
    assert sorted(feed) == [(1, "update_postimage"), (1, "update_preimage"), (2, "delete")]


def test_vacuum_keeps_recent_reads(spark):
    h = _history(spark)
    as_of = dt.datetime(2024, 11, 10)
    kept = hist.vacuum(h, as_of, retention_hours=24 * 7)
    for v in (3, 4):
        assert sorted(map(tuple, hist.as_of_version(kept, v).collect())) == sorted(map(tuple, hist.as_of_version(h, v).collect()))


def test_table_changes(spark):
    root = data_dir("sf0.01")
    prices = spark.read.parquet(f"{root}/daily_prices.parquet")
    updates = spark.read.parquet(f"{root}/price_updates.parquet")
    first = tb.upsert_daily_prices(prices, updates)
    counts = first.counts.first()
    assert first.table.count() == prices.count() + counts.inserted
    assert first.table.select("price_id").distinct().count() == first.table.count()
    second = tb.upsert_daily_prices(first.table, updates).table
    cols = [c for c in prices.columns]
    assert sorted(map(tuple, second.select(*cols).collect())) == sorted(map(tuple, first.table.select(*cols).collect()))
    null_cond = tb.delete_where(prices, "data_source = 'NOPE' OR NULL")
    assert null_cond.counts.first().deleted == 0 and null_cond.table.count() == prices.count()
    upd = tb.update_where(prices, "volume IS NULL", {"volume": "0", "data_quality_score": "data_quality_score - 0.10"})
    assert upd.table.where("volume IS NULL").count() == 0
    assert dict(upd.table.dtypes)["data_quality_score"] == "decimal(3,2)"


def test_constraints_report_all_checks(spark):
    out = table_jobs.check_constraints(spark, data_dir("odd")).collect()
    assert len(out) == 11 and all(r.violations >= 0 for r in out)


def test_label_restore_and_store_change(spark, tmp_path):
    from equilake.sources import csv_bars, lake

    root = data_dir("sf0.01")
    h = spark.read.parquet(f"{root}/price_history.parquet")
    labels = spark.read.parquet(f"{root}/snapshot_labels.parquet")
    assert hist.restore_by_label(h, labels, "no-such-label").count() == 0
    assert hist.restore_by_label(h, labels, "future-plan").count() == 0
    comp = hist.restore_by_label(h, labels, "eom-2024-11")
    restored = h.unionByName(comp.select(*h.columns))
    want = sorted(map(repr, hist.as_of_version(h, 20).drop("_version").collect()))
    assert sorted(map(repr, hist.as_of_version(restored, 10**6).drop("_version").collect())) == want

    prices = spark.read.parquet(f"{root}/daily_prices.parquet")
    table = str(tmp_path / "prices")
    lake.store_change(prices, table, str(tmp_path / "stage1"))
    change = tb.upsert_daily_prices(spark.read.parquet(table).drop("year", "month"), spark.read.parquet(f"{root}/price_updates.parquet"))
    # The change reads the stored table lazily, so take its rows before the table is replaced.
    want = sorted(map(repr, change.table.select(*prices.columns).collect()))
    lake.store_change(change.table, table, str(tmp_path / "stage2"))
    stored = spark.read.parquet(table).drop("year", "month")
    assert sorted(map(repr, stored.select(*prices.columns).collect())) == want

    check = csv_bars.combined_count_check(spark.read.parquet(f"{root}/bar_files.parquet")).first()
    assert check.matches


def test_ingest_gate_rejects_bad_batch(spark, tmp_path):

    points = spark.createDataFrame(
        [("VIC", dt.datetime(2024, 1, 2, 10, 0), 100.0, 102.0, 98.5, 101.0, 1_000_000, 101e6)],
        "symbol string, timestamp timestamp_ntz, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint, value double",
    )
    good = layers.ingest_bronze(points, "SSI", str(tmp_path / "bronze"), as_of=dt.datetime(2024, 1, 2, 10, 5)).first()
    assert good.accepted and spark.read.parquet(str(tmp_path / "bronze")).count() == 1
    # Made-up defective rows: lower-case symbol, negative and inconsistent prices, negative volume,
    # outside trading hours. The score weighs failed rules, not rows, so enough rules must fail.
    bad = spark.createDataFrame(
        [("vic", dt.datetime(2024, 1, 2, 3, 0), -3.0, -1.0, -2.0, -1.5, -5, None)], points.schema
    )
    verdict = layers.ingest_bronze(bad, "SSI", str(tmp_path / "bronze2"), as_of=dt.datetime(2024, 1, 3)).first()
    assert not verdict.accepted


def test_csv_round_trip_and_retention(spark, tmp_path):
    from equilake.sources import csv_bars, lake

    root = data_dir("sf0.01")
    rows = csv_bars.parse_bar_lines(spark.read.parquet(f"{root}/bar_files.parquet"))
    clean = rows.dropna(subset=csv_bars.CSV_FIELDS).drop("file_name", "line_number")
    out = str(tmp_path / "bars_csv")
    csv_bars.write_bars_csv(clean, out)
    back = spark.read.option("header", True).schema(
        "symbol string, timestamp timestamp_ntz, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint, value double"
    ).csv(out)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, clean.select(*csv_bars.CSV_FIELDS).collect()))

    bronze = spark.read.parquet(f"{root}/bronze_prices.parquet")
    as_of = dt.date(2025, 1, 1)
    tiers = lake.apply_retention(bronze, str(tmp_path / "hot"), str(tmp_path / "cold"), as_of)
    by_tier = {r.tier: r.n for r in tiers.groupBy("tier").agg(F.count("*").alias("n")).collect()}
    rows_by_tier = {
        r.tier: r.rows for r in lake.retention_tiers(bronze, as_of).groupBy("tier").agg(F.sum("rows").alias("rows")).collect()
    }
    assert spark.read.parquet(str(tmp_path / "hot")).count() == rows_by_tier.get("hot", 0)
    assert spark.read.parquet(str(tmp_path / "cold")).count() == rows_by_tier.get("cold", 0)
    assert set(by_tier) <= {"hot", "cold", "expired"}


def test_messages_with_null_fields_and_without_payload(spark):
    # Messages made up for the test.
    values = [
        '{"source": null, "symbol": "ABC", "timestamp": "2024-12-02T09:30:00", "message_type": "tick", "data": {"close_price": 1.0, "volume": 5, "open_price": null}}',
        '{"source": "SSI", "symbol": "abc", "timestamp": "2024-12-02T09:30:00", "message_type": "tick", "data": null}',
    ]
    from equilake.operators.messages import validate_messages

    rows = [("market.ticks", 0, i, "ABC", v) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, message_key string, message_value string")
    records = records.selectExpr("*", "timestamp_ntz'2024-12-02 09:30:01' as broker_time")
    found = {r.kafka_offset: r.errors for r in validate_messages(records).collect()}
    assert found == {0: ["missing:source"], 1: ["missing:data", "pattern:symbol"]}


def test_json_export_keeps_microseconds(spark, tmp_path):
    from equilake.sources import lake

    df = spark.sql("select timestamp_ntz'2024-12-02 09:00:00.123456' as t, 2024 as year, 12 as month, 2 as day")
    lake.export_json(df, f"{tmp_path}/json").collect()
    back = spark.read.schema(df.schema).options(**lake.JSON_TIMES).json(f"{tmp_path}/json")
    assert back.collect() == df.collect()


def test_response_gate_lands_accepted_responses(spark, tmp_path):
    # Responses made up for the test; the second has an unknown symbol.
    body = '{"code": "200", "data": [{"date": "2024-01-02", "open": 10, "high": 12, "low": 9, "close": 11, "volume": 5, "value": 55}]}'
    payloads = spark.createDataFrame(
        [(1, "VNDIRECT", "history", "AAA", dt.datetime(2024, 1, 3), body), (2, "VNDIRECT", "history", "A1", dt.datetime(2024, 1, 3), body)],
        "payload_id bigint, source string, endpoint string, symbol string, received_at timestamp_ntz, body string")
    reports = {r.payload_id: r for r in layers.ingest_responses(payloads, str(tmp_path / "bronze"), min_score=0.95).collect()}
    assert reports[1].accepted and not reports[2].accepted
    assert "symbol_format" in reports[2].failed_rules and reports[2].invalid_symbols == ["A1"]
    assert [r.symbol for r in spark.read.parquet(str(tmp_path / "bronze")).collect()] == ["AAA"]


def test_upsert_shuffles_only_the_updates_of_a_bucketed_table(spark, tmp_path):
    root = data_dir("sf0.01")
    prices, updates = (spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in ("daily_prices", "price_updates"))
    stored = lake.bucket_table(prices, "prices_by_key", str(tmp_path / "prices"), ["symbol", "date"], 8)
    try:
        one = updates.where("symbol IS NOT NULL AND date IS NOT NULL").dropDuplicates(["symbol", "date"])
        plan = tb.merge_by_key(stored, one.hint("merge"))._jdf.queryExecution().executedPlan().toString()
        table_side = plan[plan.index("SortMergeJoin") : plan.index("prices_by_key")]
        assert plan.count("prices_by_key") == 1 and "Exchange" not in table_side
        changed = tb.upsert_daily_prices(stored, updates)
        plain = tb.upsert_daily_prices(prices, updates)
        assert changed.counts.collect() == plain.counts.collect()
        assert changed.table.exceptAll(plain.table).isEmpty() and plain.table.exceptAll(changed.table).isEmpty()
    finally:
        spark.sql("DROP TABLE prices_by_key")


def test_silver_suite_counts_bars_on_which_sources_disagree(spark):
    root = data_dir("sf0.001")
    counts = layers.silver_rule_counts(spark, root).where("rule_name = 'data_consistency'")
    differ = bars.cross_source_consistency(spark, root).where("price_inconsistent OR volume_inconsistent").count()
    assert counts.agg({"affected_records": "sum"}).first()[0] == differ > 0
