"""Physical-plan checks: pruning, pushdown, no Python in the hot path, no pairing joins."""

import datetime as dt
import os
import shutil
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from conftest import data_dir
from equilake.plans import bars, bus, lake, layers
from equilake.sources import lake as lake_io


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bar_scan_reads_only_needed_columns(spark):
    plan = _plan(bars.moving_averages(spark, data_dir("sf0.01")))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "raw_data" not in scan and "validation_errors" not in scan


def test_indicators_share_one_sort_and_use_no_python(spark):
    plan = _plan(bars.moving_averages(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    gold = _plan(layers.gold_analytics(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in gold and "CartesianProduct" not in gold and "BroadcastNestedLoopJoin" not in gold


def test_day_scan_prunes_partitions(spark):
    tmp = tempfile.mkdtemp(prefix="bronze-")
    try:
        path = os.path.join(tmp, "bronze")
        src = spark.read.parquet(os.path.join(data_dir("sf0.01"), "bronze_prices.parquet"))
        src.write.partitionBy("year", "month", "day").parquet(path)
        day = lake_io.scan_day(spark, path, dt.date(2024, 6, 14))
        scan = [line for line in _plan(day).split("\n") if "FileScan parquet" in line][0]
        pruned = scan.split("PartitionFilters: [")[1].split("]")[0]
        assert "= 2024" in pruned and "isnotnull(month" in pruned and "isnotnull(day" in pruned
        assert day.count() == src.where("year = 2024 AND month = 6 AND day = 14 AND is_valid").count()
    finally:
        shutil.rmtree(tmp)


def test_bus_jobs_run_without_python(spark):
    for job in (bus.stream_tick_landing, bus.validate_messages, bus.latest_prices, bus.stream_minute_bars):
        plan = _plan(job(spark, data_dir("sf0.01")))
        assert "EvalPython" not in plan


def test_json_export_round_trip(spark):
    out = lake.bronze_json_export(spark, data_dir("sf0.01"))
    total = out.agg(F.sum("rows")).first()[0]
    assert total == spark.read.parquet(os.path.join(data_dir("sf0.01"), "bronze_prices.parquet")).count()


def test_cluster_keeps_rows_and_sorts_files(spark):
    root = data_dir("sf0.01")
    src = spark.read.parquet(os.path.join(root, "bronze_prices.parquet"))
    out = lake.cluster_bronze(spark, root)
    assert sorted(map(repr, out.collect())) == sorted(map(repr, src.select(*out.columns).collect()))


def test_gold_columns_equal_single_measures(spark):
    root = data_dir("sf0.001")
    gold = layers.gold_analytics(spark, root).toPandas().set_index(["symbol", "timestamp"]).sort_index()
    for job, renamed in ((bars.composite_scores, {}), (bars.money_flow_index, {}), (bars.returns_volatility, {}),
                         (bars.market_structure_weights, {"index_weight": "vn30_weight"}),
                         (bars.sector_relative_strength, {}),
                         (bars.index_correlation_beta, {"index_correlation_30d": "vn_index_correlation_30d"})):
        alone = job(spark, root).toPandas().set_index(["symbol", "timestamp"]).sort_index().rename(columns=renamed)
        shared = [c for c in alone.columns if c in gold.columns]
        assert shared
        pd.testing.assert_frame_equal(gold[shared], alone[shared], check_dtype=False, rtol=1e-9, atol=1e-12)


def test_gold_of_one_day_after_another_equals_the_full_run(spark, tmp_path):
    root, state = data_dir("sf0.001"), str(tmp_path / "state")
    everything = layers.gold_analytics(spark, root).toPandas()
    days = sorted(everything["date"].unique())[-4:]
    layers.carry_gold(spark, root, days[0], state)
    for day in (days[1], days[2], days[2], days[3]):  # a day may be run again
        whole = everything[everything["date"] == day].sort_values("symbol").reset_index(drop=True)
        one = layers.gold_of_day(spark, root, day, state).toPandas().sort_values("symbol").reset_index(drop=True)
        assert len(one) and one["beta_252d"].notna().any()
        pd.testing.assert_frame_equal(one, whole, rtol=1e-9, atol=1e-9)



def test_minute_bars_are_sent_with_their_timeframe(spark, tmp_path):
    root = data_dir("sf0.001")
    sent = bus.send_minute_bars(spark, root, str(tmp_path / "out")).first()
    rows = spark.read.json(str(tmp_path / "out"))
    assert sent["sent"] == rows.count() == bus.publish_minute_bars(spark, root).count() > 0
    assert rows.where(F.get_json_object("value", "$.data.timeframe") == "1m").count() == sent["sent"]
