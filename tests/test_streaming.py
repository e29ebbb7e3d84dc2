"""Stream jobs equal their batch form, across several files and a restart."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from equilake.plans import bus, layers
from equilake.streaming import jobs


@pytest.fixture(scope="module")
def landed(spark):
    """The bus table split into four files in broker-time order, in two folders."""
    root = data_dir("sf0.01")
    src = spark.read.parquet(os.path.join(root, "market_messages.parquet"))
    tmp = tempfile.mkdtemp(prefix="bus-")
    quart = src.select(F.percentile_approx(F.unix_micros(F.col("broker_time").cast("timestamp")), [0.25, 0.5, 0.75], 1000)).first()[0]
    micros = F.unix_micros(F.col("broker_time").cast("timestamp"))
    parts = [micros < quart[0], (micros >= quart[0]) & (micros < quart[1]), (micros >= quart[1]) & (micros < quart[2]), micros >= quart[2]]
    staging = os.path.join(tmp, "staging")
    for i, cond in enumerate(parts):
        src.where(cond).coalesce(1).write.parquet(os.path.join(staging, f"part{i}"))
    return root, tmp, staging


def _feed(staging, inbox, parts):
    os.makedirs(inbox, exist_ok=True)
    for i in parts:
        folder = os.path.join(staging, f"part{i}")
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(inbox, f"p{i}-{name}"))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_tick_landing_restart_equals_batch(spark, landed):
    root, tmp, staging = landed
    inbox, sink, ckpt = (os.path.join(tmp, x) for x in ("inbox_ticks", "ticks", "ckpt_ticks"))
    _feed(staging, inbox, [0, 1])
    _run(jobs.land_ticks(jobs.read_bus(spark, inbox, 1), sink, ckpt, trigger={"availableNow": True}))
    _feed(staging, inbox, [2, 3])
    _run(jobs.land_ticks(jobs.read_bus(spark, inbox, 1), sink, ckpt, trigger={"availableNow": True}))
    cols = bus.TICK_COLUMNS
    assert _rows(spark.read.parquet(sink), cols) == _rows(bus.stream_tick_landing(spark, root), cols)


def _passed(spark, root, topic):
    """Two minutes before the time that every partition of ``topic`` has reached."""
    records = spark.read.parquet(os.path.join(root, "market_messages.parquet")).where(F.col("topic") == topic)
    return records.groupBy("kafka_partition").agg(F.max("broker_time").alias("t")).select(F.min("t") - F.expr("interval 120 seconds")).first()[0]


def _closed(df, passed):
    return sorted(map(repr, df.where(F.col("window_end") <= F.lit(passed)).collect()))


def test_minute_bars_close_two_minutes_after_their_window(spark, landed):
    root, tmp, staging = landed
    inbox, sink, ckpt = (os.path.join(tmp, x) for x in ("inbox_bars", "bars", "ckpt_bars"))
    _feed(staging, inbox, [0, 1])
    _run(jobs.minute_bars(jobs.read_bus(spark, inbox, 1), sink, ckpt, trigger={"availableNow": True}))
    assert not spark.read.parquet(sink).isEmpty()
    _feed(staging, inbox, [2, 3])
    _run(jobs.minute_bars(jobs.read_bus(spark, inbox, 1), sink, ckpt, trigger={"availableNow": True}))
    batch = bus.stream_minute_bars(spark, root).where(F.col("timeframe") == "1m")
    streamed = spark.read.parquet(sink).select(*batch.columns)
    assert sorted(map(repr, streamed.collect())) == _closed(batch, _passed(spark, root, "market.ticks")) != []


def test_a_partition_read_late_loses_nothing(spark, landed):
    """All records of some partitions are read after those of the others, many hours behind them."""
    root, tmp, _ = landed
    inbox, sink, ckpt = (os.path.join(tmp, x) for x in ("inbox_lag", "bars_lag", "ckpt_lag"))
    records = spark.read.parquet(os.path.join(root, "market_messages.parquet")).where(F.col("topic") == "market.ticks")
    partitions = records.select("kafka_partition").distinct().count()
    behind = F.col("kafka_partition") % 4 == 1
    for part in (records.where(~behind), records.where(behind)):
        part.coalesce(1).write.mode("append").parquet(inbox)
        _run(jobs.minute_bars(jobs.read_bus(spark, inbox), sink, ckpt, 300, "5m", {"availableNow": True}, partitions=partitions))
    batch = bus.stream_minute_bars(spark, root).where(F.col("timeframe") == "5m")
    streamed = spark.read.parquet(sink).select(*batch.columns)
    assert sorted(map(repr, streamed.collect())) == _closed(batch, _passed(spark, root, "market.ticks")) != []


def test_idle_partitions_can_be_left_behind(spark, tmp_path):
    # Made-up ticks of two partitions, one of which falls silent.
    def tick(partition, offset, time):
        value = ('{"source": "SSI", "symbol": "AAA", "timestamp": "2024-12-02T%s.000000", "message_type": "tick", '
                 '"data": {"close_price": 5.0, "volume": 1}, "sequence_id": 1}') % time
        return ("market.ticks", partition, offset, "AAA", value, dt.datetime.fromisoformat(f"2024-12-02T{time}"))

    inbox = str(tmp_path / "inbox")
    rows = [tick(0, 0, "09:00:10"), tick(1, 0, "09:00:20"), tick(0, 1, "09:30:00")]
    spark.createDataFrame(rows, jobs.BUS_SCHEMA).coalesce(1).write.parquet(inbox)
    for name, idle, bars in (("waits", None, []), ("leaves", 600, [2])):
        sink = str(tmp_path / name)
        _run(jobs.minute_bars(jobs.read_bus(spark, inbox), sink, sink + "-seen", trigger={"availableNow": True}, idle_seconds=idle))
        assert [r.tick_count for r in spark.read.parquet(sink).collect()] == bars


def test_all_stream_outputs_run(spark, landed):
    root, tmp, staging = landed
    inbox, out = os.path.join(tmp, "inbox_all"), os.path.join(tmp, "all")
    _feed(staging, inbox, [0, 1, 2, 3])
    started = layers.start_stream_pipeline(spark, inbox, out, trigger={"availableNow": True})
    assert len(started) == 8
    for query in started:
        _run(query)
    expected = {"ticks": bus.stream_tick_landing, "signals": bus.stream_signals, "risk_events": bus.stream_risk_events, "daily": bus.stream_daily_summary}
    for name, job in expected.items():
        assert spark.read.parquet(os.path.join(out, name)).count() == job(spark, root).count()
    for name in ("bars_1m", "bars_5m", "signal_summary", "risk_summary"):
        assert not spark.read.parquet(os.path.join(out, name)).isEmpty()


def test_daily_summary_upsert_equals_batch(spark, landed):
    root, tmp, staging = landed
    inbox, table, ckpt, stage = (os.path.join(tmp, x) for x in ("inbox_daily", "daily", "ckpt_daily", "stage_daily"))
    _feed(staging, inbox, [0, 1])
    _run(jobs.daily_summary(jobs.read_bus(spark, inbox, 1), table, ckpt, stage, trigger={"availableNow": True}))
    _feed(staging, inbox, [2, 3])
    _run(jobs.daily_summary(jobs.read_bus(spark, inbox, 1), table, ckpt, stage, trigger={"availableNow": True}))
    batch = bus.stream_daily_summary(spark, root)
    cols = batch.columns
    assert _rows(spark.read.parquet(table), cols) == _rows(batch, cols)


def test_latest_prices_state_survives_restart(spark, landed):
    root, tmp, staging = landed
    inbox, table, ckpt, stage = (os.path.join(tmp, x) for x in ("inbox_lp", "lp", "ckpt_lp", "stage_lp"))
    _feed(staging, inbox, [0, 1])
    _run(jobs.latest_prices(jobs.read_bus(spark, inbox, 1), table, ckpt, stage, trigger={"availableNow": True}))
    _feed(staging, inbox, [2, 3])
    _run(jobs.latest_prices(jobs.read_bus(spark, inbox, 1), table, ckpt, stage, trigger={"availableNow": True}))
    batch = bus.latest_prices(spark, root)
    cols = batch.columns
    assert _rows(spark.read.parquet(table), cols) == _rows(batch, cols)


def test_signal_and_risk_landing_restart_equals_batch(spark, landed):
    root, tmp, staging = landed
    for name, start, batch_job in (
        ("signals", jobs.land_signals, bus.stream_signals),
        ("risk", jobs.land_risk_events, bus.stream_risk_events),
    ):
        inbox, sink, ckpt = (os.path.join(tmp, f"{x}_{name}") for x in ("inbox", "sink", "ckpt"))
        _feed(staging, inbox, [0, 1])
        _run(start(jobs.read_bus(spark, inbox, 1), sink, ckpt, trigger={"availableNow": True}))
        _feed(staging, inbox, [2, 3])
        _run(start(jobs.read_bus(spark, inbox, 1), sink, ckpt, trigger={"availableNow": True}))
        batch = batch_job(spark, root)
        cols = [c for c in batch.columns if c != "metrics"]
        assert sorted(map(repr, spark.read.parquet(sink).select(*cols).collect())) == sorted(
            map(repr, batch.select(*cols).collect())
        )


def test_window_summaries_equal_batch(spark, landed):
    root, tmp, staging = landed
    for name, topic, start, batch_job in (
        ("sig_summary", "trading.signals", jobs.signal_summary, bus.stream_signal_summary),
        ("risk_summary", "risk.events", jobs.risk_summary, bus.stream_risk_summary),
    ):
        inbox, sink, ckpt = (os.path.join(tmp, f"{x}_{name}") for x in ("inbox", "sink", "ckpt"))
        _feed(staging, inbox, [0, 1, 2, 3])
        _run(start(jobs.read_bus(spark, inbox, 1), sink, ckpt, trigger={"availableNow": True}))
        batch = batch_job(spark, root)
        means = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in batch.dtypes]
        streamed = spark.read.parquet(sink).select(*means)
        assert sorted(map(repr, streamed.collect())) == _closed(batch.select(*means), _passed(spark, root, topic)) != []


def test_active_signals_and_routing_streams(spark, landed):
    root, tmp, staging = landed
    inbox, table, ckpt, stage = (os.path.join(tmp, x) for x in ("inbox_as", "as", "ckpt_as", "stage_as"))
    _feed(staging, inbox, [0, 1])
    _run(jobs.active_signals(jobs.read_bus(spark, inbox, 1), table, ckpt, stage, trigger={"availableNow": True}))
    _feed(staging, inbox, [2, 3])
    _run(jobs.active_signals(jobs.read_bus(spark, inbox, 1), table, ckpt, stage, trigger={"availableNow": True}))
    batch = bus.active_signals(spark, root)
    assert _rows(spark.read.parquet(table), batch.columns) == _rows(batch, batch.columns)

    inbox, out, ckpt = (os.path.join(tmp, x) for x in ("inbox_route", "routes", "ckpt_route"))
    _feed(staging, inbox, [0, 1, 2, 3])
    _run(jobs.route_and_fan_out(jobs.read_bus(spark, inbox, 1), out, ckpt, trigger={"availableNow": True}))
    routed = bus.message_routing(spark, root)
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    processed = spark.read.parquet(os.path.join(out, "routed"))
    assert rejects.count() == routed.where("status = 'failed'").count()
    assert processed.count() == routed.where("status = 'processed'").count()
    assert "message_value" in rejects.columns


def test_upsert_keeps_stored_rows_of_a_table_named_by_uri(spark, tmp_path):
    upsert = jobs.upsert_into(f"file://{tmp_path}/table", ["symbol"], ["part"], f"file://{tmp_path}/staging")
    upsert(spark.createDataFrame([("A", 1, 0), ("B", 2, 0)], "symbol string, price int, part int"), 0)
    upsert(spark.createDataFrame([("C", 3, 0), ("B", 4, 0)], "symbol string, price int, part int"), 1)
    stored = spark.read.parquet(f"file://{tmp_path}/table")
    assert _rows(stored, ["symbol", "price"]) == [("A", 1), ("B", 4), ("C", 3)]
