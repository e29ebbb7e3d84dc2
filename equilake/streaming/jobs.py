"""Continuous jobs: land ticks, signals and risk events; windowed bars and summaries; keyed state.

Each job reads bus records as a stream (a Kafka source when deployed, a file
source with the same columns otherwise), applies the same operators as the
batch jobs, and writes through a checkpointed sink, so a stopped job resumes
where it left off without losing or repeating output.

Late data: a record whose event time is more than the allowed lateness before
its broker time is removed by a per-record filter, which is exactly the batch
rule. Windows close when all bus partitions have passed them. Tables that are
kept current by key need not wait: there a watermark only ends the memory of
redeliveries and finished days, after ``PATIENCE``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equilake import market
from equilake.operators import messages as msg
from equilake.sources.lake import upsert_rows
from equilake.streaming.windows import closed_windows
from equilake.sources.messages import BUS_COLUMNS, not_late, parse_envelope, risk_rows, signal_rows, tick_rows

BUS_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, message_key string, message_value string, "
    "broker_time timestamp_ntz"
)
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
#: How far one bus partition may be read behind another before a table kept by key forgets deliveries.
PATIENCE = "7 days"
DEDUP_KEY = ["topic", "message_key", "message_value"]


def read_bus(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bus records from landed Parquet files as a stream."""
    reader = spark.readStream.schema(BUS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka(spark: SparkSession, servers: str, topics: list[str]) -> DataFrame:
    """Bus records from Kafka, in the landed column layout (needs the Kafka connector)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "latest")
        .option("failOnDataLoss", "false")
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
        F.col("timestamp").cast("timestamp_ntz").alias("broker_time"),
    )


def _with_event_watermark(parsed: DataFrame, patience: str = PATIENCE) -> DataFrame:
    return parsed.withColumn("_t", msg.as_instant(F.col("event_time"))).withWatermark("_t", patience)


def _start(df: DataFrame, sink: str, checkpoint: str, mode: str = "append", trigger=None,
           partition_by: list[str] | None = None, name: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or DEFAULT_TRIGGER))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "console":
        return w.format("console").start()
    return w.format(fmt).start(sink)


def land_ticks(records: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append valid ticks as flat rows partitioned by event date."""
    ticks = tick_rows(parse_envelope(records)).withColumn("event_date", F.to_date("event_time"))
    return _start(ticks, sink, checkpoint, trigger=trigger, partition_by=["event_date"], name="tick_landing")


def land_signals(records: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    rows = signal_rows(parse_envelope(records)).drop("topic", "message_key", "message_value")
    rows = rows.withColumn("event_date", F.to_date("event_time"))
    return _start(rows, sink, checkpoint, trigger=trigger, partition_by=["event_date"], name="signals")


def land_risk_events(records: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    rows = risk_rows(parse_envelope(records)).drop("topic", "message_key", "message_value")
    rows = rows.withColumn("event_date", F.to_date("event_time"))
    return _start(rows, sink, checkpoint, trigger=trigger, partition_by=["event_date"], name="risk_events")


def _clean_stream(records: DataFrame, patience: str, lateness_seconds: int) -> DataFrame:
    """Parsed records, late ones removed, watermarked, redeliveries dropped."""
    parsed = parse_envelope(records).where(F.col("env_ok")).where(not_late(lateness_seconds))
    return _first_deliveries(_with_event_watermark(parsed, patience))


def _first_deliveries(stream: DataFrame) -> DataFrame:
    """Drop redeliveries within the watermark; the state keeps 16 bytes for each message, not its text."""
    parts = [F.coalesce(F.concat(F.lit("="), c), F.lit("-")) for c in DEDUP_KEY]
    return stream.withColumn("_delivery", F.unhex(F.md5(F.concat_ws("\n", *parts)))).dropDuplicatesWithinWatermark(["_delivery"])


def _start_windows(records: DataFrame, topic: str, select, summarize, seconds: int, sink: str, checkpoint: str, name: str, trigger,
                   **waiting) -> StreamingQuery:
    """Append each window once all bus partitions have passed it; open windows are kept beside the checkpoint."""
    write = closed_windows(lambda batch: select(parse_envelope(batch)), summarize, seconds, sink, os.path.join(checkpoint, "open-windows"), **waiting)
    return (records.where(F.col("topic") == topic).writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).foreachBatch(write).queryName(name).start())


def minute_bars(records: DataFrame, sink: str, checkpoint: str, seconds: int = 60, timeframe: str = "1m", trigger=None, **waiting) -> StreamingQuery:
    """Append each bar once its window closes; one sink and checkpoint per timeframe."""
    return _start_windows(
        records, "market.ticks", lambda parsed: tick_rows(parsed, keep=tuple(DEDUP_KEY)),
        lambda ticks: msg.ticks_to_bars_multi(ticks, {timeframe: seconds}), seconds, sink, checkpoint, f"bars_{timeframe}", trigger, **waiting)


def signal_summary(records: DataFrame, sink: str, checkpoint: str, trigger=None, **waiting) -> StreamingQuery:
    """Append each hour's signal counts per strategy once the hour closes."""
    return _start_windows(records, "trading.signals", lambda parsed: signal_rows(parsed).where(F.col("valid")), msg.signal_summary, 3600,
                          sink, checkpoint, "signal_summary", trigger, **waiting)


def risk_summary(records: DataFrame, sink: str, checkpoint: str, trigger=None, **waiting) -> StreamingQuery:
    """Append each quarter of an hour's risk events per severity once it closes."""
    return _start_windows(records, "risk.events", lambda parsed: risk_rows(parsed).where(F.col("valid")).drop("metrics"), msg.risk_summary, 900,
                          sink, checkpoint, "risk_summary", trigger, **waiting)


# --- upserted tables --------------------------------------------------------------


def upsert_into(table_path: str, key: list[str], partition_by: list[str], staging_root: str):
    """foreachBatch function that upserts a micro-batch into a Parquet table by ``key``; a replayed epoch changes nothing."""
    return lambda batch, _: upsert_rows(batch, table_path, key, partition_by, staging_root)


def daily_summary(records: DataFrame, table_path: str, checkpoint: str, staging_root: str, trigger=None,
                  patience: str = PATIENCE, lateness_seconds: int = market.LATENESS_SECONDS) -> StreamingQuery:
    """Keep a per-symbol daily OHLCV table current by upsert on (symbol, trade_date).

    A one-day event-time window with the watermark bounds state: a day no
    longer changes once the watermark passes its end, and its state is dropped.
    """
    ticks = tick_rows(_clean_stream(records, patience, lateness_seconds), keep=("_t",))
    order = msg.tick_order()
    day = ticks.groupBy("symbol", F.window("_t", "1 day").alias("_w")).agg(
        F.min_by("close_price", order).alias("open"),
        F.max("close_price").alias("high"),
        F.min("close_price").alias("low"),
        F.max_by("close_price", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("value").alias("value"),
        F.count("*").alias("tick_count"),
    )
    out = day.select(
        "symbol", F.to_date(msg.as_wall(F.col("_w.start"))).alias("trade_date"),
        "open", "high", "low", "close", "volume", "value", "tick_count",
    )
    return (
        out.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(upsert_into(table_path, ["symbol", "trade_date"], ["trade_date"], staging_root))
        .queryName("daily_summary")
        .start()
    )


def latest_prices(records: DataFrame, table_path: str, checkpoint: str, staging_root: str, trigger=None) -> StreamingQuery:
    """Keyed last price and running volume per symbol, upserted each micro-batch.

    Per-symbol totals live in the state store and are restored from the checkpoint on restart, so they stay exact.
    Deliveries are remembered as short digests until ``PATIENCE`` after their broker time.
    """
    arrived = parse_envelope(records).where(F.col("env_ok")).withColumn("_t", msg.as_instant(F.col("broker_time")))
    parsed = _first_deliveries(arrived.withWatermark("_t", PATIENCE))
    state = msg.latest_prices(parsed).withColumn("_part", F.lit(0))
    return (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(upsert_into(table_path, ["symbol"], ["_part"], staging_root))
        .queryName("latest_prices")
        .start()
    )


def active_signals(records: DataFrame, table_path: str, checkpoint: str, staging_root: str, trigger=None) -> StreamingQuery:
    state = msg.active_signals(parse_envelope(records)).withColumn("_part", F.lit(0))
    return (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(upsert_into(table_path, ["symbol"], ["_part"], staging_root))
        .queryName("active_signals")
        .start()
    )


def route_and_fan_out(records: DataFrame, out_root: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Route each record; processed ones go to one folder per route, failed ones to a reject table."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        # Partitioned by epoch and overwritten dynamically, so a replayed epoch
        # replaces its own output instead of appending it twice.
        routed = msg.route_messages(batch).withColumn("epoch", F.lit(epoch_id))
        for status, folder, parts in (("failed", "rejects", ["epoch"]), ("processed", "routed", ["route", "epoch"])):
            (
                routed.where(F.col("status") == status)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*parts)
                .parquet(os.path.join(out_root, folder))
            )

    return (
        records.select(*BUS_COLUMNS).writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(write)
        .queryName("routing")
        .start()
    )
