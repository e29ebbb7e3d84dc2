"""Jobs over the landed message-bus table (batch form of the stream jobs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.context import new_location, read_table
from equilake.operators import messages as msg
from equilake.operators import schemas
from equilake.plans.bars import bars
from equilake.sources.lake import has_files, write_messages
from equilake.sources.messages import BUS_COLUMNS, drop_redeliveries, not_late, parse_envelope, risk_rows, signal_rows, tick_rows

TICK_COLUMNS = [
    "kafka_partition", "kafka_offset", "symbol", "event_time", "source", "open_price", "high_price", "low_price",
    "close_price", "volume", "value", "sequence_id", "broker_time",
]
SIGNAL_COLUMNS = ["kafka_partition", "kafka_offset", "symbol", "event_time", "strategy", "action", "confidence", "price", "quantity", "valid"]
RISK_COLUMNS = ["kafka_partition", "kafka_offset", "symbol", "event_time", "event_type", "severity", "details", "metrics", "valid"]


def records(spark: SparkSession, root: str) -> DataFrame:
    """Landed bus records."""
    return read_table(spark, root, "market_messages")


def parsed(spark, root) -> DataFrame:
    """Landed bus records with the decoded envelope and payload fields."""
    return parse_envelope(records(spark, root))


DELIVERY = ("topic", "message_key", "message_value")


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Redeliveries removed after the rows are narrowed to one message kind.

    Copies share topic and value, so filtering first keeps the same first
    deliveries while shuffling only the rows the job needs.
    """
    return drop_redeliveries(rows)


def stream_tick_landing(spark, root):
    return tick_rows(parsed(spark, root)).select(*TICK_COLUMNS)


def _clean_ticks(spark, root):
    ticks = first_deliveries(tick_rows(parsed(spark, root), keep=DELIVERY))
    return ticks.where(not_late()).drop(*DELIVERY)


def stream_minute_bars(spark, root):
    return msg.ticks_to_bars_multi(_clean_ticks(spark, root), {"1m": 60, "5m": 300})


def stream_daily_summary(spark, root):
    return msg.daily_summary(_clean_ticks(spark, root))


def stream_signals(spark, root):
    return signal_rows(parsed(spark, root)).select(*SIGNAL_COLUMNS)


def stream_signal_summary(spark, root):
    s = first_deliveries(signal_rows(parsed(spark, root))).where(F.col("valid")).where(not_late())
    return msg.signal_summary(s)


def stream_risk_events(spark, root):
    return risk_rows(parsed(spark, root)).select(*RISK_COLUMNS)


def stream_risk_summary(spark, root):
    r = first_deliveries(risk_rows(parsed(spark, root))).where(F.col("valid")).where(not_late())
    return msg.risk_summary(r)


def tick_sessions(spark, root):
    return msg.tick_sessions(tick_rows(parsed(spark, root)))


def validate_messages(spark, root):
    return msg.validate_messages(records(spark, root))


def message_routing(spark, root):
    return msg.route_messages(records(spark, root)).drop("message_value", "broker_time")


def message_statistics(spark, root):
    return msg.message_statistics(msg.route_messages(records(spark, root)))


def latest_prices(spark, root):
    return msg.latest_prices(parsed(spark, root), dedup=True)


def active_signals(spark, root):
    return msg.active_signals(parsed(spark, root))


def portfolio_metrics(spark, root):
    return msg.portfolio_metrics(parsed(spark, root), dedup=True)


def recent_signals(spark, root, n: int = 100):
    p = parsed(spark, root)
    sig = p.where(F.col("env_ok") & (F.col("topic") == "trading.signals") & (F.col("message_type") == "signal")).select(
        *DELIVERY, "broker_time", "symbol", "event_time", "kafka_partition", "kafka_offset",
        F.col("source").alias("strategy"),
        F.col("ps_action").alias("action"),
        F.col("pn_confidence").alias("confidence"),
        F.col("pn_price").alias("price"),
    )
    return msg.top_recent(first_deliveries(sig), n).select(
        "rank", "symbol", "event_time", "strategy", "action", "confidence", "price"
    )


def recent_alerts(spark, root, n: int = 50):
    p = parsed(spark, root)
    ev = p.where(F.col("env_ok") & (F.col("topic") == "risk.events") & (F.col("message_type") == "risk")).select(
        *DELIVERY, "broker_time", "symbol", "event_time", "kafka_partition", "kafka_offset",
        F.col("ps_event_type").alias("event_type"),
        F.col("ps_severity").alias("severity"),
    )
    return msg.top_recent(first_deliveries(ev), n).select("rank", "symbol", "event_time", "event_type", "severity")


def signal_table_load(spark, root):
    return msg.signal_table_rows(first_deliveries(signal_rows(parsed(spark, root))))


def publish_minute_bars(spark, root):
    b = msg.ticks_to_bars_multi(_clean_ticks(spark, root), {"1m": 60})
    return msg.minute_bar_messages(b)


def load_evolving_ticks(spark, root, table):
    """Load tick payloads into ``table``/accepted, whose columns may grow; return the fields with what each loaded and refused.

    ``table``/fields records every field with the schema version that brought it, and is taken up by the next load.
    Refused records are kept with the fields that they break.
    """
    landed, fields_path = new_location(spark, "ticks"), f"{table}/fields"
    processed = F.col("env_ok") & (F.col("topic") == "market.ticks") & (F.col("message_type") == "tick")
    schemas.with_payload_types(parsed(spark, root).where(processed).select(*BUS_COLUMNS)).write.parquet(landed)
    ticks = spark.read.parquet(landed)
    known = spark.read.schema(schemas.FIELDS).parquet(fields_path) if has_files(spark, fields_path) else schemas.first_fields(spark)
    listed = schemas.with_new_fields(ticks, known).orderBy("schema_version", "field").collect()  # one row a column
    fields = spark.createDataFrame(listed, schemas.FIELDS)
    judged = schemas.judge_records(ticks, listed)
    schemas.payload_columns(judged.where(F.size("broken") == 0), listed).write.mode("append").parquet(f"{table}/accepted")
    judged.where(F.size("broken") > 0).select("kafka_partition", "kafka_offset", "message_key", "message_value", "broker_time", "broken").write.mode(
        "append").parquet(f"{table}/refused")
    new = fields.join(known.select("field"), "field", "left_anti") if has_files(spark, fields_path) else fields
    new.coalesce(1).write.mode("append").parquet(fields_path)
    return schemas.field_report(judged, fields)


def tick_schema_evolution(spark, root):
    """Fields of the tick payloads, the schema version that brought each, and the records loaded and refused by it."""
    return load_evolving_ticks(spark, root, new_location(spark, "tick-table"))


def send_minute_bars(spark, root, path):
    """Write the minute bars as JSON envelopes, keyed by symbol and timeframe; return the count sent."""
    return write_messages(msg.encode_messages(publish_minute_bars(spark, root), "market.bars", msg.BAR_PAYLOAD), path)


def send_backfill(spark, root, path, start=dt.date(2024, 12, 2), end=dt.date(2024, 12, 31)):
    """Write the daily bars from ``start`` to ``end`` as tick envelopes keyed by symbol; return the count sent."""
    return write_messages(msg.encode_messages(historical_backfill(spark, root, start, end), "market.ticks", msg.PRICE_PAYLOAD), path)


def historical_backfill(spark, root, start=dt.date(2024, 12, 2), end=dt.date(2024, 12, 31)):
    b = bars(spark, root, start, end)
    return msg.backfill_messages(b)


def backfill_missing_symbols(spark, root, start=dt.date(2024, 12, 2), end=dt.date(2024, 12, 31)):
    """Requested (listed) symbols with no bar in the backfill range."""
    b = bars(spark, root, start, end)
    return read_table(spark, root, "listings").select("symbol").join(b.select("symbol"), "symbol", "left_anti")


def liquidity_fields(spark, root):
    from equilake.operators import enrich

    ticks = first_deliveries(tick_rows(parsed(spark, root), keep=DELIVERY))
    return enrich.liquidity_fields(bars(spark, root), ticks, read_table(spark, root, "listings"))


def validate_symbols(spark, root, as_of=dt.date(2024, 12, 31), days: int = 5):
    p = parsed(spark, root)
    cand = p.where(F.col("_is_object") & F.col("symbol").isNotNull()).select("symbol").distinct()
    listed = read_table(spark, root, "listings").select("symbol").distinct().withColumn("listed", F.lit(True))
    recent = (
        bars(spark, root, as_of - dt.timedelta(days=days), as_of)
        .select("symbol")
        .distinct()
        .withColumn("recent_data", F.lit(True))
    )
    out = cand.join(listed, "symbol", "left").join(recent, "symbol", "left")
    listed_c = F.coalesce("listed", F.lit(False))
    recent_c = F.coalesce("recent_data", F.lit(False))
    return out.select("symbol", listed_c.alias("listed"), recent_c.alias("recent_data"), (listed_c | recent_c).alias("valid"))
