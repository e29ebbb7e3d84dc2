"""Decode message-bus records: envelope, typed payload rows and redelivery removal.

Every function takes a batch or a streaming DataFrame with the landed bus
columns (topic, kafka_partition, kafka_offset, message_key, message_value,
broker_time) and adds only per-row expressions, so the same code runs in
batch jobs and in Structured Streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake import market
from equilake.functions.columns import iso_local_timestamp

BUS_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "message_key", "message_value", "broker_time"]

ENVELOPE_FIELDS = ("source", "symbol", "timestamp", "message_type", "data", "sequence_id")
PAYLOAD_FIELDS = (
    "open_price", "high_price", "low_price", "close_price", "volume", "value", "timeframe", "change",
    "action", "confidence", "price", "quantity", "strategy", "indicators",
    "event_type", "severity", "details", "metrics",
)
_NUMBER_KIND = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def _struct_of(fields) -> str:
    return "struct<" + ", ".join(f"`{f}`: variant" for f in fields) + ">"


def is_number_kind(kind: Column) -> Column:
    return F.coalesce(kind.rlike(_NUMBER_KIND), F.lit(False))


def is_string_kind(kind: Column) -> Column:
    return F.coalesce(kind == F.lit("STRING"), F.lit(False))


def is_present_kind(kind: Column) -> Column:
    """The key exists and its value is not JSON null."""
    return kind.isNotNull() & ~kind.isin("NULL", "VOID")


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    Filters above a projection are pushed below it with the projected
    expressions substituted, so a costly decode referenced by many predicates
    would run once per reference. Producing the columns from a one-element
    ``inline`` generator keeps them as real attributes that filters cannot
    look through; the generator costs one struct per row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def parse_envelope(records: DataFrame) -> DataFrame:
    """Add the decoded envelope and typed payload fields.

    The value is parsed once into a VARIANT, the envelope and the payload are
    each cast once to a struct of VARIANT leaves, and every leaf's JSON type is
    read once; typed columns are then plain expressions over those. Columns a
    query does not use are pruned by the optimizer.

    Added columns: ``_is_object`` (value is a JSON object), ``env_ok``
    (string source, symbol and message_type, an ISO local timestamp and an
    object ``data``), typed ``source``, ``symbol``, ``message_type``,
    ``event_time``, ``sequence_id``; per envelope field ``k_<f>`` (its JSON
    type); per payload field ``pk_<f>`` (type), ``pn_<f>`` (number as double)
    and ``ps_<f>`` (text); ``details_json`` and ``metrics_map``.
    """
    out = evaluate_once(records, _v=F.try_parse_json("message_value"))
    out = evaluate_once(out, _e=F.try_variant_get("_v", "$", _struct_of(ENVELOPE_FIELDS)))
    out = evaluate_once(out, _p=F.try_variant_get(F.col("_e.data"), "$", _struct_of(PAYLOAD_FIELDS)))
    kinds = {f"k_{f}": F.schema_of_variant(F.col("_e")[f]) for f in ENVELOPE_FIELDS if f != "data"}
    kinds |= {f"pk_{f}": F.schema_of_variant(F.col("_p")[f]) for f in PAYLOAD_FIELDS if f not in ("details", "metrics", "indicators")}
    # Leaf types are cheap on an already extracted struct; as plain columns the
    # ones a query does not use are pruned.
    out = out.withColumns(kinds)

    def text(node, kind):
        return F.when(is_string_kind(kind), F.try_variant_get(node, "$", "string"))

    def number(node, kind):
        return F.when(is_number_kind(kind), F.try_variant_get(node, "$", "double"))

    e, p = F.col("_e"), F.col("_p")
    seq = number(e["sequence_id"], F.col("k_sequence_id"))
    typed = {
        "_is_object": e.isNotNull(),
        "_data_is_object": p.isNotNull(),
        "source": text(e["source"], F.col("k_source")),
        "symbol": text(e["symbol"], F.col("k_symbol")),
        "message_type": text(e["message_type"], F.col("k_message_type")),
        "event_time": iso_local_timestamp(text(e["timestamp"], F.col("k_timestamp"))),
        "sequence_id": _to_long(seq),
        "sequence_is_integer": seq == F.floor(seq),
    }
    for f in PAYLOAD_FIELDS:
        if f in ("details", "metrics", "indicators"):
            continue
        typed[f"pn_{f}"] = number(p[f], F.col(f"pk_{f}"))
        typed[f"ps_{f}"] = text(p[f], F.col(f"pk_{f}"))
    details = p["details"]
    typed["details_json"] = F.when(details.isNotNull() & ~F.is_variant_null(details), F.to_json(details))
    typed["metrics_map"] = numeric_map(p["metrics"])
    out = out.withColumns(typed)
    ok = (
        F.col("_is_object")
        & F.col("source").isNotNull()
        & F.col("symbol").isNotNull()
        & F.col("message_type").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("_data_is_object")
    )
    return out.withColumn("env_ok", F.coalesce(ok, F.lit(False)))


def _to_long(d: Column) -> Column:
    return F.when(F.abs(d) < F.lit(9.2e18), F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))).cast("bigint")


def drop_redeliveries(records: DataFrame) -> DataFrame:
    """Keep the first delivery of each (topic, message_key, message_value).

    A repeat is a record equal in those three columns to one with an earlier
    broker_time (ties by lower offset). Expressed as a grouped ``min`` of the
    delivery position, so duplicates collapse map-side before the shuffle.
    """
    extra = [c for c in records.columns if c not in ("topic", "message_key", "message_value")]
    first = records.groupBy("topic", "message_key", "message_value").agg(
        F.min_by(F.struct(*extra), F.struct("broker_time", "kafka_offset", "kafka_partition")).alias("_r")
    )
    return first.select("topic", "message_key", "message_value", "_r.*").select(*records.columns)


def not_late(lateness_seconds: int = market.LATENESS_SECONDS):
    """Event time no more than ``lateness_seconds`` before broker time."""
    return F.col("event_time") >= F.col("broker_time") - F.make_dt_interval(secs=F.lit(lateness_seconds))


def tick_rows(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid ticks of topic market.ticks as flat typed rows (plus ``keep`` columns)."""
    close, volume = F.col("pn_close_price"), F.col("pn_volume")
    wanted = (
        F.col("env_ok")
        & (F.col("topic") == "market.ticks")
        & (F.col("message_type") == "tick")
        & (close > 0)
        & (volume >= 0)
    )
    return parsed.where(wanted).select(
        "kafka_partition",
        "kafka_offset",
        "symbol",
        "event_time",
        "source",
        F.col("pn_open_price").alias("open_price"),
        F.col("pn_high_price").alias("high_price"),
        F.col("pn_low_price").alias("low_price"),
        close.alias("close_price"),
        _to_long(volume).alias("volume"),
        F.col("pn_value").alias("value"),
        "sequence_id",
        "broker_time",
        *keep,
    )


def signal_rows(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trading-signal records as typed rows with a validity flag."""
    action = F.col("ps_action")
    confidence = F.col("pn_confidence")
    price = F.col("pn_price")
    quantity = _to_long(F.col("pn_quantity"))
    price_absent = ~is_present_kind(F.col("pk_price"))
    qty_absent = ~is_present_kind(F.col("pk_quantity"))
    valid = (
        F.col("symbol").rlike(market.SYMBOL_PATTERN)
        & action.isin(*market.SIGNAL_ACTIONS)
        & confidence.between(0.0, 1.0)
        & (price_absent | (price >= 0))
        & (qty_absent | (quantity >= 0))
    )
    wanted = F.col("env_ok") & (F.col("topic") == "trading.signals") & (F.col("message_type") == "signal")
    return parsed.where(wanted).select(
        "kafka_partition",
        "kafka_offset",
        "symbol",
        "event_time",
        F.col("source").alias("strategy"),
        action.alias("action"),
        confidence.alias("confidence"),
        price.alias("price"),
        quantity.alias("quantity"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        "broker_time",
        "topic",
        "message_key",
        "message_value",
        *keep,
    )


def numeric_map(node: Column) -> Column:
    """Entries of a JSON object whose values are numbers, as map<string,double>."""
    m = F.try_variant_get(node, "$", "map<string,variant>")
    numbers = F.map_filter(m, lambda k, x: F.coalesce(F.schema_of_variant(x).rlike(_NUMBER_KIND), F.lit(False)))
    typed = F.transform_values(numbers, lambda k, x: F.try_variant_get(x, "$", "double"))
    return F.coalesce(typed, F.create_map().cast("map<string,double>"))


def risk_rows(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Risk-event records as typed rows with metrics and a validity flag."""
    event_type, severity = F.col("ps_event_type"), F.col("ps_severity")
    valid = (
        (F.col("source") == market.RISK_SOURCE)
        & event_type.isin(*market.RISK_EVENT_TYPES)
        & severity.isin(*market.RISK_SEVERITIES)
        & ((F.col("symbol") == market.PORTFOLIO_SYMBOL) | F.col("symbol").rlike(market.SYMBOL_PATTERN))
    )
    wanted = F.col("env_ok") & (F.col("topic") == "risk.events") & (F.col("message_type") == "risk")
    return parsed.where(wanted).select(
        "kafka_partition",
        "kafka_offset",
        "symbol",
        "event_time",
        event_type.alias("event_type"),
        severity.alias("severity"),
        F.col("details_json").alias("details"),
        F.col("metrics_map").alias("metrics"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        "broker_time",
        "topic",
        "message_key",
        "message_value",
        *keep,
    )
