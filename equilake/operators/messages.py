"""Operators over decoded bus records: validation, routing, keyed state, windows.

Each operator accepts a batch or a streaming DataFrame unless it ranks over
the whole input (the recent-N reports), which are batch reads of the landed
tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake import market
from equilake.functions.columns import trading_session
from equilake.operators.cleanse import CLEAN_DAILY_BARS_SQL as _BARS_SQL
from equilake.sources.messages import (
    drop_redeliveries,
    is_number_kind,
    is_present_kind,
    is_string_kind,
    not_late,
    parse_envelope,
    tick_rows,
)

MARKET_TOPICS = [t for t, r in market.ROUTES.items() if r == "market_data"]
MARKET_TYPES = ("tick", "bar", "index")
MARKET_NUMBERS = ("open_price", "high_price", "low_price", "close_price", "volume", "value")

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def as_instant(wall: Column) -> Column:
    """Wall-clock timestamp_ntz as a timestamp instant read in UTC.

    Watermarks and event-time windows need a TIMESTAMP; reading the wall time
    as UTC keeps window alignment on the exchange clock whatever the session
    time zone is.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), wall))


def as_wall(instant: Column) -> Column:
    """Inverse of :func:`as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def tick_order() -> Column:
    """Event time, then sequence id (nulls last), partition, offset."""
    return F.struct(
        F.col("event_time"),
        F.col("sequence_id").isNull(),
        F.col("sequence_id"),
        F.col("kafka_partition"),
        F.col("kafka_offset"),
    )


# --- validation and routing -------------------------------------------------


def _code(cond: Column, code: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(code))


def validate_messages(records: DataFrame) -> DataFrame:
    """Check each record against the envelope and per-type message schemas; list violations."""
    parsed = parse_envelope(records)
    k = {f: F.col(f"k_{f}") for f in ("source", "symbol", "timestamp", "message_type", "sequence_id")}
    data = F.col("_e.data")
    data_present = data.isNotNull() & ~F.is_variant_null(data)
    codes: list[Column] = []
    for name in ("source", "symbol", "timestamp", "message_type"):
        codes.append(_code(~is_present_kind(k[name]), f"missing:{name}"))
    codes.append(_code(~data_present, "missing:data"))
    for name in ("source", "symbol", "message_type"):
        codes.append(_code(is_present_kind(k[name]) & ~is_string_kind(k[name]), f"type:{name}"))
    codes.append(_code(data_present & ~F.col("_data_is_object"), "type:data"))
    seq_present = is_present_kind(k["sequence_id"])
    codes.append(
        _code(seq_present & ~(is_number_kind(k["sequence_id"]) & F.col("sequence_is_integer")), "type:sequence_id")
    )
    codes.append(_code(is_present_kind(k["timestamp"]) & F.col("event_time").isNull(), "type:timestamp"))

    mtype = F.col("message_type")
    symbol = F.col("symbol")
    has_data = F.col("_data_is_object")

    def number_checks(names, lo=None, hi=None, required=()):
        out = []
        for name in names:
            kind = F.col(f"pk_{name}")
            if name in required:
                out.append(_code(~is_present_kind(kind), f"missing:{name}"))
            out.append(_code(is_present_kind(kind) & ~is_number_kind(kind), f"type:{name}"))
            d = F.col(f"pn_{name}")
            bad = F.lit(False)
            if lo is not None:
                bad = bad | (d < lo)
            if hi is not None:
                bad = bad | (d > hi)
            out.append(_code(bad, f"range:{name}"))
        return out

    def enum_check(name, allowed):
        kind, text = F.col(f"pk_{name}"), F.col(f"ps_{name}")
        return [
            _code(~is_present_kind(kind), f"missing:{name}"),
            _code(is_present_kind(kind) & ~is_string_kind(kind), f"type:{name}"),
            _code(text.isNotNull() & ~text.isin(*allowed), f"enum:{name}"),
        ]

    pattern_bad = symbol.isNotNull() & ~symbol.rlike(market.SYMBOL_PATTERN)
    market_codes = number_checks(MARKET_NUMBERS, lo=0.0, required=("close_price", "volume"))
    signal_codes = (
        enum_check("action", market.SIGNAL_ACTIONS)
        + number_checks(("confidence",), lo=0.0, hi=1.0, required=("confidence",))
        + number_checks(("price", "quantity"), lo=0.0)
    )
    risk_codes = enum_check("event_type", market.RISK_EVENT_TYPES) + enum_check("severity", market.RISK_SEVERITIES)
    # Envelope fields are checked whether or not there is a payload.
    codes += [
        _code(mtype.isin(*MARKET_TYPES, "signal") & pattern_bad, "pattern:symbol"),
        _code((mtype == "risk") & pattern_bad & (symbol != market.PORTFOLIO_SYMBOL), "pattern:symbol"),
        _code((mtype == "risk") & (F.col("source") != market.RISK_SOURCE), "enum:source"),
    ]

    def only_when(cond, items):
        return [F.when(cond & has_data, c) for c in items]

    codes += only_when(mtype.isin(*MARKET_TYPES), market_codes)
    codes += only_when(mtype == "signal", signal_codes)
    codes += only_when(mtype == "risk", risk_codes)
    known = list(MARKET_TYPES) + ["signal", "risk"]
    codes.append(_code(mtype.isNotNull() & ~mtype.isin(*known), "enum:message_type"))

    keys = F.json_object_keys("message_value")
    extras = F.transform(
        F.filter(keys, lambda key: ~key.isin(*market.ENVELOPE_KEYS)), lambda key: F.concat(F.lit("extra:"), key)
    )
    found = F.array_sort(F.array_distinct(F.array_compact(F.concat(F.array(*codes), F.coalesce(extras, F.array())))))
    errors = F.when(F.col("_is_object"), found).otherwise(F.array(F.lit("unparsable")))
    return parsed.select(
        "kafka_partition",
        "kafka_offset",
        "topic",
        F.when(F.col("_is_object"), mtype).alias("message_type"),
        errors.alias("errors"),
    ).withColumn("valid", F.size("errors") == 0)


def route_column(topic: Column) -> Column:
    expr = None
    for name, route in market.ROUTES.items():
        expr = F.when(topic == name, route) if expr is None else expr.when(topic == name, route)
    return expr


def route_messages(records: DataFrame) -> DataFrame:
    """Route each record by topic; status processed, skipped or failed.

    Redeliveries are routed again. Failed records keep their raw value so a
    sink can write them to a reject table.
    """
    parsed = parse_envelope(records)
    route = route_column(F.col("topic"))
    expected = F.lit(None).cast("string")
    for r, t in market.ROUTE_TYPES.items():
        expected = F.when(route == r, t).otherwise(expected)
    status = (
        F.when(~F.col("env_ok") | route.isNull(), "failed")
        .when(F.col("message_type") != expected, "skipped")
        .otherwise("processed")
    )
    return parsed.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        route.alias("route"),
        F.when(F.col("_is_object"), F.col("message_type")).alias("message_type"),
        status.alias("status"),
        "message_value",
        "broker_time",
    )


def message_statistics(routed: DataFrame) -> DataFrame:
    span = F.timestamp_diff("MICROSECOND", F.min("broker_time"), F.max("broker_time")) / 1e6
    stats = routed.groupBy("topic").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("status").isin("processed", "skipped")).alias("processed"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        span.alias("_span"),
    )
    return stats.select(
        "topic",
        "records",
        "processed",
        "failed",
        "skipped",
        (F.col("processed") / F.col("records")).alias("success_rate"),
        F.when(F.col("_span") > 0, F.col("records") / F.col("_span")).alias("rate_per_second"),
    )


# --- keyed latest state -------------------------------------------------------


def market_ticks(parsed: DataFrame) -> DataFrame:
    """Tick-typed records of the market-data topics whose envelope parses."""
    return parsed.where(
        F.col("env_ok") & F.col("topic").isin(*MARKET_TOPICS) & (F.col("message_type") == "tick")
    )


def latest_prices(parsed: DataFrame, dedup: bool = False) -> DataFrame:
    """Last tick price and running total volume per symbol, in event-time order.

    With ``dedup`` the tick subset drops redeliveries before the aggregate;
    a stream drops them upstream within its watermark instead.
    """
    order = F.struct("event_time", F.col("sequence_id"), "kafka_partition", "kafka_offset")
    ticks = market_ticks(parsed).select(
        "topic",
        "message_key",
        "message_value",
        "broker_time",
        "symbol",
        "event_time",
        "sequence_id",
        "kafka_partition",
        "kafka_offset",
        F.coalesce(F.col("pn_close_price"), F.lit(0.0)).alias("_price"),
        F.coalesce(F.col("pn_volume").cast("bigint"), F.lit(0).cast("bigint")).alias("_volume"),
    )
    if dedup:
        ticks = drop_redeliveries(ticks)
    return ticks.groupBy("symbol").agg(
        F.max_by("_price", order).alias("last_price"),
        F.sum("_volume").alias("total_volume"),
        F.count("*").alias("tick_count"),
        F.max("event_time").alias("last_event_time"),
    )


def active_signals(parsed: DataFrame) -> DataFrame:
    """Most recent signal per symbol with HOLD / 0 / 'unknown' defaults."""
    sig = parsed.where(
        F.col("env_ok") & (F.col("topic") == "trading.signals") & (F.col("message_type") == "signal")
    )
    row = F.struct(
        F.coalesce(F.col("ps_action"), F.lit("HOLD")).alias("action"),
        F.coalesce(F.col("pn_confidence"), F.lit(0.0)).alias("confidence"),
        F.coalesce(F.col("ps_strategy"), F.lit("unknown")).alias("strategy"),
        F.col("pn_price").alias("price"),
        F.col("event_time"),
    )
    order = F.struct("event_time", F.col("sequence_id"), "kafka_partition", "kafka_offset")
    return sig.groupBy("symbol").agg(F.max_by(row, order).alias("_r")).select("symbol", "_r.*")


def portfolio_metrics(parsed: DataFrame, dedup: bool = False) -> DataFrame:
    """Latest value of each metric over PORTFOLIO risk events (redeliveries counted once with ``dedup``)."""
    ev = parsed.where(
        F.col("env_ok")
        & (F.col("topic") == "risk.events")
        & (F.col("message_type") == "risk")
        & (F.col("symbol") == market.PORTFOLIO_SYMBOL)
    ).select("topic", "message_key", "message_value", "broker_time", "event_time", "kafka_partition", "kafka_offset",
             "metrics_map")
    if dedup:
        ev = drop_redeliveries(ev)
    obs = ev.select(
        "event_time",
        "kafka_partition",
        "kafka_offset",
        F.explode("metrics_map").alias("metric", "value"),
    )
    order = F.struct("event_time", "kafka_partition", "kafka_offset")
    return obs.groupBy("metric").agg(
        F.max_by(F.struct("value", "event_time"), order).alias("_r"),
        F.count("*").alias("observations"),
    ).select("metric", F.col("_r.value").alias("value"), F.col("_r.event_time").alias("updated_at"), "observations")


def top_recent(df: DataFrame, n: int) -> DataFrame:
    """The n newest rows by event time (then partition, offset), ranked from 1.

    Sort-and-limit runs as a per-partition top-n followed by a merge of at most
    n rows per partition, so numbering afterwards touches only n rows.
    """
    order = [F.col("event_time").desc(), F.col("kafka_partition").asc(), F.col("kafka_offset").asc()]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# --- event-time windows -----------------------------------------------------------


def ticks_to_bars(ticks: DataFrame, duration: str, timeframe: str) -> DataFrame:
    """OHLCV bars per symbol and tumbling event-time window.

    Open and close come from the first and last tick in (event time, sequence
    id nulls last, partition, offset) order; high and low from the extreme
    closes. Works on a stream with a watermark on ``_t`` or on a batch.
    """
    t = ticks if "_t" in ticks.columns else ticks.withColumn("_t", as_instant(F.col("event_time")))
    order = tick_order()
    bars = t.groupBy("symbol", F.window("_t", duration).alias("_w")).agg(
        F.min_by("close_price", order).alias("open"),
        F.max("close_price").alias("high"),
        F.min("close_price").alias("low"),
        F.max_by("close_price", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("value").alias("value"),
        F.count("*").alias("tick_count"),
        F.min_by("source", order).alias("source"),
    )
    return bars.select(
        "symbol",
        F.lit(timeframe).alias("timeframe"),
        as_wall(F.col("_w.start")).alias("window_start"),
        as_wall(F.col("_w.end")).alias("window_end"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "value",
        "tick_count",
        "source",
    )


def bucket_start(wall: Column, seconds: int) -> Column:
    """Start of the clock-aligned interval of ``seconds`` holding a wall-clock timestamp."""
    step = seconds * 1_000_000
    micros = F.timestamp_diff("MICROSECOND", _epoch(), wall)
    return F.timestamp_add("MICROSECOND", F.floor(micros / step).cast("bigint") * step, _epoch())


def ticks_to_bars_multi(ticks: DataFrame, timeframes: dict[str, int]) -> DataFrame:
    """Bars for several timeframes in one aggregation (batch).

    Each tick is stacked once per timeframe with its interval start, so all
    timeframes share one decode and one shuffle. Intervals align to the
    clock like the tumbling windows of :func:`ticks_to_bars`, which remains
    the form a stream uses.
    """
    stacked = ticks.select(
        "*",
        F.explode(
            F.array(*[
                F.struct(F.lit(name).alias("timeframe"), bucket_start(F.col("event_time"), secs).alias("window_start"),
                         F.timestamp_add("SECOND", F.lit(secs), bucket_start(F.col("event_time"), secs)).alias("window_end"))
                for name, secs in timeframes.items()
            ])
        ).alias("_b"),
    ).select("*", "_b.*").drop("_b")
    order = tick_order()
    return stacked.groupBy("symbol", "timeframe", "window_start", "window_end").agg(
        F.min_by("close_price", order).alias("open"),
        F.max("close_price").alias("high"),
        F.min("close_price").alias("low"),
        F.max_by("close_price", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("value").alias("value"),
        F.count("*").alias("tick_count"),
        F.min_by("source", order).alias("source"),
    )


def daily_summary(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close, volume, value and tick count per symbol and date."""
    order = tick_order()
    return ticks.groupBy("symbol", F.to_date("event_time").alias("trade_date")).agg(
        F.min_by("close_price", order).alias("open"),
        F.max("close_price").alias("high"),
        F.min("close_price").alias("low"),
        F.max_by("close_price", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("value").alias("value"),
        F.count("*").alias("tick_count"),
    )


def signal_summary(signals: DataFrame) -> DataFrame:
    t = signals if "_t" in signals.columns else signals.withColumn("_t", as_instant(F.col("event_time")))
    out = t.groupBy("strategy", F.window("_t", "1 hour").alias("_w")).agg(
        F.count("*").alias("signal_count"),
        F.avg("confidence").alias("avg_confidence"),
        F.count_if(F.col("action") == "BUY").alias("buy_count"),
        F.count_if(F.col("action") == "SELL").alias("sell_count"),
        F.count_if(F.col("action") == "HOLD").alias("hold_count"),
    )
    return out.select(
        "strategy",
        as_wall(F.col("_w.start")).alias("window_start"),
        as_wall(F.col("_w.end")).alias("window_end"),
        "signal_count",
        "avg_confidence",
        "buy_count",
        "sell_count",
        "hold_count",
    )


def risk_summary(events: DataFrame) -> DataFrame:
    t = events if "_t" in events.columns else events.withColumn("_t", as_instant(F.col("event_time")))
    out = t.groupBy("severity", F.window("_t", "15 minutes").alias("_w")).agg(
        F.count("*").alias("event_count"),
        F.array_sort(F.collect_set("event_type")).alias("event_types"),
        F.array_sort(F.collect_set("symbol")).alias("symbols"),
    )
    return out.select(
        "severity",
        as_wall(F.col("_w.start")).alias("window_start"),
        as_wall(F.col("_w.end")).alias("window_end"),
        "event_count",
        "event_types",
        "symbols",
    )


def tick_sessions(ticks: DataFrame) -> DataFrame:
    return (
        ticks.withColumn("session", trading_session(F.col("event_time")))
        .groupBy("symbol", F.to_date("event_time").alias("trade_date"), "session")
        .agg(F.count("*").alias("tick_count"), F.sum("volume").alias("volume"))
    )


def clean_ticks(records: DataFrame, lateness_seconds: int = market.LATENESS_SECONDS) -> DataFrame:
    """Valid ticks minus redeliveries and records later than the allowed lateness (batch)."""
    return tick_rows(parse_envelope(drop_redeliveries(records))).where(not_late(lateness_seconds))


# --- publishing -------------------------------------------------------------------


def envelope_json(df: DataFrame, payload: list[str]) -> Column:
    """JSON envelope {source, symbol, timestamp, message_type, data, sequence_id}."""
    ts_text = F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.to_json(
        F.struct(
            F.col("source"),
            F.col("symbol"),
            ts_text.alias("timestamp"),
            F.col("message_type"),
            F.struct(*payload).alias("data"),
            F.col("sequence_id"),
        ),
        {"ignoreNullFields": "false"},
    )


def encode_messages(df: DataFrame, topic: str, payload: list[str]) -> DataFrame:
    """(topic, key, value) rows ready for a message sink."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.col("message_key").alias("key"),
        envelope_json(df, payload).alias("value"),
    )


def with_key_sequence(df: DataFrame, key: str, order: str) -> DataFrame:
    """sequence_id = 1, 2, ... per key in ``order``."""
    return df.withColumn(
        "sequence_id", F.row_number().over(Window.partitionBy(key).orderBy(order)).cast("bigint")
    )


def vendor_feed(quotes: DataFrame, levels: DataFrame) -> DataFrame:
    """Vendor quotes as tick messages and index levels as index messages, stamped with their arrival, numbered by key.

    Rows without a symbol give no message.
    """
    ticks = quotes.select(F.lit("market.ticks").alias("topic"), F.lit("tick").alias("message_type"), "symbol", "source",
                          F.col("timestamp").alias("event_time"), "payload_id", F.struct(*PRICE_PAYLOAD).alias("data"))
    index = levels.select(F.lit("market.indices").alias("topic"), F.lit("index").alias("message_type"), F.col("index_code").alias("symbol"),
                          F.lit("composite").alias("source"), F.col("received_at").alias("event_time"), "payload_id",
                          F.struct(F.col("level").alias("close_price"), "change", "volume", "value").alias("data"))

    def encoded(rows):
        numbered = F.row_number().over(Window.partitionBy("symbol").orderBy("event_time", "payload_id")).cast("bigint")
        rows = rows.where(F.col("symbol").isNotNull()).withColumns({"message_key": F.col("symbol"), "sequence_id": numbered})
        return rows.select("topic", "message_key", "message_type", "symbol", "source", "event_time", "sequence_id",
                           envelope_json(rows, ["data.*"]).alias("message_value"))

    return encoded(ticks).unionByName(encoded(index))


PRICE_PAYLOAD = ["open_price", "high_price", "low_price", "close_price", "volume", "value"]
BAR_PAYLOAD = [*PRICE_PAYLOAD, "timeframe"]


def minute_bar_messages(bars: DataFrame) -> DataFrame:
    """Bar messages keyed by symbol-timeframe with a per-key sequence."""
    out = bars.select(
        F.concat_ws("-", "symbol", "timeframe").alias("message_key"),
        "symbol",
        F.col("window_start").alias("event_time"),
        F.lit("aggregated").alias("source"),
        F.lit("bar").alias("message_type"),
        F.col("open").alias("open_price"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        F.col("close").alias("close_price"),
        "volume",
        "value",
        "timeframe",
    )
    return with_key_sequence(out, "message_key", "event_time")


def backfill_messages(bars: DataFrame) -> DataFrame:
    """Daily bars republished as tick messages stamped with the bar's own time."""
    out = bars.select(
        F.col("symbol").alias("message_key"),
        "symbol",
        F.col("timestamp").alias("event_time"),
        F.lit("historical").alias("source"),
        F.lit("tick").alias("message_type"),
        F.col("open").alias("open_price"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        F.col("close").alias("close_price"),
        "volume",
        "value",
    )
    return with_key_sequence(out, "symbol", "event_time")


def signal_table_rows(signals: DataFrame) -> DataFrame:
    """Valid, priced signals shaped as trading-signal table rows."""
    s = signals.where(F.col("valid") & F.col("price").isNotNull())
    return s.select(
        F.concat_ws("-", "topic", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string")).alias(
            "signal_id"
        ),
        "symbol",
        F.col("event_time").alias("timestamp"),
        F.col("strategy").alias("strategy_name"),
        F.col("action").alias("signal_type"),
        "confidence",
        F.col("price").alias("market_price"),
        F.lit(True).alias("is_active"),
        F.localtimestamp().alias("created_at"),
        F.year("event_time").alias("year"),
        F.month("event_time").alias("month"),
        F.dayofmonth("event_time").alias("day"),
    )


# --- reference SQL (DuckDB) over the market_messages table ------------------------

_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')"


def _num(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') IN {_NUM} THEN CAST(json_extract(j, '{path}') AS DOUBLE) END"


_DECODED = rf"""
m AS (SELECT *, CASE WHEN json_valid(message_value) THEN message_value END AS j FROM market_messages),
e AS (
  SELECT *, json_extract_string(j, '$.timestamp') AS ts_text,
    coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.source') = 'VARCHAR' AND json_type(j, '$.symbol') = 'VARCHAR'
      AND json_type(j, '$.message_type') = 'VARCHAR' AND json_type(j, '$.data') = 'OBJECT'
      AND json_type(j, '$.timestamp') = 'VARCHAR'
      AND regexp_matches(json_extract_string(j, '$.timestamp'), '^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?$'), false) AS ok
  FROM m
),
env AS (
  SELECT topic, kafka_partition, kafka_offset, message_key, message_value, broker_time, j,
    json_extract_string(j, '$.symbol') AS symbol, json_extract_string(j, '$.source') AS source,
    json_extract_string(j, '$.message_type') AS message_type, CAST(ts_text AS TIMESTAMP) AS event_time,
    CAST(trunc({_num('$.sequence_id')}) AS BIGINT) AS sequence_id
  FROM e WHERE ok
),
ticks AS (
  SELECT kafka_partition, kafka_offset, symbol, event_time, source,
    {_num('$.data.open_price')} AS open_price, {_num('$.data.high_price')} AS high_price,
    {_num('$.data.low_price')} AS low_price, {_num('$.data.close_price')} AS close_price,
    CAST(trunc({_num('$.data.volume')}) AS BIGINT) AS volume, {_num('$.data.value')} AS value,
    sequence_id, broker_time, topic, message_key, message_value
  FROM env
  WHERE topic = 'market.ticks' AND message_type = 'tick' AND {_num('$.data.close_price')} > 0
    AND {_num('$.data.volume')} >= 0
)"""

#: The same tables for reference SQL of other modules; ``env`` has the records whose envelope is sound, ``j`` their JSON.
DECODED_SQL = _DECODED

STREAM_TICK_LANDING_SQL = f"""
WITH {_DECODED}
SELECT kafka_partition, kafka_offset, symbol, event_time, source, open_price, high_price, low_price, close_price,
  volume, value, sequence_id, broker_time FROM ticks
"""

TICK_SESSIONS_SQL = f"""
WITH {_DECODED}, s AS (
  SELECT symbol, CAST(event_time AS DATE) AS trade_date, volume,
    CASE WHEN CAST(event_time AS TIME) BETWEEN TIME '14:45:00' AND TIME '15:00:00' THEN 'ATC'
         WHEN CAST(event_time AS TIME) BETWEEN TIME '09:00:00' AND TIME '11:30:00' THEN 'MORNING'
         WHEN CAST(event_time AS TIME) BETWEEN TIME '13:00:00' AND TIME '15:00:00' THEN 'AFTERNOON'
         ELSE 'AFTER_HOURS' END AS session
  FROM ticks
)
SELECT symbol, trade_date, session, count(*) AS tick_count, sum(volume) AS volume FROM s GROUP BY ALL
"""

STREAM_DAILY_SUMMARY_SQL = f"""
WITH {_DECODED}, first_delivery AS (
  SELECT * FROM ticks
  QUALIFY row_number() OVER (PARTITION BY topic, message_key, message_value ORDER BY broker_time, kafka_offset) = 1
), kept AS (
  SELECT *, CAST(event_time AS DATE) AS trade_date FROM first_delivery
  WHERE event_time >= broker_time - INTERVAL 2 MINUTE
), ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, trade_date ORDER BY event_time, sequence_id NULLS LAST, kafka_partition, kafka_offset) AS up,
    row_number() OVER (PARTITION BY symbol, trade_date ORDER BY event_time DESC, sequence_id DESC NULLS FIRST, kafka_partition DESC, kafka_offset DESC) AS down
  FROM kept
)
SELECT symbol, trade_date,
  max(CASE WHEN up = 1 THEN close_price END) AS open, max(close_price) AS high, min(close_price) AS low,
  max(CASE WHEN down = 1 THEN close_price END) AS close, sum(volume) AS volume, sum(value) AS value,
  count(*) AS tick_count
FROM ordered GROUP BY symbol, trade_date
"""

LATEST_PRICES_SQL = f"""
WITH {_DECODED}, t AS (
  SELECT * FROM env
  WHERE topic IN ('market.ticks', 'market.bars', 'market.indices') AND message_type = 'tick'
  QUALIFY row_number() OVER (PARTITION BY topic, message_key, message_value ORDER BY broker_time, kafka_offset) = 1
)
SELECT symbol,
  arg_max(coalesce({_num('$.data.close_price')}, 0.0), (event_time, coalesce(sequence_id, -9223372036854775807), kafka_partition, kafka_offset)) AS last_price,
  sum(coalesce(CAST(trunc({_num('$.data.volume')}) AS BIGINT), 0)) AS total_volume,
  count(*) AS tick_count, max(event_time) AS last_event_time
FROM t GROUP BY symbol
"""

STREAM_SIGNALS_SQL = rf"""
WITH {_DECODED}, s AS (
  SELECT kafka_partition, kafka_offset, symbol, event_time, source AS strategy,
    CASE WHEN json_type(j, '$.data.action') = 'VARCHAR' THEN json_extract_string(j, '$.data.action') END AS action,
    {_num('$.data.confidence')} AS confidence, {_num('$.data.price')} AS price,
    CAST(trunc({_num('$.data.quantity')}) AS BIGINT) AS quantity,
    coalesce(json_type(j, '$.data.price'), 'NULL') = 'NULL' AS no_price,
    coalesce(json_type(j, '$.data.quantity'), 'NULL') = 'NULL' AS no_qty
  FROM env WHERE topic = 'trading.signals' AND message_type = 'signal'
)
SELECT kafka_partition, kafka_offset, symbol, event_time, strategy, action, confidence, price, quantity,
  coalesce(regexp_matches(symbol, '^[A-Z]{{3,4}}$') AND action IN ('BUY', 'SELL', 'HOLD')
    AND confidence BETWEEN 0 AND 1 AND (no_price OR price >= 0) AND (no_qty OR quantity >= 0), false) AS valid
FROM s
"""

MESSAGE_ROUTING_SQL = f"""
WITH {_DECODED}, r AS (
  SELECT e.topic, e.kafka_partition, e.kafka_offset,
    CASE WHEN e.topic IN ('market.ticks', 'market.bars', 'market.indices') THEN 'market_data'
         WHEN e.topic = 'trading.signals' THEN 'trading_signals' WHEN e.topic = 'risk.events' THEN 'risk_events' END AS route,
    CASE WHEN json_type(e.j) = 'OBJECT' THEN
      CASE WHEN json_type(e.j, '$.message_type') = 'VARCHAR' THEN json_extract_string(e.j, '$.message_type') END END AS message_type,
    e.ok
  FROM e
)
SELECT topic, kafka_partition, kafka_offset, route, message_type,
  CASE WHEN NOT ok OR route IS NULL THEN 'failed'
       WHEN message_type <> CASE route WHEN 'market_data' THEN 'tick' WHEN 'trading_signals' THEN 'signal' ELSE 'risk' END THEN 'skipped'
       ELSE 'processed' END AS status
FROM r
"""


def bar_features(bars: DataFrame) -> DataFrame:
    """Body and range of each bar in price and percent, typical price and VWAP.

    Works on the bar output of :func:`ticks_to_bars` in batch or stream.
    Percents are 0 when their base is not positive; VWAP is value / volume,
    else the close.
    """
    body = F.col("close") - F.col("open")
    rng = F.col("high") - F.col("low")
    return bars.withColumns(
        {
            "price_change": body,
            "price_change_pct": F.when(F.col("open") > 0, body / F.col("open") * 100.0).otherwise(0.0),
            "price_range": rng,
            "price_range_pct": F.when(F.col("low") > 0, rng / F.col("low") * 100.0).otherwise(0.0),
            "typical_price": (F.col("high") + F.col("low") + F.col("close")) / 3.0,
            "vwap": F.when(F.col("volume") > 0, F.col("value") / F.col("volume")).otherwise(F.col("close")),
        }
    )

STREAM_MINUTE_BARS_SQL = f"""
WITH {_DECODED}, kept AS (
  SELECT * FROM ticks
  WHERE event_time >= broker_time - INTERVAL 2 MINUTE
  QUALIFY row_number() OVER (PARTITION BY topic, message_key, message_value ORDER BY broker_time, kafka_offset) = 1
), stacked AS (
  SELECT *, '1m' AS timeframe, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
    time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end FROM kept
  UNION ALL
  SELECT *, '5m', time_bucket(INTERVAL 5 MINUTE, event_time),
    time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE FROM kept
), ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, timeframe, window_start ORDER BY event_time, sequence_id NULLS LAST, kafka_partition, kafka_offset) AS up,
    row_number() OVER (PARTITION BY symbol, timeframe, window_start ORDER BY event_time DESC, sequence_id DESC NULLS FIRST, kafka_partition DESC, kafka_offset DESC) AS down
  FROM stacked
)
SELECT symbol, timeframe, window_start, window_end,
  max(CASE WHEN up = 1 THEN close_price END) AS open, max(close_price) AS high, min(close_price) AS low,
  max(CASE WHEN down = 1 THEN close_price END) AS close, sum(volume) AS volume, sum(value) AS value,
  count(*) AS tick_count, max(CASE WHEN up = 1 THEN source END) AS source
FROM ordered GROUP BY symbol, timeframe, window_start, window_end
"""

_SIGNALS = rf"""
sig AS (
  SELECT topic, message_key, message_value, broker_time, kafka_partition, kafka_offset, symbol, event_time,
    source AS strategy,
    CASE WHEN json_type(j, '$.data.action') = 'VARCHAR' THEN json_extract_string(j, '$.data.action') END AS action,
    {_num('$.data.confidence')} AS confidence, {_num('$.data.price')} AS price,
    CAST(trunc({_num('$.data.quantity')}) AS BIGINT) AS quantity,
    coalesce(json_type(j, '$.data.price'), 'NULL') = 'NULL' AS no_price,
    coalesce(json_type(j, '$.data.quantity'), 'NULL') = 'NULL' AS no_qty
  FROM env WHERE topic = 'trading.signals' AND message_type = 'signal'
),
first_sig AS (
  SELECT *, coalesce(regexp_matches(symbol, '^[A-Z]{{3,4}}$') AND action IN ('BUY', 'SELL', 'HOLD')
    AND confidence BETWEEN 0 AND 1 AND (no_price OR price >= 0) AND (no_qty OR quantity >= 0), false) AS valid
  FROM sig
  QUALIFY row_number() OVER (PARTITION BY topic, message_key, message_value ORDER BY broker_time, kafka_offset) = 1
)"""

#: Common table expressions that other reference SQL over signals starts with; ``first_sig`` has each signal's first delivery.
DECODED_SIGNALS_SQL = f"{_DECODED}, {_SIGNALS}"

STREAM_SIGNAL_SUMMARY_SQL = f"""
WITH {_DECODED}, {_SIGNALS}
SELECT strategy, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
  time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
  count(*) AS signal_count, avg(confidence) AS avg_confidence,
  count(*) FILTER (WHERE action = 'BUY') AS buy_count, count(*) FILTER (WHERE action = 'SELL') AS sell_count,
  count(*) FILTER (WHERE action = 'HOLD') AS hold_count
FROM first_sig WHERE valid AND event_time >= broker_time - INTERVAL 2 MINUTE
GROUP BY ALL
"""

RECENT_SIGNALS_SQL = f"""
WITH {_DECODED}, {_SIGNALS}
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, kafka_partition, kafka_offset) AS INTEGER) AS rank,
  symbol, event_time, strategy, action, confidence, price
FROM first_sig ORDER BY event_time DESC, kafka_partition, kafka_offset LIMIT 100
"""

SIGNAL_TABLE_KEYS_SQL = f"""
WITH {_DECODED}, {_SIGNALS}
SELECT topic || '-' || kafka_partition || '-' || kafka_offset AS signal_id FROM first_sig WHERE valid AND price IS NOT NULL
"""

_RISK = rf"""
risk AS (
  SELECT topic, message_key, message_value, broker_time, kafka_partition, kafka_offset, symbol, event_time, source,
    CASE WHEN json_type(j, '$.data.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.data.event_type') END AS event_type,
    CASE WHEN json_type(j, '$.data.severity') = 'VARCHAR' THEN json_extract_string(j, '$.data.severity') END AS severity
  FROM env WHERE topic = 'risk.events' AND message_type = 'risk'
  QUALIFY row_number() OVER (PARTITION BY topic, message_key, message_value ORDER BY broker_time, kafka_offset) = 1
)"""

STREAM_RISK_SUMMARY_SQL = rf"""
WITH {_DECODED}, {_RISK}
SELECT severity, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
  time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS window_end, count(*) AS event_count,
  list_sort(list_distinct(list(event_type))) AS event_types, list_sort(list_distinct(list(symbol))) AS symbols
FROM risk
WHERE source = 'risk_manager'
  AND event_type IN ('POSITION_LIMIT_BREACH', 'STOP_LOSS_TRIGGERED', 'DRAWDOWN_ALERT', 'VOLATILITY_SPIKE',
                     'CORRELATION_BREAKDOWN', 'LIQUIDITY_WARNING')
  AND severity IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
  AND (symbol = 'PORTFOLIO' OR regexp_matches(symbol, '^[A-Z]{{3,4}}$'))
  AND event_time >= broker_time - INTERVAL 2 MINUTE
GROUP BY ALL
"""

RECENT_ALERTS_SQL = f"""
WITH {_DECODED}, {_RISK}
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, kafka_partition, kafka_offset) AS INTEGER) AS rank,
  symbol, event_time, event_type, severity
FROM risk ORDER BY event_time DESC, kafka_partition, kafka_offset LIMIT 50
"""

MESSAGE_STATISTICS_SQL = f"""
WITH {_DECODED}, r AS (
  SELECT e.topic, e.broker_time,
    CASE WHEN e.topic IN ('market.ticks', 'market.bars', 'market.indices') THEN 'tick'
         WHEN e.topic = 'trading.signals' THEN 'signal' WHEN e.topic = 'risk.events' THEN 'risk' END AS want,
    json_extract_string(e.j, '$.message_type') AS mt, e.ok
  FROM e
), s AS (
  SELECT topic, broker_time,
    CASE WHEN NOT ok OR want IS NULL THEN 'failed' WHEN mt <> want THEN 'skipped' ELSE 'processed' END AS status FROM r
)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE status IN ('processed', 'skipped')) AS processed,
  count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'skipped') AS skipped,
  count(*) FILTER (WHERE status IN ('processed', 'skipped')) / count(*) AS success_rate,
  CASE WHEN epoch_us(max(broker_time)) > epoch_us(min(broker_time))
       THEN count(*) / ((epoch_us(max(broker_time)) - epoch_us(min(broker_time))) / 1e6) END AS rate_per_second
FROM s GROUP BY topic
"""

ACTIVE_SIGNALS_SQL = f"""
WITH {_DECODED}
SELECT symbol,
  arg_max(coalesce(CASE WHEN json_type(j, '$.data.action') = 'VARCHAR' THEN json_extract_string(j, '$.data.action') END, 'HOLD'), k) AS action,
  arg_max(coalesce({_num('$.data.confidence')}, 0.0), k) AS confidence,
  arg_max(coalesce(CASE WHEN json_type(j, '$.data.strategy') = 'VARCHAR' THEN json_extract_string(j, '$.data.strategy') END, 'unknown'), k) AS strategy,
  arg_max({_num('$.data.price')}, k) AS price, max(event_time) AS event_time
FROM (SELECT *, (event_time, coalesce(sequence_id, -9223372036854775807), kafka_partition, kafka_offset) AS k FROM env
      WHERE topic = 'trading.signals' AND message_type = 'signal')
GROUP BY symbol
"""

PORTFOLIO_METRICS_SQL = f"""
WITH {_DECODED}, ev AS (
  SELECT * FROM env WHERE topic = 'risk.events' AND message_type = 'risk' AND symbol = 'PORTFOLIO'
    AND json_type(j, '$.data.metrics') = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY topic, message_key, message_value ORDER BY broker_time, kafka_offset) = 1
), obs AS (
  SELECT event_time, kafka_partition, kafka_offset, unnest(json_keys(j, '$.data.metrics')) AS metric, j FROM ev
), num AS (
  SELECT *, json_extract(j, '$.data.metrics') AS m FROM obs
)
SELECT metric, arg_max(CAST(json_extract(m, '$."' || metric || '"') AS DOUBLE), (event_time, kafka_partition, kafka_offset)) AS value,
  max(event_time) AS updated_at, count(*) AS observations
FROM num WHERE json_type(m, '$."' || metric || '"') IN {_NUM}
GROUP BY metric
"""

VALIDATE_SYMBOLS_SQL = """
WITH c AS (
  SELECT DISTINCT json_extract_string(message_value, '$.symbol') AS symbol FROM market_messages
  WHERE json_valid(message_value) AND json_type(message_value) = 'OBJECT' AND json_type(message_value, '$.symbol') = 'VARCHAR'
), recent AS (
  SELECT DISTINCT upper(trim(symbol)) AS symbol FROM bronze_prices
  WHERE is_valid AND close_price > 0 AND isfinite(close_price)
    AND CAST(data_timestamp AS DATE) BETWEEN DATE '2024-12-26' AND DATE '2024-12-31'
)
SELECT c.symbol, c.symbol IN (SELECT symbol FROM listings) AS listed, c.symbol IN (SELECT symbol FROM recent) AS recent_data,
  c.symbol IN (SELECT symbol FROM listings) OR c.symbol IN (SELECT symbol FROM recent) AS valid
FROM c
"""

LIQUIDITY_FIELDS_SQL = f"""
WITH {_DECODED}, bars AS ({_BARS_SQL}), t AS (
  SELECT symbol, CAST(event_time AS DATE) AS trade_date, count(*) AS n FROM (
    SELECT * FROM ticks
    QUALIFY row_number() OVER (PARTITION BY topic, message_key, message_value ORDER BY broker_time, kafka_offset) = 1
  ) GROUP BY ALL
)
SELECT b.symbol, b.timestamp, t.n AS trades_count, b.volume / t.n AS avg_trade_size,
  CASE WHEN l.shares_outstanding > 0 THEN b.volume / l.shares_outstanding END AS turnover_ratio,
  CAST(l.foreign_ownership_limit AS DOUBLE) AS foreign_ownership_limit_pct
FROM bars b LEFT JOIN t ON t.symbol = b.symbol AND t.trade_date = b.trade_date
LEFT JOIN listings l ON l.symbol = b.symbol
"""

HISTORICAL_BACKFILL_SQL = f"""
WITH bars AS ({_BARS_SQL})
SELECT symbol AS message_key, symbol, timestamp AS event_time, 'historical' AS source, 'tick' AS message_type,
  open AS open_price, high AS high_price, low AS low_price, close AS close_price, volume, value,
  row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS sequence_id
FROM bars WHERE trade_date BETWEEN DATE '2024-12-02' AND DATE '2024-12-31'
"""

PUBLISH_MINUTE_BARS_SQL = f"""
WITH b AS (SELECT * FROM ({STREAM_MINUTE_BARS_SQL}) WHERE timeframe = '1m')
SELECT symbol || '-' || timeframe AS message_key, symbol, window_start AS event_time, 'aggregated' AS source,
  'bar' AS message_type, open AS open_price, high AS high_price, low AS low_price, close AS close_price, volume, value,
  timeframe, row_number() OVER (PARTITION BY symbol || '-' || timeframe ORDER BY window_start) AS sequence_id
FROM b
"""

MINUTE_BAR_FEATURES_SQL = f"""
SELECT *, close - open AS price_change, CASE WHEN open > 0 THEN (close - open) / open * 100 ELSE 0.0 END AS price_change_pct,
  high - low AS price_range, CASE WHEN low > 0 THEN (high - low) / low * 100 ELSE 0.0 END AS price_range_pct,
  (high + low + close) / 3 AS typical_price, CASE WHEN volume > 0 THEN value / volume ELSE close END AS vwap
FROM ({STREAM_MINUTE_BARS_SQL})
"""
