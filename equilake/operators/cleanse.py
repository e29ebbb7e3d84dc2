"""Bronze to trusted daily bars: filter, cleanse, repair and deduplicate.

The one-bar-per-symbol-and-day choice is a grouped ``max_by`` rather than a
ranking window, so Spark combines map-side before the shuffle and no task
has to sort a whole (symbol, day) group.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake import market
from equilake.functions import priority_rank

BAR_COLUMNS = [
    "symbol",
    "timestamp",
    "trade_date",
    "source",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "value",
    "bid_price",
    "ask_price",
    "ingestion_timestamp",
]

# Reference SQL of clean_daily_bars, for DuckDB over the bronze_prices table.
CLEAN_DAILY_BARS_SQL = """
WITH v AS (
  SELECT upper(trim(symbol)) AS symbol, data_timestamp, source, ingestion_timestamp, sequence_id,
         CASE WHEN (NOT isfinite(open_price) AND NOT isinf(open_price)) OR open_price <= 0 THEN NULL ELSE open_price END AS o,
         CASE WHEN (NOT isfinite(high_price) AND NOT isinf(high_price)) OR high_price <= 0 THEN NULL ELSE high_price END AS h,
         CASE WHEN (NOT isfinite(low_price) AND NOT isinf(low_price)) OR low_price <= 0 THEN NULL ELSE low_price END AS l,
         close_price AS c,
         CASE WHEN volume IS NULL OR volume < 0 THEN 0 ELSE volume END AS volume,
         value, bid_price, ask_price
  FROM bronze_prices
  WHERE is_valid AND close_price IS NOT NULL AND NOT (NOT isfinite(close_price) AND NOT isinf(close_price))
        AND close_price > 0
), f AS (
  SELECT symbol, data_timestamp, source, ingestion_timestamp, sequence_id,
         coalesce(o, c) AS open,
         CASE WHEN h IS NULL OR h < c THEN c ELSE h END AS high,
         CASE WHEN l IS NULL OR l > c THEN c ELSE l END AS low,
         c AS close, volume, value, bid_price, ask_price
  FROM v
), r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, data_timestamp ORDER BY
         CASE source WHEN 'SSI' THEN 0 WHEN 'VNDIRECT' THEN 1 WHEN 'TCBS' THEN 2 ELSE 3 END,
         ingestion_timestamp DESC, sequence_id DESC NULLS LAST,
         open DESC, high DESC, low DESC, close DESC, volume DESC, value DESC NULLS LAST,
         bid_price DESC NULLS LAST, ask_price DESC NULLS LAST, source) AS rn
  FROM f
)
SELECT symbol, data_timestamp AS timestamp, CAST(data_timestamp AS DATE) AS trade_date, source,
       open, high, low, close, volume, value, bid_price, ask_price, ingestion_timestamp
FROM r WHERE rn = 1
"""

# Reference SQL of restated_bars: the same steps over the rows that arrived in time, and over all rows.
RESTATED_BARS_SQL = f"""
WITH now AS ({CLEAN_DAILY_BARS_SQL}),
first AS ({CLEAN_DAILY_BARS_SQL.replace("WHERE is_valid", "WHERE CAST(ingestion_timestamp AS DATE) <= CAST(data_timestamp AS DATE) AND is_valid")})
SELECT n.symbol, n.timestamp, CASE WHEN f.symbol IS NULL THEN 'added' ELSE 'changed' END AS change,
       f.source AS first_source, f.close AS first_close, f.volume AS first_volume,
       n.source, n.close, n.volume, n.ingestion_timestamp AS restated_at
FROM now n LEFT JOIN first f ON f.symbol = n.symbol AND f.timestamp = n.timestamp
WHERE f.symbol IS NULL OR (f.source, f.open, f.high, f.low, f.close, f.volume, f.value)
      IS DISTINCT FROM (n.source, n.open, n.high, n.low, n.close, n.volume, n.value)
"""


def _positive_or_null(c: Column) -> Column:
    return F.when(F.isnan(c) | (c <= 0), F.lit(None)).otherwise(c)


def cleanse_prices(bronze: DataFrame) -> DataFrame:
    """Valid rows with a usable close; bad prices nulled, bad volumes zeroed.

    The symbol is trimmed and upper-cased. A close that is null, NaN or not
    positive drops the row; open, high and low that are NaN or not positive
    become null; a null or negative volume becomes 0.
    """
    close = F.col("close_price")
    return bronze.where(
        F.col("is_valid") & close.isNotNull() & ~F.isnan(close) & (close > 0)
    ).select(
        F.upper(F.trim("symbol")).alias("symbol"),
        F.col("data_timestamp"),
        F.col("source"),
        F.col("ingestion_timestamp"),
        F.col("sequence_id"),
        _positive_or_null(F.col("open_price")).alias("open_price"),
        _positive_or_null(F.col("high_price")).alias("high_price"),
        _positive_or_null(F.col("low_price")).alias("low_price"),
        close.alias("close_price"),
        F.when(F.col("volume").isNull() | (F.col("volume") < 0), F.lit(0).cast("bigint"))
        .otherwise(F.col("volume"))
        .alias("volume"),
        F.col("value"),
        F.col("bid_price"),
        F.col("ask_price"),
    )


def repair_ohlc(df: DataFrame) -> DataFrame:
    """High below close or null, low above close or null, and a null open take the close.

    The open may stay outside low..high, as the landed vendor reported it.
    """
    c = F.col("close_price")
    return df.withColumns(
        {
            "high_price": F.when(F.col("high_price").isNull() | (F.col("high_price") < c), c).otherwise(
                F.col("high_price")
            ),
            "low_price": F.when(F.col("low_price").isNull() | (F.col("low_price") > c), c).otherwise(
                F.col("low_price")
            ),
            "open_price": F.coalesce(F.col("open_price"), c),
        }
    )


def _first_in_order(text: Column) -> Column:
    """A text that is greatest for the least ``text``: its bytes' complements, and a last character above all digits."""
    return F.concat(F.translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def preference(payload: list[str], priority=market.SOURCE_PRIORITY) -> Column:
    """Greatest for the row to trust among those of a symbol and day.

    Source priority, then latest ingestion, then highest sequence id (nulls
    last). Rows still tied are compared on their values, highest first, and then
    on the source's name, so the choice never depends on row order.
    """
    return F.struct(
        (-priority_rank(F.col("source"), priority)).alias("p"),
        F.col("ingestion_timestamp").alias("i"),
        F.col("sequence_id").isNotNull().alias("has_seq"),
        F.col("sequence_id").alias("s"),
        F.struct(*[c for c in payload if c not in ("source", "ingestion_timestamp", "sequence_id")]).alias("tie"),
        _first_in_order(F.col("source")).alias("name"),
    )


def choose_one_per_day(df: DataFrame, priority=market.SOURCE_PRIORITY) -> DataFrame:
    """One row per symbol and data_timestamp, by :func:`preference`.

    Expressed as ``max_by`` over a sort key so the choice is a partial/final hash aggregate.
    """
    payload = [c for c in df.columns if c not in ("symbol", "data_timestamp")]
    chosen = df.groupBy("symbol", "data_timestamp").agg(F.max_by(F.struct(*payload), preference(payload, priority)).alias("row"))
    return chosen.select("symbol", "data_timestamp", "row.*")


def clean_daily_bars(bronze: DataFrame, priority=market.SOURCE_PRIORITY) -> DataFrame:
    """Trusted daily bars, one per symbol and day, from the landed bronze table."""
    rows = choose_one_per_day(repair_ohlc(cleanse_prices(bronze)), priority)
    return rows.select(
        "symbol",
        F.col("data_timestamp").alias("timestamp"),
        F.to_date("data_timestamp").alias("trade_date"),
        "source",
        F.col("open_price").alias("open"),
        F.col("high_price").alias("high"),
        F.col("low_price").alias("low"),
        F.col("close_price").alias("close"),
        "volume",
        "value",
        "bid_price",
        "ask_price",
        "ingestion_timestamp",
    )


COMPARED = ("source", "open_price", "high_price", "low_price", "close_price", "volume", "value")


def restated_bars(bronze: DataFrame, priority=market.SOURCE_PRIORITY) -> DataFrame:
    """Trusted bars that deliveries after their trading day added or changed.

    Both versions of a bar, the one known at the end of its day and today's, come from one grouped pass over the landed
    rows. A later delivery with the same source and values is no change.
    """
    rows = repair_ohlc(cleanse_prices(bronze))
    payload = [c for c in rows.columns if c not in ("symbol", "data_timestamp")]
    in_time = F.to_date("ingestion_timestamp") <= F.to_date("data_timestamp")
    row, key = F.struct(*payload), preference(payload, priority)
    both = rows.groupBy("symbol", "data_timestamp").agg(
        F.max_by(row, F.when(in_time, key)).alias("first"), F.max_by(row, key).alias("now"))
    same = reduce(and_, (F.col(f"first.{c}").eqNullSafe(F.col(f"now.{c}")) for c in COMPARED))
    return both.where(F.col("first").isNull() | ~same).select(
        "symbol", F.col("data_timestamp").alias("timestamp"),
        F.when(F.col("first").isNull(), "added").otherwise("changed").alias("change"),
        F.col("first.source").alias("first_source"), F.col("first.close_price").alias("first_close"),
        F.col("first.volume").alias("first_volume"),
        F.col("now.source").alias("source"), F.col("now.close_price").alias("close"), F.col("now.volume").alias("volume"),
        F.col("now.ingestion_timestamp").alias("restated_at"),
    )


def latest_source_rows(df: DataFrame) -> DataFrame:
    """Per source, symbol and day, the latest landed row (then highest sequence id, then values)."""
    payload = [c for c in df.columns if c not in ("source", "symbol", "data_timestamp")]
    order_key = F.struct(
        F.col("ingestion_timestamp").alias("i"),
        F.col("sequence_id").isNotNull().alias("has_seq"),
        F.col("sequence_id").alias("s"),
        F.struct(*[c for c in payload if c not in ("ingestion_timestamp", "sequence_id")]).alias("tie"),
    )
    return df.groupBy("source", "symbol", "data_timestamp").agg(
        F.max_by(F.struct(*payload), order_key).alias("row")
    ).select("source", "symbol", "data_timestamp", "row.*")


def cross_source_consistency(bronze: DataFrame, price_tolerance=0.02, volume_tolerance=0.05) -> DataFrame:
    """Spread of close and volume across sources for the same symbol and day."""
    rows = latest_source_rows(repair_ohlc(cleanse_prices(bronze)))
    agg = rows.groupBy("symbol", "data_timestamp").agg(
        F.count("*").cast("int").alias("sources"),
        F.min("close_price").alias("min_c"),
        F.max("close_price").alias("max_c"),
        F.min("volume").alias("min_v"),
        F.max("volume").alias("max_v"),
    )
    price_spread = F.try_divide(F.col("max_c") - F.col("min_c"), F.col("min_c"))
    volume_spread = F.when(
        F.col("min_v") != 0, (F.col("max_v") - F.col("min_v")).cast("double") / F.col("min_v")
    )
    return agg.where(F.col("sources") >= 2).select(
        "symbol",
        F.col("data_timestamp").alias("timestamp"),
        "sources",
        price_spread.alias("price_spread"),
        volume_spread.alias("volume_spread"),
        (price_spread > price_tolerance).alias("price_inconsistent"),
        F.coalesce(volume_spread > volume_tolerance, F.lit(False)).alias("volume_inconsistent"),
    )
