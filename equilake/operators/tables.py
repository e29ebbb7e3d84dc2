"""Row-level changes of keyed tables: upsert, conditional delete and update.

Parquet has no row-level DML, so each operation returns the new table as a
DataFrame plus its counts; :func:`equilake.sources.lake.replace_partitions`
writes back only the partitions a change touched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.context import staged

PRICE_KEY = ["symbol", "date"]


@dataclass
class Change:
    """A table after a change, with the counts the change reports."""

    table: DataFrame
    counts: DataFrame


def _decimal(col: Column, precision: int, scale: int) -> Column:
    # Round half up on the decimal value, then fit the column type.
    return F.round(col.cast(f"decimal(38,{scale + 6})"), scale).cast(f"decimal({precision},{scale})")


def upsert_daily_prices(table: DataFrame, updates: DataFrame) -> Change:
    """Merge corrections and new days into the daily price table by (symbol, date).

    Source rows with a null key are rejected. One source row per key wins
    (latest received_at, then higher update_id). Matching keys update prices,
    volume, value and data_source; the rest are inserted with new price ids
    numbered after the table's current maximum, per symbol in date order. The
    merged table is staged once, so that the counts and ids read no more than that.
    """
    keyed = updates.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    rejected = updates.where(F.col("symbol").isNull() | F.col("date").isNull())
    src = keyed.groupBy(*PRICE_KEY).agg(
        F.max_by(F.struct(*[c for c in updates.columns if c not in PRICE_KEY]), F.struct("received_at", "update_id")).alias("_u")
    ).select(*PRICE_KEY, "_u.*")
    src = src.select(
        *PRICE_KEY,
        *[_decimal(F.col(c), 15, 2).alias(c) for c in ("open_price", "high_price", "low_price", "close_price")],
        F.col("volume").cast("bigint").alias("volume"),
        _decimal(F.col("value"), 20, 2).alias("value"),
        F.col("data_source"),
        F.col("received_at"),
    )
    merged = staged(merge_by_key(table, src), "merged")
    new = merged.where("change = 'inserted'")
    # Contiguous ids without a global sort: per-symbol offsets from a small count table.
    offsets = new.groupBy("symbol").agg(F.count("*").alias("_n")).withColumn(
        "_off", F.sum("_n").over(Window.orderBy("symbol").rowsBetween(Window.unboundedPreceding, -1))
    )
    base = merged.select(F.coalesce(F.max("price_id"), F.lit(0)).alias("_base")).scalar()
    number = base + F.coalesce(F.col("_off"), F.lit(0)) + F.row_number().over(Window.partitionBy("symbol").orderBy("date"))
    inserted = new.join(offsets.select("symbol", "_off"), "symbol").withColumn("price_id", number.cast("bigint"))
    result = merged.where("change IS NULL OR change = 'updated'").select(*table.columns).unionByName(inserted.select(*table.columns))
    tags = merged.where("change IS NOT NULL").select("change").unionByName(rejected.select(F.lit("rejected").alias("change")))
    counts = tags.agg(*[F.count_if(F.col("change") == k).alias(k) for k in ("inserted", "updated", "rejected")])
    return Change(result, counts)


def merge_by_key(table: DataFrame, src: DataFrame) -> DataFrame:
    """Price rows after the updates ``src``, with ``change``: inserted, updated or null. New rows have no ``price_id`` yet.

    One full outer join reads the table once. If it is stored in buckets of its key (:func:`equilake.sources.lake.bucket_table`),
    only the updates are shuffled.
    """
    both = table.withColumn("_stored", F.lit(True)).alias("t").join(src.withColumn("_sent", F.lit(True)).alias("s"), PRICE_KEY, "full_outer")
    sent = F.col("_sent").isNotNull()
    values = {c: F.when(sent, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")) for c in
              ("open_price", "high_price", "low_price", "close_price", "volume", "value", "data_source")}
    values |= {c: F.col(f"t.{c}") for c in ("price_id", "vwap", "trades_count", "data_quality_score")}
    values |= {"created_at": F.when(F.col("_stored"), F.col("t.created_at")).otherwise(F.col("s.received_at")),
               "updated_at": F.when(sent, F.col("s.received_at")).otherwise(F.col("t.updated_at"))}
    change = F.when(F.col("_stored").isNull(), "inserted").when(sent, "updated")
    return both.select(*(F.col(c) if c in PRICE_KEY else values[c].alias(c) for c in table.columns), change.alias("change"))


def delete_where(table: DataFrame, condition: str) -> Change:
    """Remove rows where the SQL condition is true; false or NULL keeps the row."""
    hit = F.coalesce(F.expr(condition), F.lit(False))
    kept = table.where(~hit)
    counts = table.agg(F.count_if(hit).alias("deleted"))
    return Change(kept, counts)


def update_where(table: DataFrame, condition: str, assignments: dict[str, str], touch: str | None = "updated_at") -> Change:
    """Set columns to SQL expressions where the condition is true.

    Every assignment is evaluated on the row's old values in a single
    select; results are cast back to the column's type.
    """
    hit = F.coalesce(F.expr(condition), F.lit(False))
    types = dict(table.dtypes)
    cols = []
    for name in table.columns:
        if name in assignments:
            new = F.expr(assignments[name]).cast(types[name])
            cols.append(F.when(hit, new).otherwise(F.col(name)).alias(name))
        elif name == touch:
            cols.append(F.when(hit, F.localtimestamp().cast(types[name])).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    counts = table.agg(F.count_if(hit).alias("updated"))
    return Change(table.select(*cols), counts)


# Reference SQL (DuckDB) of the default conditional delete over daily_prices.
DELETE_WHERE_SQL = """
SELECT * FROM daily_prices WHERE NOT coalesce(data_source = 'TCBS' AND date < DATE '2024-03-01', false)
"""

UPSERT_DAILY_PRICES_SQL = """
WITH src AS (
  SELECT * FROM price_updates WHERE symbol IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY received_at DESC, update_id DESC) = 1
), s AS (
  SELECT symbol, date, CAST(round(CAST(open_price AS DECIMAL(38, 8)), 2) AS DECIMAL(15, 2)) AS open_price,
    CAST(round(CAST(high_price AS DECIMAL(38, 8)), 2) AS DECIMAL(15, 2)) AS high_price,
    CAST(round(CAST(low_price AS DECIMAL(38, 8)), 2) AS DECIMAL(15, 2)) AS low_price,
    CAST(round(CAST(close_price AS DECIMAL(38, 8)), 2) AS DECIMAL(15, 2)) AS close_price,
    volume, CAST(round(CAST(value AS DECIMAL(38, 8)), 2) AS DECIMAL(20, 2)) AS value, data_source, received_at
  FROM src
), upd AS (
  SELECT t.price_id, t.symbol, t.date, s.open_price, s.high_price, s.low_price, s.close_price, t.vwap, s.volume, s.value,
    t.trades_count, s.data_source, t.data_quality_score, t.created_at, s.received_at AS updated_at
  FROM daily_prices t JOIN s USING (symbol, date)
), keep AS (
  SELECT * FROM daily_prices t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.symbol = t.symbol AND s.date = t.date)
), ins AS (
  SELECT (SELECT max(price_id) FROM daily_prices) + row_number() OVER (ORDER BY symbol, date) AS price_id,
    symbol, date, open_price, high_price, low_price, close_price, CAST(NULL AS DECIMAL(15, 2)) AS vwap, volume, value,
    CAST(NULL AS INTEGER) AS trades_count, data_source, CAST(NULL AS DECIMAL(3, 2)) AS data_quality_score,
    received_at AS created_at, received_at AS updated_at
  FROM s WHERE NOT EXISTS (SELECT 1 FROM daily_prices t WHERE s.symbol = t.symbol AND s.date = t.date)
)
SELECT * FROM keep UNION ALL SELECT * FROM upd UNION ALL SELECT * FROM ins
"""
