"""Statistics of a landed table per day, kept so that any period can be summed up without reading its rows again.

Distinct counts don't add up over days, so each day keeps its symbols as a bitmap over numbers that symbols are given
once. Bitmaps are joined by a bitwise or, and the count stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = ["year", "month", "day"]
NUMBERS = "symbol string, number bigint"


def number_symbols(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Numbers for the symbols of ``rows`` that are not among the ``known`` ones, after the last number."""
    new = rows.select("symbol").where("symbol IS NOT NULL").distinct().join(known.select("symbol"), "symbol", "left_anti")
    last = known.select(F.coalesce(F.max("number"), F.lit(0))).scalar()
    return new.select("symbol", (last + F.row_number().over(Window.orderBy("symbol"))).cast("bigint").alias("number"))


def day_statistics(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """Rows, time span, null cells, invalid rows and the bitmap of symbols of each landed day."""
    nulls = sum(F.col(c).isNull().cast("long") for c in rows.columns)
    counted = rows.groupBy(*DAY).agg(
        F.count("*").alias("rows"), F.min("data_timestamp").alias("first_timestamp"), F.max("data_timestamp").alias("last_timestamp"),
        F.sum(nulls).alias("null_cells"), F.count_if(F.col("is_valid") == F.lit(False)).alias("invalid_rows"))
    seen = rows.select(*DAY, "symbol").distinct().join(numbers, "symbol")
    bits = seen.groupBy(*DAY, F.bitmap_bucket_number("number").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    symbols = bits.groupBy(*DAY).agg(F.collect_list(F.struct("part", "bits")).alias("symbols"))
    return counted.join(symbols, DAY, "left")


def period_statistics(days: DataFrame, period: list[str]) -> DataFrame:
    """The same figures for each ``period``, as ``year`` and ``month``, from the statistics of its days alone."""
    summed = days.groupBy(*period).agg(
        F.sum("rows").alias("rows"), F.count("day").alias("days"), F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"), F.sum("null_cells").alias("null_cells"), F.sum("invalid_rows").alias("invalid_rows"))
    parts = days.select(*period, F.explode("symbols").alias("s")).groupBy(*period, "s.part").agg(F.bitmap_or_agg("s.bits").alias("bits"))
    distinct = parts.groupBy(*period).agg(F.sum(F.bitmap_count("bits")).alias("distinct_symbols"))
    return summed.join(distinct, period, "left").select(
        *period, "rows", "days", F.coalesce("distinct_symbols", F.lit(0)).alias("distinct_symbols"), "first_timestamp", "last_timestamp", "null_cells", "invalid_rows")
