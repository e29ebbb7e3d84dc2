"""Jobs over the landed bronze table and CSV files: scans, exports, layout, quality."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake import market
from equilake.context import new_location, read_table
from equilake.functions.columns import date_parts
from equilake.operators import quality, statistics
from equilake.operators.cleanse import CLEAN_DAILY_BARS_SQL, cleanse_prices
from equilake.operators.messages import DECODED_SIGNALS_SQL
from equilake.plans import bus
from equilake.sources import csv_bars, lake


def _bronze_path(root):
    return os.path.join(root, "bronze_prices.parquet")


def scan_bronze_day(spark, root, day: dt.date = dt.date(2024, 6, 14)):
    """One day of bronze, valid rows only.

    The table's year/month/day columns are filtered directly; on a table
    stored partitioned by them this is partition pruning, on a single file it
    is a pushed-down row-group filter.
    """
    return lake.scan_day(spark, _bronze_path(root), day)


def bronze_json_export(spark, root):
    target = new_location(spark, "bronze_json")
    return lake.export_json(read_table(spark, root, "bronze_prices"), target)


def cluster_bronze(spark, root):
    target = new_location(spark, "bronze_clustered")
    return lake.cluster_table(read_table(spark, root, "bronze_prices"), target)


def retention_tiers(spark, root, as_of: dt.date = dt.date(2025, 1, 1)):
    return lake.retention_tiers(read_table(spark, root, "bronze_prices"), as_of)


def layer_retention(spark, root, as_of: dt.date = dt.date(2025, 1, 1)):
    """Age and tier of the partitions of the silver, gold, signal and risk-event tables under their retention policies."""
    days = cleanse_prices(read_table(spark, root, "bronze_prices")).select("symbol", F.col("data_timestamp").alias("time")).distinct()
    events = bus.stream_risk_events(spark, root).select(F.col("event_time").alias("time"))
    rows = {"silver": days, "gold": days, "signals": bus.signal_table_load(spark, root).select(F.col("timestamp").alias("time")), "risk_events": events}
    found = []
    for layer, (partition_by, hot_days, keep_days) in market.LAYER_RETENTION.items():
        tiers = lake.partition_tiers(rows[layer].withColumns(date_parts(F.col("time"))), as_of, hot_days, keep_days, partition_by)
        day = F.col("day") if "day" in partition_by else F.lit(None).cast("int").alias("day")
        found.append(tiers.select(F.lit(layer).alias("layer"), "year", "month", day, "age_days", "tier", "rows"))
    return reduce(DataFrame.unionByName, found)


def retain_layer(df, layer: str, hot_path: str, cold_path: str, as_of: dt.date):
    """Apply a layer's policy to its table ``df``: what is kept goes to new hot and cold locations."""
    partition_by, hot_days, keep_days = market.LAYER_RETENTION[layer]
    return lake.apply_retention(df, hot_path, cold_path, as_of, hot_days, keep_days, list(partition_by))


def table_statistics(spark, root):
    df = read_table(spark, root, "bronze_prices")
    nulls = sum(F.col(c).isNull().cast("long") for c in df.columns)
    return df.groupBy("year", "month").agg(
        F.count("*").alias("rows"),
        F.count_distinct("day").alias("days"),
        F.count_distinct("symbol").alias("distinct_symbols"),
        F.min("data_timestamp").alias("first_timestamp"),
        F.max("data_timestamp").alias("last_timestamp"),
        F.sum(nulls).alias("null_cells"),
        F.count_if(F.col("is_valid") == F.lit(False)).alias("invalid_rows"),
    )


def record_statistics(spark, root, path, start: dt.date | None = None, end: dt.date | None = None):
    """Compute the statistics of the bronze days from ``start`` to ``end`` and put them in place of those stored at ``path``.

    Returns the stored days, from which :func:`equilake.operators.statistics.period_statistics` sums up any period.
    """
    rows = lake.in_date_range(read_table(spark, root, "bronze_prices"), start, end)
    days, names = os.path.join(path, "days"), os.path.join(path, "symbols")
    known = spark.read.schema(statistics.NUMBERS).parquet(names) if lake.has_files(spark, names) else spark.createDataFrame([], statistics.NUMBERS)
    statistics.number_symbols(rows, known).write.mode("append").parquet(names)
    found = statistics.day_statistics(rows, spark.read.schema(statistics.NUMBERS).parquet(names))
    lake.replace_partitions(found, days, lake.DAY_PARTITION)
    return spark.read.parquet(days)


def bronze_rule_counts(spark, root, as_of: dt.datetime = dt.datetime(2025, 1, 1)):
    return quality.bronze_rule_counts(read_table(spark, root, "bronze_prices"), as_of)


def bronze_quality_report(spark, root, as_of: dt.datetime = dt.datetime(2025, 1, 1)):
    return quality.bronze_quality_report(read_table(spark, root, "bronze_prices"), as_of)


def csv_bars_load(spark, root):
    return csv_bars.parse_bar_lines(read_table(spark, root, "bar_files"))


def csv_file_audit(spark, root):
    return csv_bars.audit_files(read_table(spark, root, "bar_files"))


# Reference SQL (DuckDB) of layer_retention over bronze_prices and market_messages.
LAYER_RETENTION_SQL = f"""
WITH {DECODED_SIGNALS_SQL}, bars AS ({CLEAN_DAILY_BARS_SQL}),
rows_of AS (
  SELECT 'silver' AS layer, timestamp AS t, false AS daily, 90 AS hot, 365 AS keep FROM bars
  UNION ALL SELECT 'gold', timestamp, false, 99999, 1095 FROM bars
  UNION ALL SELECT 'signals', event_time, true, 30, 90 FROM first_sig WHERE valid AND price IS NOT NULL
  UNION ALL SELECT 'risk_events', event_time, false, 99999, 730 FROM env WHERE topic = 'risk.events' AND message_type = 'risk'
), parts AS (
  SELECT layer, year(t) AS year, month(t) AS month, CASE WHEN daily THEN day(t) END AS day, any_value(hot) AS hot, any_value(keep) AS keep,
    any_value(CASE WHEN daily THEN CAST(t AS DATE) ELSE last_day(t) END) AS last, count(*) AS rows
  FROM rows_of GROUP BY ALL
)
SELECT layer, year, month, day, CAST(DATE '2025-01-01' - last AS INTEGER) AS age_days,
  CASE WHEN DATE '2025-01-01' - last > keep THEN 'expired' WHEN DATE '2025-01-01' - last > hot THEN 'cold' ELSE 'hot' END AS tier, rows
FROM parts
"""
