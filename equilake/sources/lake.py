"""Lake table I/O: partitioned writes, partition replacement, JSON export, clustering, tiers."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from equilake import market

DAY_PARTITION = ["year", "month", "day"]
MONTH_PARTITION = ["year", "month"]


def scan_day(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """One landed day of a year/month/day-partitioned table, valid rows only.

    The filter is on the partition columns, so only that folder is listed
    and read (PartitionFilters in the plan).
    """
    df = spark.read.parquet(path)
    return df.where(
        (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day) & F.col("is_valid")
    )


def in_date_range(df: DataFrame, start: dt.date | None, end: dt.date | None, ts: str = "data_timestamp") -> DataFrame:
    """Rows whose ``ts`` falls on the days from ``start`` to ``end``, pruned to their partitions; no end is open."""
    for day in (F.make_date("year", "month", "day"), F.to_date(ts)):
        if start:
            df = df.where(day >= F.lit(start))
        if end:
            df = df.where(day <= F.lit(end))
    return df


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", mode: str = "append",
                      options: dict[str, str] | None = None) -> None:
    """Write ``df`` partitioned by ``partition_by``; large partitions are split over several tasks and files."""
    if mode == "append":
        df = with_table_schema(df, path)
    df.hint("rebalance", *map(F.col, partition_by)).write.mode(mode).options(**(options or {})).partitionBy(*partition_by).format(fmt).save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        with_table_schema(df, path).hint("rebalance", *map(F.col, partition_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _store(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder with files or partitions of a table is at ``path``, in whichever store the path names.

    As Spark has it, names that begin with an underscore are hidden, but for partitions such as ``_part=0``.
    """
    folder, store = _store(spark, path)
    names = [f.getPath().getName() for f in store.listStatus(folder)] if store.exists(folder) else []
    return any(not n.startswith(("_", ".")) or "=" in n for n in names)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself, in whichever store it is."""
    folder, store = _store(spark, path)
    store.delete(folder, True)


def upsert_rows(rows: DataFrame, table_path: str, key: list[str], partition_by: list[str], staging_root: str) -> None:
    """Put ``rows`` into a Parquet table, in place of those with the same ``key``; create the table if there is none.

    Only partitions that ``rows`` touch are rewritten. The rows and the merged partitions are staged in fresh folders
    first, because a path cannot be overwritten while it is being read; both copies go again in the end. Doing it again
    gives the same table.
    """
    spark = rows.sparkSession
    work = os.path.join(staging_root, uuid.uuid4().hex)
    new, merged = os.path.join(work, "new"), os.path.join(work, "merged")
    rows.write.parquet(new)
    fresh = spark.read.schema(rows.schema).parquet(new)
    if not fresh.isEmpty():
        if has_files(spark, table_path):
            current = spark.read.option("mergeSchema", True).parquet(table_path)
            touched = fresh.select(*partition_by).distinct()
            kept = current.join(touched, partition_by, "left_semi").join(fresh.select(*key), key, "left_anti")
            fresh = kept.unionByName(fresh, allowMissingColumns=True)
        fresh.write.partitionBy(*partition_by).parquet(merged)
        replace_partitions(spark.read.parquet(merged), table_path, partition_by)
    remove_folder(spark, work)


#: Times keep their microseconds in JSON files; readers need the same options.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write rows as JSON under year=/month=/day= folders; return rows per folder.

    The per-folder counts come from the same pass as the write, via
    ``observe``-free aggregation of the written data's partition columns.
    """
    write_partitioned(df, path, DAY_PARTITION, fmt="json", mode="errorifexists", options=JSON_TIMES)
    written = df.sparkSession.read.schema(df.schema).options(**JSON_TIMES).json(path)
    return written.groupBy(*DAY_PARTITION).agg(F.count("*").alias("rows"))


def cluster_table(df: DataFrame, path: str, partition_by=MONTH_PARTITION, sort_by=("symbol", "data_timestamp"),
                  rows_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite into fewer, larger files per partition, each sorted by ``sort_by``.

    Range partitioning on (partition, sort keys) gives each task a contiguous
    slice, and ``maxRecordsPerFile`` caps file size; the source is untouched.
    """
    out = df.repartitionByRange(*partition_by, *sort_by).sortWithinPartitions(*partition_by, *sort_by)
    (
        out.write.mode("errorifexists")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path).select(*df.columns)


def bucket_table(df: DataFrame, name: str, path: str, key: list[str], buckets: int) -> DataFrame:
    """Store ``df`` as the catalog table ``name`` at ``path``, dealt into files by ``key``.

    Joins on the key then shuffle only their other side, if there are at least as many buckets as shuffle partitions.
    """
    df.write.bucketBy(buckets, *key).sortBy(*key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def partition_tiers(df: DataFrame, as_of: dt.date, hot_days: int | None, keep_days: int, partition_by=DAY_PARTITION) -> DataFrame:
    """hot / cold / expired per day or month partition, by the age of its last day at ``as_of``; without ``hot_days`` none goes cold."""
    parts = df.groupBy(*partition_by).agg(F.count("*").alias("rows"))
    last = F.make_date("year", "month", "day") if "day" in partition_by else F.last_day(F.make_date("year", "month", F.lit(1)))
    age = F.datediff(F.lit(as_of), last)
    tier = F.when(age > keep_days, "expired").when(F.lit(hot_days is not None) & (age > (hot_days or 0)), "cold").otherwise("hot")
    return parts.select(*partition_by, age.cast("int").alias("age_days"), tier.alias("tier"), "rows")


def retention_tiers(df: DataFrame, as_of: dt.date, hot_days: int = market.BRONZE_HOT_DAYS,
                    keep_days: int = market.BRONZE_KEEP_DAYS) -> DataFrame:
    """hot / cold / expired per day partition of bronze by its age at ``as_of``."""
    return partition_tiers(df, as_of, hot_days, keep_days)


def apply_retention(df: DataFrame, hot_path: str, cold_path: str, as_of: dt.date, hot_days: int | None = market.BRONZE_HOT_DAYS,
                    keep_days: int = market.BRONZE_KEEP_DAYS, partition_by=DAY_PARTITION) -> DataFrame:
    """Write hot partitions to ``hot_path`` and cold ones to ``cold_path``; expired ones are left out.

    The source is not modified; the caller swaps the new locations in.
    """
    tiers = partition_tiers(df, as_of, hot_days, keep_days, partition_by).select(*partition_by, "tier")
    tagged = df.join(tiers, list(partition_by))
    write_partitioned(tagged.where(F.col("tier") == "hot").drop("tier"), hot_path, partition_by, mode="errorifexists")
    write_partitioned(tagged.where(F.col("tier") == "cold").drop("tier"), cold_path, partition_by, mode="errorifexists")
    return tiers


# Reference SQL (DuckDB) of the per-month statistics and the retention tiers of bronze_prices.
TABLE_STATISTICS_SQL = """
SELECT year, month, count(*) AS rows, count(DISTINCT day) AS days, count(DISTINCT symbol) AS distinct_symbols,
  min(data_timestamp) AS first_timestamp, max(data_timestamp) AS last_timestamp,
  sum((source IS NULL)::INT + (ingestion_timestamp IS NULL)::INT + (data_timestamp IS NULL)::INT
    + (sequence_id IS NULL)::INT + (symbol IS NULL)::INT + (exchange IS NULL)::INT + (market_type IS NULL)::INT
    + (open_price IS NULL)::INT + (high_price IS NULL)::INT + (low_price IS NULL)::INT + (close_price IS NULL)::INT
    + (volume IS NULL)::INT + (value IS NULL)::INT + (bid_price IS NULL)::INT + (ask_price IS NULL)::INT
    + (bid_volume IS NULL)::INT + (ask_volume IS NULL)::INT + (trading_session IS NULL)::INT
    + (is_trading_halt IS NULL)::INT + (raw_data IS NULL)::INT + (is_valid IS NULL)::INT
    + (validation_errors IS NULL)::INT + (year IS NULL)::INT + (month IS NULL)::INT + (day IS NULL)::INT) AS null_cells,
  count(*) FILTER (WHERE is_valid = false) AS invalid_rows
FROM bronze_prices GROUP BY year, month
"""

RETENTION_TIERS_SQL = """
SELECT year, month, day, CAST(DATE '2025-01-01' - make_date(year, month, day) AS INTEGER) AS age_days,
  CASE WHEN DATE '2025-01-01' - make_date(year, month, day) <= 7 THEN 'hot'
       WHEN DATE '2025-01-01' - make_date(year, month, day) <= 30 THEN 'cold' ELSE 'expired' END AS tier,
  count(*) AS rows
FROM bronze_prices GROUP BY year, month, day
"""


def write_messages(messages: DataFrame, path: str) -> DataFrame:
    """Write (topic, key, value) message rows as JSON lines; return the count sent per topic.

    A file sink stands in for a message broker here; a Kafka sink takes the
    same three columns (``df.write.format("kafka")``).
    """
    messages.write.mode("errorifexists").json(path)
    return messages.sparkSession.read.schema(messages.schema).json(path).groupBy("topic").agg(F.count("*").alias("sent"))


def store_change(table: DataFrame, path: str, staging: str, partition_by=MONTH_PARTITION, date_col: str = "date") -> None:
    """Store a changed keyed table by replacing only the month partitions whose rows changed.

    ``table`` is the whole table after the change. It is staged first, because
    a partition cannot be overwritten while the same files are being read;
    unchanged partitions are compared by content and left alone.
    """
    with_parts = table.withColumns({"year": F.year(date_col), "month": F.month(date_col)})
    with_parts.write.mode("errorifexists").partitionBy(*partition_by).parquet(staging)
    staged = table.sparkSession.read.parquet(staging)
    try:
        current = table.sparkSession.read.parquet(path)
    except Exception:
        replace_partitions(staged, path, partition_by)
        return
    changed = (
        staged.exceptAll(current.select(*staged.columns))
        .select(*partition_by)
        .union(current.select(*staged.columns).exceptAll(staged).select(*partition_by))
        .distinct()
    )
    replace_partitions(staged.join(changed, partition_by, "left_semi"), path, partition_by)


def write_table(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> int:
    """Append ``df`` to a partitioned table (created on first write) and return the rows written.

    The count is collected by ``observe`` during the write itself, so the data
    is not read twice.
    """
    from pyspark.sql import Observation

    seen = Observation("rows_written")
    observed = with_table_schema(df, path).observe(seen, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("append").partitionBy(*partition_by).format(fmt).save(path)
    return int(seen.get.get("rows", 0))


def conform(df: DataFrame, schema, required: list[str], allow_drop: bool = False) -> DataFrame:
    """Shape a load to a table schema: required columns present, types unchanged.

    Missing optional columns are added as NULL, extra columns are dropped only
    when ``allow_drop`` (the gold layer), and a column whose type differs
    from the schema raises instead of being silently cast.
    """
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if extra and not allow_drop:
        raise ValueError(f"columns not in the table schema: {extra}")
    types = dict(df.dtypes)
    for f in schema.fields:
        if f.name in types and types[f.name] != f.dataType.simpleString():
            raise ValueError(f"column {f.name} is {types[f.name]}, the table has {f.dataType.simpleString()}")
    return df.select(*[F.col(f.name) if f.name in types else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def schema_versions(spark: SparkSession, path: str) -> list[StructType]:
    """The schemas that the table at ``path`` has had, oldest first; they are recorded in a hidden folder of the table."""
    folder = os.path.join(path, "_schemas")
    if not has_files(spark, folder):
        return []
    rows = spark.read.schema("version int, fields string").json(folder).orderBy("version").collect()
    return [StructType.fromJson(json.loads(r.fields)) for r in rows]


def with_table_schema(df: DataFrame, path: str) -> DataFrame:
    """``df`` in the columns of the table at ``path``, to which it may add new ones at the end; a changed type raises.

    A schema that differs from the last one is recorded as a new version.
    """
    spark = df.sparkSession
    versions = schema_versions(spark, path)
    known = versions[-1] if versions else StructType([])
    whole = StructType([*known.fields, *(StructField(f.name, f.dataType) for f in df.schema if f.name not in known.fieldNames())])
    shaped = conform(df, whole, [])
    if whole != known:
        row = spark.createDataFrame([(len(versions) + 1, whole.json())], "version int, fields string")
        row.coalesce(1).write.mode("append").json(os.path.join(path, "_schemas"))
    return shaped


SCAN_BRONZE_DAY_SQL = """
SELECT * FROM bronze_prices WHERE year = 2024 AND month = 6 AND day = 14 AND is_valid
"""

CLUSTER_BRONZE_SQL = """
SELECT * FROM bronze_prices
"""

BRONZE_JSON_EXPORT_SQL = """
SELECT year, month, day, count(*) AS rows FROM bronze_prices GROUP BY year, month, day
"""
