"""Jobs over the relational price table and the versioned close history."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import functions as F

from equilake.context import read_table
from equilake.operators import history as hist
from equilake.operators import tables as tb
from equilake.operators.quality import check_constraints as _constraints


def upsert_daily_prices(spark, root):
    return tb.upsert_daily_prices(read_table(spark, root, "daily_prices"), read_table(spark, root, "price_updates")).table


def delete_where(spark, root, condition: str = "data_source = 'TCBS' AND date < DATE '2024-03-01'"):
    return tb.delete_where(read_table(spark, root, "daily_prices"), condition).table


def update_where(spark, root, condition: str = "volume IS NULL", assignments=None):
    assignments = assignments or {"volume": "0", "data_quality_score": "data_quality_score - 0.10"}
    return tb.update_where(read_table(spark, root, "daily_prices"), condition, assignments).table


def check_constraints(spark, root):
    return _constraints(read_table(spark, root, "daily_prices"), read_table(spark, root, "listings"))


def index_daily_summary(spark, root):
    """Daily close, volume, previous close and percent change of index members."""
    from pyspark.sql import Window

    prices = read_table(spark, root, "daily_prices")
    members = read_table(spark, root, "listings").where(F.col("is_index_member")).select("symbol", "company_name")
    j = prices.join(members, "symbol")
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.coalesce(F.lag("close_price").over(w), F.col("close_price"))
    j = j.withColumn("prev_close", prev)
    pct = F.when(
        F.col("prev_close") != 0,
        F.round((F.col("close_price") - F.col("prev_close")) / F.col("prev_close") * 100, 2),
    ).otherwise(F.lit(0))
    return j.select(
        "symbol", "company_name", "date", "close_price", "volume", F.col("prev_close").cast("decimal(15,2)"),
        pct.cast("decimal(10,2)").alias("change_pct"),
    ).orderBy(F.col("date").desc(), "symbol")


def _history(spark, root):
    return read_table(spark, root, "price_history")


def history_as_of_version(spark, root, version: int = 20):
    return hist.as_of_version(_history(spark, root), version)


def history_as_of_time(spark, root, ts: dt.datetime = dt.datetime(2024, 12, 1)):
    return hist.as_of_timestamp(_history(spark, root), ts)


def version_history(spark, root, limit: int = 50):
    return hist.version_history(_history(spark, root), limit)


def restore_version(spark, root, version: int = 20):
    return hist.restore_changes(_history(spark, root), version)


def compare_versions(spark, root, v1: int = 10, v2: int = 30):
    return hist.compare_versions(_history(spark, root), v1, v2)


def change_feed(spark, root, start: int = 5, end: int = 15):
    return hist.change_feed(_history(spark, root), start, end)


def snapshot_by_label(spark, root, label: str = "eom-2024-11"):
    """The close table at the version that ``label`` names; without one, no rows and the reason in the log."""
    labels = read_table(spark, root, "snapshot_labels")
    if problem := hist.label_problem(labels, _history(spark, root), label):
        logging.getLogger(__name__).warning(problem)
    return hist.snapshot_by_label(_history(spark, root), labels, label)


def history_vacuum(spark, root, as_of: dt.datetime = dt.datetime(2024, 12, 31)):
    return hist.vacuum(_history(spark, root), as_of)
