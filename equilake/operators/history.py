"""Versioned tables kept as a history of row changes.

A history table has one row per key changed in a version: ``_version``,
``_committed_at``, ``_op`` (insert, update, delete) and the row's values
(delete rows carry only the key). Reading a version is a grouped ``max_by``
over the rows at or before it, so it partitions by key and never holds more
than one key's changes in a group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["symbol", "date"]
VALUES = ["close_price", "volume", "data_source"]


def as_of_version(history: DataFrame, version, key=KEY, values=VALUES) -> DataFrame:
    """State at ``version``: each key's newest row at or before it, deletes removed.

    ``version`` may be an int or a Column (for example a scalar subquery).
    """
    v = F.lit(version) if not hasattr(version, "_jc") else version
    rows = history.where(F.col("_version") <= v)
    latest = rows.groupBy(*key).agg(
        F.max_by(F.struct("_op", *values, "_version"), "_version").alias("_r")
    )
    return latest.where(F.col("_r._op") != "delete").select(*key, *[F.col(f"_r.{c}").alias(c) for c in values], F.col("_r._version").alias("_version"))


def version_at_time(history: DataFrame, ts: dt.datetime):
    """Scalar subquery: greatest version committed at or before ``ts`` (NULL if none)."""
    return history.where(F.col("_committed_at") <= F.lit(ts)).select(F.max("_version")).scalar()


def as_of_timestamp(history: DataFrame, ts: dt.datetime, key=KEY, values=VALUES) -> DataFrame:
    return as_of_version(history, version_at_time(history, ts), key, values)


def _presence_intervals(history: DataFrame, key=KEY) -> DataFrame:
    """Per history row, the version range [from, to) during which it is the key's state."""
    w = Window.partitionBy(*key).orderBy("_version")
    return history.select(*key, "_version", "_op", F.lead("_version").over(w).alias("_until"))


def version_history(history: DataFrame, limit: int = 50, key=KEY) -> DataFrame:
    """Newest versions with commit time, change counts and the row count after each.

    rows_after is a running sum of +1 where a present row starts and -1 where
    it is superseded, summed over versions in order: one row per version,
    no per-version re-read of the table.
    """
    per_version = history.groupBy("_version").agg(
        F.min("_committed_at").alias("committed_at"),
        F.count_if(F.col("_op") == "insert").alias("inserts"),
        F.count_if(F.col("_op") == "update").alias("updates"),
        F.count_if(F.col("_op") == "delete").alias("deletes"),
    )
    spans = _presence_intervals(history, key).where(F.col("_op") != "delete")
    starts = spans.groupBy(F.col("_version")).agg(F.count("*").alias("_plus"))
    ends = spans.where(F.col("_until").isNotNull()).groupBy(F.col("_until").alias("_version")).agg(F.count("*").alias("_minus"))
    delta = per_version.join(starts, "_version", "left").join(ends, "_version", "left")
    delta = delta.withColumn("_d", F.coalesce(F.col("_plus"), F.lit(0)) - F.coalesce(F.col("_minus"), F.lit(0)))
    running = Window.orderBy("_version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = delta.withColumn("rows_after", F.sum("_d").over(running).cast("bigint"))
    return out.orderBy(F.col("_version").desc()).limit(limit).select(
        "_version", "committed_at", "inserts", "updates", "deletes", "rows_after"
    )


def _null_safe_differs(values):
    cond = F.lit(False)
    for c in values:
        cond = cond | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    return cond


def restore_changes(history: DataFrame, version, key=KEY, values=VALUES) -> DataFrame:
    """Compensating rows that bring the latest state back to the state at ``version`` (int or Column)."""
    target = as_of_version(history, version, key, values).alias("a")
    latest = as_of_version(history, F.lit(2**62), key, values).alias("b")
    joined = target.join(latest, key, "full_outer")
    a_present = F.col("a._version").isNotNull()
    b_present = F.col("b._version").isNotNull()
    op = (
        F.when(a_present & ~b_present, "insert")
        .when(a_present & b_present & _null_safe_differs(values), "update")
        .when(~a_present & b_present, "delete")
    )
    new_version = history.select((F.max("_version") + 1).alias("v")).scalar()
    out = joined.withColumn("_op", op).where(F.col("_op").isNotNull())
    return out.select(
        new_version.cast("bigint").alias("_version"),
        F.localtimestamp().alias("_committed_at"),
        "_op",
        *key,
        *[F.when(F.col("_op") != "delete", F.col(f"a.{c}")).alias(c) for c in values],
    )


def compare_versions(history: DataFrame, v1: int, v2: int, key=KEY, values=VALUES) -> DataFrame:
    a = as_of_version(history, v1, key, values).alias("a")
    b = as_of_version(history, v2, key, values).alias("b")
    j = a.join(b, key, "full_outer")
    ap, bp = F.col("a._version").isNotNull(), F.col("b._version").isNotNull()
    out = j.agg(
        F.count_if(ap).alias("rows_v1"),
        F.count_if(bp).alias("rows_v2"),
        F.count_if(bp & ~ap).alias("keys_added"),
        F.count_if(ap & ~bp).alias("keys_removed"),
        F.count_if(ap & bp & _null_safe_differs(values)).alias("keys_changed"),
    )
    return out.select(
        F.lit(v1).cast("bigint").alias("v1"), F.lit(v2).cast("bigint").alias("v2"), "rows_v1", "rows_v2",
        (F.col("rows_v2") - F.col("rows_v1")).alias("difference"), "keys_added", "keys_removed", "keys_changed",
        F.lit(False).alias("schema_changed"),
    )


def change_feed(history: DataFrame, start: int, end: int, key=KEY, values=VALUES) -> DataFrame:
    """Inserts, deletes (with the prior image) and update pre/post images in [start, end]."""
    w = Window.partitionBy(*key).orderBy("_version")
    prior = history.select(
        "*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in values]
    ).where(F.col("_version").between(start, end))
    images = F.explode(
        F.when(
            F.col("_op") == "insert",
            F.array(F.struct(F.lit("insert").alias("t"), *[F.col(c).alias(c) for c in values])),
        )
        .when(
            F.col("_op") == "delete",
            F.array(F.struct(F.lit("delete").alias("t"), *[F.col(f"_prev_{c}").alias(c) for c in values])),
        )
        .otherwise(
            F.array(
                F.struct(F.lit("update_preimage").alias("t"), *[F.col(f"_prev_{c}").alias(c) for c in values]),
                F.struct(F.lit("update_postimage").alias("t"), *[F.col(c).alias(c) for c in values]),
            )
        )
    )
    out = prior.select("_version", "_committed_at", *key, images.alias("_i"))
    return out.select("_version", "_committed_at", F.col("_i.t").alias("change_type"), *key, *[F.col(f"_i.{c}").alias(c) for c in values])


def vacuum(history: DataFrame, as_of: dt.datetime, retention_hours: int = 168, key=KEY) -> DataFrame:
    """Drop rows superseded before ``as_of - retention``; recent versions read the same."""
    w = Window.partitionBy(*key).orderBy("_version")
    nxt = F.lead("_committed_at").over(w)
    cutoff = F.lit(as_of - dt.timedelta(hours=retention_hours))
    out = history.withColumn("_superseded", nxt)
    return out.where(F.col("_superseded").isNull() | (F.col("_superseded") >= cutoff)).drop("_superseded")


def label_version(labels: DataFrame, history: DataFrame, label: str) -> DataFrame:
    """The label's row when it exists exactly and points at a committed version."""
    latest = history.select(F.max("_version")).scalar()
    return labels.where((F.col("label") == F.lit(label)) & (F.col("version") <= latest))


def label_problem(labels: DataFrame, history: DataFrame, label: str) -> str | None:
    """Why ``label`` names no stored version, or None if it does."""
    named = labels.where(F.col("label") == F.lit(label)).agg(F.max("version")).first()[0]
    if named is None:
        return f"no snapshot has the label {label!r}"
    latest = history.agg(F.max("_version")).first()[0]
    if latest is None or named > latest:
        return f"label {label!r} names version {named}, but the latest is {latest}"
    return None


def snapshot_by_label(history: DataFrame, labels: DataFrame, label: str, key=KEY, values=VALUES) -> DataFrame:
    """The table at the version a label names; no rows when the label does not resolve."""
    chosen = label_version(labels, history, label).select("version")
    state = as_of_version(history, chosen.select(F.max("version")).scalar(), key, values)
    return state.select(F.lit(label).alias("label"), *key, *values, "_version")


def add_label(labels: DataFrame, label: str, version: int, note: str | None = None) -> DataFrame:
    """A label row naming ``version``, to append to the label table."""
    return labels.sparkSession.createDataFrame(
        [(label, version, note)], "label string, version bigint, note string"
    ).select("label", "version", F.localtimestamp().alias("created_at"), "note")


# --- reference SQL (DuckDB) over the price_history table -----------------------------

_STATE_AT = """
SELECT symbol, date, close_price, volume, data_source, _version FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY _version DESC) AS rn
  FROM price_history WHERE _version <= {v}
) WHERE rn = 1 AND _op <> 'delete'
"""

HISTORY_AS_OF_VERSION_SQL = _STATE_AT.format(v=20)

HISTORY_AS_OF_TIME_SQL = _STATE_AT.format(
    v="(SELECT max(_version) FROM price_history WHERE _committed_at <= TIMESTAMP '2024-12-01 00:00:00')"
)

VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT _version, min(_committed_at) AS committed_at,
    count(*) FILTER (WHERE _op = 'insert') AS inserts,
    count(*) FILTER (WHERE _op = 'update') AS updates,
    count(*) FILTER (WHERE _op = 'delete') AS deletes
  FROM price_history GROUP BY _version
)
SELECT v._version, committed_at, inserts, updates, deletes,
  (SELECT count(*) FROM (
     SELECT _op, row_number() OVER (PARTITION BY symbol, date ORDER BY _version DESC) AS rn
     FROM price_history h WHERE h._version <= v._version) s
   WHERE rn = 1 AND _op <> 'delete') AS rows_after
FROM v ORDER BY _version DESC LIMIT 50
"""

COMPARE_VERSIONS_SQL = f"""
WITH a AS ({_STATE_AT.format(v=10)}), b AS ({_STATE_AT.format(v=30)})
SELECT CAST(10 AS BIGINT) AS v1, CAST(30 AS BIGINT) AS v2,
  (SELECT count(*) FROM a) AS rows_v1, (SELECT count(*) FROM b) AS rows_v2,
  (SELECT count(*) FROM b) - (SELECT count(*) FROM a) AS difference,
  (SELECT count(*) FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.symbol = b.symbol AND a.date = b.date)) AS keys_added,
  (SELECT count(*) FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE a.symbol = b.symbol AND a.date = b.date)) AS keys_removed,
  (SELECT count(*) FROM a JOIN b USING (symbol, date)
     WHERE a.close_price IS DISTINCT FROM b.close_price OR a.volume IS DISTINCT FROM b.volume
        OR a.data_source IS DISTINCT FROM b.data_source) AS keys_changed,
  false AS schema_changed
"""

CHANGE_FEED_SQL = """
WITH h AS (
  SELECT *, lag(close_price) OVER w AS p_close, lag(volume) OVER w AS p_volume, lag(data_source) OVER w AS p_source
  FROM price_history WINDOW w AS (PARTITION BY symbol, date ORDER BY _version)
)
SELECT _version, _committed_at, 'insert' AS change_type, symbol, date, close_price, volume, data_source
FROM h WHERE _op = 'insert' AND _version BETWEEN 5 AND 15
UNION ALL
SELECT _version, _committed_at, 'delete', symbol, date, p_close, p_volume, p_source
FROM h WHERE _op = 'delete' AND _version BETWEEN 5 AND 15
UNION ALL
SELECT _version, _committed_at, 'update_preimage', symbol, date, p_close, p_volume, p_source
FROM h WHERE _op = 'update' AND _version BETWEEN 5 AND 15
UNION ALL
SELECT _version, _committed_at, 'update_postimage', symbol, date, close_price, volume, data_source
FROM h WHERE _op = 'update' AND _version BETWEEN 5 AND 15
"""

HISTORY_VACUUM_SQL = """
SELECT _version, _committed_at, _op, symbol, date, close_price, volume, data_source FROM (
  SELECT *, lead(_committed_at) OVER (PARTITION BY symbol, date ORDER BY _version) AS superseded FROM price_history
) WHERE superseded IS NULL OR superseded >= TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 168 HOUR
"""

SNAPSHOT_BY_LABEL_SQL = """
SELECT 'eom-2024-11' AS label, s.* FROM (
  SELECT symbol, date, close_price, volume, data_source, _version FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY _version DESC) AS rn
    FROM price_history WHERE _version <= (
      SELECT max(version) FROM snapshot_labels
      WHERE label = 'eom-2024-11' AND version <= (SELECT max(_version) FROM price_history))
  ) WHERE rn = 1 AND _op <> 'delete'
) s
"""


def restore_by_label(history: DataFrame, labels: DataFrame, label: str, key=KEY, values=VALUES) -> DataFrame:
    """Compensating rows that restore the version a label names (no rows if it does not resolve)."""
    chosen = label_version(labels, history, label)
    changes = restore_changes(history, chosen.select(F.max("version")).scalar(), key, values)
    return changes.where(chosen.select(F.count("*")).scalar() > 0)
