"""Eight-column daily-bar CSV files: parse landed lines and write bars back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_FIELDS = ["symbol", "timestamp", "open_price", "high_price", "low_price", "close_price", "volume", "value"]

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER = r"^\s*[+-]?\d+\s*$"


def _num(text):
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-header, non-empty lines with their comma-split fields."""
    body = lines.where((F.col("line_number") > 1) & (F.trim(F.col("line")) != ""))
    return body.withColumn("_f", F.split(F.col("line"), ",", -1))


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Typed rows from lines with exactly eight fields; unparsable fields become NULL."""
    body = data_lines(lines).where(F.size("_f") == 8)
    f = [F.col("_f")[i] for i in range(8)]
    ts_text = F.trim(f[1])
    ts = F.when(ts_text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), ts_text.try_cast("timestamp_ntz"))
    return body.select(
        "file_name",
        "line_number",
        F.when(f[0] != "", f[0]).alias("symbol"),
        ts.alias("timestamp"),
        *[_num(f[i]).alias(CSV_FIELDS[i]) for i in range(2, 6)],
        F.when(f[6].rlike(_INTEGER), F.trim(f[6]).try_cast("bigint")).alias("volume"),
        _num(f[7]).alias("value"),
    )


def write_bars_csv(bars: DataFrame, path: str) -> None:
    """Write bars as eight-column CSV files with a header line."""
    out = bars.select(
        "symbol",
        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        *CSV_FIELDS[2:],
    )
    out.write.mode("errorifexists").option("header", True).csv(path)


def audit_files(lines: DataFrame) -> DataFrame:
    """Per file: nulls, bad OHLC, non-positive volume or value, implausible prices, figures."""
    rows = parse_bar_lines(lines)
    fields = [F.col(c) for c in CSV_FIELDS]
    any_null = F.lit(False)
    for c in fields:
        any_null = any_null | c.isNull()
    o, h, lo, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    all_prices = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    bad = all_prices & ((h < lo) | ~o.between(lo, h) | ~c.between(lo, h))
    nonpos = (F.col("volume") <= 0) | (F.col("value") <= 0)
    out_of_range = F.lit(False)
    for p in (o, h, lo, c):
        out_of_range = out_of_range | (p < 1000) | (p > 1_000_000)
    stats = rows.groupBy("file_name").agg(
        F.count("*").alias("rows"),
        F.count_if(any_null).alias("null_rows"),
        F.count_if(bad).alias("bad_ohlc_rows"),
        F.count_if(F.coalesce(nonpos, F.lit(False))).alias("nonpositive_rows"),
        F.count_if(F.coalesce(out_of_range, F.lit(False))).alias("out_of_range_rows"),
        F.min("close_price").alias("min_close"),
        F.max("close_price").alias("max_close"),
        F.avg("volume").alias("avg_volume"),
        F.sum("value").alias("total_value"),
    )
    dropped = data_lines(lines).groupBy("file_name").agg(F.count_if(F.size("_f") != 8).alias("dropped_lines"))
    return stats.join(dropped, "file_name", "left").select(
        "file_name", "rows", F.coalesce("dropped_lines", F.lit(0)).alias("dropped_lines"), "null_rows",
        "bad_ohlc_rows", "nonpositive_rows", "out_of_range_rows", "min_close", "max_close", "avg_volume", "total_value",
    )


def combined_count_check(lines: DataFrame) -> DataFrame:
    """Rows loaded from all files together against the sum of the per-file counts."""
    per_file = audit_files(lines).select(F.lit("files").alias("_k"), "rows")
    combined = parse_bar_lines(lines).select(F.lit("combined").alias("_k"), F.lit(1).cast("bigint").alias("rows"))
    both = per_file.unionByName(combined).agg(
        F.sum(F.when(F.col("_k") == "combined", F.col("rows"))).alias("combined_rows"),
        F.sum(F.when(F.col("_k") == "files", F.col("rows"))).alias("sum_of_files"),
    )
    return both.withColumn("matches", F.col("combined_rows").eqNullSafe(F.col("sum_of_files")))


# --- reference SQL (DuckDB) over the bar_files table ------------------------------------

_NUM_SQL = "'^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*$'"


def _num_sql(i: int) -> str:
    return f"CASE WHEN regexp_matches(f[{i}], {_NUM_SQL}) THEN TRY_CAST(trim(f[{i}]) AS DOUBLE) END"


CSV_BARS_LOAD_SQL = f"""
WITH l AS (
  SELECT file_name, line_number, string_split(line, ',') AS f FROM bar_files
  WHERE line_number > 1 AND trim(line) <> ''
)
SELECT file_name, line_number, CASE WHEN f[1] <> '' THEN f[1] END AS symbol,
  CASE WHEN regexp_matches(trim(f[2]), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
       THEN TRY_CAST(trim(f[2]) AS TIMESTAMP) END AS timestamp,
  {_num_sql(3)} AS open_price, {_num_sql(4)} AS high_price, {_num_sql(5)} AS low_price, {_num_sql(6)} AS close_price,
  CASE WHEN regexp_matches(f[7], '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(f[7]) AS BIGINT) END AS volume,
  {_num_sql(8)} AS value
FROM l WHERE len(f) = 8
"""

CSV_FILE_AUDIT_SQL = f"""
WITH rows AS ({CSV_BARS_LOAD_SQL}), d AS (
  SELECT file_name, count(*) FILTER (WHERE len(string_split(line, ',')) <> 8) AS dropped_lines
  FROM bar_files WHERE line_number > 1 AND trim(line) <> '' GROUP BY file_name
)
SELECT file_name, count(*) AS rows, coalesce(any_value(d.dropped_lines), 0) AS dropped_lines,
  count(*) FILTER (WHERE symbol IS NULL OR timestamp IS NULL OR open_price IS NULL OR high_price IS NULL
                   OR low_price IS NULL OR close_price IS NULL OR volume IS NULL OR value IS NULL) AS null_rows,
  count(*) FILTER (WHERE open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
                   AND (high_price < low_price OR open_price NOT BETWEEN low_price AND high_price
                        OR close_price NOT BETWEEN low_price AND high_price)) AS bad_ohlc_rows,
  count(*) FILTER (WHERE volume <= 0 OR value <= 0) AS nonpositive_rows,
  count(*) FILTER (WHERE open_price < 1000 OR open_price > 1000000 OR high_price < 1000 OR high_price > 1000000
                   OR low_price < 1000 OR low_price > 1000000 OR close_price < 1000 OR close_price > 1000000) AS out_of_range_rows,
  min(close_price) AS min_close, max(close_price) AS max_close, avg(volume) AS avg_volume, sum(value) AS total_value
FROM rows LEFT JOIN d USING (file_name) GROUP BY file_name
"""
