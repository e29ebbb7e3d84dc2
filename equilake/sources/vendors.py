"""Normalize landed vendor HTTP responses into typed rows.

Each response body is parsed once into a VARIANT; arrays are exploded with
their positions so "first entry per date" is decided inside one response,
without a shuffle. Numbers may arrive as JSON numbers or as text; anything
else becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.functions.columns import (
    is_json_number,
    is_json_object,
    json_field,
    json_string,
    lenient_double,
    lenient_long,
)

HISTORY_COLUMNS = [
    "payload_id",
    "source",
    "symbol",
    "timestamp",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "value",
]


def _responses(payloads: DataFrame, source: str | None, endpoint: str) -> DataFrame:
    df = payloads.where(F.col("endpoint") == endpoint)
    if source is not None:
        df = df.where(F.col("source") == source)
    return df.withColumn("_body", F.try_parse_json("body"))


def _requested_symbol() -> Column:
    return F.upper(F.trim(F.col("symbol")))


def _elements(df: DataFrame) -> DataFrame:
    """One row per element of body.data with its array position."""
    arr = F.try_variant_get(F.col("_body"), "$.data", "array<variant>")
    return df.select("*", F.posexplode(arr).alias("_pos", "_el"))


def _typed_bar(df: DataFrame, ts: Column) -> DataFrame:
    el = F.col("_el")
    return df.select(
        "payload_id",
        "source",
        _requested_symbol().alias("symbol"),
        ts.alias("timestamp"),
        lenient_double(el, "$.open").alias("open_price"),
        lenient_double(el, "$.high").alias("high_price"),
        lenient_double(el, "$.low").alias("low_price"),
        lenient_double(el, "$.close").alias("close_price"),
        F.coalesce(lenient_long(el, "$.volume"), F.lit(0).cast("bigint")).alias("volume"),
        lenient_double(el, "$.value").alias("value"),
        "received_at",
        "_pos",
    )


def _drop_incomplete(df: DataFrame) -> DataFrame:
    return df.dropna(subset=["open_price", "high_price", "low_price", "close_price"])


def _first_elements(df: DataFrame, ts_of) -> DataFrame:
    """One row per element of body.data, keeping the first element of each timestamp.

    Decided inside each response row, before exploding: the elements' (timestamp,
    position) pairs are sorted and an element is kept when its timestamp differs
    from its predecessor's. A response never leaves its row, so no shuffle is
    needed. Elements whose timestamp does not parse are dropped; ``_ts`` holds
    the parsed timestamp.
    """
    arr = F.try_variant_get(F.col("_body"), "$.data", "array<variant>")
    df = df.withColumn("_arr", arr)
    keyed = F.transform(F.col("_arr"), lambda x, i: F.struct(ts_of(x).alias("ts"), i.alias("pos")))
    df = df.withColumn("_sorted", F.array_sort(F.filter(keyed, lambda k: k["ts"].isNotNull())))
    firsts = F.filter(
        F.col("_sorted"), lambda k, j: (j == 0) | (F.col("_sorted")[j - 1]["ts"] != k["ts"])
    )
    out = df.select("*", F.explode(firsts).alias("_k"))
    return out.withColumns(
        {"_pos": F.col("_k.pos"), "_ts": F.col("_k.ts"), "_el": F.element_at(F.col("_arr"), F.col("_k.pos") + 1)}
    )


def _parse_date(text: Column, fmt: str, pattern: str) -> Column:
    """A date at 00:00 as timestamp_ntz when ``text`` matches ``pattern`` and parses."""
    return F.when(text.rlike(pattern), F.try_to_date(text, fmt)).cast("timestamp_ntz")


def normalize_vndirect_history(payloads: DataFrame, with_arrival: bool = False) -> DataFrame:
    """VNDirect history: code "200", data[] of date (yyyy-MM-dd), open, high, low, close, volume, value."""
    df = _responses(payloads, "VNDIRECT", "history")
    ok = is_json_object(F.col("_body")) & (json_string(F.col("_body"), "$.code") == "200")
    df = _elements(df.where(ok))
    ts = _parse_date(json_string(F.col("_el"), "$.date"), "yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$")
    out = _drop_incomplete(_typed_bar(df, ts).where(F.col("timestamp").isNotNull()))
    return out.select(*HISTORY_COLUMNS, *(["received_at"] if with_arrival else []))


def normalize_ssi_history(payloads: DataFrame, with_arrival: bool = False) -> DataFrame:
    """SSI history: status 'success', data[] with tradingDate dd/MM/yyyy; first entry per date."""
    df = _responses(payloads, "SSI", "history")
    ok = is_json_object(F.col("_body")) & (json_string(F.col("_body"), "$.status") == "success")
    def ts_of(el):
        return _parse_date(json_string(el, "$.tradingDate"), "dd/MM/yyyy", r"^\d{2}/\d{2}/\d{4}$")

    df = _first_elements(df.where(ok), ts_of)
    out = _drop_incomplete(_typed_bar(df, F.col("_ts")))
    return out.select(*HISTORY_COLUMNS, *(["received_at"] if with_arrival else []))


def normalize_tcbs_history(payloads: DataFrame, with_arrival: bool = False) -> DataFrame:
    """TCBS history: data[] with tradingDate as epoch seconds or ISO date text."""
    df = _responses(payloads, "TCBS", "history")
    arr_ok = F.try_variant_get(F.col("_body"), "$.data", "array<variant>").isNotNull()
    def ts_of(el):
        node = json_field(el, "$.tradingDate")
        seconds = F.when(is_json_number(node), F.try_variant_get(node, "$", "double"))
        text = json_string(el, "$.tradingDate")
        # Seconds since 1970-01-01 00:00 read as wall time, with no zone shift.
        from_seconds = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
            secs=seconds.cast("decimal(18,6)")
        )
        from_text = F.when(
            text.rlike(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$"),
            text.try_cast("timestamp_ntz"),
        )
        return F.coalesce(F.when(seconds.isNotNull(), from_seconds), from_text)

    df = _first_elements(df.where(is_json_object(F.col("_body")) & arr_ok), ts_of)
    out = _drop_incomplete(_typed_bar(df, F.col("_ts")))
    return out.select(*HISTORY_COLUMNS, *(["received_at"] if with_arrival else []))


def normalize_quotes(payloads: DataFrame) -> DataFrame:
    """Live quotes from SSI (channel 'securities') and TCBS, stamped with arrival time."""
    df = _responses(payloads, None, "quote").where(is_json_object(F.col("_body")))
    b = F.col("_body")
    is_ssi = F.col("source") == "SSI"

    def num(ssi_key, tcbs_key):
        return F.coalesce(
            F.when(is_ssi, lenient_double(b, f"$.data.{ssi_key}")).otherwise(
                lenient_double(b, f"$.data.{tcbs_key}")
            ),
            F.lit(0.0),
        )

    vol = F.coalesce(
        F.when(is_ssi, lenient_long(b, "$.data.vol")).otherwise(lenient_long(b, "$.data.volume")),
        F.lit(0).cast("bigint"),
    )
    accepted = (is_ssi & (json_string(b, "$.channel") == "securities")) | (F.col("source") == "TCBS")
    return df.where(accepted).select(
        "payload_id",
        "source",
        F.when(is_ssi, json_string(b, "$.data.sym")).otherwise(_requested_symbol()).alias("symbol"),
        F.col("received_at").alias("timestamp"),
        num("op", "open").alias("open_price"),
        num("hp", "high").alias("high_price"),
        num("lp", "low").alias("low_price"),
        num("cp", "close").alias("close_price"),
        vol.alias("volume"),
        num("val", "value").alias("value"),
    )


def normalize_company(payloads: DataFrame) -> DataFrame:
    df = _responses(payloads, None, "company").where(is_json_object(F.col("_body")))
    b = F.col("_body")
    return df.select(
        "payload_id",
        _requested_symbol().alias("symbol"),
        json_string(b, "$.companyName").alias("company_name"),
        json_string(b, "$.industry").alias("industry"),
        json_string(b, "$.sector").alias("sector"),
        lenient_double(b, "$.marketCap").alias("market_cap"),
        lenient_long(b, "$.sharesOutstanding").alias("shares_outstanding"),
        F.coalesce(json_string(b, "$.exchange"), F.lit("HOSE")).alias("exchange"),
    )


RATIO_FIELDS = {
    "pe": "pe",
    "pb": "pb",
    "roe": "roe",
    "roa": "roa",
    "debt_to_equity": "debtToEquity",
    "current_ratio": "currentRatio",
    "quick_ratio": "quickRatio",
}


def normalize_ratios(payloads: DataFrame) -> DataFrame:
    df = _responses(payloads, None, "ratios").where(is_json_object(F.col("_body")))
    b = F.col("_body")
    return df.select(
        "payload_id",
        _requested_symbol().alias("symbol"),
        *[lenient_double(b, f"$.{key}").alias(name) for name, key in RATIO_FIELDS.items()],
    )


def normalize_dividends(payloads: DataFrame) -> DataFrame:
    """Dividend events: ex, record and payment dates, cash and share amounts."""
    df = _elements(_responses(payloads, None, "dividends").where(is_json_object(F.col("_body"))))
    el = F.col("_el")

    def day(key):
        return F.when(
            json_string(el, key).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(json_string(el, key), "yyyy-MM-dd")
        )

    out = df.select(
        "payload_id",
        "source",
        _requested_symbol().alias("symbol"),
        day("$.exDate").alias("ex_date"),
        day("$.recordDate").alias("record_date"),
        day("$.paymentDate").alias("payment_date"),
        lenient_double(el, "$.cashDividend").alias("cash_dividend"),
        lenient_double(el, "$.stockDividend").alias("share_dividend"),
        "received_at",
    )
    return out.where(F.col("ex_date").isNotNull())


def market_overview(payloads: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Index levels from both vendor formats; turnover stays in its own column."""
    df = _responses(payloads, None, "index").where(is_json_object(F.col("_body")))
    b = F.col("_body")
    vnd = F.col("source") == "VNDIRECT"
    return df.select(
        "payload_id",
        "source",
        json_string(b, "$.code").alias("index_code"),
        F.col("request_from").alias("trade_date"),
        F.when(vnd, lenient_double(b, "$.indexValue")).otherwise(lenient_double(b, "$.close")).alias("level"),
        lenient_double(b, "$.change").alias("change"),
        lenient_double(b, "$.changePercent").alias("change_pct"),
        F.when(vnd, lenient_long(b, "$.totalVolume")).otherwise(lenient_long(b, "$.volume")).alias("volume"),
        F.when(vnd, lenient_double(b, "$.totalValue")).alias("value"),
        *(["received_at"] if with_arrival else []),
    )


# --- reference SQL (DuckDB) over the vendor_payloads table ----------------------------

_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')"


def _lenient_sql(path: str) -> str:
    text = f"trim(json_extract_string(el, '{path}'))"
    return (
        f"CASE WHEN json_type(el, '{path}') IN {_NUM} THEN CAST(json_extract(el, '{path}') AS DOUBLE) "
        f"WHEN json_type(el, '{path}') = 'VARCHAR' AND regexp_matches({text}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({text} AS DOUBLE) END"
    )


def _history_sql(source: str, accept: str, date_expr: str, first_per_date: bool) -> str:
    dedup = "QUALIFY row_number() OVER (PARTITION BY payload_id, ts ORDER BY pos) = 1" if first_per_date else ""
    return f"""
WITH r AS (
  SELECT payload_id, source, upper(trim(symbol)) AS symbol, body FROM vendor_payloads
  WHERE source = '{source}' AND endpoint = 'history' AND json_valid(body) AND json_type(body) = 'OBJECT' AND {accept}
), els AS (
  SELECT payload_id, source, symbol, unnest(json_extract(body, '$.data[*]')) AS el,
    unnest(generate_series(1, CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos
  FROM r WHERE json_type(body, '$.data') = 'ARRAY'
), t AS (
  SELECT *, {date_expr} AS ts FROM els
), k AS (
  SELECT * FROM t WHERE ts IS NOT NULL {dedup}
)
SELECT payload_id, source, symbol, ts AS timestamp,
  {_lenient_sql('$.open')} AS open_price, {_lenient_sql('$.high')} AS high_price,
  {_lenient_sql('$.low')} AS low_price, {_lenient_sql('$.close')} AS close_price,
  coalesce(CAST(trunc({_lenient_sql('$.volume')}) AS BIGINT), 0) AS volume, {_lenient_sql('$.value')} AS value
FROM k
WHERE {_lenient_sql('$.open')} IS NOT NULL AND {_lenient_sql('$.high')} IS NOT NULL
  AND {_lenient_sql('$.low')} IS NOT NULL AND {_lenient_sql('$.close')} IS NOT NULL
"""


NORMALIZE_VNDIRECT_HISTORY_SQL = _history_sql(
    "VNDIRECT",
    "json_type(body, '$.code') = 'VARCHAR' AND json_extract_string(body, '$.code') = '200'",
    "CASE WHEN json_type(el, '$.date') = 'VARCHAR' AND regexp_matches(json_extract_string(el, '$.date'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "THEN CAST(TRY_STRPTIME(json_extract_string(el, '$.date'), '%Y-%m-%d') AS TIMESTAMP) END",
    first_per_date=False,
)

NORMALIZE_SSI_HISTORY_SQL = _history_sql(
    "SSI",
    "json_type(body, '$.status') = 'VARCHAR' AND json_extract_string(body, '$.status') = 'success'",
    "CASE WHEN json_type(el, '$.tradingDate') = 'VARCHAR' AND regexp_matches(json_extract_string(el, '$.tradingDate'), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') "
    "THEN CAST(TRY_STRPTIME(json_extract_string(el, '$.tradingDate'), '%d/%m/%Y') AS TIMESTAMP) END",
    first_per_date=True,
)

NORMALIZE_TCBS_HISTORY_SQL = _history_sql(
    "TCBS",
    "true",
    f"CASE WHEN json_type(el, '$.tradingDate') IN {_NUM} THEN TIMESTAMP '1970-01-01' + to_microseconds(CAST(CAST(json_extract(el, '$.tradingDate') AS DOUBLE) * 1e6 AS BIGINT)) "
    "WHEN json_type(el, '$.tradingDate') = 'VARCHAR' AND regexp_matches(json_extract_string(el, '$.tradingDate'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?$') "
    "THEN TRY_CAST(json_extract_string(el, '$.tradingDate') AS TIMESTAMP) END",
    first_per_date=True,
)


def _body_lenient(path: str) -> str:
    return _lenient_sql(path).replace("el,", "body,").replace("(el", "(body")


MARKET_OVERVIEW_SQL = f"""
SELECT payload_id, source, CASE WHEN json_type(body, '$.code') = 'VARCHAR' THEN json_extract_string(body, '$.code') END AS index_code,
  request_from AS trade_date,
  CASE WHEN source = 'VNDIRECT' THEN {_body_lenient('$.indexValue')} ELSE {_body_lenient('$.close')} END AS level,
  {_body_lenient('$.change')} AS change, {_body_lenient('$.changePercent')} AS change_pct,
  CAST(trunc(CASE WHEN source = 'VNDIRECT' THEN {_body_lenient('$.totalVolume')} ELSE {_body_lenient('$.volume')} END) AS BIGINT) AS volume,
  CASE WHEN source = 'VNDIRECT' THEN {_body_lenient('$.totalValue')} END AS value
FROM vendor_payloads WHERE endpoint = 'index' AND json_valid(body) AND json_type(body) = 'OBJECT'
"""

NORMALIZE_RATIOS_SQL = f"""
SELECT payload_id, upper(trim(symbol)) AS symbol, {_body_lenient('$.pe')} AS pe, {_body_lenient('$.pb')} AS pb,
  {_body_lenient('$.roe')} AS roe, {_body_lenient('$.roa')} AS roa, {_body_lenient('$.debtToEquity')} AS debt_to_equity,
  {_body_lenient('$.currentRatio')} AS current_ratio, {_body_lenient('$.quickRatio')} AS quick_ratio
FROM vendor_payloads WHERE endpoint = 'ratios' AND json_valid(body) AND json_type(body) = 'OBJECT'
"""

NORMALIZE_QUOTES_SQL = f"""
WITH q AS (
  SELECT payload_id, source, symbol AS requested, received_at, body FROM vendor_payloads
  WHERE endpoint = 'quote' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND ((source = 'SSI' AND json_type(body, '$.channel') = 'VARCHAR' AND json_extract_string(body, '$.channel') = 'securities')
         OR source = 'TCBS')
)
SELECT payload_id, source,
  CASE WHEN source = 'SSI' THEN CASE WHEN json_type(body, '$.data.sym') = 'VARCHAR' THEN json_extract_string(body, '$.data.sym') END
       ELSE upper(trim(requested)) END AS symbol,
  received_at AS timestamp,
  coalesce(CASE WHEN source = 'SSI' THEN {_body_lenient('$.data.op')} ELSE {_body_lenient('$.data.open')} END, 0) AS open_price,
  coalesce(CASE WHEN source = 'SSI' THEN {_body_lenient('$.data.hp')} ELSE {_body_lenient('$.data.high')} END, 0) AS high_price,
  coalesce(CASE WHEN source = 'SSI' THEN {_body_lenient('$.data.lp')} ELSE {_body_lenient('$.data.low')} END, 0) AS low_price,
  coalesce(CASE WHEN source = 'SSI' THEN {_body_lenient('$.data.cp')} ELSE {_body_lenient('$.data.close')} END, 0) AS close_price,
  coalesce(CAST(trunc(CASE WHEN source = 'SSI' THEN {_body_lenient('$.data.vol')} ELSE {_body_lenient('$.data.volume')} END) AS BIGINT), 0) AS volume,
  coalesce(CASE WHEN source = 'SSI' THEN {_body_lenient('$.data.val')} ELSE {_body_lenient('$.data.value')} END, 0) AS value
FROM q
"""

VENDOR_FAILOVER_SQL = f"""
WITH h AS (
  SELECT *, 'a' AS k FROM ({NORMALIZE_SSI_HISTORY_SQL})
  UNION ALL SELECT *, 'b' FROM ({NORMALIZE_VNDIRECT_HISTORY_SQL})
  UNION ALL SELECT *, 'c' FROM ({NORMALIZE_TCBS_HISTORY_SQL})
), r AS (
  SELECT h.*, p.received_at FROM h JOIN vendor_payloads p USING (payload_id)
), one AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY source, symbol, timestamp ORDER BY received_at DESC, payload_id DESC) = 1
), pick AS (SELECT symbol, min(k) AS k FROM one GROUP BY symbol)
SELECT symbol, timestamp, source, open_price, high_price, low_price, close_price, volume, value
FROM one JOIN pick USING (symbol, k)
"""

_VENDOR_ROWS = f"""
h AS (
  SELECT * FROM ({NORMALIZE_SSI_HISTORY_SQL})
  UNION ALL SELECT * FROM ({NORMALIZE_VNDIRECT_HISTORY_SQL})
  UNION ALL SELECT * FROM ({NORMALIZE_TCBS_HISTORY_SQL})
), one AS (
  SELECT h.* FROM h JOIN vendor_payloads p USING (payload_id)
  QUALIFY row_number() OVER (PARTITION BY h.source, h.symbol, h.timestamp ORDER BY p.received_at DESC, h.payload_id DESC) = 1
)"""

VENDOR_RECONCILE_SQL = f"""
WITH {_VENDOR_ROWS}, counts AS (
  SELECT symbol, source, count(*) AS n,
    CASE source WHEN 'SSI' THEN 0 WHEN 'VNDIRECT' THEN 1 WHEN 'TCBS' THEN 2 ELSE 3 END AS pr FROM one GROUP BY symbol, source
), base AS (
  SELECT symbol, source AS base_source, CAST(count(*) OVER (PARTITION BY symbol) AS INTEGER) AS total_sources_available
  FROM counts QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY n DESC, pr) = 1
), b AS (
  SELECT one.*, base.base_source, base.total_sources_available FROM one JOIN base
    ON one.symbol = base.symbol AND one.source = base.base_source
)
SELECT b.symbol, b.timestamp, b.base_source, b.open_price, b.high_price, b.low_price, b.close_price, b.volume,
  CAST(1 + count(o.source) AS INTEGER) AS data_sources,
  pow(0.8, count(*) FILTER (WHERE abs(o.close_price - b.close_price) > 0.02 * b.close_price)) AS source_consensus,
  b.total_sources_available
FROM b LEFT JOIN one o ON o.symbol = b.symbol AND o.timestamp = b.timestamp AND o.source <> b.base_source
GROUP BY b.symbol, b.timestamp, b.base_source, b.open_price, b.high_price, b.low_price, b.close_price, b.volume,
  b.total_sources_available
"""

SERIES_QUALITY_SQL = f"""
WITH s AS ({VENDOR_FAILOVER_SQL}), m AS (
  SELECT *, abs(close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY timestamp) - 1) > 0.10 AS mv FROM s
), a AS (
  SELECT symbol, count(*) AS rows,
    bool_or(timestamp IS NULL OR open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
            OR volume IS NULL OR value IS NULL) AS has_nulls,
    coalesce(bool_or(high_price < low_price OR open_price NOT BETWEEN low_price AND high_price
                     OR close_price NOT BETWEEN low_price AND high_price), false) AS invalid_ohlc,
    count(*) FILTER (WHERE volume = 0) > 0.10 * count(*) AS zero_volume,
    count(*) < 0.9 * (SELECT count(*) FROM generate_series(CAST(min(timestamp) AS DATE), CAST(max(timestamp) AS DATE), INTERVAL 1 DAY) g(d)
                       WHERE isodow(CAST(g.d AS DATE)) <= 5) AS missing_days,
    count(*) FILTER (WHERE coalesce(mv, false)) > 0.05 * count(*) AS extreme_moves
  FROM m GROUP BY symbol
), sc AS (
  SELECT *, (CASE WHEN has_nulls THEN 0.9 ELSE 1 END) * (CASE WHEN invalid_ohlc THEN 0.8 ELSE 1 END)
    * (CASE WHEN zero_volume THEN 0.9 ELSE 1 END) * (CASE WHEN missing_days THEN 0.8 ELSE 1 END)
    * (CASE WHEN extreme_moves THEN 0.95 ELSE 1 END) AS score FROM a
)
SELECT symbol, rows, CAST(score AS DOUBLE) AS score, CASE WHEN score > 0.7 THEN 'valid' ELSE 'poor_quality' END AS status,
  list_sort(list_filter(['has_nulls', 'invalid_ohlc', 'zero_volume', 'missing_days', 'extreme_moves'],
    lambda x, i: [has_nulls, invalid_ohlc, zero_volume, missing_days, extreme_moves][i])) AS issues
FROM sc
"""

NORMALIZE_COMPANY_SQL = f"""
SELECT payload_id, upper(trim(symbol)) AS symbol,
  CASE WHEN json_type(body, '$.companyName') = 'VARCHAR' THEN json_extract_string(body, '$.companyName') END AS company_name,
  CASE WHEN json_type(body, '$.industry') = 'VARCHAR' THEN json_extract_string(body, '$.industry') END AS industry,
  CASE WHEN json_type(body, '$.sector') = 'VARCHAR' THEN json_extract_string(body, '$.sector') END AS sector,
  {_body_lenient('$.marketCap')} AS market_cap, CAST(trunc({_body_lenient('$.sharesOutstanding')}) AS BIGINT) AS shares_outstanding,
  coalesce(CASE WHEN json_type(body, '$.exchange') = 'VARCHAR' THEN json_extract_string(body, '$.exchange') END, 'HOSE') AS exchange
FROM vendor_payloads WHERE endpoint = 'company' AND json_valid(body) AND json_type(body) = 'OBJECT'
"""

NORMALIZE_DIVIDENDS_SQL = f"""
WITH d AS (
  SELECT payload_id, source, upper(trim(symbol)) AS symbol, unnest(json_extract(body, '$.data[*]')) AS el
  FROM vendor_payloads WHERE endpoint = 'dividends' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.data') = 'ARRAY'
), t AS (
  SELECT *,
    CASE WHEN regexp_matches(json_extract_string(el, '$.exDate'), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND json_type(el, '$.exDate') = 'VARCHAR'
         THEN CAST(TRY_STRPTIME(json_extract_string(el, '$.exDate'), '%Y-%m-%d') AS DATE) END AS ex_date,
    CASE WHEN regexp_matches(json_extract_string(el, '$.recordDate'), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND json_type(el, '$.recordDate') = 'VARCHAR'
         THEN CAST(TRY_STRPTIME(json_extract_string(el, '$.recordDate'), '%Y-%m-%d') AS DATE) END AS record_date,
    CASE WHEN regexp_matches(json_extract_string(el, '$.paymentDate'), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND json_type(el, '$.paymentDate') = 'VARCHAR'
         THEN CAST(TRY_STRPTIME(json_extract_string(el, '$.paymentDate'), '%Y-%m-%d') AS DATE) END AS payment_date
  FROM d
)
SELECT payload_id, source, symbol, ex_date, record_date, payment_date, {_lenient_sql('$.cashDividend')} AS cash_dividend,
  {_lenient_sql('$.stockDividend')} AS share_dividend
FROM t WHERE ex_date IS NOT NULL
"""
