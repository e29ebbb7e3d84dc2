"""Technical indicators over each symbol's bar series.

Periods count bars, not days; frames are trailing and short frames at the
start of a series are used as they are. Every window here is partitioned by
symbol and ordered by timestamp, so all indicators of one select share a
single shuffle and sort. A daily series holds one row per trading day, so a
symbol's partition stays small however much history the lake holds.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake import market
from equilake.operators.cleanse import CLEAN_DAILY_BARS_SQL as _BARS


def series_window(key: str = "symbol", order: str = "timestamp"):
    return Window.partitionBy(key).orderBy(order)


def trailing(n: int, key: str = "symbol", order: str = "timestamp"):
    """The current bar and up to n-1 preceding bars of the same symbol."""
    return series_window(key, order).rowsBetween(-(n - 1), Window.currentRow)


def prev(col: str, n: int = 1) -> Column:
    return F.lag(col, n).over(series_window())


def guarded_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or zero (ANSI-safe)."""
    return F.when(den != 0, num / den)


# --- moving averages -------------------------------------------------------

SMA_PERIODS = (5, 10, 20, 50, 200)


def moving_averages(bars: DataFrame) -> DataFrame:
    """SMAs, the simple-average ema_12/ema_26 columns and MACD with a 9-bar signal."""
    out = bars.withColumns(
        {f"sma_{n}": F.avg("close").over(trailing(n)) for n in SMA_PERIODS}
        | {"ema_12": F.avg("close").over(trailing(12)), "ema_26": F.avg("close").over(trailing(26))}
    )
    out = out.withColumn("macd", F.col("ema_12") - F.col("ema_26"))
    out = out.withColumn("macd_signal", F.avg("macd").over(trailing(9)))
    return out.withColumn("macd_histogram", F.col("macd") - F.col("macd_signal"))


# --- recursive EMA -----------------------------------------------------------


EMA_SCHEMA = (
    "symbol string, timestamp timestamp_ntz, ema_12 double, ema_26 double, macd double, "
    "macd_signal double, macd_histogram double"
)


def ema_recursive(bars: DataFrame) -> DataFrame:
    """Exact exponential averages (alpha = 2/(n+1), seeded with the first close).

    The recursion is not a window aggregate, so each symbol's series runs
    through one Arrow batch of ``applyInPandas``; only symbol, timestamp and
    close cross into Python, and the series is sorted there, so the result
    does not depend on how bars are partitioned.
    """

    # Defined inside so the function ships to Python workers by value,
    # without requiring this package to be installed on every executor.
    def ewm(values, span):
        return pd.Series(values).ewm(span=span, adjust=False).mean().to_numpy()

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp", kind="mergesort")
        close = pdf["close"].to_numpy(dtype="float64")
        e12, e26 = ewm(close, 12), ewm(close, 26)
        macd = e12 - e26
        signal = ewm(macd, 9)
        return pd.DataFrame(
            {
                "symbol": pdf["symbol"].to_numpy(),
                "timestamp": pdf["timestamp"].to_numpy(),
                "ema_12": e12,
                "ema_26": e26,
                "macd": macd,
                "macd_signal": signal,
                "macd_histogram": macd - signal,
            }
        )

    return bars.select("symbol", "timestamp", "close").groupBy("symbol").applyInPandas(
        per_symbol, EMA_SCHEMA
    )


# --- oscillators -------------------------------------------------------------


def rsi(bars: DataFrame, period: int = 14) -> DataFrame:
    """RSI from simple means of gains and losses; no losses gives rs = 100."""
    change = F.coalesce(F.col("close") - prev("close"), F.lit(0.0))
    out = bars.withColumn("_chg", change).withColumns(
        {
            "_gain": F.when(F.col("_chg") > 0, F.col("_chg")).otherwise(0.0),
            "_loss": F.when(F.col("_chg") < 0, -F.col("_chg")).otherwise(0.0),
        }
    )
    out = out.withColumns(
        {
            "avg_gain": F.avg("_gain").over(trailing(period)),
            "avg_loss": F.avg("_loss").over(trailing(period)),
        }
    )
    rs = F.when(F.col("avg_loss") == 0, F.lit(100.0)).otherwise(F.col("avg_gain") / F.col("avg_loss"))
    return out.withColumn(f"rsi_{period}", 100.0 - 100.0 / (1.0 + rs)).drop("_chg", "_gain", "_loss")


def bollinger_bands(bars: DataFrame, period: int = 20, k: float = 2.0) -> DataFrame:
    w = trailing(period)
    out = bars.withColumns(
        {"bb_middle": F.avg("close").over(w), "_sd": F.stddev_samp("close").over(w)}
    )
    out = out.withColumns(
        {
            "bb_upper": F.col("bb_middle") + k * F.col("_sd"),
            "bb_lower": F.col("bb_middle") - k * F.col("_sd"),
        }
    )
    band = F.col("bb_upper") - F.col("bb_lower")
    return out.withColumns(
        {
            "bb_width": guarded_div(band, F.col("bb_middle")),
            "bb_position": F.coalesce(guarded_div(F.col("close") - F.col("bb_lower"), band), F.lit(0.5)),
        }
    ).drop("_sd")


def stochastic(bars: DataFrame, k_period: int = 14, d_period: int = 3) -> DataFrame:
    w = trailing(k_period)
    lo, hi = F.min("low").over(w), F.max("high").over(w)
    out = bars.withColumns({"_lo": lo, "_hi": hi})
    out = out.withColumn(
        "stoch_k",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(50.0)).otherwise(
            100.0 * (F.col("close") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
        ),
    )
    return out.withColumn("stoch_d", F.avg("stoch_k").over(trailing(d_period))).drop("_lo", "_hi")


def average_true_range(bars: DataFrame, period: int = 14) -> DataFrame:
    pc = prev("close")
    tr = F.when(
        pc.isNotNull(),
        F.greatest(
            F.col("high") - F.col("low"), F.abs(F.col("high") - pc), F.abs(F.col("low") - pc)
        ),
    )
    out = bars.withColumn("true_range", tr)
    return out.withColumn(f"atr_{period}", F.avg("true_range").over(trailing(period)))


def volume_indicators(bars: DataFrame, period: int = 20) -> DataFrame:
    """Mean volume, volume ratio and on-balance volume.

    The running sum starts at zero or, where a series goes on from an earlier run, at the first bar's
    ``known_on_balance_volume``.
    """
    pc = prev("close")
    signed = (
        F.when(F.col("close") > pc, F.col("volume"))
        .when(F.col("close") < pc, -F.col("volume"))
        .otherwise(F.lit(0))
    )
    if "known_on_balance_volume" in bars.columns:
        signed = F.when(pc.isNull(), F.coalesce("known_on_balance_volume", F.lit(0.0))).otherwise(signed)
    out = bars.withColumns(
        {
            "volume_sma_20": F.avg("volume").over(trailing(period)),
            "_signed": signed.cast("double"),
        }
    )
    running = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumns(
        {
            "volume_ratio": F.when(
                F.col("volume_sma_20") > 0, F.col("volume") / F.col("volume_sma_20")
            ).otherwise(F.lit(1.0)),
            "on_balance_volume": F.sum("_signed").over(running),
        }
    ).drop("_signed")


RETURN_PERIODS = (1, 5, 21, 63, 252)
VOLATILITY_PERIODS = (10, 30, 60)


def returns(bars: DataFrame, periods=RETURN_PERIODS) -> DataFrame:
    """returns_n = close / close n bars earlier - 1 (NULL with fewer bars)."""
    return bars.withColumns(
        {f"returns_{n}d": guarded_div(F.col("close"), prev("close", n)) - 1.0 for n in periods}
    )


def returns_volatility(bars: DataFrame) -> DataFrame:
    """Returns over 1..252 bars and annualized volatility of daily returns."""
    out = returns(bars)
    scale = math.sqrt(market.TRADING_DAYS)
    return out.withColumns(
        {
            f"volatility_{n}d": F.stddev_samp("returns_1d").over(trailing(n)) * scale
            for n in VOLATILITY_PERIODS
        }
    )


def money_flow_index(bars: DataFrame, period: int = 14) -> DataFrame:
    typical = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    out = bars.withColumn("_tp", typical)
    out = out.withColumns(
        {"_ptp": prev("_tp"), "_flow": F.col("_tp") * F.col("volume")}
    )
    w = trailing(period)
    out = out.withColumns(
        {
            "_up": F.sum(F.when(F.col("_tp") > F.col("_ptp"), F.col("_flow")).otherwise(0.0)).over(w),
            "_down": F.sum(F.when(F.col("_tp") < F.col("_ptp"), F.col("_flow")).otherwise(0.0)).over(w),
        }
    )
    total = F.col("_up") + F.col("_down")
    return out.withColumn(
        "money_flow_index",
        F.when(total == 0, F.lit(50.0)).otherwise(100.0 * F.col("_up") / total),
    ).drop("_tp", "_ptp", "_flow", "_up", "_down")


def max_drawdown(bars: DataFrame, period: int = 60) -> DataFrame:
    """Worst fall from a running peak, both inside the trailing window.

    The window's closes are folded in order with ``aggregate``: the state is
    (peak so far, worst drawdown so far), so each row costs its frame width.
    """
    closes = F.collect_list("close").over(trailing(period))
    folded = F.aggregate(
        closes,
        F.struct(F.lit(None).cast("double").alias("peak"), F.lit(0.0).alias("mdd")),
        lambda acc, x: F.struct(
            F.greatest(F.coalesce(acc["peak"], x), x).alias("peak"),
            F.least(acc["mdd"], x / F.greatest(F.coalesce(acc["peak"], x), x) - 1.0).alias("mdd"),
        ),
        lambda acc: acc["mdd"],
    )
    return bars.withColumn(f"max_drawdown_{period}d", folded)


def price_change(bars: DataFrame) -> DataFrame:
    """Previous close, change, change as a fraction and the daily price band."""
    pc = prev("close")
    out = bars.withColumn("prev_close", pc)
    return out.withColumns(
        {
            "price_change": F.col("close") - F.col("prev_close"),
            "price_change_pct": F.when(
                F.col("prev_close") > 0, (F.col("close") - F.col("prev_close")) / F.col("prev_close")
            ).otherwise(F.lit(0.0)),
            "price_limit_up": F.col("prev_close") * market.PRICE_LIMIT_UP,
            "price_limit_down": F.col("prev_close") * market.PRICE_LIMIT_DOWN,
        }
    )


# --- reference SQL (DuckDB) over the bronze_prices table ----------------------

_W = "PARTITION BY symbol ORDER BY timestamp"


def _frame(n: int) -> str:
    return f"({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


MOVING_AVERAGES_SQL = f"""
WITH bars AS ({_BARS}), a AS (
  SELECT symbol, timestamp,
    avg(close) OVER {_frame(5)} AS sma_5, avg(close) OVER {_frame(10)} AS sma_10,
    avg(close) OVER {_frame(20)} AS sma_20, avg(close) OVER {_frame(50)} AS sma_50,
    avg(close) OVER {_frame(200)} AS sma_200,
    avg(close) OVER {_frame(12)} AS ema_12, avg(close) OVER {_frame(26)} AS ema_26
  FROM bars
), b AS (SELECT *, ema_12 - ema_26 AS macd FROM a)
SELECT *, avg(macd) OVER {_frame(9)} AS macd_signal,
       macd - avg(macd) OVER {_frame(9)} AS macd_histogram
FROM b
"""

RSI_SQL = f"""
WITH bars AS ({_BARS}), c AS (
  SELECT symbol, timestamp, coalesce(close - lag(close) OVER ({_W}), 0) AS chg FROM bars
), g AS (
  SELECT symbol, timestamp,
    avg(CASE WHEN chg > 0 THEN chg ELSE 0 END) OVER {_frame(14)} AS avg_gain,
    avg(CASE WHEN chg < 0 THEN -chg ELSE 0 END) OVER {_frame(14)} AS avg_loss
  FROM c
)
SELECT symbol, timestamp, avg_gain, avg_loss,
  100 - 100 / (1 + CASE WHEN avg_loss = 0 THEN 100 ELSE avg_gain / avg_loss END) AS rsi_14
FROM g
"""

BOLLINGER_BANDS_SQL = f"""
WITH bars AS ({_BARS}), s AS (
  SELECT symbol, timestamp, close, avg(close) OVER {_frame(20)} AS m, stddev_samp(close) OVER {_frame(20)} AS sd
  FROM bars
), b AS (SELECT *, m + 2 * sd AS up, m - 2 * sd AS lo FROM s)
SELECT symbol, timestamp, m AS bb_middle, up AS bb_upper, lo AS bb_lower,
  CASE WHEN m <> 0 THEN (up - lo) / m END AS bb_width,
  CASE WHEN up IS NULL OR up = lo THEN 0.5 ELSE (close - lo) / (up - lo) END AS bb_position
FROM b
"""

STOCHASTIC_OSCILLATOR_SQL = f"""
WITH bars AS ({_BARS}), s AS (
  SELECT symbol, timestamp, close, min(low) OVER {_frame(14)} AS lo, max(high) OVER {_frame(14)} AS hi FROM bars
), k AS (
  SELECT symbol, timestamp, CASE WHEN hi = lo THEN 50.0 ELSE 100 * (close - lo) / (hi - lo) END AS stoch_k FROM s
)
SELECT symbol, timestamp, stoch_k, avg(stoch_k) OVER {_frame(3)} AS stoch_d FROM k
"""

AVERAGE_TRUE_RANGE_SQL = f"""
WITH bars AS ({_BARS}), p AS (
  SELECT symbol, timestamp, high, low, lag(close) OVER ({_W}) AS pc FROM bars
), t AS (
  SELECT symbol, timestamp,
    CASE WHEN pc IS NOT NULL THEN greatest(high - low, abs(high - pc), abs(low - pc)) END AS true_range
  FROM p
)
SELECT symbol, timestamp, true_range, avg(true_range) OVER {_frame(14)} AS atr_14 FROM t
"""

VOLUME_INDICATORS_SQL = f"""
WITH bars AS ({_BARS}), p AS (
  SELECT symbol, timestamp, volume, avg(volume) OVER {_frame(20)} AS volume_sma_20,
    CASE WHEN close > lag(close) OVER ({_W}) THEN volume
         WHEN close < lag(close) OVER ({_W}) THEN -volume ELSE 0 END AS signed
  FROM bars
)
SELECT symbol, timestamp, volume_sma_20,
  CASE WHEN volume_sma_20 > 0 THEN volume / volume_sma_20 ELSE 1.0 END AS volume_ratio,
  CAST(sum(signed) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS on_balance_volume
FROM p
"""

RETURNS_VOLATILITY_SQL = f"""
WITH bars AS ({_BARS}), r AS (
  SELECT symbol, timestamp,
    close / lag(close, 1) OVER ({_W}) - 1 AS returns_1d,
    close / lag(close, 5) OVER ({_W}) - 1 AS returns_5d,
    close / lag(close, 21) OVER ({_W}) - 1 AS returns_21d,
    close / lag(close, 63) OVER ({_W}) - 1 AS returns_63d,
    close / lag(close, 252) OVER ({_W}) - 1 AS returns_252d
  FROM bars
)
SELECT *, stddev_samp(returns_1d) OVER {_frame(10)} * sqrt(252) AS volatility_10d,
  stddev_samp(returns_1d) OVER {_frame(30)} * sqrt(252) AS volatility_30d,
  stddev_samp(returns_1d) OVER {_frame(60)} * sqrt(252) AS volatility_60d
FROM r
"""

MONEY_FLOW_INDEX_SQL = f"""
WITH bars AS ({_BARS}), t AS (
  SELECT symbol, timestamp, volume, (high + low + close) / 3 AS tp FROM bars
), f AS (
  SELECT symbol, timestamp, tp * volume AS flow, tp, lag(tp) OVER ({_W}) AS ptp FROM t
), s AS (
  SELECT symbol, timestamp,
    sum(CASE WHEN tp > ptp THEN flow ELSE 0 END) OVER {_frame(14)} AS up,
    sum(CASE WHEN tp < ptp THEN flow ELSE 0 END) OVER {_frame(14)} AS down
  FROM f
)
SELECT symbol, timestamp, CASE WHEN up + down = 0 THEN 50.0 ELSE 100 * up / (up + down) END AS money_flow_index FROM s
"""

SILVER_DERIVED_FIELDS_SQL = f"""
WITH bars AS ({_BARS}), p AS (SELECT *, lag(close) OVER ({_W}) AS prev_close FROM bars)
SELECT symbol, timestamp, prev_close, close - prev_close AS price_change,
  CASE WHEN prev_close > 0 THEN (close - prev_close) / prev_close ELSE 0.0 END AS price_change_pct,
  prev_close * 1.07 AS price_limit_up, prev_close * 0.93 AS price_limit_down,
  CASE WHEN volume > 0 THEN (high + low + close) / 3 ELSE close END AS vwap,
  ask_price - bid_price AS bid_ask_spread,
  CASE WHEN close <> 0 THEN (ask_price - bid_price) / close END AS bid_ask_spread_pct
FROM p
"""

PRICE_LIMIT_BREACHES_SQL = f"""
WITH bars AS ({_BARS}), p AS (SELECT *, lag(close) OVER ({_W}) AS prev_close FROM bars)
SELECT symbol, timestamp, prev_close, close, close / prev_close - 1 AS change_pct
FROM p WHERE prev_close IS NOT NULL AND (close > prev_close * 1.07 OR close < prev_close * 0.93)
"""

LATEST_BAR_SQL = f"""
WITH bars AS ({_BARS})
SELECT symbol, trade_date, open, high, low, close, volume, value, source FROM bars
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) = 1
"""

SYMBOL_STATISTICS_SQL = f"""
WITH bars AS ({_BARS})
SELECT symbol, count(*) AS bars, min(trade_date) AS first_date, max(trade_date) AS last_date,
  arg_min(close, timestamp) AS first_close, arg_max(close, timestamp) AS last_close,
  min(close) AS min_close, max(close) AS max_close, avg(close) AS avg_close,
  arg_max(close, timestamp) / arg_min(close, timestamp) - 1 AS period_return,
  avg(volume) AS avg_volume, sum(value) AS total_value
FROM bars GROUP BY symbol
"""

TOP_MOVERS_SQL = f"""
WITH bars AS ({_BARS}), c AS (
  SELECT *, close / lag(close) OVER ({_W}) - 1 AS change FROM bars
), m AS (
  SELECT trade_date, 'volume' AS criterion, symbol, CAST(volume AS DOUBLE) AS metric, -CAST(volume AS DOUBLE) AS k FROM c
  UNION ALL SELECT trade_date, 'value', symbol, value, -value FROM c WHERE value IS NOT NULL AND isfinite(value)
  UNION ALL SELECT trade_date, 'gain', symbol, change, -change FROM c WHERE change IS NOT NULL
  UNION ALL SELECT trade_date, 'loss', symbol, change, change FROM c WHERE change IS NOT NULL
), r AS (
  SELECT trade_date, criterion, CAST(row_number() OVER (PARTITION BY trade_date, criterion ORDER BY k, symbol) AS INTEGER) AS rank,
    symbol, metric FROM m
)
SELECT * FROM r WHERE rank <= 10
"""

ROW_QUALITY_SCORES_SQL = f"""
WITH bars AS ({_BARS}), s AS (
  SELECT trade_date,
    ((open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (volume IS NOT NULL)::INT) / 4.0 AS c,
    CASE WHEN open BETWEEN low AND high AND close BETWEEN low AND high THEN 1.0 ELSE 0.5 END AS a,
    CASE WHEN source IN ('SSI', 'VNDIRECT') THEN 1.0 WHEN source = 'TCBS' THEN 0.9 ELSE 0.7 END AS r
  FROM bars
)
SELECT trade_date, count(*) AS rows, avg(c) AS avg_completeness, avg(a) AS avg_accuracy, avg(r) AS avg_reliability,
  CAST(round(CAST(0.4 * avg(c) + 0.4 * avg(a) + 0.2 * avg(r) AS DECIMAL(20, 10)), 3) AS DOUBLE) AS quality_score
FROM s GROUP BY trade_date
"""

CLASSIFY_SYMBOLS_SQL = f"""
WITH bars AS ({_BARS}), s AS (SELECT DISTINCT symbol FROM bars)
SELECT s.symbol,
  CASE WHEN upper(trim(l.exchange)) IN ('HOSE', 'HNX', 'UPCOM') THEN upper(trim(l.exchange))
       WHEN coalesce(l.is_index_member, false) THEN 'HOSE' ELSE 'HNX' END AS exchange,
  coalesce(l.sector, 'Other') AS sector, coalesce(l.industry, l.sector, 'Other') AS industry,
  coalesce(l.market_cap_category, 'SMALL') AS market_cap_category,
  coalesce(l.is_index_member, false) AS is_index_member, l.symbol IS NOT NULL AS listed
FROM s LEFT JOIN listings l ON l.symbol = s.symbol
"""

MARKET_STRUCTURE_WEIGHTS_SQL = f"""
WITH bars AS ({_BARS}), b AS (
  SELECT bars.symbol, timestamp, trade_date, close * CAST(coalesce(l.shares_outstanding, 1000000) AS DOUBLE) AS market_cap,
    coalesce(l.is_index_member, false) AS member
  FROM bars LEFT JOIN listings l ON l.symbol = bars.symbol
), t AS (SELECT trade_date, sum(market_cap) AS total FROM b WHERE member GROUP BY trade_date)
SELECT symbol, timestamp, market_cap, market_cap AS enterprise_value, 0.7 * market_cap AS free_float_market_cap,
  CASE WHEN member AND total > 0 THEN market_cap / total ELSE 0.0 END AS index_weight
FROM b LEFT JOIN t USING (trade_date)
"""

CALENDAR_GAPS_SQL = f"""
WITH bars AS ({_BARS}), span AS (SELECT symbol, min(trade_date) AS s, max(trade_date) AS e FROM bars GROUP BY symbol),
expected AS (
  SELECT symbol, CAST(d AS DATE) AS missing_date FROM span, LATERAL (SELECT unnest(generate_series(s, e, INTERVAL 1 DAY)) AS d)
  WHERE isodow(CAST(d AS DATE)) <= 5
), flagged AS (
  SELECT x.symbol, x.missing_date, b.symbol IS NOT NULL AS present
  FROM expected x LEFT JOIN bars b ON b.symbol = x.symbol AND b.trade_date = x.missing_date
), counts AS (SELECT symbol, count(*) AS expected_days, count(*) FILTER (WHERE present) AS present_days FROM flagged GROUP BY symbol)
SELECT f.symbol, f.missing_date, c.expected_days, c.present_days FROM flagged f JOIN counts c USING (symbol) WHERE NOT f.present
"""

HISTORICAL_VAR_SQL = f"""
WITH bars AS ({_BARS}), r AS (
  SELECT symbol, timestamp, close / lag(close) OVER ({_W}) - 1 AS ret,
    row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS age,
    max(timestamp) OVER (PARTITION BY symbol) AS as_of
  FROM bars
)
SELECT symbol, any_value(as_of) AS as_of, count(*) AS observations,
  quantile_cont(ret, 0.05) AS var_95, quantile_cont(ret, 0.01) AS var_99, avg(ret) AS mean_return,
  stddev_samp(ret) AS stddev_return
FROM r WHERE age <= 252 AND ret IS NOT NULL GROUP BY symbol
"""

FLAG_ANOMALIES_SQL = f"""
WITH bars AS ({_BARS}), p AS (
  SELECT symbol, timestamp, volume, lag(close) OVER ({_W}) AS pc, close, avg(volume) OVER {_frame(20)} AS volume_sma_20 FROM bars
), f AS (
  SELECT *, CASE WHEN pc > 0 THEN (close - pc) / pc ELSE 0.0 END AS price_change_pct FROM p
)
SELECT symbol, timestamp, abs(price_change_pct) > 0.15 AS big_move, volume < 100 AS low_volume,
  coalesce(volume > 10 * volume_sma_20, false) AS volume_spike, price_change_pct, volume, volume_sma_20
FROM f WHERE abs(price_change_pct) > 0.15 OR volume < 100 OR coalesce(volume > 10 * volume_sma_20, false)
"""

TOP_PERFORMERS_SQL = f"""
WITH bars AS ({_BARS}), f AS (
  SELECT symbol, timestamp, trade_date, close,
    close / lag(close, 21) OVER ({_W}) - 1 AS returns_21d,
    avg(close) OVER {_frame(20)} AS sma_20,
    coalesce(close - lag(close) OVER ({_W}), 0) AS chg,
    close / lag(close, 1) OVER ({_W}) - 1 AS r1
  FROM bars
), g AS (
  SELECT *, avg(CASE WHEN chg > 0 THEN chg ELSE 0 END) OVER {_frame(14)} AS ag,
    avg(CASE WHEN chg < 0 THEN -chg ELSE 0 END) OVER {_frame(14)} AS al,
    stddev_samp(r1) OVER {_frame(30)} * sqrt(252) AS volatility_30d
  FROM f
), c AS (
  SELECT *, 100 - 100 / (1 + CASE WHEN al = 0 THEN 100 ELSE ag / al END) AS rsi_14 FROM g
  WHERE trade_date = (SELECT max(trade_date) FROM bars) AND returns_21d IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY returns_21d DESC, symbol) AS INTEGER) AS rank, symbol, trade_date, close,
  returns_21d, sma_20, rsi_14, volatility_30d
FROM c ORDER BY returns_21d DESC, symbol LIMIT 10
"""

CROSS_SOURCE_CONSISTENCY_SQL = """
WITH v AS (
  SELECT upper(trim(symbol)) AS symbol, data_timestamp, source, ingestion_timestamp, sequence_id, close_price AS c,
    CASE WHEN (NOT isfinite(open_price) AND NOT isinf(open_price)) OR open_price <= 0 THEN NULL ELSE open_price END AS o,
    CASE WHEN (NOT isfinite(high_price) AND NOT isinf(high_price)) OR high_price <= 0 THEN NULL ELSE high_price END AS h,
    CASE WHEN (NOT isfinite(low_price) AND NOT isinf(low_price)) OR low_price <= 0 THEN NULL ELSE low_price END AS l,
    CASE WHEN volume IS NULL OR volume < 0 THEN 0 ELSE volume END AS volume, value, bid_price, ask_price
  FROM bronze_prices
  WHERE is_valid AND close_price IS NOT NULL AND NOT (NOT isfinite(close_price) AND NOT isinf(close_price))
        AND close_price > 0
), f AS (
  SELECT *, coalesce(o, c) AS open, CASE WHEN h IS NULL OR h < c THEN c ELSE h END AS high,
    CASE WHEN l IS NULL OR l > c THEN c ELSE l END AS low
  FROM v
), latest AS (
  SELECT * FROM f
  QUALIFY row_number() OVER (PARTITION BY source, symbol, data_timestamp
                             ORDER BY ingestion_timestamp DESC, sequence_id DESC NULLS LAST, open DESC, high DESC,
                                      low DESC, c DESC, volume DESC, value DESC NULLS LAST,
                                      bid_price DESC NULLS LAST, ask_price DESC NULLS LAST) = 1
), a AS (
  SELECT symbol, data_timestamp, CAST(count(*) AS INTEGER) AS sources, min(c) AS min_c, max(c) AS max_c,
    min(volume) AS min_v, max(volume) AS max_v
  FROM latest GROUP BY symbol, data_timestamp HAVING count(*) >= 2
)
SELECT symbol, data_timestamp AS timestamp, sources, (max_c - min_c) / min_c AS price_spread,
  CASE WHEN min_v <> 0 THEN (max_v - min_v) / min_v END AS volume_spread,
  (max_c - min_c) / min_c > 0.02 AS price_inconsistent,
  coalesce(CASE WHEN min_v <> 0 THEN (max_v - min_v) / min_v END > 0.05, false) AS volume_inconsistent
FROM a
"""

SILVER_QUALITY_REPORT_SQL = f"""
WITH bars AS ({_BARS}), s AS (
  SELECT symbol, timestamp,
    ((open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (volume IS NOT NULL)::INT) / 4.0 AS c,
    CASE WHEN open BETWEEN low AND high AND close BETWEEN low AND high THEN 1.0 ELSE 0.5 END AS a,
    CASE WHEN source IN ('SSI', 'VNDIRECT') THEN 1.0 WHEN source = 'TCBS' THEN 0.9 ELSE 0.7 END AS r
  FROM bars
)
SELECT count(*) AS total_rows, count(DISTINCT symbol) AS distinct_symbols, avg(c) AS avg_completeness,
  avg(a) AS avg_accuracy, avg(r) AS avg_reliability, min(c) AS min_completeness, max(c) AS max_completeness,
  min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM s
"""

TOP_SYMBOLS_BY_ROWS_SQL = f"""
WITH bars AS ({_BARS}), s AS (
  SELECT symbol, count(*) AS bars,
    avg(((open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (volume IS NOT NULL)::INT) / 4.0) AS avg_completeness
  FROM bars GROUP BY symbol
)
SELECT CAST(row_number() OVER (ORDER BY bars DESC, symbol) AS INTEGER) AS rank, symbol, bars, avg_completeness
FROM s ORDER BY bars DESC, symbol LIMIT 10
"""

SECTOR_RELATIVE_STRENGTH_SQL = f"""
WITH bars AS ({_BARS}), r AS (
  SELECT b.symbol, timestamp, trade_date, coalesce(l.sector, 'Other') AS sector,
    close / lag(close, 21) OVER (PARTITION BY b.symbol ORDER BY timestamp) - 1 AS r21
  FROM bars b LEFT JOIN listings l ON l.symbol = b.symbol
), m AS (SELECT sector, trade_date, avg(r21) AS sector_mean_return_21d FROM r GROUP BY sector, trade_date)
SELECT symbol, timestamp, sector, sector_mean_return_21d,
  CASE WHEN r21 IS NOT NULL AND 1 + sector_mean_return_21d <> 0 THEN (1 + r21) / (1 + sector_mean_return_21d) END
    AS sector_relative_strength
FROM r LEFT JOIN m USING (sector, trade_date)
"""

SELECT_UNIVERSE_SQL = f"""
WITH bars AS ({_BARS})
SELECT * FROM bars WHERE trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND symbol IN (SELECT symbol FROM listings WHERE is_index_member)
"""

INDEX_DAILY_SUMMARY_SQL = """
WITH j AS (
  SELECT p.symbol, l.company_name, p.date, p.close_price, p.volume,
    coalesce(lag(p.close_price) OVER (PARTITION BY p.symbol ORDER BY p.date), p.close_price) AS prev_close
  FROM daily_prices p JOIN listings l ON l.symbol = p.symbol AND l.is_index_member
)
SELECT symbol, company_name, date, close_price, volume, CAST(prev_close AS DECIMAL(15, 2)) AS prev_close,
  CAST(CASE WHEN prev_close <> 0 THEN round((close_price - prev_close) / prev_close * 100, 2) ELSE 0 END AS DECIMAL(10, 2))
    AS change_pct
FROM j
"""

COMPOSITE_SCORES_SQL = f"""
WITH bars AS ({_BARS}), r AS (
  SELECT symbol, timestamp, close, volume, open, high, low, source,
    close / lag(close, 1) OVER ({_W}) - 1 AS r1, close / lag(close, 21) OVER ({_W}) - 1 AS r21,
    close / lag(close, 63) OVER ({_W}) - 1 AS r63, close / lag(close, 126) OVER ({_W}) - 1 AS r126,
    close / lag(close, 252) OVER ({_W}) - 1 AS r252, avg(volume) OVER {_frame(20)} AS vsma
  FROM bars
), v AS (
  SELECT *, stddev_samp(r1) OVER {_frame(30)} * sqrt(252) AS vol30, stddev_samp(r1) OVER {_frame(60)} * sqrt(252) AS vol60,
    CASE WHEN vsma > 0 THEN volume / vsma ELSE 1.0 END AS ratio
  FROM r
)
SELECT symbol, timestamp, coalesce(100 * r21, 0.0) AS momentum_score_1m, coalesce(100 * r63, 0.0) AS momentum_score_3m,
  coalesce(100 * r126, 0.0) AS momentum_score_6m, coalesce(100 * r252, 0.0) AS momentum_score_12m,
  coalesce(CASE WHEN vol60 <> 0 THEN r63 / vol60 END, 0.0) AS sharpe_ratio_60d,
  0.4 * (((open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (volume IS NOT NULL)::INT) / 4.0)
    + 0.4 * CASE WHEN open BETWEEN low AND high AND close BETWEEN low AND high THEN 1.0 ELSE 0.5 END
    + 0.2 * CASE WHEN source IN ('SSI', 'VNDIRECT') THEN 1.0 WHEN source = 'TCBS' THEN 0.9 ELSE 0.7 END AS quality_score,
  CASE WHEN ratio > 1.5 THEN 1.0 WHEN ratio > 1.0 THEN 0.8 WHEN ratio > 0.5 THEN 0.6 ELSE 0.3 END AS liquidity_score,
  CASE WHEN vol30 < 0.2 THEN 1.0 WHEN vol30 < 0.4 THEN 0.8 WHEN vol30 < 0.6 THEN 0.6 ELSE 0.3 END AS volatility_score
FROM v
"""

INDEX_CORRELATION_BETA_SQL = f"""
WITH bars AS ({_BARS}), r AS (
  SELECT symbol, timestamp, trade_date, close / lag(close) OVER ({_W}) - 1 AS r1 FROM bars
), idx AS (
  SELECT trade_date, avg(r1) AS index_return FROM r
  WHERE r1 IS NOT NULL AND symbol IN (SELECT symbol FROM listings WHERE is_index_member) GROUP BY trade_date
), j AS (
  SELECT r.symbol, r.timestamp, i.index_return,
    CASE WHEN r.r1 IS NOT NULL AND i.index_return IS NOT NULL THEN r.r1 END AS x,
    CASE WHEN r.r1 IS NOT NULL AND i.index_return IS NOT NULL THEN i.index_return END AS y
  FROM r LEFT JOIN idx i USING (trade_date)
), s AS (
  SELECT symbol, timestamp, index_return,
    count(x) OVER {_frame(30)} AS n30, covar_samp(x, y) OVER {_frame(30)} AS c30,
    var_samp(x) OVER {_frame(30)} AS vx30, var_samp(y) OVER {_frame(30)} AS vy30,
    count(x) OVER {_frame(60)} AS n60, covar_samp(x, y) OVER {_frame(60)} AS c60, var_samp(y) OVER {_frame(60)} AS vy60,
    count(x) OVER {_frame(252)} AS n252, covar_samp(x, y) OVER {_frame(252)} AS c252,
    var_samp(y) OVER {_frame(252)} AS vy252
  FROM j
)
SELECT symbol, timestamp, index_return,
  CASE WHEN n30 >= 2 AND vx30 > 0 AND vy30 > 0 THEN c30 / sqrt(vx30 * vy30) END AS index_correlation_30d,
  CASE WHEN n60 >= 2 AND vy60 > 0 THEN c60 / vy60 END AS beta_60d,
  CASE WHEN n252 >= 2 AND vy252 > 0 THEN c252 / vy252 END AS beta_252d
FROM s
"""

ADJUST_PRICES_SQL = f"""
WITH bars AS ({_BARS}), d AS (
  SELECT payload_id, received_at, upper(trim(symbol)) AS symbol, unnest(json_extract(body, '$.data[*]')) AS el
  FROM vendor_payloads WHERE endpoint = 'dividends' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.data') = 'ARRAY'
), ev AS (
  SELECT symbol, CAST(TRY_STRPTIME(json_extract_string(el, '$.exDate'), '%Y-%m-%d') AS DATE) AS ex_date,
    coalesce(TRY_CAST(json_extract(el, '$.cashDividend') AS DOUBLE), 0) AS cash,
    coalesce(TRY_CAST(json_extract(el, '$.stockDividend') AS DOUBLE), 0) AS shares, received_at, payload_id
  FROM d WHERE json_type(el, '$.exDate') = 'VARCHAR'
    AND regexp_matches(json_extract_string(el, '$.exDate'), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
), e AS (
  SELECT symbol, ex_date, cash, shares FROM ev WHERE ex_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ex_date ORDER BY received_at DESC, payload_id DESC) = 1
), f AS (
  SELECT e.*, (SELECT arg_max(b.close, b.trade_date) FROM bars b WHERE b.symbol = e.symbol AND b.trade_date < e.ex_date) AS p
  FROM e
), fac AS (
  SELECT symbol, ex_date, CASE WHEN p IS NOT NULL AND p > cash THEN ((p - cash) / p) / (1 + shares) ELSE 1.0 END AS factor,
    1 + shares AS vfactor
  FROM f
), adj AS (
  SELECT b.symbol, b.timestamp, b.open, b.high, b.low, b.close, b.volume,
    coalesce(product(fac.factor), 1.0) AS F, coalesce(product(fac.vfactor), 1.0) AS VF
  FROM bars b LEFT JOIN fac ON fac.symbol = b.symbol AND fac.ex_date > b.trade_date
  GROUP BY ALL
)
SELECT symbol, timestamp, open * F AS adj_open, high * F AS adj_high, low * F AS adj_low, close * F AS adj_close,
  CAST(round(volume * VF) AS BIGINT) AS adj_volume, F AS adjustment_factor
FROM adj
"""

ANALYTICS_SUMMARY_SQL = f"""
WITH bars AS ({_BARS}), f AS (
  SELECT b.*, close / lag(close, 21) OVER (PARTITION BY b.symbol ORDER BY timestamp) - 1 AS r21,
    close / lag(close, 1) OVER (PARTITION BY b.symbol ORDER BY timestamp) - 1 AS r1,
    close * CAST(coalesce(l.shares_outstanding, 1000000) AS DOUBLE) AS cap, coalesce(l.is_index_member, false) AS member
  FROM bars b LEFT JOIN listings l ON l.symbol = b.symbol
), g AS (
  SELECT *, stddev_samp(r1) OVER (PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt(252) AS vol30,
    0.4 * (((open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (volume IS NOT NULL)::INT) / 4.0)
    + 0.4 * CASE WHEN open BETWEEN low AND high AND close BETWEEN low AND high THEN 1.0 ELSE 0.5 END
    + 0.2 * CASE WHEN source IN ('SSI', 'VNDIRECT') THEN 1.0 WHEN source = 'TCBS' THEN 0.9 ELSE 0.7 END AS q,
    sum(CASE WHEN member THEN cap END) OVER (PARTITION BY trade_date) AS total
  FROM f
), d AS (
  SELECT *, CASE WHEN member AND total > 0 THEN cap / total ELSE 0.0 END AS w FROM g
  WHERE trade_date = (SELECT max(trade_date) FROM bars)
)
SELECT max(trade_date) AS trade_date, count(*) AS rows, avg(q) AS avg_quality_score, avg(vol30) AS avg_volatility_30d,
  avg(r21) AS avg_returns_21d, min(volume) AS min_volume, max(volume) AS max_volume,
  count(*) FILTER (WHERE w > 0) AS member_rows, avg(r21) FILTER (WHERE w > 0) AS member_avg_returns_21d
FROM d
"""

MAX_DRAWDOWN_SQL = f"""
WITH bars AS ({_BARS}), w AS (
  SELECT symbol, timestamp, list(close) OVER {_frame(60)} AS l FROM bars
)
SELECT symbol, timestamp,
  list_min(list_transform(l, lambda x, i: x / list_max(l[1:i]) - 1)) AS max_drawdown_60d
FROM w
"""

BATCH_QUALITY_SCORE_SQL = f"""
WITH bars AS ({_BARS}), s AS (
  SELECT ((open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (volume IS NOT NULL)::INT) / 4.0 AS c,
    CASE WHEN open BETWEEN low AND high AND close BETWEEN low AND high THEN 1.0 ELSE 0.5 END AS a,
    CASE WHEN source IN ('SSI', 'VNDIRECT') THEN 1.0 WHEN source = 'TCBS' THEN 0.9 ELSE 0.7 END AS r
  FROM bars
)
SELECT CAST(round(CAST(0.4 * coalesce(avg(c), 0) + 0.4 * coalesce(avg(a), 0) + 0.2 * coalesce(avg(r), 0) AS DECIMAL(20, 10)), 3) AS DOUBLE)
  AS quality_score
FROM s
"""
