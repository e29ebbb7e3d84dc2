"""Pairs of symbols whose prices move together, for pairs trading."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.context import staged
from equilake.operators.cleanse import CLEAN_DAILY_BARS_SQL

#: Symbols of a block; each task compares two blocks.
BLOCK = 128
#: Pairs measured at once.
TOGETHER = 4096
SPREADS = ("symbol_a string, symbol_b string, common_dates bigint, correlation double, hedge_ratio double, "
           "spread_zscore double, signal string")


def likely_pairs(x: np.ndarray, seen: np.ndarray, left: np.ndarray, right: np.ndarray, least_dates: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` that may correlate by ``least`` or more, from products of whole blocks.

    ``x`` holds 0 where a series is not ``seen``. The products' rounding errors are allowed for, so no pair is missed.
    """
    a, b, in_a, in_b = x[left], x[right], seen[left].astype(float), seen[right].astype(float)
    n = in_a @ in_b.T
    sum_a, sum_b, dates = a @ in_b.T, in_a @ b.T, np.maximum(n, 1)
    together = a @ b.T - sum_a * sum_b / dates
    spread_a, spread_b = a**2 @ in_b.T - sum_a**2 / dates, in_a @ (b**2).T - sum_b**2 / dates
    bound = (least - 1e-6) * np.sqrt(np.maximum(spread_a, 0) * np.maximum(spread_b, 0)) - 1e-9
    i, j = np.nonzero((n >= least_dates) & (together >= bound))
    return left[i], right[j]


def measure(x: np.ndarray, seen: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Common dates, correlation, slope of ``a`` on ``b`` and latest spread in deviations, of each pair of rows.

    The correlation is NaN where a series never changes, the spread where it doesn't vary.
    """
    both = seen[a] & seen[b]
    n = both.sum(1)

    def centred(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = x[rows]
        still = np.where(both, values, np.inf).min(1) == np.where(both, values, -np.inf).max(1)
        return np.where(both, values - (values * both).sum(1, keepdims=True) / n[:, None], 0), still

    (da, still_a), (db, still_b) = centred(a), centred(b)
    with np.errstate(divide="ignore", invalid="ignore"):
        together, square = (da * db).sum(1), (db**2).sum(1)
        correlation = np.where(still_a | still_b, np.nan, together / np.sqrt((da**2).sum(1) * square))
        slope = together / square
        spread = da - slope[:, None] * db
        deviation = np.sqrt((spread**2).sum(1) / (n - 1))
        latest = both.shape[1] - 1 - both[:, ::-1].argmax(1)
        score = np.where(deviation >= 1e-9, spread[np.arange(len(a)), latest] / deviation, np.nan)
    return n, correlation, slope, score


def pair_spreads(bars: DataFrame, days: list[dt.date], least_dates: int = 60, least: float = 0.8, far: float = 2.5) -> DataFrame:
    """Pairs with a correlation of log closes of at least ``least``, and how far their spread is from its mean.

    ``days`` are the trading days to compare, in order. A pair counts the days on which both symbols have a bar, and needs
    ``least_dates`` of them. Each symbol's series, one number a day, is sent to the tasks that compare its block with each
    block; a task holds two blocks, however many symbols there are.
    """
    place = {d.toordinal(): i for i, d in enumerate(days)}
    closes = F.collect_list(F.struct(F.col("trade_date").alias("day"), F.ln("close").alias("close")))
    series = staged(bars.where(F.col("trade_date").isin(days)).groupBy("symbol").agg(closes.alias("closes")), "series")
    blocks = -(-series.count() // BLOCK) or 1
    own, other = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.withColumn("own", own).withColumn("other", other).select(
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "symbol", "closes.day", "closes.close")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("symbol")
        symbols, own = np.array(table["symbol"].to_pylist(), object), table["own"].to_numpy()
        x, seen = np.zeros((len(symbols), len(days))), np.zeros((len(symbols), len(days)), bool)
        for i, (when, close) in enumerate(zip(table["day"].to_pylist(), table["close"].to_pylist())):
            at = [place[d.toordinal()] for d in when]
            x[i, at], seen[i, at] = np.array(close) - close[0], True  # small numbers keep more digits
        left, right = np.flatnonzero(own == table["low"][0].as_py()), np.flatnonzero(own == table["high"][0].as_py())
        a, b = likely_pairs(x, seen, left, right, least_dates, least)
        if table["low"][0] == table["high"][0]:
            a, b = a[a < b], b[a < b]
        a, b = np.minimum(a, b), np.maximum(a, b)  # rows stand in the order of symbols
        found = []
        for at in range(0, len(a), TOGETHER):
            p, q = a[at : at + TOGETHER], b[at : at + TOGETHER]
            n, correlation, slope, score = measure(x, seen, p, q)
            signal = np.where(score >= far, "SELL_A_BUY_B", np.where(score <= -far, "BUY_A_SELL_B", "NONE"))
            keep = correlation >= least
            columns = [symbols[p], symbols[q], n, correlation, slope, score, signal]
            found.append(pa.table([pa.array(c[keep], t, from_pandas=True) for c, t in zip(columns, types)], names))
        return pa.concat_tables(found) if found else pa.table([pa.array([], t) for t in types], names)

    names = [x.split()[0] for x in SPREADS.split(", ")]
    types = [pa.string(), pa.string(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.string()]
    return dealt.groupBy("low", "high").applyInArrow(compare, SPREADS)


# Reference SQL (DuckDB) over bronze_prices: every pair joined on its common dates.
PAIR_SPREADS_SQL = f"""
WITH bars AS ({CLEAN_DAILY_BARS_SQL}), days AS (SELECT DISTINCT trade_date FROM bars ORDER BY trade_date DESC LIMIT 252),
x AS (SELECT symbol, trade_date, ln(close) AS c FROM bars JOIN days USING (trade_date)),
met AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, trade_date, a.c AS a, b.c AS b FROM x a JOIN x b USING (trade_date) WHERE a.symbol < b.symbol),
fit AS (
  SELECT symbol_a, symbol_b, count(*) AS common_dates, corr(a, b) AS correlation, regr_slope(a, b) AS hedge_ratio
  FROM met GROUP BY ALL HAVING count(*) >= 60 AND min(a) < max(a) AND min(b) < max(b) AND corr(a, b) >= 0.8
), spread AS (
  SELECT symbol_a, symbol_b, arg_max(a - hedge_ratio * b, trade_date) - avg(a - hedge_ratio * b) AS away, stddev_samp(a - hedge_ratio * b) AS deviation
  FROM met JOIN fit USING (symbol_a, symbol_b) GROUP BY ALL
), scored AS (SELECT *, CASE WHEN deviation >= 1e-9 THEN away / deviation END AS spread_zscore FROM fit JOIN spread USING (symbol_a, symbol_b))
SELECT symbol_a, symbol_b, common_dates, correlation, hedge_ratio, spread_zscore,
  CASE WHEN spread_zscore >= 2.5 THEN 'SELL_A_BUY_B' WHEN spread_zscore <= -2.5 THEN 'BUY_A_SELL_B' ELSE 'NONE' END AS signal
FROM scored
"""
