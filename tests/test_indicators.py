"""Hand-computed indicator values and brute-force checks on small made-up series."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from equilake.operators import indicators as ind
from equilake.operators import risk

BAR_SCHEMA = (
    "symbol string, timestamp timestamp_ntz, trade_date date, source string, open double, high double, "
    "low double, close double, volume bigint, value double"
)


def rising_bars(spark, n=10, symbol="VIC"):
    """Ten daily bars with base b = 100 + i: open b, high b + 2, low b - 1.5, close b + 0.5."""
    rows = []
    for i in range(n):
        b = 100.0 + i
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(days=i)
        vol = 1_000_000 + 10_000 * i
        rows.append((symbol, ts, ts.date(), "SSI", b, b + 2, b - 1.5, b + 0.5, vol, (b + 0.5) * vol))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def _ends(df, col):
    rows = df.orderBy("timestamp").select(col).collect()
    return rows[0][0], rows[-1][0]


def test_expected_values_on_rising_series(spark):
    bars = rising_bars(spark)
    first, last = _ends(ind.moving_averages(bars), "sma_5")
    assert first == pytest.approx(100.5) and last == pytest.approx(107.5)
    first, last = _ends(ind.rsi(bars), "rsi_14")
    assert first == pytest.approx(99.009901, abs=1e-6) and last == pytest.approx(99.009901, abs=1e-6)
    bb = ind.bollinger_bands(bars)
    assert _ends(bb, "bb_middle") == (pytest.approx(100.5), pytest.approx(105.0))
    first, last = _ends(bb, "bb_upper")
    assert first is None and last == pytest.approx(111.055301, abs=1e-6)
    assert _ends(bb, "bb_position") == (pytest.approx(0.5), pytest.approx(0.871575, abs=1e-6))
    assert _ends(ind.stochastic(bars), "stoch_k") == (pytest.approx(57.142857, abs=1e-6), pytest.approx(88.0))
    first, last = _ends(ind.average_true_range(bars), "atr_14")
    assert first is None and last == pytest.approx(3.5)
    assert _ends(ind.volume_indicators(bars), "on_balance_volume") == (0.0, 9_450_000.0)
    first, last = _ends(ind.returns_volatility(bars), "returns_1d")
    assert first is None and last == pytest.approx(0.009217, abs=1e-6)


def test_flat_series_and_single_bar(spark):
    rows = [("FLT", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), None, "SSI", 10.0, 10.0, 10.0, 10.0, 0, None) for i in range(5)]
    flat = spark.createDataFrame(rows, BAR_SCHEMA).withColumn("trade_date", F.to_date("timestamp"))
    out = ind.volume_indicators(ind.stochastic(ind.rsi(flat))).orderBy("timestamp").collect()
    assert all(r.rsi_14 == pytest.approx(99.009901, abs=1e-6) for r in out)
    assert all(r.stoch_k == 50.0 for r in out)
    assert all(r.volume_ratio == 1.0 for r in out)
    single = flat.limit(1)
    r = ind.bollinger_bands(ind.money_flow_index(single)).first()
    assert r.bb_upper is None and r.bb_position == 0.5 and r.money_flow_index == 50.0


def test_recursive_ema_matches_pandas(spark):
    closes = [100, 102, 101, 105, 107, 103, 99, 98, 104, 110, 111, 108, 112, 115, 113] * 3
    rows = [("EMA", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), None, "SSI", float(c), float(c), float(c), float(c), 1, None)
            for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, BAR_SCHEMA).repartition(3)
    got = ind.ema_recursive(bars).orderBy("timestamp").toPandas()
    s = pd.Series(closes, dtype="float64")
    e12 = s.ewm(span=12, adjust=False).mean()
    e26 = s.ewm(span=26, adjust=False).mean()
    macd = e12 - e26
    sig = macd.ewm(span=9, adjust=False).mean()
    np.testing.assert_allclose(got["ema_12"], e12, rtol=1e-12)
    np.testing.assert_allclose(got["macd_signal"], sig, rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(got["macd_histogram"], macd - sig, rtol=1e-9, atol=1e-9)


def _brute_drawdown(closes, n):
    out = []
    for i in range(len(closes)):
        w = closes[max(0, i - n + 1): i + 1]
        peak, worst = -math.inf, 0.0
        for c in w:
            peak = max(peak, c)
            worst = min(worst, c / peak - 1)
        out.append(worst)
    return out


def test_max_drawdown_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    closes = [float(x) for x in np.round(100 * np.exp(np.cumsum(rng.normal(0, 0.03, 150))), 2)]
    rows = [("MDD", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), None, "SSI", c, c, c, c, 1, None) for i, c in enumerate(closes)]
    got = [r[0] for r in ind.max_drawdown(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("timestamp").select("max_drawdown_60d").collect()]
    assert got == pytest.approx(_brute_drawdown(closes, 60))


def test_approximate_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(3)
    closes = [float(x) for x in 100 * np.exp(np.cumsum(rng.normal(0, 0.02, 2000)))]
    rows = [("QNT", dt.datetime(2020, 1, 1) + dt.timedelta(days=i), None, "SSI", c, c, c, c, 1, None) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    r = risk.historical_var_approx(bars).first()
    rets = np.array(closes[1:]) / np.array(closes[:-1]) - 1
    n = len(rets)
    assert r.observations == n
    for q, v in ((0.05, r.q05), (0.01, r.q01)):
        below = (rets < v).sum()
        at_or_below = (rets <= v).sum()
        assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n
