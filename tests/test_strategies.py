"""Signals of the strategies against a loop over each symbol's bars, and the messages that they and breached limits send."""

import datetime as dt
import json

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from conftest import data_dir
from equilake.operators import executions, pairs
from equilake.plans import bars, strategies
from equilake.sources.messages import parse_envelope, risk_rows, signal_rows


def by_hand(frame, members):
    found = set()
    for symbol, b in frame.groupby("symbol"):
        b = b.sort_values("timestamp")
        close, volume = b["close"].to_numpy(), b["volume"].to_numpy(float)
        held = {"MEAN_REVERSION": 0, "MOMENTUM": 0}
        for i, time in enumerate(b["timestamp"]):
            last20, last50, volumes = close[max(0, i - 19) : i + 1], close[max(0, i - 49) : i + 1], volume[max(0, i - 19) : i + 1]
            spread = last20.std(ddof=1) if len(last20) > 1 else 0
            z = (close[i] - last20.mean()) / spread if spread > 1e-9 else np.nan
            ratio = volume[i] / volumes.mean() if volumes.mean() > 0 else 1
            now = {"MEAN_REVERSION": 1 if z <= -2 else 0 if z >= -0.5 else held["MEAN_REVERSION"],
                   "MOMENTUM": 1 if close[i] > 1.05 * last50.mean() and ratio > 2 else 0 if close[i] < last50.mean() else held["MOMENTUM"]}
            for name, position in now.items():
                if position != held[name] and (name == "MOMENTUM" or symbol in members):
                    found.add((name, symbol, time, "BUY" if position else "SELL", close[i]))
            held = now
    return found


def test_signals_equal_a_loop_over_the_bars(spark):
    root = data_dir("sf0.001")
    members = {r.symbol for r in spark.read.parquet(f"{root}/listings.parquet").where("is_index_member").collect()}
    signals = strategies.strategy_signals(spark, root).toPandas()
    assert signals["confidence"].between(0, 1).all()
    found = set(signals.drop(columns="confidence").itertuples(index=False, name=None))
    assert found == by_hand(bars.clean_daily_bars(spark, root).toPandas(), members)
    assert {s[0] for s in found} == {"MEAN_REVERSION", "MOMENTUM"}


def records(spark, sink):
    sent = spark.read.schema("topic string, key string, value string").json(sink)
    return parse_envelope(sent.selectExpr("topic", "0 AS kafka_partition", "0L AS kafka_offset", "key AS message_key", "value AS message_value",
                                          "timestamp_ntz'2025-01-01' AS broker_time"))


def test_signals_and_breaches_are_valid_messages(spark, tmp_path):
    root = data_dir("sf0.001")
    sent = strategies.send_strategy_signals(spark, root, str(tmp_path / "table"), str(tmp_path / "signals")).first()
    rows = signal_rows(records(spark, str(tmp_path / "signals")))
    assert rows.where("valid").count() == sent.sent == spark.read.parquet(str(tmp_path / "table")).count() > 0
    root = data_dir("sf0.01")
    breached = strategies.position_limits(spark, root).where("breached").count()
    sent = strategies.send_limit_breaches(spark, root, str(tmp_path / "risk")).first()
    rows = risk_rows(records(spark, str(tmp_path / "risk")))
    assert breached and rows.where("valid").count() == sent.sent == breached
    assert json.loads(rows.first().details)["limit_value"] > 0


def test_backtest_report_follows_from_its_days_and_trades(spark):
    root = data_dir("sf0.01")
    daily = strategies.mean_reversion_backtest(spark, root).toPandas()
    trades = strategies.mean_reversion_trades(spark, root).toPandas()
    report = strategies.mean_reversion_report(spark, root).first()
    closed = trades.dropna(subset="exit")
    assert daily["trades"].sum() == len(trades) + len(closed)
    assert (closed["exit"] > closed["entry"]).all()
    assert np.allclose(closed["trade_return"], closed["exit_price"] / closed["entry_price"] - 1.005)
    returns = daily["net_return"]
    expected = [returns.mean() / returns.std() * 252**0.5, daily["drawdown"].min(), len(closed), (closed["trade_return"] > 0).mean()]
    assert np.allclose(report, expected)


def test_signals_at_the_edges_of_their_market(spark):
    """Ticks at a signal's time count, those at its end don't, also where a new part of the sums begins."""
    times = ["08:59:59.999999", "09:00:00", "09:57:30", "10:00:00", "10:02:29.999999", "10:02:30"]
    ticks = spark.createDataFrame([("AAA", t, 10.0 + i, 2**i) for i, t in enumerate(times)], "symbol string, t string, close_price double, volume bigint")
    signals = spark.createDataFrame(
        [("a", "AAA", "09:00:00", "BUY", 10.0), ("b", "AAA", "09:57:30", "SELL", 10.0), ("c", "AAA", "12:00:00", "BUY", 10.0),
         ("d", "BBB", "09:00:00", "BUY", 10.0), ("e", "AAA", "09:00:00", "HOLD", 10.0), ("f", "AAA", "09:00:00", "BUY", None)],
        "signal_id string, symbol string, t string, signal_type string, market_price double").withColumn("strategy_name", F.lit("s"))
    wall = F.concat(F.lit("2024-12-02 "), "t").cast("timestamp_ntz")
    found = executions.execution_slippage(signals.withColumn("timestamp", wall), ticks.withColumn("event_time", wall))
    rows = {r.signal_id: (r.ticks, r.market_volume, r.slippage_bps) for r in found.collect()}
    vwap = (4 * 12 + 8 * 13 + 16 * 14) / 28
    assert set(rows) == set("abcd") and rows["a"][:2] == (1, 2) and rows["b"][:2] == (3, 28)
    assert np.allclose([rows["a"][2], rows["b"][2]], [1000, -1e4 * (vwap / 10 - 1)])
    assert rows["c"] == rows["d"] == (0, 0, None)


def test_pairs_in_different_blocks(spark, monkeypatch):
    """Many small blocks find the same pairs as one; a series that never changes has none."""
    root = data_dir("sf0.001")
    whole = strategies.pair_spreads(spark, root).toPandas().sort_values(["symbol_a", "symbol_b"], ignore_index=True)
    monkeypatch.setattr(pairs, "BLOCK", 3)
    split = strategies.pair_spreads(spark, root).toPandas().sort_values(["symbol_a", "symbol_b"], ignore_index=True)
    assert len(whole) and (whole["symbol_a"] < whole["symbol_b"]).all()
    pd.testing.assert_frame_equal(whole, split)
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(70)]
    rows = [(s, d, c) for i, d in enumerate(days) for s, c in (("UP", 10.0 + i), ("UPTOO", 5.0 + i), ("FLAT", 7.0))]
    bars_ = spark.createDataFrame(rows, "symbol string, trade_date date, close double")
    assert [(r.symbol_a, r.symbol_b, r.common_dates) for r in pairs.pair_spreads(bars_, days).collect()] == [("UP", "UPTOO", 70)]
    assert pairs.pair_spreads(bars_.limit(0), []).collect() == []
