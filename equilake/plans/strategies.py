"""Jobs that judge trading strategies by their signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.context import new_location, read_table, staged
from equilake.functions.columns import date_parts
from equilake.operators import executions, pairs, strategies
from equilake.plans import bars, bus
from equilake.sources import lake
from equilake.sources.messages import signal_rows, tick_rows


def load_scored_signals(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Append every priced BUY and SELL signal with its exit and profit or loss to ``table``, by day; return the table.

    The signals are landed first, so that only bars from their first day on are read.
    """
    landed = new_location(spark, "signals")
    bus.signal_table_load(spark, root).write.parquet(landed)
    signals = spark.read.parquet(landed)
    first = signals.agg(F.to_date(F.min("timestamp"))).first()[0]
    scored = strategies.score_signals(signals, bars.bars(spark, root, start=first))
    lake.write_partitioned(scored, table, lake.DAY_PARTITION)
    return spark.read.schema(scored.schema).parquet(table)


def strategy_performance(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Per strategy and day, hit rate, mean and spread of profit and loss at the next close, and value at risk."""
    return strategies.strategy_performance(load_scored_signals(spark, root, table or new_location(spark, "scored-signals")))


def of_members(spark: SparkSession, root: str, series: DataFrame) -> DataFrame:
    """The bars of index members."""
    return series.join(read_table(spark, root, "listings").where("is_index_member").select("symbol"), "symbol", "left_semi")


def strategy_signals(spark: SparkSession, root: str) -> DataFrame:
    """Buy and sell signals of the mean-reversion strategy, on index members, and of the momentum strategy, on all symbols."""
    series = bars.bars(spark, root)
    return strategies.mean_reversion_signals(of_members(spark, root, series)).unionByName(strategies.momentum_signals(series))


def mean_reversion_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What the mean-reversion strategy would have earned on index members, day by day, after trading costs."""
    return strategies.mean_reversion_returns(of_members(spark, root, bars.bars(spark, root)))


def mean_reversion_trades(spark: SparkSession, root: str) -> DataFrame:
    """Every trade of that backtest with entry, exit and return."""
    return strategies.closed_trades(strategies.mean_reversion_signals(of_members(spark, root, bars.bars(spark, root))))


def mean_reversion_report(spark: SparkSession, root: str) -> DataFrame:
    """Sharpe ratio, deepest drawdown and win rate of that backtest."""
    return strategies.backtest_report(mean_reversion_backtest(spark, root), mean_reversion_trades(spark, root))


def pair_spreads(spark: SparkSession, root: str, sessions: int = 252) -> DataFrame:
    """Pairs of symbols that moved together over the last ``sessions`` trading days, and how far apart they are now."""
    days = bars.bars(spark, root).select("trade_date").distinct().orderBy(F.desc("trade_date")).limit(sessions)
    days = sorted(r.trade_date for r in days.collect())
    return pairs.pair_spreads(bars.bars(spark, root, *(days[:1] + days[-1:])), days)


def execution_slippage(spark: SparkSession, root: str) -> DataFrame:
    """Price of every trading signal against the market's volume-weighted price in the five minutes after it."""
    ticks = bus.first_deliveries(tick_rows(bus.parsed(spark, root), keep=bus.DELIVERY))
    return executions.execution_slippage(bus.signal_table_load(spark, root), ticks)


def send_strategy_signals(spark: SparkSession, root: str, table: str, sink: str) -> DataFrame:
    """Append the strategies' signals to the signal table by day and publish them; return the messages sent."""
    signals = staged(strategy_signals(spark, root), "strategy-signals")
    rows = signals.withColumns({"signal_id": F.concat_ws("-", "strategy_name", "symbol", F.date_format("timestamp", "yyyyMMddHHmmss")),
                                "is_active": F.lit(True), "created_at": F.localtimestamp(), **date_parts(F.col("timestamp"))})
    lake.write_partitioned(rows, table, lake.DAY_PARTITION)
    return lake.write_messages(strategies.signal_messages(signals), sink)


def position_limits(spark: SparkSession, root: str) -> DataFrame:
    """Exposure that trading signals have built up per symbol, sector and in all, day by day, against the risk limits."""
    signals = bus.first_deliveries(signal_rows(bus.parsed(spark, root))).where(F.col("valid") & F.col("action").isin("BUY", "SELL"))
    exposed = strategies.exposures(signals.withColumn("trade_date", F.to_date("event_time")), bus.stream_daily_summary(spark, root))
    return strategies.position_limits(exposed, read_table(spark, root, "listings"))


def send_limit_breaches(spark: SparkSession, root: str, sink: str) -> DataFrame:
    """Publish every breached limit as a risk message; return the messages sent."""
    return lake.write_messages(strategies.breach_messages(position_limits(spark, root)), sink)
