"""Trading strategies: the signals that they give, what these earned at the next close, and the positions that they open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake import market
from equilake.operators import indicators as ind
from equilake.operators.cleanse import CLEAN_DAILY_BARS_SQL
from equilake.operators.messages import DECODED_SIGNALS_SQL, STREAM_DAILY_SUMMARY_SQL, encode_messages


def next_closes(days: DataFrame, bars: DataFrame) -> DataFrame:
    """``exit``, the close of the first bar after each ``symbol`` and ``trade_date`` of ``days``; null without one.

    Days and bars share one stream per symbol, read from the newest day back, in which each day takes the last close that
    it has seen. No day is paired with every later bar, and a symbol has a row or two for each trading day.
    """
    none = F.lit(None).cast("double")
    stream = days.select("symbol", "trade_date", none.alias("close"), F.lit(True).alias("asked")).distinct().unionByName(
        bars.select("symbol", "trade_date", "close", F.lit(False).alias("asked")))
    number = F.unix_date("trade_date")
    later = Window.partitionBy("symbol").orderBy(number.desc()).rangeBetween(Window.unboundedPreceding, -1)
    return stream.withColumn("exit", F.last("close", ignorenulls=True).over(later)).where("asked").select("symbol", "trade_date", "exit")


def score_signals(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Priced BUY and SELL signals with ``trade_date``, ``exit`` and ``pnl``, the return at the next close.

    Signals are matched by symbol and day, of which there are few, so a symbol with very many signals needs no window of
    its own over them.
    """
    asked = signals.where(F.col("signal_type").isin("BUY", "SELL") & (F.col("market_price") > 0)).withColumn("trade_date", F.to_date("timestamp"))
    exits = next_closes(asked.select("symbol", "trade_date"), bars)
    gain = F.col("exit") / F.col("market_price") - 1
    return asked.join(exits, ["symbol", "trade_date"], "left").withColumn("pnl", F.when(F.col("signal_type") == "SELL", -gain).otherwise(gain))


def strategy_performance(scored: DataFrame) -> DataFrame:
    """Hit rate, mean, spread and value at risk of ``pnl`` per strategy and day.

    The quantiles are exact. They keep each different pnl of a day once, and those are bounded by symbols and price steps,
    not by the number of signals.
    """
    return scored.groupBy("strategy_name", "trade_date").agg(
        F.count("*").alias("signals"),
        F.count("pnl").alias("scored"),
        F.avg(F.when(F.col("pnl").isNotNull(), (F.col("pnl") > 0).cast("double"))).alias("hit_rate"),
        F.avg("pnl").alias("mean_pnl"),
        F.stddev_samp("pnl").alias("volatility"),
        F.percentile("pnl", 0.05).alias("var_5pct"),
        F.percentile("pnl", 0.01).alias("var_1pct"),
    )


def _positions(bars: DataFrame, decision: Column) -> DataFrame:
    """Adds ``_held``, the position after each bar, and ``_before``: the last ``decision`` (1 or 0) that was not null, at first 0."""
    so_far = ind.series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = bars.withColumn("_held", F.coalesce(F.last(decision, ignorenulls=True).over(so_far), F.lit(0)))
    return held.withColumn("_before", F.lag("_held", 1, 0).over(ind.series_window()))


def _trades(held: DataFrame, strategy: str, confidence: Column) -> DataFrame:
    """A signal for each bar that changes the position."""
    return held.where("_held != _before").select(
        F.lit(strategy).alias("strategy_name"), "symbol", "timestamp", F.when(F.col("_held") == 1, "BUY").otherwise("SELL").alias("signal_type"),
        F.col("close").alias("market_price"), F.coalesce(F.least(F.lit(1.0), confidence), F.lit(0.0)).alias("confidence"))


def _mean_reversion(bars: DataFrame) -> DataFrame:
    """Positions that open two deviations below the mean of 20 bars and close half a deviation below it; ``_z`` is the distance."""
    frame = ind.trailing(20)
    spread = F.stddev_samp("close").over(frame)
    scored = bars.withColumn("_z", F.when(spread > 0, (F.col("close") - F.avg("close").over(frame)) / spread))
    return _positions(scored, F.when(F.col("_z") <= -2, 1).when(F.col("_z") >= -0.5, 0))


def mean_reversion_signals(bars: DataFrame) -> DataFrame:
    """Buy two deviations below the mean of 20 bars, sell half a deviation below it; surer the farther the close is away."""
    return _trades(_mean_reversion(bars), "MEAN_REVERSION", F.abs("_z") / 4)


def momentum_signals(bars: DataFrame) -> DataFrame:
    """Buy 5 % above the mean of 50 bars on more than twice the usual volume, sell below that mean; surer the farther away."""
    seen = ind.volume_indicators(ind.moving_averages(bars))
    decision = F.when((F.col("close") > 1.05 * F.col("sma_50")) & (F.col("volume_ratio") > 2), 1).when(F.col("close") < F.col("sma_50"), 0)
    return _trades(_positions(seen, decision), "MOMENTUM", F.abs(F.col("close") / F.col("sma_50") - 1) * 5)


def mean_reversion_returns(bars: DataFrame, cost: float = market.TRADING_COST) -> DataFrame:
    """Daily returns of the mean-reversion strategy with equal weights on all symbols of ``bars``, before and after costs.

    A position earns the change from one close to the next, and ``cost`` is paid on each change of a position. ``equity``
    is what 1 has become, ``drawdown`` its distance from its highest value so far. Only the last step, with one row a
    trading day, runs in one task.
    """
    before = ind.prev("close")
    gross = F.when(before.isNotNull(), F.col("_before") * (F.col("close") / before - 1)).otherwise(F.lit(0.0))
    changed = (F.col("_held") != F.col("_before")).cast("int")
    rows = _mean_reversion(bars).select("trade_date", "_held", changed.alias("_changed"), gross.alias("_gross"))
    daily = rows.groupBy("trade_date").agg(
        F.count("*").alias("members"), F.sum("_held").alias("held"), F.sum("_changed").alias("trades"),
        F.avg("_gross").alias("gross_return"), F.avg(F.col("_gross") - cost * F.col("_changed")).alias("net_return"))
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grown = daily.withColumn("equity", F.product(1 + F.col("net_return")).over(so_far))
    return grown.withColumn("drawdown", F.col("equity") / F.greatest(F.lit(1.0), F.max("equity").over(so_far)) - 1)


def closed_trades(signals: DataFrame, cost: float = market.TRADING_COST) -> DataFrame:
    """Each buy of a strategy's ``signals`` with its exit and its return after costs; both are null while the position is open."""
    order = Window.partitionBy("strategy_name", "symbol").orderBy("timestamp")
    price = F.lead("market_price").over(order)
    return signals.select(
        "strategy_name", "symbol", "signal_type", F.col("timestamp").alias("entry"), F.col("market_price").alias("entry_price"),
        F.lead("timestamp").over(order).alias("exit"), price.alias("exit_price"),
        (price / F.col("market_price") - 1 - 2 * cost).alias("trade_return")).where("signal_type = 'BUY'").drop("signal_type")


def backtest_report(daily: DataFrame, trades: DataFrame) -> DataFrame:
    """One row: yearly Sharpe ratio of the ``daily`` net returns, deepest drawdown, and the share of closed ``trades`` that gained."""
    sharpe = ind.guarded_div(F.avg("net_return"), F.stddev_samp("net_return")) * market.TRADING_DAYS**0.5
    closed = trades.where("exit IS NOT NULL").select(
        F.struct(F.count("*").alias("closed_trades"), F.avg((F.col("trade_return") > 0).cast("double")).alias("win_rate")))
    return daily.agg(sharpe.alias("sharpe_ratio"), F.min("drawdown").alias("max_drawdown")).withColumn("_closed", closed.scalar()).select(
        "sharpe_ratio", "max_drawdown", "_closed.*")


def signal_messages(signals: DataFrame) -> DataFrame:
    """Strategy signals as (topic, key, value) messages keyed by symbol and numbered by time."""
    rows = signals.select(
        F.col("strategy_name").alias("source"), "symbol", F.col("symbol").alias("message_key"), F.col("timestamp").alias("event_time"),
        F.lit("signal").alias("message_type"), F.col("signal_type").alias("action"), "confidence", F.col("market_price").alias("price"),
        F.col("strategy_name").alias("strategy"))
    number = F.row_number().over(Window.partitionBy("symbol").orderBy("event_time", "strategy")).cast("bigint")
    return encode_messages(rows.withColumn("sequence_id", number), "trading.signals", ["action", "confidence", "price", "strategy"])


def exposures(signals: DataFrame, closes: DataFrame) -> DataFrame:
    """``position`` and ``exposure`` of each symbol on every ``trade_date`` with a signal, from the symbol's first one on.

    ``signals`` (``symbol``, ``trade_date``, ``action``, ``quantity``) are summed per symbol and day first. Positions and
    the days' ``closes`` then form one stream per symbol, in which each day takes the last close up to it.
    """
    signed = F.when(F.col("action") == "BUY", F.col("quantity")).otherwise(-F.col("quantity"))
    daily = signals.groupBy("symbol", "trade_date").agg(F.sum(F.coalesce(signed, F.lit(0))).alias("bought"))
    days = daily.select(F.collect_set("trade_date")).scalar()  # one entry for each trading day
    grid = daily.groupBy("symbol").agg(F.min("trade_date").alias("first")).withColumn("days", days).select(
        "symbol", F.explode(F.filter("days", lambda d: d >= F.col("first"))).alias("trade_date"))
    stream = grid.join(daily, ["symbol", "trade_date"], "left").withColumn("asked", F.lit(True)).unionByName(
        closes.select("symbol", "trade_date", "close"), allowMissingColumns=True)
    # A day's close stands before the position that it values.
    so_far = Window.partitionBy("symbol").orderBy("trade_date", F.col("asked").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = stream.withColumns({"position": F.coalesce(F.sum("bought").over(so_far), F.lit(0)), "price": F.last("close", ignorenulls=True).over(so_far)})
    return valued.where("asked AND price IS NOT NULL").select("symbol", "trade_date", "position", (F.abs("position") * F.col("price")).alias("exposure"))


def position_limits(exposed: DataFrame, listings: DataFrame, limits: dict[str, float] = market.EXPOSURE_LIMITS) -> DataFrame:
    """Exposure of every symbol, sector and the whole portfolio per day against its limit; long and short don't offset."""
    sectors = listings.select("symbol", "sector")
    groups = F.array(*(F.struct(F.lit(kind).alias("position_type"), name.alias("name"), F.lit(limits[kind]).alias("limit_value")) for kind, name in (
        ("SYMBOL", F.col("symbol")), ("SECTOR", F.coalesce("sector", F.lit("Other"))), ("PORTFOLIO", F.lit("PORTFOLIO")))))
    stacked = exposed.join(sectors, "symbol", "left").select("trade_date", "exposure", F.inline(groups))
    summed = stacked.groupBy("trade_date", "position_type", "name").agg(F.sum("exposure").alias("exposure"), F.max("limit_value").alias("limit_value"))
    return summed.withColumn("breached", F.col("exposure") > F.col("limit_value"))


def breach_messages(checked: DataFrame) -> DataFrame:
    """Breached limits as (topic, key, value) risk messages; sectors and the portfolio bear the portfolio's symbol."""
    symbol = F.when(F.col("position_type") == "SYMBOL", F.col("name")).otherwise(market.PORTFOLIO_SYMBOL)
    rows = checked.where("breached").select(
        F.lit(market.RISK_SOURCE).alias("source"), symbol.alias("symbol"), symbol.alias("message_key"), F.lit("risk").alias("message_type"),
        F.col("trade_date").cast("timestamp_ntz").alias("event_time"), F.lit("POSITION_LIMIT_BREACH").alias("event_type"), F.lit("HIGH").alias("severity"),
        F.struct("position_type", "name", "limit_value").alias("details"), F.struct("exposure").alias("metrics"))
    number = F.row_number().over(Window.partitionBy("symbol").orderBy("event_time", "details")).cast("bigint")
    return encode_messages(rows.withColumn("sequence_id", number), "risk.events", ["event_type", "severity", "details", "metrics"])


# Reference SQL (DuckDB) over market_messages and bronze_prices: each signal looks up its exit by itself.
STRATEGY_PERFORMANCE_SQL = f"""
WITH {DECODED_SIGNALS_SQL}, bars AS ({CLEAN_DAILY_BARS_SQL}),
asked AS (
  SELECT strategy, action, price, CAST(event_time AS DATE) AS trade_date,
    (SELECT arg_min(b.close, b.trade_date) FROM bars b WHERE b.symbol = s.symbol AND b.trade_date > CAST(s.event_time AS DATE)) AS exit
  FROM first_sig s WHERE valid AND price > 0 AND action IN ('BUY', 'SELL')
), scored AS (
  SELECT strategy, trade_date, CASE action WHEN 'BUY' THEN exit / price - 1 ELSE 1 - exit / price END AS pnl FROM asked
)
SELECT strategy AS strategy_name, trade_date, count(*) AS signals, count(pnl) AS scored,
  avg(CASE WHEN pnl IS NOT NULL THEN (pnl > 0)::INT END) AS hit_rate, avg(pnl) AS mean_pnl, stddev_samp(pnl) AS volatility,
  quantile_cont(pnl, 0.05) AS var_5pct, quantile_cont(pnl, 0.01) AS var_1pct
FROM scored GROUP BY ALL
"""

# Reference SQL (DuckDB) over market_messages and listings: exposures as correlated sums and lookups.
POSITION_LIMITS_SQL = f"""
WITH {DECODED_SIGNALS_SQL}, days_of AS ({STREAM_DAILY_SUMMARY_SQL}),
traded AS (
  SELECT symbol, CAST(event_time AS DATE) AS d, coalesce(CASE action WHEN 'BUY' THEN quantity ELSE -quantity END, 0) AS q
  FROM first_sig WHERE valid AND action IN ('BUY', 'SELL')
), grid AS (SELECT DISTINCT x.symbol, y.d FROM traded x JOIN (SELECT DISTINCT d FROM traded) y ON y.d >= x.d),
valued AS (
  SELECT g.symbol, g.d, abs((SELECT sum(q) FROM traded t WHERE t.symbol = g.symbol AND t.d <= g.d))
    * (SELECT arg_max(close, trade_date) FROM days_of t WHERE t.symbol = g.symbol AND t.trade_date <= g.d) AS exposure
  FROM grid g
), stacked AS (
  SELECT d, 'SYMBOL' AS position_type, symbol AS name, 2e8 AS limit_value, exposure FROM valued WHERE exposure IS NOT NULL
  UNION ALL SELECT d, 'SECTOR', coalesce(sector, 'Other'), 5e8, exposure FROM valued LEFT JOIN listings USING (symbol) WHERE exposure IS NOT NULL
  UNION ALL SELECT d, 'PORTFOLIO', 'PORTFOLIO', 2e9, exposure FROM valued WHERE exposure IS NOT NULL
)
SELECT d AS trade_date, position_type, name, sum(exposure) AS exposure, CAST(limit_value AS DOUBLE) AS limit_value, sum(exposure) > limit_value AS breached
FROM stacked GROUP BY d, position_type, name, limit_value
"""

# Reference SQL (DuckDB) over bronze_prices and listings: positions, then returns per day.
MEAN_REVERSION_BACKTEST_SQL = f"""
WITH bars AS (SELECT b.* FROM ({CLEAN_DAILY_BARS_SQL}) b WHERE symbol IN (SELECT symbol FROM listings WHERE is_index_member)),
z AS (
  SELECT symbol, trade_date, timestamp, close / lag(close) OVER (PARTITION BY symbol ORDER BY timestamp) - 1 AS r,
    CASE WHEN min(close) OVER w < max(close) OVER w THEN (close - avg(close) OVER w) / stddev_samp(close) OVER w END AS z
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY timestamp ROWS 19 PRECEDING)
), h AS (
  SELECT *, coalesce(last_value(CASE WHEN z <= -2 THEN 1 WHEN z >= -0.5 THEN 0 END IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY timestamp), 0) AS held FROM z
), p AS (SELECT *, lag(held, 1, 0) OVER (PARTITION BY symbol ORDER BY timestamp) AS before FROM h),
d AS (
  SELECT trade_date, count(*) AS members, CAST(sum(held) AS BIGINT) AS held, CAST(sum((held != before)::INT) AS BIGINT) AS trades,
    avg(before * coalesce(r, 0)) AS gross_return, avg(before * coalesce(r, 0) - 0.0025 * (held != before)::INT) AS net_return
  FROM p GROUP BY trade_date
), e AS (SELECT *, product(1 + net_return) OVER (ORDER BY trade_date) AS equity FROM d)
SELECT *, equity / greatest(1, max(equity) OVER (ORDER BY trade_date)) - 1 AS drawdown FROM e
"""
