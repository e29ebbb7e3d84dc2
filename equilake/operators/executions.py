"""How well trading signals could be executed: their prices against the market's in the minutes after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.operators.messages import DECODED_SIGNALS_SQL, bucket_start

SIGNAL = ("signal_id", "strategy_name", "symbol", "timestamp", "signal_type", "market_price")


def execution_slippage(signals: DataFrame, ticks: DataFrame, seconds: int = 300) -> DataFrame:
    """Volume-weighted market price in the ``seconds`` from each priced BUY and SELL signal on, and the slippage against it.

    No signal is paired with its ticks. A symbol's ticks are summed up in order of time, and a signal takes what the
    sums grew by between two marks, its start and its end. Sums start anew in each part, twelve times as long as a
    signal's market, so a symbol with very many ticks is spread over many tasks. A signal that reaches into the next
    part has a third mark, at the end of its first one.
    """
    part = 12 * seconds
    traded = ticks.groupBy("symbol", F.col("event_time").alias("time")).agg(
        F.count("*").alias("ticks"), F.sum("volume").alias("volume"), F.sum(F.col("close_price") * F.col("volume")).alias("amount"))
    end = F.timestamp_add("SECOND", F.lit(seconds), F.col("timestamp"))
    first, last = bucket_start(F.col("timestamp"), part), bucket_start(end, part)

    def mark(time, part, sign):
        return F.struct(time.alias("time"), part.alias("part"), F.lit(sign).alias("sign"))

    marks = signals.where(F.col("signal_type").isin("BUY", "SELL") & (F.col("market_price") > 0)).select(
        "symbol", F.struct(*SIGNAL).alias("signal"),
        F.inline(F.when(first == last, F.array(mark(F.col("timestamp"), first, -1), mark(end, last, 1))).otherwise(
            F.array(mark(F.col("timestamp"), first, -1), mark(last, first, 1), mark(end, last, 1)))))
    stream = traded.withColumn("part", bucket_start(F.col("time"), part)).unionByName(marks, allowMissingColumns=True)
    # A mark stands before the ticks of its own time: they belong to a signal that starts there, not to one that ends.
    before = Window.partitionBy("symbol", "part").orderBy("time", F.col("signal").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    sums = stream.select("signal", "sign", *(F.sum(c).over(before).alias(c) for c in ("ticks", "volume", "amount"))).where("signal IS NOT NULL")
    grown = sums.groupBy("signal").agg(*(F.coalesce(F.sum(F.col("sign") * F.col(c)), F.lit(0)).alias(c) for c in ("ticks", "volume", "amount")))
    vwap = F.when(F.col("volume") > 0, F.col("amount") / F.col("volume"))
    slip = 10_000 * (F.col("market_vwap") / F.col("market_price") - 1)
    return grown.select("signal.*", "ticks", F.col("volume").alias("market_volume"), vwap.alias("market_vwap")).withColumn(
        "slippage_bps", F.when(F.col("signal_type") == "SELL", -slip).otherwise(slip))


# Reference SQL (DuckDB) over market_messages: every signal joined with its ticks.
EXECUTION_SLIPPAGE_SQL = f"""
WITH {DECODED_SIGNALS_SQL}, asked AS (
  SELECT topic || '-' || kafka_partition || '-' || kafka_offset AS signal_id, strategy AS strategy_name, symbol, event_time AS timestamp,
    action AS signal_type, price AS market_price
  FROM first_sig WHERE valid AND price > 0 AND action IN ('BUY', 'SELL')
), first_ticks AS (
  SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY topic, message_key, message_value ORDER BY broker_time, kafka_offset) = 1
), met AS (
  SELECT a.*, count(t.symbol) AS ticks, CAST(coalesce(sum(t.volume), 0) AS BIGINT) AS market_volume,
    CASE WHEN sum(t.volume) > 0 THEN sum(t.close_price * t.volume) / sum(t.volume) END AS market_vwap
  FROM asked a LEFT JOIN first_ticks t
    ON t.symbol = a.symbol AND t.event_time >= a.timestamp AND t.event_time < a.timestamp + INTERVAL 5 MINUTE
  GROUP BY ALL
)
SELECT *, CASE signal_type WHEN 'BUY' THEN 1 ELSE -1 END * 10000 * (market_vwap / market_price - 1) AS slippage_bps FROM met
"""
