"""End-to-end pipelines: landed points to bronze, bronze to silver, silver to gold, and the stream set.

Silver and gold are keyed by (symbol, timestamp); a rerun replaces the
affected month partitions instead of appending duplicates.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equilake.context import new_location, read_table, table_glob
from equilake.functions.columns import date_parts, trading_session
from equilake.operators import enrich, indicators as ind, quality, risk, scores
from equilake.operators.cleanse import BAR_COLUMNS, cleanse_prices
from equilake.plans import bars as stored_bars
from equilake.plans.bars import bars as trusted_bars
from equilake.plans.bus import DELIVERY, first_deliveries
from equilake.sources import lake, vendors
from equilake.sources.messages import parse_envelope, tick_rows
from equilake.sources.vendors import normalize_dividends
from equilake.streaming import jobs as stream_jobs


def to_bronze(points: DataFrame, source: str | Column, now: dt.datetime | Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Price points (symbol, timestamp, OHLC, volume, value) as bronze rows with lineage and session, after the columns ``keep``."""
    ingested = F.localtimestamp() if now is None else F.lit(now)
    raw = F.to_json(F.struct(*points.columns))
    return points.select(
        *keep,
        F.lit(source).alias("source"),
        ingested.alias("ingestion_timestamp"),
        F.col("timestamp").alias("data_timestamp"),
        F.lit(None).cast("bigint").alias("sequence_id"),
        "symbol",
        F.lit("HOSE").alias("exchange"),
        F.lit("STOCK").alias("market_type"),
        "open_price", "high_price", "low_price", "close_price",
        F.col("volume").cast("bigint").alias("volume"),
        F.col("value").cast("double").alias("value"),
        F.lit(None).cast("double").alias("bid_price"),
        F.lit(None).cast("double").alias("ask_price"),
        F.lit(None).cast("bigint").alias("bid_volume"),
        F.lit(None).cast("bigint").alias("ask_volume"),
        trading_session(F.col("timestamp")).alias("trading_session"),
        F.lit(False).alias("is_trading_halt"),
        raw.alias("raw_data"),
        F.lit(True).alias("is_valid"),
        F.lit(None).cast("string").alias("validation_errors"),
        *[c.alias(n) for n, c in date_parts(F.col("timestamp")).items()],
    )


def ingest_bronze(points: DataFrame, source: str, table_path: str, min_score: float = 0.5,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """Convert, validate and land a batch of points; a batch scoring under ``min_score`` is not written.

    The gate is one small aggregate per batch (rules are counted in one pass);
    only the accepted rows are written, partitioned by year, month and day.
    Returns the quality report of the batch.
    """
    bronze = to_bronze(points, source)
    rules = quality.scored_bronze_rules(as_of or dt.datetime.now())
    batch = bronze.withColumn("_batch", F.lit(1))
    report = quality.quality_report(quality.run_rules(batch, rules, ["_batch"]), ["_batch"])
    verdict = report.first()
    if verdict is not None and verdict.score >= min_score:
        lake.write_partitioned(bronze, table_path, lake.DAY_PARTITION)
    return report.drop("_batch")


def response_points(payloads: DataFrame) -> DataFrame:
    """Bronze rows of all price points in vendor responses, with the ``payload_id`` of their response."""
    history = (vendors.normalize_vndirect_history, vendors.normalize_ssi_history, vendors.normalize_tcbs_history)
    quotes = vendors.normalize_quotes(payloads).withColumn("received_at", F.col("timestamp"))
    points = reduce(DataFrame.unionByName, [*(f(payloads, with_arrival=True) for f in history), quotes])
    return to_bronze(points, F.col("source"), F.col("received_at"), keep=("payload_id",))


def accepted_responses(rows: DataFrame, min_score: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """The rows of responses that reach ``min_score``, and the report of every response; each is judged at its arrival."""
    reports = quality.batch_reports(rows, "payload_id", F.col("ingestion_timestamp"), min_score)
    good = reports.where("accepted").select(F.col("payload_id").alias("_good"))
    return rows.join(good, F.col("payload_id").eqNullSafe(F.col("_good")), "left_semi").drop("payload_id"), reports


def ingest_responses(payloads: DataFrame, table_path: str, min_score: float = 0.5) -> DataFrame:
    """Append the rows of accepted vendor responses to the bronze table; return the report of every response.

    A response without any point is rejected with a score of zero.
    """
    accepted, reports = accepted_responses(response_points(payloads), min_score)
    lake.write_partitioned(accepted, table_path, lake.DAY_PARTITION)
    sent = payloads.where(F.col("endpoint").isin("history", "quote")).select("payload_id")
    return sent.join(reports, "payload_id", "left").fillna({"score": 0.0, "accepted": False})


def bronze_ingest_gate(spark: SparkSession, root: str, min_score: float = 0.5) -> DataFrame:
    """The bronze rows of all vendor responses whose quality score is high enough to land."""
    return accepted_responses(response_points(read_table(spark, root, "vendor_payloads")), min_score)[0]


SILVER_COLUMNS = [
    "symbol", "timestamp", "date", "exchange", "sector", "industry", "market_cap_category", "open_price",
    "high_price", "low_price", "close_price", "volume", "value", "adj_open", "adj_high", "adj_low", "adj_close",
    "adj_volume", "price_change", "price_change_pct", "vwap", "trades_count", "avg_trade_size", "bid_ask_spread",
    "bid_ask_spread_pct", "turnover_ratio", "is_vn30", "foreign_ownership_pct", "foreign_ownership_limit_pct",
    "price_limit_up", "price_limit_down", "data_completeness_score", "data_accuracy_score",
    "source_reliability_score", "last_updated", "data_sources", "year", "month", "day",
]


def silver_bars(spark: SparkSession, root: str) -> DataFrame:
    """The 39-column silver table: cleansed, classified, derived and scored daily bars."""
    return silver_rows(spark, root, trusted_bars(spark, root))


def silver_rows(spark: SparkSession, root: str, bars: DataFrame) -> DataFrame:
    """Silver rows of whole series of trusted bars, with the ticks, dividends and listings of ``root``."""
    listings = read_table(spark, root, "listings")
    derived = enrich.with_classification(scores.bar_quality(ind.price_change(bars)), listings)
    ticks = first_deliveries(tick_rows(parse_envelope(read_table(spark, root, "market_messages")), keep=DELIVERY))
    out = enrich.with_liquidity(derived, ticks, listings)
    out = enrich.with_adjustment(out, normalize_dividends(read_table(spark, root, "vendor_payloads")))
    spread_abs = F.col("ask_price") - F.col("bid_price")
    return out.select(
        "symbol", "timestamp", F.col("trade_date").alias("date"), "exchange", "sector", "industry",
        "market_cap_category",
        F.col("open").alias("open_price"), F.col("high").alias("high_price"), F.col("low").alias("low_price"),
        F.col("close").alias("close_price"), "volume", "value",
        "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume",
        "price_change", "price_change_pct",
        F.when(F.col("volume") > 0, (F.col("high") + F.col("low") + F.col("close")) / 3.0).otherwise(F.col("close")).alias("vwap"),
        F.col("trades_count").cast("int").alias("trades_count"), "avg_trade_size",
        spread_abs.alias("bid_ask_spread"), ind.guarded_div(spread_abs, F.col("close")).alias("bid_ask_spread_pct"),
        "turnover_ratio", F.col("is_index_member").alias("is_vn30"),
        F.lit(None).cast("double").alias("foreign_ownership_pct"), "foreign_ownership_limit_pct",
        "price_limit_up", "price_limit_down",
        F.col("completeness").alias("data_completeness_score"), F.col("accuracy").alias("data_accuracy_score"),
        F.col("reliability").alias("source_reliability_score"),
        F.col("ingestion_timestamp").alias("last_updated"), F.col("source").alias("data_sources"),
        *[c.alias(n) for n, c in date_parts(F.col("timestamp")).items()],
    )


def refresh_silver(spark: SparkSession, root: str, symbols: DataFrame, table_path: str, staging_root: str) -> None:
    """Bring the stored silver rows of ``symbols`` up to date with the landed bars.

    A changed bar also moves the next bar's price change and, before an ex-date, the adjusted prices of all earlier ones.
    So the symbols' series are computed anew and compared with the stored rows, and only rows that differ are written.
    """
    fresh = silver_rows(spark, root, trusted_bars(spark, root).join(symbols.select("symbol").distinct(), "symbol", "left_semi"))
    if lake.has_files(spark, table_path):
        fresh = fresh.exceptAll(spark.read.parquet(table_path).select(*fresh.columns))
    lake.upsert_rows(fresh, table_path, ["symbol", "timestamp"], lake.MONTH_PARTITION, staging_root)


def refresh_restated(spark: SparkSession, root: str, table_path: str) -> DataFrame:
    """Refresh the silver rows of bars that late deliveries added or changed; return those bars."""
    restated = stored_bars.restated_bars(spark, root)
    refresh_silver(spark, root, restated, table_path, new_location(spark, "silver"))
    return restated


def follow_bronze(spark: SparkSession, root: str, table_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep the silver table current with the bronze files of ``root``; by default, take what is new and end.

    The checkpoint remembers the files that were taken, so a run without new ones reads none. Others tell which symbols
    have news, and only their rows are computed.
    """
    schema = read_table(spark, root, "bronze_prices").schema
    landed = spark.readStream.schema(schema).parquet(table_glob(root, "bronze_prices"))

    def refresh(batch: DataFrame, _: int) -> None:
        symbols = cleanse_prices(batch).select("symbol").distinct()
        refresh_silver(batch.sparkSession, root, symbols, table_path, new_location(spark, "silver"))

    return (landed.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(refresh).queryName("silver").start())


def gold_analytics(spark: SparkSession, root: str) -> DataFrame:
    """The 61-column gold table: indicators, returns, risk, market structure and scores per bar."""
    return gold_columns(gold_series(trusted_bars(spark, root), read_table(spark, root, "listings")))


#: Earlier bars of a symbol that its next bar's measures look back on.
CARRIED_BARS = 252


def carried_bars(series: DataFrame) -> DataFrame:
    """The last bars of each symbol with the values that a later run can't compute from them alone."""
    age = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("timestamp")))
    kept = series.select(*BAR_COLUMNS, F.col("index_return").alias("known_index_return"), F.col("on_balance_volume").alias("known_on_balance_volume"))
    return kept.withColumn("_age", age).where(F.col("_age") <= CARRIED_BARS).drop("_age")


def carry_gold(spark: SparkSession, root: str, day: dt.date, state: str) -> None:
    """Start the table ``state`` for :func:`gold_of_day` from all bars up to ``day``; needed once, or after old bars were restated."""
    series = gold_series(trusted_bars(spark, root, end=day), read_table(spark, root, "listings"))
    lake.replace_partitions(carried_bars(series).withColumn("as_of", F.lit(day)), state, ["as_of"])


def gold_of_day(spark: SparkSession, root: str, day: dt.date, state: str) -> DataFrame:
    """The gold rows of one day, equal to those of a full run; days are run in order.

    Reads the bronze partition of that day, and from ``state`` the last year of bars that the day before left. Stores the
    same for the next day, under this day's date, so that a day can be run again.
    """
    stored = spark.read.parquet(state).where(F.col("as_of") < F.lit(day))
    last = stored.agg(F.max("as_of")).first()[0]
    before = stored.where(F.col("as_of") == F.lit(last)).drop("as_of").withColumn("known", F.lit(True))
    today = trusted_bars(spark, root, day, day).withColumn("known", F.lit(False))
    series = gold_series(before.unionByName(today, allowMissingColumns=True), read_table(spark, root, "listings"))
    path = new_location(spark, "gold")
    series.where(~F.col("known")).write.parquet(path)
    found = spark.read.schema(series.schema).parquet(path)
    seen = before.withColumnsRenamed({"known_index_return": "index_return", "known_on_balance_volume": "on_balance_volume"})
    carried = carried_bars(seen.unionByName(found.select(*seen.columns)))
    lake.replace_partitions(carried.withColumn("as_of", F.lit(day)), state, ["as_of"])
    return gold_columns(found)


def gold_series(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Trusted bars with all measures of the gold table.

    Every measure is a column added to one chain, so the bars are computed
    once. First come the windows by symbol, then those by day (member weights,
    sector means, index return), and last the measures against the index, again
    by symbol: each group shares one shuffle.
    """
    series = bars
    for step in (ind.moving_averages, ind.rsi, ind.stochastic, ind.bollinger_bands, ind.average_true_range,
                 ind.volume_indicators, ind.returns_volatility, ind.money_flow_index, ind.max_drawdown,
                 scores.with_composite_scores):
        series = step(series)
    out = enrich.with_market_structure(series, listings)
    out = risk.with_sector_relative_strength(out, listings)
    return risk.with_index_correlation_beta(out, listings.where(F.col("is_index_member")))


def gold_columns(out: DataFrame) -> DataFrame:
    """Measured bars in the layout of the gold table."""
    vwap = F.when(F.col("volume") > 0, F.col("value") / F.col("volume")).otherwise(F.col("close"))
    return out.select(
        "symbol", F.col("trade_date").alias("date"), "timestamp", "open", "high", "low", "close", "volume", "value",
        vwap.alias("vwap"),
        *[f"returns_{n}d" for n in ind.RETURN_PERIODS],
        *[f"sma_{n}" for n in ind.SMA_PERIODS],
        "ema_12", "ema_26", "macd", "macd_signal", "macd_histogram", "rsi_14", "stoch_k", "stoch_d",
        "bb_upper", "bb_middle", "bb_lower", "bb_width", "bb_position",
        *[f"volatility_{n}d" for n in ind.VOLATILITY_PERIODS],
        "atr_14", "volume_sma_20", "volume_ratio", "money_flow_index", "on_balance_volume",
        "market_cap", "enterprise_value", "free_float_market_cap",
        F.col("index_correlation_30d").alias("vn_index_correlation_30d"), F.col("index_weight").alias("vn30_weight"),
        "sector_relative_strength", "beta_60d", "beta_252d", "sharpe_ratio_60d", "max_drawdown_60d",
        "momentum_score_1m", "momentum_score_3m", "momentum_score_6m", "momentum_score_12m",
        "quality_score", "liquidity_score", "volatility_score",
        *[c.alias(n) for n, c in date_parts(F.col("timestamp")).items()],
    )


def publish_layer(df: DataFrame, path: str) -> None:
    """Upsert a silver or gold frame into its month-partitioned table at ``path``."""
    lake.replace_partitions(df, path, lake.MONTH_PARTITION)


def start_stream_pipeline(spark: SparkSession, source: str, out_root: str, trigger=None) -> list:
    """Start the eight stream outputs, each with its own sink and checkpoint under ``out_root``."""
    def paths(name):
        return os.path.join(out_root, name), os.path.join(out_root, "_checkpoints", name)

    def bus():
        return stream_jobs.read_bus(spark, source)

    started = [
        stream_jobs.land_ticks(bus(), *paths("ticks"), trigger=trigger),
        stream_jobs.minute_bars(bus(), *paths("bars_1m"), 60, "1m", trigger=trigger),
        stream_jobs.minute_bars(bus(), *paths("bars_5m"), 300, "5m", trigger=trigger),
        stream_jobs.daily_summary(bus(), *paths("daily"), os.path.join(out_root, "_staging", "daily"), trigger=trigger),
        stream_jobs.land_signals(bus(), *paths("signals"), trigger=trigger),
        stream_jobs.signal_summary(bus(), *paths("signal_summary"), trigger=trigger),
        stream_jobs.land_risk_events(bus(), *paths("risk_events"), trigger=trigger),
        stream_jobs.risk_summary(bus(), *paths("risk_summary"), trigger=trigger),
    ]
    return started




def ingest_signals(signals: DataFrame, source: str) -> DataFrame:
    """Stamp trading signals with source, ingestion time and date parts; a missing time means now."""
    ts = F.coalesce(F.col("timestamp"), F.localtimestamp())
    return signals.withColumns(
        {"source": F.lit(source), "ingestion_timestamp": F.localtimestamp(), "timestamp": ts}
        | {n: c for n, c in date_parts(ts).items()}
    )


def ingest_risk_events(events: DataFrame, source: str) -> DataFrame:
    """Stamp risk events with source, ingestion time and date parts; a missing time means now."""
    return ingest_signals(events, source)


def minute_bar_features(spark: SparkSession, root: str) -> DataFrame:
    """One- and five-minute bars from the tick stream with body, range, typical price and VWAP."""
    from equilake.operators import messages as msg
    from equilake.plans import bus

    return msg.bar_features(bus.stream_minute_bars(spark, root))


def silver_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """The silver rule suite per year and month of the silver table: level, passed, affected rows."""
    flags = stored_bars.cross_source_consistency(spark, root).select("symbol", "timestamp", "price_inconsistent", "volume_inconsistent")
    silver = quality.with_previous_close(silver_bars(spark, root)).join(flags, ["symbol", "timestamp"], "left")
    return quality.run_rules(silver, [*quality.silver_rules(), quality.cross_source_rule()], ["year", "month"]).drop("_rows")


def gold_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """The gold invariant suite per year and month of the gold table."""
    return quality.run_rules(gold_analytics(spark, root), quality.gold_rules(), ["year", "month"]).drop("_rows")


def batch_quality_score(spark: SparkSession, root: str) -> DataFrame:
    """Blended quality score of all trusted daily bars, as the silver job reports per batch."""
    return scores.batch_quality_score(trusted_bars(spark, root))
