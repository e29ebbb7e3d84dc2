"""Jobs over trusted daily bars: indicators, risk, scores and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake import market
from equilake.context import read_table
from equilake.operators import enrich, indicators as ind, risk, scores
from equilake.operators.cleanse import BAR_COLUMNS, clean_daily_bars as _clean, cross_source_consistency as _xsrc, restated_bars as _restated
from equilake.sources.lake import in_date_range

BRONZE_COLUMNS = [
    "source", "ingestion_timestamp", "data_timestamp", "sequence_id", "symbol", "open_price",
    "high_price", "low_price", "close_price", "volume", "value", "bid_price", "ask_price", "is_valid",
]


def bars(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Trusted daily bars of the bronze table, of the days from ``start`` to ``end`` where these are given.

    Only the columns cleansing needs are read, and only the partitions of these days.
    """
    landed = in_date_range(read_table(spark, root, "bronze_prices"), start, end)
    return _clean(landed.select(*BRONZE_COLUMNS))


def _key(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("symbol", "timestamp", *cols)


def clean_daily_bars(spark, root):
    return bars(spark, root).select(*BAR_COLUMNS)


def restated_bars(spark, root):
    return _restated(read_table(spark, root, "bronze_prices").select(*BRONZE_COLUMNS))


def latest_bar(spark, root):
    b = bars(spark, root)
    payload = ["trade_date", "open", "high", "low", "close", "volume", "value", "source"]
    latest = b.groupBy("symbol").agg(F.max_by(F.struct(*payload), "timestamp").alias("_r"))
    return latest.select("symbol", "_r.*")


def moving_averages(spark, root):
    cols = [f"sma_{n}" for n in ind.SMA_PERIODS] + ["ema_12", "ema_26", "macd", "macd_signal", "macd_histogram"]
    return _key(ind.moving_averages(bars(spark, root)), *cols)


def ema_recursive(spark, root):
    return ind.ema_recursive(bars(spark, root))


def rsi(spark, root):
    return _key(ind.rsi(bars(spark, root)), "avg_gain", "avg_loss", "rsi_14")


def bollinger_bands(spark, root):
    return _key(ind.bollinger_bands(bars(spark, root)), "bb_middle", "bb_upper", "bb_lower", "bb_width", "bb_position")


def stochastic_oscillator(spark, root):
    return _key(ind.stochastic(bars(spark, root)), "stoch_k", "stoch_d")


def average_true_range(spark, root):
    return _key(ind.average_true_range(bars(spark, root)), "true_range", "atr_14")


def volume_indicators(spark, root):
    return _key(ind.volume_indicators(bars(spark, root)), "volume_sma_20", "volume_ratio", "on_balance_volume")


def returns_volatility(spark, root):
    cols = [f"returns_{n}d" for n in ind.RETURN_PERIODS] + [f"volatility_{n}d" for n in ind.VOLATILITY_PERIODS]
    return _key(ind.returns_volatility(bars(spark, root)), *cols)


def money_flow_index(spark, root):
    return _key(ind.money_flow_index(bars(spark, root)), "money_flow_index")


def max_drawdown(spark, root):
    return _key(ind.max_drawdown(bars(spark, root)), "max_drawdown_60d")


def silver_derived_fields(spark, root):
    return scores.silver_derived_fields(bars(spark, root))


def row_quality_scores(spark, root):
    return scores.row_quality_scores(bars(spark, root))


def silver_quality_report(spark, root):
    return scores.silver_quality_report(bars(spark, root))


def composite_scores(spark, root):
    return scores.composite_scores(bars(spark, root))


def classify_symbols(spark, root):
    return enrich.classify_symbols(bars(spark, root), read_table(spark, root, "listings"))


def market_structure_weights(spark, root):
    return enrich.market_structure_weights(bars(spark, root), read_table(spark, root, "listings"))


def _members(spark, root):
    return read_table(spark, root, "listings").where(F.col("is_index_member"))


def index_correlation_beta(spark, root):
    return risk.index_correlation_beta(bars(spark, root), _members(spark, root))


def sector_relative_strength(spark, root):
    return risk.sector_relative_strength(bars(spark, root), read_table(spark, root, "listings"))


def historical_var(spark, root):
    return risk.historical_var(bars(spark, root))


def historical_var_approx(spark, root):
    return risk.historical_var_approx(bars(spark, root))


def top_performers(spark, root, n: int = 10):
    """Ten best 21-bar returns on the latest date, with SMA-20, RSI and 30-bar volatility."""
    b = bars(spark, root)
    full = ind.rsi(ind.returns_volatility(b))
    full = full.withColumn("sma_20", F.avg("close").over(ind.trailing(20)))
    latest = b.select(F.max("trade_date").alias("trade_date"))
    cand = full.join(latest, "trade_date", "left_semi").where(F.col("returns_21d").isNotNull())
    order = [F.col("returns_21d").desc(), F.col("symbol").asc()]
    top = cand.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "symbol", "trade_date", "close", "returns_21d", "sma_20", "rsi_14", "volatility_30d",
    )


def top_movers(spark, root, n: int = 10):
    """Per trading date, the n leaders by volume, value, gain and loss.

    Each bar is stacked once per criterion with a sort key (descending
    criteria negated), so all four rankings come from one window partitioned
    by (trade_date, criterion), which Spark runs with a per-group limit.
    """
    b = bars(spark, root)
    b = b.withColumn("change", ind.guarded_div(F.col("close"), ind.prev("close")) - 1.0)
    value = F.when(~F.isnan("value"), F.col("value"))
    criteria = [
        ("volume", F.col("volume").cast("double"), True),
        ("value", value, True),
        ("gain", F.col("change"), True),
        ("loss", F.col("change"), False),
    ]
    stacked = b.select(
        "trade_date",
        "symbol",
        F.explode(
            F.array(*[
                F.struct(F.lit(name).alias("criterion"), metric.alias("metric"), (-metric if desc else metric).alias("k"))
                for name, metric, desc in criteria
            ])
        ).alias("_c"),
    ).select("trade_date", "symbol", "_c.*").where(F.col("metric").isNotNull())
    w = Window.partitionBy("trade_date", "criterion").orderBy(F.col("k").asc(), F.col("symbol").asc())
    ranked = stacked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("trade_date", "criterion", F.col("rank").cast("int"), "symbol", "metric")


def symbol_statistics(spark, root):
    b = bars(spark, root)
    out = b.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.min_by("close", "timestamp").alias("first_close"),
        F.max_by("close", "timestamp").alias("last_close"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.avg("close").alias("avg_close"),
        F.avg("volume").alias("avg_volume"),
        F.sum("value").alias("total_value"),
    )
    return out.select(
        "symbol", "bars", "first_date", "last_date", "first_close", "last_close", "min_close", "max_close",
        "avg_close", (F.col("last_close") / F.col("first_close") - 1.0).alias("period_return"),
        "avg_volume", "total_value",
    )


def top_symbols_by_rows(spark, root, n: int = 10):
    scored = scores.bar_quality(bars(spark, root))
    agg = scored.groupBy("symbol").agg(F.count("*").alias("bars"), F.avg("completeness").alias("avg_completeness"))
    order = [F.col("bars").desc(), F.col("symbol").asc()]
    top = agg.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "symbol", "bars", "avg_completeness")


def analytics_summary(spark, root):
    """Quality, volatility, returns and volume over all symbols on the latest trading day, and the returns of index members."""
    full = scores.bar_quality(ind.returns_volatility(bars(spark, root)))
    full = enrich.with_market_structure(full, read_table(spark, root, "listings"))
    quality_score = scores.blended_quality(F.col("completeness"), F.col("accuracy"), F.col("reliability"))
    member = F.col("index_weight") > 0
    # Every day is summed up in the same pass, one row each, so the latest needs no join.
    daily = full.groupBy("trade_date").agg(
        F.count("*").alias("rows"),
        F.avg(quality_score).alias("avg_quality_score"),
        F.avg("volatility_30d").alias("avg_volatility_30d"),
        F.avg("returns_21d").alias("avg_returns_21d"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
        F.count_if(member).alias("member_rows"),
        F.avg(F.when(member, F.col("returns_21d"))).alias("member_avg_returns_21d"),
    )
    latest = daily.agg(F.max_by(F.struct(*daily.columns), "trade_date").alias("day")).select("day.*")
    return latest.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("rows", "member_rows")})


def price_limit_breaches(spark, root):
    b = ind.price_change(bars(spark, root))
    pc = F.col("prev_close")
    breach = pc.isNotNull() & (
        (F.col("close") > pc * market.PRICE_LIMIT_UP) | (F.col("close") < pc * market.PRICE_LIMIT_DOWN)
    )
    return b.where(breach).select("symbol", "timestamp", "prev_close", "close", (F.col("close") / pc - 1.0).alias("change_pct"))


def flag_anomalies(spark, root, move=0.15, min_volume=100, spike=10.0):
    b = ind.volume_indicators(ind.price_change(bars(spark, root)))
    flags = {
        "big_move": F.abs(F.col("price_change_pct")) > move,
        "low_volume": F.col("volume") < min_volume,
        "volume_spike": F.coalesce(F.col("volume") > spike * F.col("volume_sma_20"), F.lit(False)),
    }
    out = b.withColumns(flags)
    return out.where(F.col("big_move") | F.col("low_volume") | F.col("volume_spike")).select(
        "symbol", "timestamp", "big_move", "low_volume", "volume_spike", "price_change_pct", "volume", "volume_sma_20"
    )


def cross_source_consistency(spark, root):
    return _xsrc(read_table(spark, root, "bronze_prices").select(*BRONZE_COLUMNS))


def select_universe(spark, root, start=dt.date(2024, 1, 1), end=dt.date(2024, 12, 31), symbols=None):
    b = bars(spark, root, start, end)
    if symbols is None:
        universe = _members(spark, root).select("symbol")
    else:
        universe = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    return b.join(universe, "symbol", "left_semi").select(*BAR_COLUMNS)


def calendar_gaps(spark, root, holidays=()):
    from equilake.operators.quality import calendar_gaps as gaps

    return gaps(bars(spark, root), holidays)
