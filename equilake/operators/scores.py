"""Per-bar quality and composite scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake import market
from equilake.operators import indicators as ind


def bar_quality(bars: DataFrame) -> DataFrame:
    """Completeness, accuracy and source reliability of each bar.

    completeness is the non-null share of open, high, low and volume;
    accuracy is 1.0 when open and close lie within low..high, else 0.5;
    reliability comes from the source's weight in the market profile.
    """
    filled = sum(F.col(c).isNotNull().cast("int") for c in ("open", "high", "low", "volume"))
    consistent = F.col("open").between(F.col("low"), F.col("high")) & F.col("close").between(
        F.col("low"), F.col("high")
    )
    reliability = F.lit(market.DEFAULT_RELIABILITY)
    for weight in sorted(set(market.SOURCE_RELIABILITY.values())):
        names = [s for s, w in market.SOURCE_RELIABILITY.items() if w == weight]
        reliability = F.when(F.col("source").isin(names), F.lit(weight)).otherwise(reliability)
    return bars.withColumns(
        {
            "completeness": filled / 4.0,
            "accuracy": F.when(F.coalesce(consistent, F.lit(False)), 1.0).otherwise(0.5),
            "reliability": reliability,
        }
    )


def blended_quality(completeness, accuracy, reliability):
    return 0.4 * completeness + 0.4 * accuracy + 0.2 * reliability


def row_quality_scores(bars: DataFrame) -> DataFrame:
    """Mean scores and the blended quality score per trading date."""
    scored = bar_quality(bars)
    daily = scored.groupBy("trade_date").agg(
        F.count("*").alias("rows"),
        F.avg("completeness").alias("avg_completeness"),
        F.avg("accuracy").alias("avg_accuracy"),
        F.avg("reliability").alias("avg_reliability"),
    )
    blend = blended_quality(
        F.coalesce(F.col("avg_completeness"), F.lit(0.0)),
        F.coalesce(F.col("avg_accuracy"), F.lit(0.0)),
        F.coalesce(F.col("avg_reliability"), F.lit(0.0)),
    )
    # Round half up on the decimal value, not on the binary double.
    return daily.withColumn("quality_score", F.round(blend.cast("decimal(20,10)"), 3).cast("double"))


def silver_quality_report(bars: DataFrame) -> DataFrame:
    scored = bar_quality(bars)
    return scored.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("symbol").alias("distinct_symbols"),
        F.avg("completeness").alias("avg_completeness"),
        F.avg("accuracy").alias("avg_accuracy"),
        F.avg("reliability").alias("avg_reliability"),
        F.min("completeness").alias("min_completeness"),
        F.max("completeness").alias("max_completeness"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


COMPOSITE_COLUMNS = [
    "momentum_score_1m", "momentum_score_3m", "momentum_score_6m", "momentum_score_12m", "sharpe_ratio_60d",
    "quality_score", "liquidity_score", "volatility_score",
]


def with_composite_scores(bars: DataFrame) -> DataFrame:
    """Add momentum scores, Sharpe ratio, and quality, liquidity and volatility scores.

    ``bars`` have the columns of ``returns_volatility`` and ``volume_indicators``.
    """
    half_year = ind.guarded_div(F.col("close"), ind.prev("close", 126)) - 1.0
    out = bar_quality(bars.withColumn("returns_126d", half_year))
    ratio, vol30 = F.col("volume_ratio"), F.col("volatility_30d")
    out = out.withColumns(
        {
            **{
                f"momentum_score_{name}": F.coalesce(F.col(f"returns_{n}d") * 100.0, F.lit(0.0))
                for n, name in ((21, "1m"), (63, "3m"), (126, "6m"), (252, "12m"))
            },
            "sharpe_ratio_60d": F.coalesce(ind.guarded_div(F.col("returns_63d"), F.col("volatility_60d")), F.lit(0.0)),
            "quality_score": blended_quality(F.col("completeness"), F.col("accuracy"), F.col("reliability")),
            "liquidity_score": F.when(ratio > 1.5, 1.0).when(ratio > 1.0, 0.8).when(ratio > 0.5, 0.6).otherwise(0.3),
            "volatility_score": F.when(vol30 < 0.2, 1.0).when(vol30 < 0.4, 0.8).when(vol30 < 0.6, 0.6).otherwise(0.3),
        }
    )
    return out.drop("returns_126d", "completeness", "accuracy", "reliability")


def composite_scores(bars: DataFrame) -> DataFrame:
    """Momentum, Sharpe, quality, liquidity and volatility scores per bar."""
    series = ind.volume_indicators(ind.returns_volatility(bars))
    return with_composite_scores(series).select("symbol", "timestamp", *COMPOSITE_COLUMNS)


def silver_derived_fields(bars: DataFrame) -> DataFrame:
    out = ind.price_change(bars)
    spread = F.col("ask_price") - F.col("bid_price")
    return out.select(
        "symbol",
        "timestamp",
        "prev_close",
        "price_change",
        "price_change_pct",
        "price_limit_up",
        "price_limit_down",
        F.when(F.col("volume") > 0, (F.col("high") + F.col("low") + F.col("close")) / 3.0)
        .otherwise(F.col("close"))
        .alias("vwap"),
        spread.alias("bid_ask_spread"),
        ind.guarded_div(spread, F.col("close")).alias("bid_ask_spread_pct"),
    )


def batch_quality_score(bars: DataFrame) -> DataFrame:
    """One-row blended quality of a batch of bars: 0.4 / 0.4 / 0.2 of the mean scores, to 3 places."""
    scored = bar_quality(bars).agg(
        F.avg("completeness").alias("c"), F.avg("accuracy").alias("a"), F.avg("reliability").alias("r")
    )
    blend = blended_quality(*[F.coalesce(F.col(x), F.lit(0.0)) for x in ("c", "a", "r")])
    return scored.select(F.round(blend.cast("decimal(20,10)"), 3).cast("double").alias("quality_score"))
