"""Risk metrics: value at risk, index correlation and beta, relative strength."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.operators import indicators as ind


def historical_var(bars: DataFrame, lookback: int = 252) -> DataFrame:
    """5% and 1% quantiles, mean and deviation of each symbol's last ``lookback`` returns.

    ``percentile`` is exact and interpolates linearly at q * (n - 1); the
    lookback bounds the values any one group holds.
    """
    ret = ind.returns(bars, periods=(1,))
    # Age from the newest bar, from the same ascending order the returns use, so one sort serves both.
    whole = Window.partitionBy("symbol")
    recent = ret.withColumns(
        {
            "_age": F.count("*").over(whole) - F.row_number().over(ind.series_window()) + 1,
            "as_of": F.max("timestamp").over(whole),
        }
    )
    recent = recent.where((F.col("_age") <= lookback) & F.col("returns_1d").isNotNull())
    return recent.groupBy("symbol").agg(
        F.first("as_of").alias("as_of"),
        F.count("*").alias("observations"),
        F.percentile("returns_1d", 0.05).alias("var_95"),
        F.percentile("returns_1d", 0.01).alias("var_99"),
        F.avg("returns_1d").alias("mean_return"),
        F.stddev_samp("returns_1d").alias("stddev_return"),
    )


def historical_var_approx(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5% and 1% quantiles of every symbol's full return history.

    ``percentile_approx`` keeps a bounded sketch per group (rank error
    1/accuracy of n) and merges partial sketches map-side, so a symbol with a
    very long history never has to fit in one task's memory.
    """
    ret = ind.returns(bars, periods=(1,)).where(F.col("returns_1d").isNotNull())
    q = F.percentile_approx("returns_1d", [0.05, 0.01], accuracy)
    return ret.groupBy("symbol").agg(F.count("*").alias("observations"), q.alias("_q")).select(
        "symbol", "observations", F.col("_q")[0].alias("q05"), F.col("_q")[1].alias("q01")
    )


def with_index_return(ret: DataFrame, members: DataFrame) -> DataFrame:
    """Add the equal-weight index return of each trade_date: mean member returns_1d.

    Computed as a window over the day's bars (one row per listed symbol), so
    the bar pipeline is evaluated once instead of once more for the index. Bars
    that an earlier run has seen keep their ``known_index_return``.
    """
    flags = members.select("symbol").distinct().withColumn("_member", F.lit(True))
    day = Window.partitionBy("trade_date")
    member_ret = F.when(F.col("_member") & F.col("returns_1d").isNotNull(), F.col("returns_1d"))
    index = F.avg(member_ret).over(day)
    if "known_index_return" in ret.columns:
        index = F.when(F.col("known"), F.col("known_index_return")).otherwise(index)
    return ret.join(flags, "symbol", "left").withColumn("index_return", index).drop("_member")


def with_index_correlation_beta(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Add index_return, 30-bar correlation and 60- and 252-bar beta against the index return."""
    base = bars if "returns_1d" in bars.columns else ind.returns(bars, periods=(1,))
    joined = with_index_return(base, members)
    both = F.col("returns_1d").isNotNull() & F.col("index_return").isNotNull()
    return with_rolling_pairs(joined, F.when(both, F.col("returns_1d")), F.when(both, F.col("index_return")))


def with_rolling_pairs(bars: DataFrame, x: Column, y: Column) -> DataFrame:
    """Add the correlation over 30 bars and the betas over 60 and 252 bars of ``x`` against ``y``.

    A frame's sums are the running sums at its end less those before its start, so a row costs the same for any length.
    Daily returns lie around zero, so little precision is lost, and frames without any movement stay exactly zero.
    """
    running = ind.series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    terms = {"n": (x.isNotNull()).cast("double"), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    out = bars.withColumns({f"_{k}": F.coalesce(v, F.lit(0.0)) for k, v in terms.items()})
    out = out.withColumn("_sums", F.struct(*[F.sum(f"_{k}").over(running).alias(k) for k in terms]))
    frames = (30, 60, 252)
    out = out.withColumns({f"_before{f}": F.lag("_sums", f).over(ind.series_window()) for f in frames})

    def moments(frame):
        s = {k: F.col(f"_sums.{k}") - F.coalesce(F.col(f"_before{frame}.{k}"), F.lit(0.0)) for k in terms}
        return s["n"] >= 2, *(s[a + b] - s[a] * s[b] / s["n"] for a, b in ("xx", "xy", "yy"))

    enough, xx, xy, yy = moments(30)
    measures = {"index_correlation_30d": F.when(enough & (xx > 0) & (yy > 0), xy / F.sqrt(xx * yy))}
    for frame in frames[1:]:
        enough, _, xy, yy = moments(frame)
        measures[f"beta_{frame}d"] = F.when(enough & (yy > 0), xy / yy)
    return out.withColumns(measures).drop("_sums", *(f"_{k}" for k in terms), *(f"_before{f}" for f in frames))


def index_correlation_beta(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Rolling correlation (30 bars) and beta (60, 252 bars) against the index return."""
    return with_index_correlation_beta(bars, members).select(
        "symbol", "timestamp", "index_return", "index_correlation_30d", "beta_60d", "beta_252d"
    )


def with_sector_relative_strength(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add sector, the sector's mean 21-bar return that day and the relative strength.

    The sector mean is a window over the (sector, day) group, which holds at
    most one bar per listed symbol.
    """
    base = bars if "returns_21d" in bars.columns else ind.returns(bars, periods=(21,))
    dim = sectors.select("symbol", F.col("sector").alias("_sector"))
    out = base.join(dim, "symbol", "left").withColumn("sector", F.coalesce(F.col("_sector"), F.lit("Other"))).drop("_sector")
    out = out.withColumn(
        "sector_mean_return_21d", F.avg("returns_21d").over(Window.partitionBy("sector", "trade_date"))
    )
    return out.withColumn(
        "sector_relative_strength",
        ind.guarded_div(1.0 + F.col("returns_21d"), 1.0 + F.col("sector_mean_return_21d")),
    )


def sector_relative_strength(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """(1 + returns_21d) / (1 + mean returns_21d of the sector that day)."""
    return with_sector_relative_strength(bars, sectors).select(
        "symbol", "timestamp", "sector", "sector_mean_return_21d", "sector_relative_strength"
    )
