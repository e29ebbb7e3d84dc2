"""Joins of bars with the symbol dimension, ticks and corporate actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake import market

DEFAULT_SHARES = 1_000_000
FREE_FLOAT_SHARE = 0.7


CLASS_COLUMNS = ["exchange", "sector", "industry", "market_cap_category", "is_index_member", "listed"]


def with_classification(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add exchange, sector, industry, size category, index membership and listed flag by symbol.

    The listing dimension has one row per listed company; Spark broadcasts it
    when its measured size is under the broadcast threshold and shuffles
    otherwise.
    """
    dim = listings.select(
        "symbol",
        F.upper(F.trim("exchange")).alias("_exchange"),
        F.col("sector").alias("_sector"),
        F.col("industry").alias("_industry"),
        F.col("market_cap_category").alias("_category"),
        F.col("is_index_member").alias("_member"),
        F.lit(True).alias("_listed"),
    )
    out = df.join(dim, "symbol", "left")
    member = F.coalesce(F.col("_member"), F.lit(False))
    sector = F.coalesce(F.col("_sector"), F.lit("Other"))
    out = out.withColumns(
        {
            "exchange": F.when(F.col("_exchange").isin(*market.EXCHANGES), F.col("_exchange"))
            .when(member, F.lit("HOSE"))
            .otherwise(F.lit("HNX")),
            "sector": sector,
            "industry": F.coalesce(F.col("_industry"), sector),
            "market_cap_category": F.coalesce(F.col("_category"), F.lit("SMALL")),
            "is_index_member": member,
            "listed": F.coalesce(F.col("_listed"), F.lit(False)),
        }
    )
    return out.drop("_exchange", "_sector", "_industry", "_category", "_member", "_listed")


def classify_symbols(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Classification of every symbol that has bars."""
    return with_classification(bars.select("symbol").distinct(), listings).select("symbol", *CLASS_COLUMNS)


def with_market_structure(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Add market cap, enterprise and free-float value and the member weight in the index that day.

    Members' total per day is a window over the day's bars (one per listed
    symbol), so the bars are not computed a second time for the total.
    """
    dim = listings.select(
        "symbol", F.col("shares_outstanding").alias("_shares"), F.col("is_index_member").alias("_is_member")
    )
    out = bars.join(dim, "symbol", "left")
    cap = F.col("close") * F.coalesce(F.col("_shares"), F.lit(DEFAULT_SHARES)).cast("double")
    member = F.coalesce(F.col("_is_member"), F.lit(False))
    out = out.withColumns({"market_cap": cap, "_member": member})
    day = Window.partitionBy("trade_date")
    out = out.withColumn("_total", F.sum(F.when(F.col("_member"), F.col("market_cap"))).over(day))
    return out.withColumns(
        {
            "enterprise_value": F.col("market_cap"),
            "free_float_market_cap": FREE_FLOAT_SHARE * F.col("market_cap"),
            "index_weight": F.when(F.col("_member") & (F.col("_total") > 0), F.col("market_cap") / F.col("_total"))
            .otherwise(F.lit(0.0)),
        }
    ).drop("_shares", "_is_member", "_member", "_total")


def market_structure_weights(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Market cap, enterprise and free-float value, and each member's index weight, per bar."""
    return with_market_structure(bars, listings).select(
        "symbol", "timestamp", "market_cap", "enterprise_value", "free_float_market_cap", "index_weight"
    )


def with_liquidity(bars: DataFrame, ticks: DataFrame, listings: DataFrame) -> DataFrame:
    """Add trade count and size from ticks, turnover and the foreign-ownership limit from the listing.

    Ticks are reduced to one count per symbol and day before the join (a
    partial aggregate, so a hot symbol collapses map-side), so the join sees
    one row per bar on both sides.
    """
    counts = ticks.groupBy("symbol", F.to_date("event_time").alias("trade_date")).agg(
        F.count("*").alias("trades_count")
    )
    dim = listings.select(
        "symbol", F.col("shares_outstanding").alias("_shares"), F.col("foreign_ownership_limit").alias("_fol")
    )
    out = bars.join(counts, ["symbol", "trade_date"], "left").join(dim, "symbol", "left")
    return out.withColumns(
        {
            "avg_trade_size": F.col("volume") / F.col("trades_count"),
            "turnover_ratio": F.when(F.col("_shares") > 0, F.col("volume") / F.col("_shares")),
            "foreign_ownership_limit_pct": F.col("_fol").cast("double"),
        }
    ).drop("_shares", "_fol")


def liquidity_fields(bars: DataFrame, ticks: DataFrame, listings: DataFrame) -> DataFrame:
    """Trade count, average trade size, turnover and foreign-ownership limit per bar."""
    return with_liquidity(bars, ticks, listings).select(
        "symbol", "timestamp", "trades_count", "avg_trade_size", "turnover_ratio", "foreign_ownership_limit_pct"
    )


def with_adjustment(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Add prices and volume back-adjusted for cash and share dividends.

    Bars and dividend events of a symbol are merged into one date-ordered
    stream (an event sorts before a bar of the same date). The close before
    each ex-date is the last bar close seen so far; a bar's factor is the
    product of the factors of events after it. Both are window passes over
    the merged stream, so no bar is paired with every event.
    """
    events = dividends.groupBy("symbol", "ex_date").agg(
        F.max_by(
            F.struct(
                F.coalesce(F.col("cash_dividend"), F.lit(0.0)).alias("cash"),
                F.coalesce(F.col("share_dividend"), F.lit(0.0)).alias("shares"),
            ),
            F.struct("received_at", "payload_id"),
        ).alias("ev")
    )
    ev_rows = events.select(
        "symbol",
        F.col("ex_date").alias("_d"),
        F.lit(0).alias("_kind"),
        F.col("ev.cash").alias("_cash"),
        F.col("ev.shares").alias("_new_shares"),
    )
    bar_rows = bars.select(
        "*",
        F.col("trade_date").alias("_d"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("double").alias("_cash"),
        F.lit(None).cast("double").alias("_new_shares"),
    )
    # Event rows carry NULL for every bar column; bar rows keep all of theirs.
    stream = bar_rows.unionByName(ev_rows, allowMissingColumns=True)
    order = Window.partitionBy("symbol").orderBy("_d", "_kind", "timestamp")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Rows after the current one, as a running frame over the reversed order,
    # so the product is built incrementally rather than re-scanned per row.
    after = (
        Window.partitionBy("symbol")
        .orderBy(F.col("_d").desc(), F.col("_kind").desc(), F.col("timestamp").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stream = stream.withColumn("_p", F.last("close", ignorenulls=True).over(before))
    factor = F.when(
        (F.col("_kind") == 0),
        F.when(
            F.col("_p").isNotNull() & (F.col("_p") > F.col("_cash")),
            ((F.col("_p") - F.col("_cash")) / F.col("_p")) / (1.0 + F.col("_new_shares")),
        ).otherwise(F.lit(1.0)),
    )
    stream = stream.withColumns(
        {"_f": factor, "_vf": F.when(F.col("_kind") == 0, 1.0 + F.col("_new_shares"))}
    )

    def product(col):
        return F.aggregate(F.collect_list(col).over(after), F.lit(1.0), lambda acc, x: acc * x)

    stream = stream.withColumns({"_F": product("_f"), "_VF": product("_vf")})
    out = stream.where(F.col("_kind") == 1).withColumns(
        {
            "adj_open": F.col("open") * F.col("_F"),
            "adj_high": F.col("high") * F.col("_F"),
            "adj_low": F.col("low") * F.col("_F"),
            "adj_close": F.col("close") * F.col("_F"),
            "adj_volume": F.round(F.col("volume") * F.col("_VF"), 0).cast("bigint"),
            "adjustment_factor": F.col("_F"),
        }
    )
    return out.drop("_d", "_kind", "_cash", "_new_shares", "_p", "_f", "_vf", "_F", "_VF")


def adjust_prices(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Back-adjusted prices and volume per bar (see :func:`with_adjustment`)."""
    return with_adjustment(bars, dividends).select(
        "symbol", "timestamp", "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume", "adjustment_factor"
    )
