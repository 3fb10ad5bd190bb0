"""Per-snapshot analytics of the order book.

A snapshot is all cleaned levels sharing ``(symbol, book_time)``; exact replays
are removed first.  ``snapshot_rows`` hash-partitions by the snapshot key once,
and the de-duplication, per-snapshot aggregates and per-side windows that follow
all reuse that partitioning, so each analysis costs a single shuffle.  A
snapshot holds at most a few hundred levels, so no partition can be skewed by
a hot product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions import decimals
from tickvault.functions.rules import UNIVERSE, WHALE_THRESHOLD
from tickvault.operators import quality, sequences
from tickvault.operators.metrics import WINDOW_WIDTH

SNAPSHOT = ["symbol", "book_time"]
SNAPSHOT_SIDE = ["symbol", "book_time", "side"]


def snapshot_rows(book: DataFrame, symbols: Sequence[str] | None = UNIVERSE) -> DataFrame:
    """Cleaned levels with a known snapshot time, each distinct row once, with
    ``notional_value``; partitioned by snapshot."""
    rows = quality.valid_rows(quality.conform_book(book), symbols).where(F.col("book_time").isNotNull())
    return quality.with_book_notional(rows.repartition(*SNAPSHOT).dropDuplicates())


def _best_first() -> list[Column]:
    """Best price first (highest bid, lowest ask), then larger size, then more orders."""
    return [
        F.when(F.col("side") == "buy", F.col("price")).desc_nulls_last(),
        F.when(F.col("side") == "sell", F.col("price")).asc_nulls_last(),
        F.col("size").desc_nulls_last(),
        F.col("total_orders").desc_nulls_last(),
    ]


def with_level_rank(snaps: DataFrame) -> DataFrame:
    """Add ``level_rank`` (1 = best price) within each snapshot side."""
    return snaps.withColumn("level_rank", F.row_number().over(Window.partitionBy(*SNAPSHOT_SIDE).orderBy(*_best_first())))


def book_depth(snaps: DataFrame) -> DataFrame:
    """Rank, cumulative size and cumulative notional from the best price outward."""
    w = Window.partitionBy(*SNAPSHOT_SIDE).orderBy(*_best_first()).rowsBetween(Window.unboundedPreceding, 0)
    return snaps.select(
        "symbol",
        "book_time",
        "side",
        F.row_number().over(Window.partitionBy(*SNAPSHOT_SIDE).orderBy(*_best_first())).alias("level_rank"),
        "price",
        "size",
        F.sum("size").over(w).cast(decimals.SIZE_SUM).alias("cum_size"),
        F.sum("notional_value").over(w).cast(decimals.NOTIONAL).alias("cum_notional"),
    )


def top_of_book(snaps: DataFrame) -> DataFrame:
    """Best bid and ask, spread, mid and level counts per snapshot."""
    agg = snaps.groupBy(*SNAPSHOT).agg(
        F.max(F.when(F.col("side") == "buy", F.col("price"))).alias("best_bid"),
        F.min(F.when(F.col("side") == "sell", F.col("price"))).alias("best_ask"),
        F.count_if(F.col("side") == "buy").alias("bid_levels"),
        F.count_if(F.col("side") == "sell").alias("ask_levels"),
    )
    return agg.select(
        "symbol",
        "book_time",
        "best_bid",
        "best_ask",
        decimals.difference("best_ask", "best_bid", decimals.SPREAD).alias("spread"),
        decimals.midpoint("best_bid", "best_ask").alias("mid"),
        F.col("bid_levels").cast("bigint").alias("bid_levels"),
        F.col("ask_levels").cast("bigint").alias("ask_levels"),
    )


def whale_walls(snaps: DataFrame, threshold: int = WHALE_THRESHOLD) -> DataFrame:
    """Levels above ``threshold`` notional with their share of the snapshot side."""
    side_total = F.sum("notional_value").over(Window.partitionBy(*SNAPSHOT_SIDE))
    return (
        snaps.withColumn("_side_total", side_total)
        .where(F.col("notional_value") > decimals.dec(threshold))
        .select(
            "symbol",
            "book_time",
            "side",
            "price",
            "size",
            "notional_value",
            (F.col("notional_value").cast("double") / F.col("_side_total").cast("double")).alias("side_share"),
        )
    )


def top_n_imbalance(snaps: DataFrame, depth: int = 10) -> DataFrame:
    """Buy share of notional on the ``depth`` best levels of each side, per snapshot."""
    ranked = with_level_rank(snaps)
    near = F.col("level_rank") <= depth
    agg = ranked.groupBy(*SNAPSHOT).agg(
        F.sum(F.when((F.col("side") == "buy") & near, F.col("notional_value"))).alias("_b"),
        F.sum(F.when((F.col("side") == "sell") & near, F.col("notional_value"))).alias("_s"),
    )
    total = (F.col("_b").cast("double") + F.col("_s").cast("double"))
    return agg.select(
        "symbol",
        "book_time",
        F.col("_b").cast(decimals.NOTIONAL).alias("buy_top10_notional"),
        F.col("_s").cast(decimals.NOTIONAL).alias("sell_top10_notional"),
        (F.try_divide(F.col("_b").cast("double"), F.when(total != 0, total)) * 100).alias("imbalance_percent"),
    )


def liquidity_near_mid(snaps: DataFrame, band: str = "0.01") -> DataFrame:
    """Notional resting within ``band`` (a fraction) of the mid on each side, for
    snapshots with both sides; bounds are inclusive and comparisons exact."""
    snap = Window.partitionBy(*SNAPSHOT)
    with_mid = snaps.select(
        "*",
        decimals.midpoint(
            F.max(F.when(F.col("side") == "buy", F.col("price"))).over(snap),
            F.min(F.when(F.col("side") == "sell", F.col("price"))).over(snap),
        ).alias("mid"),
    ).where(F.col("mid").isNotNull())
    low = F.col("mid") * (decimals.dec(1) - decimals.dec(band))
    high = F.col("mid") * (decimals.dec(1) + decimals.dec(band))
    zero = F.lit(0).cast(decimals.NOTIONAL)
    agg = with_mid.groupBy(*SNAPSHOT, "mid").agg(
        F.sum(F.when((F.col("side") == "buy") & (F.col("price") >= low), F.col("notional_value"))).alias("_b"),
        F.sum(F.when((F.col("side") == "sell") & (F.col("price") <= high), F.col("notional_value"))).alias("_a"),
    )
    return agg.select(
        "symbol",
        "book_time",
        "mid",
        F.coalesce(F.col("_b").cast(decimals.NOTIONAL), zero).alias("bid_depth_notional"),
        F.coalesce(F.col("_a").cast(decimals.NOTIONAL), zero).alias("ask_depth_notional"),
    )


def whale_wall_lifetimes(book: DataFrame, threshold: int = WHALE_THRESHOLD,
                         symbols: Sequence[str] | None = UNIVERSE) -> DataFrame:
    """First and last snapshot showing a whale level per (symbol, side, price).

    Minimum, maximum and distinct counts are unchanged by exact replays, so
    this reads cleaned rows directly, with no de-duplication shuffle.
    """
    rows = quality.with_book_notional(
        quality.valid_rows(quality.conform_book(book), symbols).where(F.col("book_time").isNotNull())
    ).where(F.col("notional_value") > decimals.dec(threshold))
    return rows.groupBy("symbol", "side", "price").agg(
        F.min("book_time").alias("first_seen"),
        F.max("book_time").alias("last_seen"),
        F.count_distinct("book_time").alias("snapshots"),
        F.max("notional_value").alias("max_notional"),
    )


def mid_price_volatility(tob: DataFrame) -> DataFrame:
    """Hourly realized volatility of the mid: log returns between consecutive
    snapshots of a product, assigned to the later snapshot's UTC hour."""
    mids = tob.where(F.col("mid").isNotNull()).select("symbol", "book_time", "mid")
    hour = F.date_trunc("hour", "book_time")
    linked = sequences.with_previous(mids, ["symbol"], "book_time", ["mid"], hour)
    returns = linked.where(F.col("prev_mid").isNotNull()).select(
        "symbol",
        hour.alias("hour_start"),
        F.ln(F.col("mid").cast("double") / F.col("prev_mid").cast("double")).alias("r"),
    )
    return returns.groupBy("symbol", "hour_start").agg(
        F.count("r").alias("returns"),
        F.when(F.count("r") >= 2, F.stddev_samp("r")).alias("volatility"),
    )


def support_resistance(snaps: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """Per window and product, the bid price and the ask price holding the most
    summed size (ties to the better price), and their change from the product's
    previous window with data."""
    levels = snaps.groupBy(F.window("book_time", width).start.alias("window_start"), "symbol", "side", "price").agg(
        F.sum("size").alias("_size")
    )
    best = levels.groupBy("window_start", "symbol").agg(
        F.max(F.when(F.col("side") == "buy", F.struct("_size", "price"))).alias("_sup"),
        F.max(F.when(F.col("side") == "sell", F.struct("_size", (-F.col("price")).alias("_neg"), "price"))).alias("_res"),
    )
    flat = best.select(
        "window_start",
        "symbol",
        F.col("_sup.price").alias("support_price"),
        F.col("_sup._size").cast(decimals.SIZE_SUM).alias("support_size"),
        F.col("_res.price").alias("resistance_price"),
        F.col("_res._size").cast(decimals.SIZE_SUM).alias("resistance_size"),
    )
    linked = sequences.with_previous(
        flat, ["symbol"], "window_start", ["support_price", "resistance_price"], F.to_date("window_start")
    )
    return linked.select(
        "window_start",
        "symbol",
        "support_price",
        "support_size",
        "resistance_price",
        "resistance_size",
        decimals.difference("support_price", "prev_support_price", decimals.SPREAD).alias("support_change"),
        decimals.difference("resistance_price", "prev_resistance_price", decimals.SPREAD).alias("resistance_change"),
    )


def top_levels_by_notional(book: DataFrame, k: int = 10, symbols: Sequence[str] | None = UNIVERSE) -> DataFrame:
    """The ``k`` largest distinct cleaned levels by notional per fetch day and product.

    Replays are removed by the whole row, which spreads a hot product evenly.  Each task then cuts
    its rows to ``k`` per group before they are shuffled for the ranking."""
    rows = quality.valid_rows(quality.conform_book(book), symbols)
    distinct = quality.with_book_notional(rows.dropDuplicates())
    order = [
        F.col("notional_value").desc(),
        F.col("book_time").asc_nulls_last(),
        F.col("side").asc(),
        F.col("price").desc(),
        F.col("size").desc(),
        F.col("total_orders").desc_nulls_last(),
    ]
    rank = F.row_number().over(Window.partitionBy("transaction_date", "symbol").orderBy(*order))
    top = distinct.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.select(
        "transaction_date", "symbol", F.col("rank").cast("int").alias("rank"), "side", "price", "size", "book_time",
        "notional_value",
    )
