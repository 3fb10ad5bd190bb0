"""Order-book metrics by group: notional per side, size-weighted quoted price
(VWAP), whale-level counts and buy intent.

Every grouping (day, 30-second window, hour, sliding window) uses the same six
additive partial aggregates -- two notional sums, two size sums and two whale
counts -- followed by one projection that derives VWAP and intent.  Because the
partials are sums, Spark combines them map-side before the shuffle, so a hot
product only ever ships one partial row per task and group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions import decimals
from tickvault.functions.rules import WHALE_THRESHOLD

WINDOW_WIDTH = "30 seconds"


def _side(name: str) -> Column:
    return F.col("side") == F.lit(name)


def side_notional(side: str) -> Column:
    """Sum of notional over one side; null when the side has no rows."""
    return F.sum(F.when(_side(side), F.col("notional_value")))


def side_size(side: str) -> Column:
    """Sum of size over one side; null when the side has no rows."""
    return F.sum(F.when(_side(side), F.col("size")))


def whale_count(side: str, threshold: int = WHALE_THRESHOLD) -> Column:
    """Rows of one side with notional strictly above ``threshold``; 0 when none."""
    return F.count_if(_side(side) & (F.col("notional_value") > decimals.dec(threshold)))


def side_notional_by(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total notional per side and group; null for a side with no rows."""
    return silver.groupBy(*keys).agg(
        side_notional("buy").cast(decimals.NOTIONAL).alias("total_buy_notional"),
        side_notional("sell").cast(decimals.NOTIONAL).alias("total_sell_notional"),
    )


def side_vwap_by(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum of notional over sum of size per side and group, half up to six places."""
    agg = silver.groupBy(*keys).agg(*partial_aggregates()[:4])
    return agg.select(
        *keys,
        decimals.half_up_ratio("total_buy_notional", "_buy_size").alias("vwap_buy"),
        decimals.half_up_ratio("total_sell_notional", "_sell_size").alias("vwap_sell"),
    )


def whale_counts_by(silver: DataFrame, keys: Sequence[str], threshold: int = WHALE_THRESHOLD) -> DataFrame:
    """Levels per side and group with notional strictly above ``threshold``."""
    return silver.groupBy(*keys).agg(
        whale_count("buy", threshold).cast("bigint").alias("buy_whale_orders"),
        whale_count("sell", threshold).cast("bigint").alias("sell_whale_orders"),
    )


def buy_intent_by(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Buy share of notional per group; null if either side has no rows."""
    totals = side_notional_by(silver, keys)
    return totals.select(
        *keys, decimals.intent_percent("total_buy_notional", "total_sell_notional").alias("buy_intent_percent")
    )


def partial_aggregates(threshold: int = WHALE_THRESHOLD) -> list[Column]:
    """The additive aggregates every metric derives from.  Input needs
    ``side``, ``size`` and ``notional_value``."""
    return [
        side_notional("buy").alias("total_buy_notional"),
        side_notional("sell").alias("total_sell_notional"),
        side_size("buy").alias("_buy_size"),
        side_size("sell").alias("_sell_size"),
        whale_count("buy", threshold).alias("buy_whale_orders"),
        whale_count("sell", threshold).alias("sell_whale_orders"),
    ]


def finish_metrics(agg: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive VWAP and intent from the partial aggregates; keep ``keys`` first."""
    return agg.select(
        *keys,
        F.col("total_buy_notional").cast(decimals.NOTIONAL).alias("total_buy_notional"),
        F.col("total_sell_notional").cast(decimals.NOTIONAL).alias("total_sell_notional"),
        decimals.half_up_ratio("total_buy_notional", "_buy_size").alias("vwap_buy"),
        decimals.half_up_ratio("total_sell_notional", "_sell_size").alias("vwap_sell"),
        F.col("buy_whale_orders").cast("bigint").alias("buy_whale_orders"),
        F.col("sell_whale_orders").cast("bigint").alias("sell_whale_orders"),
        decimals.intent_percent("total_buy_notional", "total_sell_notional").alias("buy_intent_percent"),
    )


def grouped_metrics(silver: DataFrame, keys: Sequence[Column | str], names: Sequence[str],
                    threshold: int = WHALE_THRESHOLD) -> DataFrame:
    """All metrics per group of ``keys`` (expressions), output as ``names``."""
    agg = silver.groupBy(*keys).agg(*partial_aggregates(threshold))
    return finish_metrics(agg, names)


def daily_metrics(silver: DataFrame, threshold: int = WHALE_THRESHOLD) -> DataFrame:
    """Metrics per fetch date (``transaction_date``) and symbol.  Null book times count."""
    return grouped_metrics(silver, ["transaction_date", "symbol"], ["transaction_date", "symbol"], threshold)


def window_start(time_col: str = "book_time", width: str = WINDOW_WIDTH) -> Column:
    """Start of the epoch-aligned tumbling window holding ``time_col``."""
    return F.window(time_col, width).start


def window_metrics(silver: DataFrame, width: str = WINDOW_WIDTH, threshold: int = WHALE_THRESHOLD) -> DataFrame:
    """Metrics per epoch-aligned tumbling window of exchange time and symbol, with
    flat ``window_start``/``window_end``.  Rows with null time fall in no window.
    Works on a stream as well (a stateful aggregate)."""
    agg = silver.groupBy(F.window("book_time", width).alias("w"), "symbol").agg(*partial_aggregates(threshold))
    agg = agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "symbol", *agg.columns[2:]
    )
    return finish_metrics(agg, ["window_start", "window_end", "symbol"])


def hourly_metrics(silver: DataFrame, threshold: int = WHALE_THRESHOLD) -> DataFrame:
    """Metrics per UTC hour of exchange time and symbol (null times excluded)."""
    rows = silver.where(F.col("book_time").isNotNull())
    return grouped_metrics(
        rows, [F.date_trunc("hour", "book_time").alias("hour_start"), "symbol"], ["hour_start", "symbol"], threshold
    )


def threshold_sweep(silver: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Whale counts per day, symbol and side at several thresholds: one pass with
    a count per (threshold, side), then unpivoted to one row per threshold."""
    aggs = []
    for t in thresholds:
        aggs.append(whale_count("buy", t).alias(f"b{t}"))
        aggs.append(whale_count("sell", t).alias(f"s{t}"))
    agg = silver.groupBy("transaction_date", "symbol").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(t).cast("bigint").alias("threshold"),
                F.col(f"b{t}").cast("bigint").alias("buy_levels"),
                F.col(f"s{t}").cast("bigint").alias("sell_levels"),
            )
            for t in thresholds
        ]
    )
    return agg.select("transaction_date", "symbol", F.inline(rows))


def sliding_intent(silver: DataFrame, width: dt.timedelta = dt.timedelta(minutes=5),
                   slide: dt.timedelta = dt.timedelta(seconds=30)) -> DataFrame:
    """Buy intent and notional per symbol over windows of ``width`` starting at every
    multiple of ``slide``.

    Rows are first summed per tumbling ``slide`` bucket (map-side combined), and
    only those small bucket totals are fanned out to the ``width / slide``
    windows that contain them, instead of copying every raw row that many times.
    """
    step = int(slide.total_seconds())
    span = int(width.total_seconds())
    if span % step:
        raise ValueError("width must be a multiple of slide")
    fan = span // step
    bucket = (F.floor(F.unix_micros("book_time") / (step * 1_000_000)) * step).cast("bigint")
    buckets = (
        silver.where(F.col("book_time").isNotNull())
        .groupBy(bucket.alias("_bucket"), "symbol")
        .agg(side_notional("buy").alias("b"), side_notional("sell").alias("s"))
    )
    fanned = buckets.select(
        "symbol", "b", "s", F.explode(F.sequence(F.lit(0), F.lit(fan - 1))).alias("_k"), "_bucket"
    ).select("symbol", "b", "s", (F.col("_bucket") - F.col("_k") * step).alias("_start"))
    agg = fanned.groupBy("_start", "symbol").agg(
        F.sum("b").cast(decimals.NOTIONAL).alias("total_buy_notional"),
        F.sum("s").cast(decimals.NOTIONAL).alias("total_sell_notional"),
    )
    return agg.select(
        F.timestamp_seconds("_start").alias("window_start"),
        F.timestamp_seconds(F.col("_start") + span).alias("window_end"),
        "symbol",
        "total_buy_notional",
        "total_sell_notional",
        decimals.intent_percent("total_buy_notional", "total_sell_notional").alias("buy_intent_percent"),
    )


def orders_per_level(silver: DataFrame) -> DataFrame:
    """Levels, orders, largest order count and size per order by day, symbol, side."""
    rows = silver.where(F.col("total_orders") > 0)
    agg = rows.groupBy("transaction_date", "symbol", "side").agg(
        F.count(F.lit(1)).alias("levels"),
        F.sum(F.col("total_orders").cast("bigint")).alias("orders"),
        F.max("total_orders").alias("max_orders"),
        F.sum("size").alias("_size"),
    )
    return agg.select(
        "transaction_date",
        "symbol",
        "side",
        "levels",
        "orders",
        "max_orders",
        F.try_divide(F.col("_size").cast("double"), F.col("orders").cast("double")).alias("avg_size_per_order"),
    )


def whale_share(silver: DataFrame, width: str = WINDOW_WIDTH, threshold: int = WHALE_THRESHOLD) -> DataFrame:
    """Per window and product, notional held in whale levels on each side and its
    share of the side's total (a double in [0, 1]; null when the side has no rows)."""
    whale = F.col("notional_value") > decimals.dec(threshold)
    agg = silver.groupBy(F.window("book_time", width).start.alias("window_start"), "symbol").agg(
        side_notional("buy").alias("_b"),
        side_notional("sell").alias("_s"),
        F.sum(F.when(_side("buy") & whale, F.col("notional_value"))).alias("_wb"),
        F.sum(F.when(_side("sell") & whale, F.col("notional_value"))).alias("_ws"),
    )
    zero = F.lit(0).cast(decimals.NOTIONAL)

    def held(w: str, total: str) -> Column:
        return F.when(F.col(total).isNotNull(), F.coalesce(F.col(w).cast(decimals.NOTIONAL), zero))

    def share(w: str, total: str) -> Column:
        return F.try_divide(held(w, total).cast("double"), F.col(total).cast("double"))

    return agg.select(
        "window_start",
        "symbol",
        held("_wb", "_b").alias("buy_whale_notional"),
        held("_ws", "_s").alias("sell_whale_notional"),
        share("_wb", "_b").alias("buy_whale_share"),
        share("_ws", "_s").alias("sell_whale_share"),
    )
