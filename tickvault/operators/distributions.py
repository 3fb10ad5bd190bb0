"""Distribution sketches over cleaned levels and ticker polls.

Quantiles use Spark's ``percentile_approx`` (a mergeable quantile sketch: each
task builds a partial sketch and only sketches are shuffled) and distinct counts
use HyperLogLog++ (``approx_count_distinct``).  Both are bounded-memory per
group however large the group, so a hot product costs no more state than a
quiet one.  Heavy hitters are counted exactly with a map-side combined
aggregate, which is cheaper than a sketch at these cardinalities and makes the
error bound zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators import ticker as ticker_ops
from tickvault.sources import tables

# Rank error of the quantile sketch is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _quantiles(rows: DataFrame, group: Sequence[str], value: str, quantiles: Sequence[float], count: str) -> DataFrame:
    """Row ``count`` and ``_q``, the approximate ``quantiles`` of ``value`` per group.

    The sketch computes in doubles, which can't hold every decimal.  A second pass therefore takes
    the stored value nearest to each estimate.  The estimates, one row per group, are written out
    first, so that Spark knows their size when it chooses the join.
    """
    estimate = F.percentile_approx(F.col(value).cast("double"), list(quantiles), QUANTILE_ACCURACY)
    found = rows.groupBy(*group).agg(F.count(F.lit(1)).alias(count), estimate.alias("_estimates"))
    path = tables.new_workspace(rows.sparkSession, "quantiles")
    found.write.parquet(path)
    found = rows.sparkSession.read.schema(found.schema).parquet(path)
    same = [F.col(f"row.{g}").eqNullSafe(F.col(f"sketch.{g}")) for g in group]
    nearest = [
        F.min_by(value, F.abs(F.col(value).cast("double") - F.col("_estimates")[i])) for i in range(len(quantiles))
    ]
    joined = rows.alias("row").join(found.alias("sketch"), same)
    return joined.groupBy(*[f"row.{g}" for g in group], count).agg(F.array(*nearest).alias("_q"))


def size_quantiles(silver: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate size quantiles per day, product and side, with the exact row count."""
    agg = _quantiles(silver, ["transaction_date", "symbol", "side"], "size", quantiles, "rows")
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(
        "transaction_date", "symbol", "side", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def distinct_price_levels(silver: DataFrame) -> DataFrame:
    """Approximate number of distinct prices per day, product and side."""
    return silver.groupBy("transaction_date", "symbol", "side").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("price", DISTINCT_RSD).alias("distinct_prices"),
    )


def spread_median(quotes: DataFrame) -> DataFrame:
    """Approximate median quoted spread per product and fetch day."""
    rows = quotes.where(F.col("ask").isNotNull() & F.col("bid").isNotNull()).select(
        "transaction_date", "symbol", ticker_ops.spread().alias("_spread")
    )
    agg = _quantiles(rows, ["transaction_date", "symbol"], "_spread", [0.5], "polls")
    return agg.select("transaction_date", "symbol", "polls", F.col("_q")[0].alias("median_spread"))


def price_bands(silver: DataFrame, low: float = 0.001, high: float = 0.999) -> DataFrame:
    """Suggested warn-only band per product: the ``low`` and ``high`` price quantiles."""
    agg = _quantiles(silver, ["symbol"], "price", [low, high], "rows")
    return agg.select("symbol", "rows", F.col("_q")[0].alias("low_price"), F.col("_q")[1].alias("high_price"))


def heavy_price_levels(silver: DataFrame, support: float = 0.001) -> DataFrame:
    """Prices that recur in at least ``support`` of a (product, side)'s rows.

    Counts per (symbol, side, price) are combined map-side; the per-(symbol,
    side) totals are sums of these counts, joined back (adaptive execution
    broadcasts it once its measured size is small), so no task ever holds a whole
    product's prices.
    """
    counts = silver.groupBy("symbol", "side", "price").agg(F.count(F.lit(1)).alias("est_count"))
    totals = counts.groupBy("symbol", "side").agg(F.sum("est_count").alias("_n"))
    threshold = F.col("_n") * F.lit(support)
    return (
        counts.join(totals, ["symbol", "side"])
        .where(F.col("est_count") >= threshold)
        .select("symbol", "side", "price", "est_count")
    )
