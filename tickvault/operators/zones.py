"""Support and resistance zones from recurring large resting levels.

Whale levels (notional above the threshold) of each snapshot are bucketed into
geometric price zones of equal relative width, ``[(1+w)^k, (1+w)^(k+1))``, so no
per-product anchor price is needed and a zone means the same thing at any
price level.  A zone that holds whale levels in at least ``min_snapshots``
distinct snapshots of a day is a recurring zone: bids make support, asks
resistance.  Everything is a map-side combined aggregate keyed by zone; the
final ranking sorts only the zones of one (day, product, side).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions import decimals
from tickvault.functions.rules import WHALE_THRESHOLD

# Relative width of a price zone (0.25%).
ZONE_WIDTH = 0.0025

# Distinct snapshots a zone must appear in to count as recurring.
MIN_SNAPSHOTS = 2


def zones(snaps: DataFrame, width: float = ZONE_WIDTH, min_snapshots: int = MIN_SNAPSHOTS,
          threshold: int = WHALE_THRESHOLD) -> DataFrame:
    """Recurring whale-level zones per UTC day, product and side, ranked by how
    many snapshots they appear in (then by resting notional)."""
    step = math.log1p(width)
    whales = snaps.where(F.col("notional_value") > decimals.dec(threshold)).select(
        F.to_date("book_time").alias("zone_date"),
        "symbol",
        F.when(F.col("side") == "buy", F.lit("support")).otherwise(F.lit("resistance")).alias("role"),
        F.floor(F.ln(F.col("price").cast("double")) / step).cast("bigint").alias("zone"),
        "book_time",
        "price",
        "size",
        "notional_value",
    )
    agg = whales.groupBy("zone_date", "symbol", "role", "zone").agg(
        F.count_distinct("book_time").alias("snapshots"),
        F.count(F.lit(1)).alias("levels"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("size").cast(decimals.SIZE_SUM).alias("total_size"),
        F.sum("notional_value").cast(decimals.NOTIONAL).alias("total_notional"),
    ).where(F.col("snapshots") >= min_snapshots)
    rank = F.row_number().over(
        Window.partitionBy("zone_date", "symbol", "role").orderBy(
            F.col("snapshots").desc(), F.col("total_notional").desc(), F.col("zone").asc()
        )
    )
    return agg.select(
        "zone_date",
        "symbol",
        "role",
        F.exp(F.col("zone") * step).alias("zone_low"),
        F.exp((F.col("zone") + 1) * step).alias("zone_high"),
        "min_price",
        "max_price",
        "snapshots",
        "levels",
        "total_size",
        "total_notional",
        decimals.half_up_ratio("total_notional", "total_size").alias("vwap_price"),
        rank.alias("zone_rank"),
    )
