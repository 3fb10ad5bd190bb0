"""Price bands of any period from one small summary per product and day.

A summary is a mergeable quantile sketch.  Its rank error is a share of the rows it stands for and doesn't
grow when summaries are merged, so a year's band is as exact as a day's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions import decimals

#: Size of a sketch: the rank error is about 0.01% of the rows, and a full sketch takes below 2 MB.
SKETCH_SIZE = 65_535
#: Prices are sketched as whole numbers of this many parts, which keeps all eight places.
PARTS = 100_000_000
LARGEST = 2**63 - 1

SUMMARIES = "transaction_date date, symbol string, rows bigint, prices binary"


def price_summaries(silver: DataFrame) -> DataFrame:
    """One row per day and product with the number of rows and the sketch of their prices.

    Prices above 92 billion count as that much."""
    price = F.least(F.col("price").cast("decimal(28,8)") * PARTS, decimals.dec(LARGEST)).cast("long")
    return silver.groupBy("transaction_date", "symbol").agg(
        F.count("*").alias("rows"), F.kll_sketch_agg_bigint(price, F.lit(SKETCH_SIZE)).alias("prices"))


def period_bands(summaries: DataFrame, low: float = 0.001, high: float = 0.999) -> DataFrame:
    """The band between two quantiles for every period from one of a product's days to another.

    Periods with the same first day extend each other, so each takes one more merge.  A filter on
    ``first_date`` or ``symbol`` leaves out the other periods' work.  Days without a date are left out."""
    days = summaries.where("transaction_date is not null")
    first = days.select("symbol", F.col("transaction_date").alias("first_date"))
    rows = first.join(days, "symbol").where("first_date <= transaction_date")
    so_far = Window.partitionBy("symbol", "first_date").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.kll_merge_agg_bigint("prices", F.lit(SKETCH_SIZE)).over(so_far)
    rows = rows.select("symbol", "first_date", F.col("transaction_date").alias("last_date"), F.sum("rows").over(so_far).alias("rows"), merged.alias("_prices"))
    price = lambda share: (F.kll_sketch_get_quantile_bigint("_prices", F.lit(share)).cast("decimal(20,0)") / PARTS).cast(decimals.AMOUNT)
    return rows.select("symbol", "first_date", "last_date", "rows", price(low).alias("low_price"), price(high).alias("high_price"))
