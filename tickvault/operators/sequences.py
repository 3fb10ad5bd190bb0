"""Ordered-sequence operators over time series keyed by product.

A per-product window (``Window.partitionBy("symbol")``) would put all of a
product's history into one task.  These operators instead partition by product
*and* a time bucket (a day or an hour), and bridge bucket boundaries with a small
per-bucket summary whose size grows with the number of buckets, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickvault.sources import tables


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    carry: Sequence[str],
    bucket: Column,
    forward: bool = False,
    materialize: bool = True,
) -> DataFrame:
    """Add ``prev_<c>`` for ``order_col`` and each column in ``carry``, taken from
    the nearest earlier row of the same ``keys`` (any distance back).  With
    ``forward`` the columns are ``next_<c>`` from the nearest later row.

    Rows are ordered inside ``(keys, bucket)`` partitions; the first (last) row of
    a bucket takes the last (first) row of the nearest earlier (later) bucket,
    found from a one-row-per-bucket summary.  ``order_col`` must be non-null and
    unique per key, and ``bucket`` must not decrease as ``order_col`` grows.

    The input is read by two branches (rows and bucket summary).  It is one row
    per key and time point -- a summary, not raw levels -- so by default it is
    checkpointed once to the shared checkpoint folder, and neither branch
    recomputes the work that produced it.
    """
    if materialize:
        df = tables.cut_lineage(df)
    cols = [order_col, *carry]
    prefix = "next_" if forward else "prev_"
    shift = F.lead if forward else F.lag
    pick = F.min_by if forward else F.max_by
    bucketed = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    step = bucketed.withColumn("_near", shift(F.struct(*cols)).over(inside))
    edge = bucketed.groupBy(*keys, "_bucket").agg(pick(F.struct(*cols), F.col(order_col)).alias("_edge"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    bridge = edge.select(*keys, "_bucket", shift("_edge").over(across).alias("_bridge"))
    joined = step.join(bridge, [*keys, "_bucket"], "left")
    near = F.coalesce(F.col("_near"), F.col("_bridge"))
    return joined.select(
        *[c for c in df.columns],
        *[near[c].alias(f"{prefix}{c}") for c in cols],
    )


def _local_ewma(alpha: float):
    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("window_start")
        local = pd.Series([0.0, *pdf["_x"]]).ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]
        return pdf.assign(_idx=range(1, len(pdf) + 1), _local=local, _first=pdf["_x"].iloc[0])

    return scan


def _carries(alpha: float, key: str):
    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_bucket")
        carry = float(pdf["_start"].iloc[0])
        carries = []
        for n, end in zip(pdf["_n"], pdf["_end"]):
            carries.append(carry)
            carry = (1.0 - alpha) ** int(n) * carry + float(end)
        return pdf[[key, "_bucket"]].assign(_carry=carries, _head=[True] + [False] * (len(pdf) - 1))

    return scan


def ewma(df: DataFrame, value_col: str, alpha: float = 0.2, key: str = "symbol",
         bucket: Column | None = None) -> DataFrame:
    """Add ``ewma``, the exponentially weighted moving average of ``value_col`` per ``key``
    in ``window_start`` order; rows with a null value are left out.  The first value starts
    the series and each later one gives ``alpha × x + (1 − alpha) × previous``.

    The recurrence is linear, so it is evaluated as a two-level scan: each
    (key, day) chunk runs the recurrence from zero in its own task, a tiny
    per-chunk summary (row count, end value) is folded per key to give each
    chunk's incoming value, and every row adds ``(1 − alpha)^i × incoming``.
    """
    bucket = bucket if bucket is not None else F.to_date("window_start")
    rows = df.where(F.col(value_col).isNotNull())
    rows = rows.withColumns({"_x": F.col(value_col).cast("double"), "_bucket": bucket})
    form = StructType([*rows.schema.fields, *StructType.fromDDL("_idx long, _local double, _first double").fields])
    # Read by the summary and by the final join: compute it once.
    local = tables.cut_lineage(rows.groupBy(key, "_bucket").applyInPandas(_local_ewma(alpha), form))
    summary = local.groupBy(key, "_bucket").agg(
        F.max("_idx").alias("_n"),
        F.max_by("_local", "_idx").alias("_end"),
        F.first("_first").alias("_start"),
    )
    form = StructType([*summary.select(key, "_bucket").schema.fields, *StructType.fromDDL("_carry double, _head boolean").fields])
    carries = summary.groupBy(key).applyInPandas(_carries(alpha, key), form)
    value = F.col("_local") + F.pow(F.lit(1.0 - alpha), F.col("_idx")) * F.col("_carry")
    # The series starts at its first value exactly.
    value = F.when(F.col("_head") & (F.col("_idx") == 1), F.col("_first")).otherwise(value)
    return local.join(carries, [key, "_bucket"]).select(*df.columns, value.alias("ewma"))


def as_of(rows: DataFrame, points: DataFrame, at: str, time: str, key: str = "symbol",
          forward: bool = False, at_same_time: bool = True) -> DataFrame:
    """Add ``point``: for each row the latest of ``points`` with its ``key`` up to the
    instant ``at``, however old; with ``forward`` the first one from then on.

    ``point`` is a struct of the columns of ``points``, whose instants ``time`` are unique per
    key, or null.  ``at_same_time`` tells whether one at the very instant counts.  Rows and
    points are merged by hour and key; an hour without a point takes over that of the hour
    before, from a summary of one row per hour.
    """
    last = F.lit(None).cast(points.select(F.struct("*")).schema[0].dataType)
    none = F.lit(None).cast(rows.select(F.struct("*")).schema[0].dataType)
    both = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias("_row"), last.alias("_point"))
    both = both.unionByName(points.select(
        F.col(key).alias("_key"), F.col(time).alias("_at"), none.alias("_row"), F.struct("*").alias("_point")))
    both = tables.cut_lineage(both.withColumn("_hour", F.date_trunc("hour", "_at")))

    direction = F.desc if forward else F.asc
    tie = F.col("_point").isNull() if at_same_time else F.col("_point").isNotNull()
    inside = Window.partitionBy("_key", "_hour").orderBy(direction("_at"), tie).rowsBetween(Window.unboundedPreceding, 0)
    pick = F.min_by if forward else F.max_by
    hours = both.groupBy("_key", "_hour").agg(pick("_point", F.when(F.col("_point").isNotNull(), F.col("_at"))).alias("_edge"))
    earlier = Window.partitionBy("_key").orderBy(direction("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("_key", "_hour", F.last("_edge", ignorenulls=True).over(earlier).alias("_edge"))
    found = both.withColumn("_near", F.last("_point", ignorenulls=True).over(inside)).where("_row is not null")
    return found.join(hours, ["_key", "_hour"], "left").select("_row.*", F.coalesce("_near", "_edge").alias("point"))
