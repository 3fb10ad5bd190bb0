"""Replays and clocks in the landed order book.

Whole snapshots are sometimes landed twice (exact repeated rows) and a fetch
just after midnight stamps the next day's ``transaction_date`` on an earlier
``book_time``.  These reports measure both without changing the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators.quality import BOOK_COLUMNS


def snapshot_dedup(book: DataFrame) -> DataFrame:
    """Each distinct landed row once (nulls compare equal).  Hashing on all seven
    columns spreads a hot product's rows evenly across tasks."""
    return book.select(*BOOK_COLUMNS).dropDuplicates()


def replay_report(book: DataFrame) -> DataFrame:
    """Rows, distinct rows, replayed rows and replayed snapshots per fetch day and
    product.  The first aggregate counts copies of each distinct row (combined
    map-side, keyed by the whole row); the second rolls those up per day and
    product, so the heavy key is never shuffled whole."""
    copies = book.groupBy(*BOOK_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = F.col("_copies") > 1
    return copies.groupBy("transaction_date", "symbol").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("replayed_rows"),
        (
            F.count_distinct(F.when(repeated, F.col("book_time")))
            + F.max(F.when(repeated & F.col("book_time").isNull(), 1).otherwise(0))
        ).alias("replayed_snapshots"),
    )


def clock_disagreement(book: DataFrame) -> DataFrame:
    """Rows whose exchange time falls on another UTC day than the fetch date, and
    rows with no exchange time, per fetch day and product."""
    other_day = F.col("book_time").isNotNull() & (F.to_date("book_time") != F.col("transaction_date"))
    return book.groupBy("transaction_date", "symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(other_day).alias("other_day_rows"),
        F.count_if(F.col("book_time").isNull()).alias("null_time_rows"),
    )
