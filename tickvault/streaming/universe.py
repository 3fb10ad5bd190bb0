"""Continuous order-book analytics for a universe of products that can grow.

Products that joined together form a cohort.  Each cohort has its own streams from the landing to silver
and to both gold tables, with tables and checkpoints of its own.  A product added later starts a new
cohort: its first run takes the product's rows from everything landed so far, and from then on it keeps
up with the others.  Stored data and streaming state of the products served before aren't touched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickvault.functions.rules import UNIVERSE
from tickvault.operators import quality
from tickvault.sources import schemas, tables
from tickvault.streaming import jobs, sinks

MEMBERS = "symbol string, cohort int"
#: The tables of every cohort.
TABLES = {"silver": schemas.SILVER_ORDERBOOK, "gold_30s": schemas.GOLD_30S, "gold_daily": schemas.GOLD_DAILY}


def members(spark: SparkSession, root: str) -> dict[int, list[str]]:
    """The products of every cohort under ``root``."""
    path = f"{root}/universe"
    spark.createDataFrame([], MEMBERS).write.mode("ignore").partitionBy("cohort").parquet(path)
    found: dict[int, list[str]] = {}
    for symbol, cohort in sorted(spark.read.schema(MEMBERS).parquet(path).select("symbol", "cohort").collect()):
        found.setdefault(cohort, []).append(symbol)
    return found


def add_products(spark: SparkSession, root: str, symbols: Sequence[str] = UNIVERSE) -> list[str]:
    """Add products to the universe and return those that weren't served yet.  The next run backfills them."""
    served = members(spark, root)
    new = [s for s in dict.fromkeys(symbols) if not any(s in cohort for cohort in served.values())]
    if new:
        for name, schema in TABLES.items():  # empty at first, so that readers find them before the next run
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/cohort-{len(served)}/{name}")
        rows = spark.createDataFrame([(s, len(served)) for s in new], MEMBERS).coalesce(1)
        tables.write_table(rows, f"{root}/universe", ["cohort"], dynamic_overwrite=True, rebalance=False)
    return new


def run(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Take what has landed since the last run into silver and both gold tables, for every cohort."""
    for cohort, symbols in members(spark, root).items():
        at = f"{root}/cohort-{cohort}"
        rows = quality.silver_orderbook(jobs.stream_book(spark, landing, max_files_per_trigger), symbols)
        sinks.run_until_caught_up(sinks.append_files(rows, f"{at}/silver", f"{at}/_checkpoints/silver", jobs.LANDING_PARTITIONS))
        for name, keep in (("gold_30s", jobs.stream_window_metrics), ("gold_daily", jobs.stream_daily_metrics)):
            keep(jobs.stream_table(spark, f"{at}/silver", schemas.SILVER_ORDERBOOK), f"{at}/{name}", f"{at}/_checkpoints/{name}")


def _all_cohorts(spark: SparkSession, root: str, name: str, read: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, (read(spark, f"{root}/cohort-{n}/{name}") for n in members(spark, root)))


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned order book of all products served."""
    return _all_cohorts(spark, root, "silver", jobs.read_silver_orderbook)


def read_gold_30s(spark: SparkSession, root: str) -> DataFrame:
    """The 30-second metrics of all products served."""
    return _all_cohorts(spark, root, "gold_30s", jobs.read_gold_30s)


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily metrics of all products served."""
    return _all_cohorts(spark, root, "gold_daily", jobs.read_daily)
