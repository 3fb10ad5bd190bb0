"""Table maintenance: compaction, full rebuilds and incremental daily refreshes."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import metrics, quality
from tickvault.plans import orderbook
from tickvault.sources import schemas, tables
from tickvault.streaming import jobs

LANDING_PARTITIONS = ["transaction_date", "symbol"]

GOLD_DAILY = "gold_orderbook_daily_metrics"
GOLD_30S = "gold_orderbook_30s_metrics"
GENERATION = "_stream_generation"


def compact(rows: DataFrame, path: str) -> None:
    """Rewrite rows into a table partitioned by date then product with few,
    large files: the rebalance step sizes tasks by bytes, so many small landed
    files merge and a hot product's day is split rather than written by one task."""
    tables.write_table(rows, path, LANDING_PARTITIONS, mode="overwrite")


def compact_landing(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The landed order book rewritten compactly; returns the rewritten table."""
    path = out_path or f"{tables.new_workspace(spark, 'compact')}/order_book"
    compact(tables.book_levels(spark, data_dir), path)
    return tables.read_table(spark, path, schemas.BOOK_LEVELS)


def stream_generation(spark: SparkSession, gold_root: str) -> str | None:
    """The current checkpoint generation of the 30-second stream, if any."""
    try:
        row = spark.read.schema("generation string").parquet(f"{gold_root}/{GENERATION}").first()
    except AnalysisException:
        return None
    return None if row is None else row[0]


def gold_30s_stream_paths(spark: SparkSession, gold_root: str) -> tuple[str, str]:
    """Table and checkpoint of the 30-second stream for the current generation; a
    rebuild starts a new generation, so the stream restarts from scratch."""
    generation = stream_generation(spark, gold_root) or "initial"
    return (f"{gold_root}/_stream/{generation}/{GOLD_30S}", f"{gold_root}/_checkpoints/{generation}/{GOLD_30S}")


def stream_gold_30s(spark: SparkSession, landing: str, gold_root: str, max_files_per_trigger: int | None = None) -> None:
    """Run the 30-second stream for the gold root's current generation."""
    table, checkpoint = gold_30s_stream_paths(spark, gold_root)
    jobs.gold_30s(spark, landing, table, checkpoint, max_files_per_trigger)


def read_stream_gold_30s(spark: SparkSession, gold_root: str) -> DataFrame:
    """The 30-second table of the current stream generation."""
    table, _ = gold_30s_stream_paths(spark, gold_root)
    return jobs.read_gold_30s(spark, table)


def rebuild_gold(spark: SparkSession, silver: DataFrame, gold_root: str) -> str:
    """Recompute both gold tables from the whole cleaned order book, replacing
    everything they held, and start a new checkpoint generation for the
    30-second stream so that it restarts from scratch.  Returns the generation."""
    orderbook.write_gold_daily(silver, f"{gold_root}/{GOLD_DAILY}", mode="overwrite")
    orderbook.write_gold_30s(silver, f"{gold_root}/{GOLD_30S}", mode="overwrite")
    generation = uuid.uuid4().hex
    spark.createDataFrame([(generation,)], "generation string").coalesce(1).write.mode("overwrite").parquet(
        f"{gold_root}/{GENERATION}"
    )
    return generation


def rebuild_gold_tables(spark: SparkSession, data_dir: str, gold_root: str | None = None) -> DataFrame:
    """Rebuild both gold tables from the landed book; returns the daily table."""
    root = gold_root or tables.new_workspace(spark, "gold")
    rebuild_gold(spark, orderbook.silver_frame(spark, data_dir), root)
    return orderbook.read_gold_daily(spark, f"{root}/{GOLD_DAILY}")


def upsert_daily(spark: SparkSession, new_rows: DataFrame, landing: str, gold_daily: str, load: str) -> None:
    """Add a load of book levels to the landing and refresh the daily metrics of
    the dates it touches, from every row landed so far for those dates.

    ``load`` names the load.  Its rows have partitions of their own, so running the same
    load again replaces them and counts nothing twice.  The touched dates, a few even for
    a large load, are named in the filter, and only their partitions are read and written."""
    named = new_rows.withColumn("load", F.lit(load))
    tables.write_table(named, landing, [*LANDING_PARTITIONS, "load"], dynamic_overwrite=True)
    touched = [r[0] for r in new_rows.select("transaction_date").distinct().collect()]
    date = F.col("transaction_date")
    known = date.isin([d for d in touched if d is not None])
    landed = tables.read_table(spark, landing, schemas.BOOK_LEVELS)
    rows = landed.where(known | date.isNull() if None in touched else known)
    daily = metrics.daily_metrics(quality.silver_orderbook(rows))
    tables.write_table(daily, gold_daily, LANDING_PARTITIONS, mode="overwrite", dynamic_overwrite=True)


def read_daily(spark: SparkSession, gold_daily: str) -> DataFrame:
    """The stored daily metrics table."""
    return orderbook.read_gold_daily(spark, gold_daily)



# ---------------------------------------------------------------- cross-check SQL (DuckDB)

COMPACT_LANDING_SQL = "SELECT symbol, side, price, size, total_orders, book_time, transaction_date FROM book_levels"
