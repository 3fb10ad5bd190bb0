"""Reading and writing tables.

All readers declare their schema.  Writers lay tables out by the columns the
queries filter on, so Spark prunes partitions and pushes the remaining filters
into the Parquet scan.  Working folders for written tables and streaming
checkpoints live under the folder the session names in ``spark.checkpoint.dir``
(shared storage on a cluster); only when that is unset is a private temporary
folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickvault.sources import schemas


def ensure_utc(spark: SparkSession) -> None:
    """Dates and 30-second windows are defined in UTC; pin the session clock."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a declared schema and return its columns in schema order."""
    ensure_utc(spark)
    return spark.read.schema(schema).parquet(path).select(*schemas.columns(schema))


def book_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed order-book levels of a data folder."""
    return read_table(spark, table_path(data_dir, "book_levels"), schemas.BOOK_LEVELS)


def ticker_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed ticker polls of a data folder."""
    return read_table(spark, table_path(data_dir, "ticker_quotes"), schemas.TICKER_QUOTES)


def book_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured order-book responses of a data folder."""
    return read_table(spark, table_path(data_dir, "book_responses"), schemas.RESPONSES)


def ticker_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured ticker responses of a data folder."""
    return read_table(spark, table_path(data_dir, "ticker_responses"), schemas.RESPONSES)


def book_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent polls of the order book of a data folder, whole books as arrays."""
    return read_table(spark, table_path(data_dir, "book_polls"), schemas.BOOK_POLLS)


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` so rows can be taken in landing (file) order."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    sort_within: Sequence[str] = (),
    max_records_per_file: int | None = None,
    dynamic_overwrite: bool = False,
    rebalance: bool = True,
) -> None:
    """Write Parquet partitioned by ``partition_by``.

    With ``rebalance`` the rows are first redistributed by the partition columns
    through Spark's rebalance hint: adaptive execution then gives each task the
    rows of few table partitions (so few files per partition) while splitting a
    partition too large for one task (a hot product's day) over several tasks.
    ``sort_within`` orders rows inside files so row-group statistics can skip
    data for range filters (for example, a dashboard look-back on time).
    """
    out = df
    if partition_by and rebalance:
        out = out.hint("rebalance", *partition_by)
    if partition_by or sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    # Always named, so that a full overwrite leaves no old partition whatever the session's setting.
    writer = out.write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _context(spark: SparkSession):
    """The SparkContext, or None for a Spark Connect session (which has none)."""
    try:
        return spark.sparkContext
    except PySparkNotImplementedError:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and working tables.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    When neither is set, a local session gets a private temporary folder, registered
    so that later calls and ``DataFrame.checkpoint`` use it.  A cluster's executors
    share no such folder, so there it is an error.
    """
    context = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        master = spark.conf.get("spark.master", "")
        if not re.fullmatch(r"local(\[[^-]*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master!r} share")
        root = tempfile.mkdtemp(prefix="tickvault-")
        if context is not None:
            context.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return a DataFrame
    reading it, so later actions do not recompute (or re-read) its inputs."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    context = _context(spark)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tickvault/{name}-{uuid.uuid4().hex[:12]}"
