"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.sources.tables import new_workspace, table_path

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


#: Columns that identify a text; copies share them.
KEY = ["text_hash", "text_crc"]


def text_key(text: Column) -> list[Column]:
    """The columns of ``KEY`` for a text."""
    return [F.xxhash64(text).alias(KEY[0]), F.crc32(text).alias(KEY[1])]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it.

    Inside a higher-order function an outer expression is evaluated again for every element,
    whereas a lambda variable is only looked up.
    """
    return F.transform(F.array(value), body)[0]


class Known(dict):
    """A dictionary that computes a missing value once and keeps it."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


def ranked(df: DataFrame, group: str, bucket: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's place in its ``group``, gapless from 0.

    Rows are numbered inside each ``(group, bucket)`` and moved up by the sizes of the group's
    earlier buckets, so no task holds a whole group.  ``df`` must give the same rows each time.
    """
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(group, bucket).agg(F.count("*").alias("_size"))
    starts = sizes.select(group, bucket, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order)) - 1
    numbered = df.withColumn("_inside", inside).join(starts, [group, bucket])
    return numbered.withColumn(name, F.col("_start") + F.col("_inside")).drop("_start", "_inside")
