"""Parquet tables that a stream keeps up to date by rewriting only what changes.

A table is divided into parts, such as days, and every part has two slots.  A micro-batch combines its
rows with the newest slot of each part it touches and writes the result into the other one.  Until that
write is complete the newest slot stays as it was, so a batch that fails can run again and finds the rows
it found before.  The table holds at most two copies of a part, however many batches have run.

A table belongs to one stream checkpoint, whose batch ids order its versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tickvault.sources import tables

PART, SLOT, BATCH = "_part", "_slot", "_batch"
#: Part of the rows that belong to no other.
NO_PART = "none"


class Parts:
    """The stored parts of a table."""

    def __init__(self, path: str, schema: StructType):
        self.path = path
        self.schema = schema
        extra = [StructField(BATCH, LongType()), StructField(PART, StringType()), StructField(SLOT, IntegerType())]
        self.stored_schema = StructType([*schema.fields, *extra])

    def newest(self, spark: SparkSession, parts: Sequence[str] | None = None, before: int | None = None) -> DataFrame:
        """The rows, with ``PART`` and ``SLOT``, of each part's newest slot; optionally only some
        parts, and as they were before a batch."""
        rows = spark.read.schema(self.stored_schema).parquet(self.path)
        if parts is not None:
            rows = rows.where(F.col(PART).isin(list(parts)))
        if before is not None:
            rows = rows.where(F.col(BATCH) < before)
        newest = rows.groupBy(PART).agg(F.max_by(SLOT, BATCH).alias(SLOT))
        return rows.join(newest, [PART, SLOT])

    def create(self, spark: SparkSession) -> None:
        """Make an empty table unless there is one."""
        spark.createDataFrame([], self.stored_schema).write.mode("ignore").partitionBy(PART, SLOT).parquet(self.path)

    def replace(self, rows: DataFrame, held: DataFrame, batch_id: int) -> None:
        """Store ``rows`` (with ``PART``) as what their parts hold after a batch; ``held`` is what they held before."""
        free = held.groupBy(PART).agg((1 - F.max(SLOT)).alias(SLOT))
        batch, slot = F.lit(batch_id).cast("long").alias(BATCH), F.coalesce(SLOT, F.lit(0)).alias(SLOT)
        rows = rows.join(free, PART, "left").select(*self.schema.fieldNames(), batch, PART, slot)
        tables.write_table(rows, self.path, [PART, SLOT], dynamic_overwrite=True)


class CurrentTable:
    """``foreachBatch`` target for the updated rows of an aggregate, which keeps one row per key.

    ``day`` names the date or timestamp column, one of ``keys``, whose day is a row's part.  ``part`` is
    any other expression over the keys.  Without both the table is one piece, for tables of a few rows.
    """

    def __init__(self, path: str, schema: StructType, keys: Sequence[str], day: str | None = None, part: Column | None = None):
        self.parts = Parts(path, schema)
        self.keys = list(keys)
        part = F.to_date(day) if day else part if part is not None else F.lit(None)
        self.part = F.coalesce(part.cast("string"), F.lit(NO_PART))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.parts.create(spark)
        fresh = batch.withColumn(PART, self.part).persist()
        try:
            touched = [r[0] for r in fresh.select(PART).distinct().collect()]
            if touched:
                held = self.parts.newest(spark, touched, before=batch_id)
                names = self.parts.schema.fieldNames()
                rows = held.select(PART, *names, F.lit(0).alias("_new")).unionByName(fresh.select(PART, *names, F.lit(1).alias("_new")))
                rows = rows.groupBy(PART, *self.keys).agg(F.max_by(F.struct(*names), "_new").alias("_row"))
                self.parts.replace(rows.select(PART, "_row.*"), held, batch_id)
        finally:
            fresh.unpersist()


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a ``CurrentTable``, one per key."""
    tables.ensure_utc(spark)
    return Parts(path, schema).newest(spark).select(*schema.fieldNames())
