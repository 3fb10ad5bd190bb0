"""Streaming sources and sinks.

* ``read_stream`` -- the Parquet file source with a declared schema; progress
  (which files were taken) lives in the query's checkpoint.
* ``append_files`` -- the Parquet file sink for stateless streams.  Its commit
  log makes output exactly-once across restarts and retries.
* ``foreach_batch`` -- for aggregates in update mode, which the file sink cannot
  take; ``streaming.current`` has tables for them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickvault.sources import tables

#: Tasks that share a table partition where Spark can't rebalance.
SPREAD = 4


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream, with a declared schema."""
    tables.ensure_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def append_files(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
                 stateful: bool = False) -> DataStreamWriter:
    """Exactly-once Parquet append sink.  With table partitions, each micro-batch
    is first rebalanced by them: it writes few files per partition it touches, and
    several tasks share a partition that is large, such as a hot product's day.
    Spark rebalances no ``stateful`` stream; there each partition has ``SPREAD`` tasks."""
    if partition_by and stateful:
        df = df.repartition(*partition_by, F.pmod(F.xxhash64(*df.columns), F.lit(SPREAD)))
    elif partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spilled to local disk, checkpointed
    incrementally) unless another provider was chosen.  The unbounded aggregates
    and de-duplications here hold one entry per window, trade or capture; the
    provider is recorded in each query's checkpoint at its first run."""
    current = spark.conf.get(_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def run_until_caught_up(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now (in as many micro-batches as the source
    options allow), then stop; a later run resumes from the checkpoint."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "update") -> DataStreamWriter:
    """A ``foreachBatch`` writer with its checkpoint and output mode."""
    return df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
