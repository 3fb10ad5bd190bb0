"""The order book's whole history, kept current from polls in any order.

The stored table is divided by hour.  A batch of polls rebuilds the hours that it touches: their books are
unfolded from the stored pieces, joined by the new ones and folded again.  A late poll, or one that replaces
another of the same exchange time, therefore ends up where it belongs, and a poll that comes twice changes
nothing.  A level that stands unchanged for long costs a row per hour; readers join these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tickvault.functions import decimals
from tickvault.operators import books
from tickvault.sources import schemas, tables
from tickvault.streaming import sinks
from tickvault.streaming.current import PART, Parts

#: Pieces of levels.  Rows without a side are the books themselves, with the poll they come from.
STORED = StructType([
    StructField("symbol", StringType()), StructField("side", StringType()), StructField("price", decimals.AMOUNT),
    StructField("size", decimals.SIZE_SUM), StructField("total_orders", LongType()),
    StructField("first_seen", TimestampType()), StructField("last_seen", TimestampType()), StructField("poll_id", LongType()),
])
HOUR = "yyyy-MM-dd-HH"
LEVEL_COLUMNS = [*books.LEVEL, "size", "total_orders"]


def _hour(time: str):
    return F.date_format(time, HOUR).alias(PART)


def add_polls(polls: DataFrame, path: str, batch_id: int) -> None:
    """Add polls to the stored history.  Batches have ascending ids; one that failed is repeated with its id."""
    spark = polls.sparkSession
    table = Parts(path, STORED)
    table.create(spark)
    new = tables.cut_lineage(books.books(polls).withColumn(PART, _hour("book_time")))
    held = table.newest(spark, [r[0] for r in new.select(PART).distinct().collect()], before=batch_id)
    known = held.where("side is null").select(PART, "symbol", F.col("first_seen").alias("book_time"), "poll_id")

    book = [PART, "symbol", "book_time"]
    first = known.unionByName(new.select(known.columns)).groupBy(*book).agg(F.min("poll_id").alias("poll_id"))
    kept = known.join(first, [*book, "poll_id"], "left_semi")
    fresh = new.join(first, [*book, "poll_id"], "left_semi").join(known, [*book, "poll_id"], "left_anti")
    # Within an hour a product has few books, so that they fit one array.
    times = kept.groupBy(PART, "symbol").agg(F.collect_list("book_time").alias("times"))
    shown = F.filter("times", lambda t: t.between(F.col("first_seen"), F.col("last_seen")))
    unfolded = held.where("side is not null").join(times, [PART, "symbol"]).select(PART, *LEVEL_COLUMNS, F.explode(shown).alias("book_time"))
    levels = unfolded.unionByName(books.levels(fresh).withColumn(PART, _hour("book_time")).select(unfolded.columns))

    following = F.lead("book_time").over(Window.partitionBy(PART, "symbol").orderBy("book_time"))
    pieces = levels.withColumns({"first_seen": F.col("book_time"), "last_seen": F.col("book_time")}).drop("book_time")
    pieces = books.merged(pieces, first.withColumn("next_time", following), [PART])
    rows = first.select(PART, "symbol", F.col("book_time").alias("first_seen"), F.col("book_time").alias("last_seen"), "poll_id")
    rows = rows.unionByName(pieces.drop("next_time"), allowMissingColumns=True)
    table.replace(rows, held, batch_id)


def keep_history(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Add the polls that have landed in a folder since the last run."""
    polls = sinks.read_stream(spark, source, schemas.BOOK_POLLS, max_files_per_trigger)
    add = lambda batch, batch_id: add_polls(batch, table, batch_id)
    sinks.run_until_caught_up(sinks.foreach_batch(polls, add, checkpoint, "append"))


def _stored(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """The pieces of levels, and the books."""
    tables.ensure_utc(spark)
    rows = Parts(table, STORED).newest(spark)
    return rows.where("side is not null"), rows.where("side is null").withColumn("book_time", F.col("first_seen"))


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Every level with the time span in which it stood unchanged."""
    return books.history(*_stored(spark, table))


def read_wall_events(spark: SparkSession, table: str) -> DataFrame:
    """What has happened to whale walls, as far as polls have come in."""
    return books.wall_events(read_history(spark, table))


def book_at(spark: SparkSession, table: str, at: str) -> DataFrame:
    """The levels of every product's book as it stood at an instant, from the stored history alone."""
    pieces, times = _stored(spark, table)
    last = times.where(F.col("book_time") <= F.lit(at).cast("timestamp")).groupBy("symbol").agg(F.max("book_time").alias("book_time"))
    last = last.withColumn(PART, _hour("book_time"))
    found = pieces.join(last, [PART, "symbol"]).where(F.col("book_time").between(F.col("first_seen"), F.col("last_seen")))
    return found.select("symbol", "book_time", "side", "price", "size", "total_orders")
