"""Filling outages of the landed order book from archived raw responses.

A window is missing when the stored 30-second metrics have no row for it.  Only missing windows are
filled, so landed and recovered snapshots never mix in one.  Every repair has a name, under which its
rows lie in partitions of their own: nothing that landed is rewritten, and a repair that broke off is
completed by running it again under the same name with the same captures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickvault.operators import decode, metrics, quality
from tickvault.plans import duckdb_sql as sql
from tickvault.plans import ingest, orderbook
from tickvault.sources import schemas, tables

#: Partition column that names a row's origin: the poller, or the repair that recovered it.
SOURCE, POLLED = "source", "polled"


def _with_source(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(SOURCE, StringType())])


def land_polled(levels: DataFrame, landing: str, gold_30s: str, gold_daily: str) -> None:
    """Land polled book levels, and compute both gold tables from them."""
    tables.write_table(levels.withColumn(SOURCE, F.lit(POLLED)), landing, [*ingest.LANDING_PARTITIONS, SOURCE])
    silver = quality.silver_orderbook(tables.read_table(levels.sparkSession, landing, schemas.BOOK_LEVELS))
    windows = metrics.window_metrics(silver).withColumn(SOURCE, F.lit(POLLED))
    tables.write_table(windows, gold_30s, ["symbol", SOURCE], sort_within=["window_start"])
    orderbook.write_gold_daily(silver, gold_daily)


def fill_outages(responses: DataFrame, landing: str, gold_30s: str, gold_daily: str, name: str) -> None:
    """Recover the windows that the tables lack from captured order-book responses.

    Their levels are added to the landing and their metrics to the 30-second table; daily metrics
    are restated for the dates touched.  Running a repair again adds nothing."""
    spark = responses.sparkSession
    captured = quality.valid_rows(decode.decode_book(responses)).where(F.col("book_time").isNotNull())
    captured = captured.withColumn("window_start", metrics.window_start())
    held = tables.read_table(spark, gold_30s, _with_source(schemas.GOLD_30S)).where(F.col(SOURCE) != name)
    missing = captured.join(held.select("window_start", "symbol"), ["window_start", "symbol"], "left_anti")
    rows = missing.select(*schemas.columns(schemas.BOOK_LEVELS), F.lit(name).alias(SOURCE))
    tables.write_table(rows, landing, [*ingest.LANDING_PARTITIONS, SOURCE], dynamic_overwrite=True)

    landed = tables.read_table(spark, landing, _with_source(schemas.BOOK_LEVELS))
    recovered = landed.where(F.col(SOURCE) == name)
    windows = metrics.window_metrics(quality.silver_orderbook(recovered)).withColumn(SOURCE, F.lit(name))
    tables.write_table(windows, gold_30s, ["symbol", SOURCE], sort_within=["window_start"], dynamic_overwrite=True)
    dates = [r[0] for r in recovered.select("transaction_date").distinct().collect()]
    if dates:
        touched = quality.silver_orderbook(landed.where(F.col("transaction_date").isin(dates)))
        orderbook.write_gold_daily(touched, gold_daily, dynamic=True)


def read_gold_30s(spark: SparkSession, gold_30s: str) -> DataFrame:
    """The 30-second metrics, with ``recovered`` telling windows filled from captures from polled ones."""
    rows = tables.read_table(spark, gold_30s, _with_source(schemas.GOLD_30S))
    return rows.select(*schemas.columns(schemas.GOLD_30S), (F.col(SOURCE) != POLLED).alias("recovered"))


def fill_outages_from_captures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """30-second metrics of the landed order book, with outages filled from the captured responses."""
    root = out_dir or tables.new_workspace(spark, "repair")
    paths = f"{root}/landing_order_book", f"{root}/gold_orderbook_30s_metrics", f"{root}/gold_orderbook_daily_metrics"
    land_polled(tables.book_levels(spark, data_dir), *paths)
    fill_outages(tables.book_responses(spark, data_dir), *paths, name="captures")
    return read_gold_30s(spark, paths[1])


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

FILL_OUTAGES_FROM_CAPTURES_SQL = (
    f"WITH landed AS ({sql.GOLD_30S}), captured AS ({ingest.ORDERBOOK_END_TO_END_SQL}) "
    "SELECT *, false AS recovered FROM landed UNION ALL "
    "SELECT *, true FROM captured WHERE NOT EXISTS "
    "(FROM landed WHERE landed.window_start = captured.window_start AND landed.symbol = captured.symbol)"
)
