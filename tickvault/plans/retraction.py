"""Taking rows with impossible prices back out of the stored tables after a review.

Price bands only warn, so rows outside them reach the silver and gold tables.  A retraction moves them to a
quarantine table and restates what they had touched; no other partition is rewritten.  It has a name, under
which its rows are kept: one that broke off is completed by running it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from tickvault.functions.rules import PRICE_BANDS, all_pass, warn_rules
from tickvault.operators import metrics, quality
from tickvault.plans import duckdb_sql as sql
from tickvault.plans import orderbook
from tickvault.sources import schemas, tables

DAY = ["transaction_date", "symbol"]
WINDOW_DAY = ["window_date", "symbol"]
WINDOW = ["window_start", "symbol"]
RETRACTED = StructType([*schemas.BOOK_LEVELS.fields, StructField("rule", StringType()), StructField("retraction", StringType())])
RESTATED_30S = StructType([*schemas.GOLD_30S.fields, StructField("restated", BooleanType())])
_STORED_30S = StructType([*RESTATED_30S.fields, StructField("window_date", DateType())])


def store(levels: DataFrame, silver: str, gold_30s: str, gold_daily: str) -> None:
    """Clean book levels into the silver table, and compute both gold tables from them."""
    tables.write_table(quality.silver_orderbook(levels), silver, DAY)
    rows = tables.read_table(levels.sparkSession, silver, schemas.SILVER_ORDERBOOK)
    orderbook.write_gold_daily(rows, gold_daily)
    tables.write_table(_windows(rows, restated=False), gold_30s, WINDOW_DAY, sort_within=["window_start"])


def _windows(silver: DataFrame, restated: bool) -> DataFrame:
    return metrics.window_metrics(silver).withColumns({"restated": F.lit(restated), "window_date": F.to_date("window_start")})


def _of(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose keys are among ``keys``, nulls included; with ``left_anti`` the others."""
    same = [F.col(f"row.{c}").eqNullSafe(F.col(f"key.{c}")) for c in keys.columns]
    return rows.alias("row").join(keys.alias("key"), same, how)


def _replace(rows: DataFrame, path: str, by: Sequence[str], touched: DataFrame) -> None:
    """Replace the ``touched`` partitions of a table, also those that keep no rows."""
    spark = rows.sparkSession
    rows = tables.cut_lineage(rows)  # they come from the table that is written
    tables.write_table(rows, path, by, dynamic_overwrite=True)
    nothing = spark.createDataFrame([], StructType([f for f in rows.schema.fields if f.name not in by]))
    for values in _of(touched, rows.select(*by).distinct(), "left_anti").collect():
        folder = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(by, values))
        nothing.write.mode("overwrite").parquet(f"{path}/{folder}")


def retract(spark: SparkSession, silver: str, quarantine: str, gold_30s: str, gold_daily: str, name: str) -> None:
    """Take all rows outside their product's price band out of the stored tables.

    They are kept in ``quarantine`` with the rule they break.  Only products with a band can be touched."""
    products = [product for _, product, _, _ in PRICE_BANDS]
    read_silver = lambda: tables.read_table(spark, silver, schemas.SILVER_ORDERBOOK).where(F.col("symbol").isin(products))
    broken = quality.price_band_warnings(read_silver()).withColumn("retraction", F.lit(name))
    tables.write_table(broken, quarantine, ["retraction", *DAY], dynamic_overwrite=True)
    taken = read_retracted(spark, quarantine).where(F.col("retraction") == name)

    days = tables.cut_lineage(taken.select(*DAY).distinct())
    _replace(_of(read_silver(), days).where(all_pass(warn_rules())), silver, DAY, days)
    _replace(metrics.daily_metrics(_of(read_silver(), days)), gold_daily, DAY, days)

    timed = taken.where(F.col("book_time").isNotNull())
    windows = tables.cut_lineage(timed.select(metrics.window_start().alias("window_start"), "symbol").distinct())
    touched = windows.select(F.to_date("window_start").alias("window_date"), "symbol").distinct()
    held = _of(tables.read_table(spark, gold_30s, _STORED_30S), touched)
    left = _of(read_silver().withColumn("window_start", metrics.window_start()), windows).drop("window_start")
    rows = _of(held, windows, "left_anti").unionByName(_windows(left, restated=True))
    _replace(rows, gold_30s, WINDOW_DAY, touched)


def read_retracted(spark: SparkSession, quarantine: str) -> DataFrame:
    """The rows taken back, each with the broken rule and the name of its retraction."""
    return tables.read_table(spark, quarantine, RETRACTED)


def read_gold_30s(spark: SparkSession, gold_30s: str) -> DataFrame:
    """The 30-second metrics, with ``restated`` telling windows from which rows were taken back."""
    return tables.read_table(spark, gold_30s, RESTATED_30S)


def retract_price_warnings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """30-second metrics of the landed order book after its rows with impossible prices were taken back."""
    root = out_dir or tables.new_workspace(spark, "retraction")
    silver, quarantine, gold_30s, gold_daily = (f"{root}/{name}" for name in ("silver", "retracted", "gold_30s", "gold_daily"))
    store(tables.book_levels(spark, data_dir), silver, gold_30s, gold_daily)
    retract(spark, silver, quarantine, gold_30s, gold_daily, "price-bands")
    return read_gold_30s(spark, gold_30s)


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_IN_BAND = " AND ".join(sql.WARN_RULES.values())
RETRACT_PRICE_WARNINGS_SQL = (
    f"SELECT *, (window_start, symbol) IN (SELECT ({sql.window_start()}, symbol) FROM book_levels "
    f"WHERE {sql.SILVER_WHERE} AND book_time IS NOT NULL AND NOT ({_IN_BAND})) AS restated FROM ("
    + sql.metrics_query(
        f"{sql.window_start()} AS window_start, {sql.window_start()} + INTERVAL 30 SECOND AS window_end, symbol",
        "window_start, window_end, symbol",
        extra_where=f"book_time IS NOT NULL AND {_IN_BAND}",
    )
    + ")"
)
