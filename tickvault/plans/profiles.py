"""Batch jobs that profile the landed data: distributions, replays and clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.operators import distributions, quality, replays, summaries
from tickvault.plans import duckdb_sql as sql
from tickvault.sources import tables


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.silver_orderbook(tables.book_levels(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of level size per day, product and side."""
    return distributions.size_quantiles(_silver(spark, data_dir))


def approx_distinct_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct quoted prices per day, product and side."""
    return distributions.distinct_price_levels(_silver(spark, data_dir))


def approx_spread_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median quoted spread per product and fetch day."""
    return distributions.spread_median(tables.ticker_quotes(spark, data_dir))


def approx_heavy_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price levels recurring in at least 0.1% of a product side's rows."""
    return distributions.heavy_price_levels(_silver(spark, data_dir))


def suggested_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested warn-only price band per universe product (0.1% and 99.9% quantiles)."""
    return distributions.price_bands(_silver(spark, data_dir))


def store_price_summaries(silver: DataFrame, path: str) -> None:
    """Store the price summaries of the days in ``silver``; those of other days stay as they are."""
    tables.write_table(summaries.price_summaries(silver), path, ["transaction_date"], dynamic_overwrite=True)


def price_bands_any_period(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Price bands per product for every period between two of its days, from stored daily summaries.

    ``path`` holds the summaries; without it they are stored first."""
    stored = path or f"{tables.new_workspace(spark, 'summaries')}/daily_prices"
    if path is None:
        store_price_summaries(_silver(spark, data_dir), stored)
    return summaries.period_bands(spark.read.schema(summaries.SUMMARIES).parquet(stored))


def snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed order book with exact replays removed."""
    return replays.snapshot_dedup(tables.book_levels(spark, data_dir))


def replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each day's landed book per product is exact replay."""
    return replays.replay_report(tables.book_levels(spark, data_dir))


def clock_disagreement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose exchange day differs from the fetch day, or have no exchange time."""
    return replays.clock_disagreement(tables.book_levels(spark, data_dir))


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

SNAPSHOT_DEDUP_SQL = "SELECT DISTINCT symbol, side, price, size, total_orders, book_time, transaction_date FROM book_levels"

REPLAY_REPORT_SQL = (
    "SELECT transaction_date, symbol, SUM(c) AS rows, COUNT(*) AS distinct_rows, SUM(c) - COUNT(*) AS replayed_rows, "
    "COUNT(DISTINCT book_time) FILTER (WHERE c > 1) + MAX(CASE WHEN c > 1 AND book_time IS NULL THEN 1 ELSE 0 END) "
    "AS replayed_snapshots FROM (SELECT symbol, side, price, size, total_orders, book_time, transaction_date, "
    "COUNT(*) AS c FROM book_levels GROUP BY ALL) GROUP BY transaction_date, symbol"
)

CLOCK_DISAGREEMENT_REPORT_SQL = (
    "SELECT transaction_date, symbol, COUNT(*) AS rows, "
    "COUNT(*) FILTER (WHERE book_time IS NOT NULL AND CAST(book_time AS DATE) <> transaction_date) AS other_day_rows, "
    "COUNT(*) FILTER (WHERE book_time IS NULL) AS null_time_rows FROM book_levels GROUP BY ALL"
)

APPROX_HEAVY_PRICE_LEVELS_SQL = (
    "SELECT symbol, side, price, c AS est_count FROM (SELECT symbol, side, price, COUNT(*) AS c, "
    f"SUM(COUNT(*)) OVER (PARTITION BY symbol, side) AS n FROM book_levels WHERE {sql.SILVER_WHERE} "
    "GROUP BY symbol, side, price) "
    "WHERE c >= n * 0.001"
)
