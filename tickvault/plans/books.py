"""Batch jobs over frequent polls of whole order books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.operators import books, polled
from tickvault.sources import tables
from tickvault.streaming import history


def order_book_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The order book's whole history, each level once for the time in which it stood unchanged."""
    table = path or f"{tables.new_workspace(spark, 'books')}/order_book_history"
    history.add_polls(tables.book_polls(spark, data_dir), table, 0)
    return history.read_history(spark, table)


def market_order_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price and slippage of market orders by order value, for every book."""
    return books.market_order_cost(books.books(tables.book_polls(spark, data_dir)))


def time_weighted_depth_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resting notional and buy intent per product and hour, however often the book was polled."""
    return polled.hourly_depth(books.books(tables.book_polls(spark, data_dir)))


def lead_lag_between_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each product's price moves go along with another's up to five minutes earlier."""
    return polled.lead_lag(polled.moves(books.books(tables.book_polls(spark, data_dir))))


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_VALID = "list_filter({side}, lambda e: e.price > 0 AND e.size > 0)"
_RESTING = f"COALESCE(list_sum(list_transform({_VALID}, lambda e: CAST(e.price * e.size AS DOUBLE))), 0)"
_BOOKS = (
    "(SELECT symbol, book_time, arg_min(COALESCE(bids, []), poll_id) AS bids, arg_min(COALESCE(asks, []), poll_id) AS asks "
    "FROM book_polls WHERE book_time IS NOT NULL GROUP BY ALL)"
)

TIME_WEIGHTED_DEPTH_HOURLY_SQL = (
    f"WITH standing AS (SELECT symbol, book_time AS t, LEAD(book_time) OVER (PARTITION BY symbol ORDER BY book_time) AS n, "
    f"{_RESTING.format(side='bids')} AS b, {_RESTING.format(side='asks')} AS s FROM {_BOOKS}), "
    "hours AS (SELECT *, UNNEST(generate_series(date_trunc('hour', t), date_trunc('hour', n), INTERVAL 1 HOUR)) AS h "
    "FROM standing WHERE n - t <= INTERVAL 10 MINUTE), "
    "parts AS (SELECT *, epoch_us(LEAST(n, h + INTERVAL 1 HOUR)) - epoch_us(GREATEST(t, h)) AS stood FROM hours), "
    "means AS (SELECT symbol, h, SUM(stood) AS stood, SUM(b * stood) / SUM(stood) AS b, SUM(s * stood) / SUM(stood) AS s "
    "FROM parts WHERE stood > 0 GROUP BY ALL) "
    "SELECT symbol, h AS hour_start, stood / 1000000 AS covered_seconds, b AS avg_buy_notional, s AS avg_sell_notional, "
    "CASE WHEN b > 0 AND s > 0 THEN b / (b + s) * 100 END AS buy_intent_percent FROM means"
)

_PRICES = f"list_transform({_VALID}, lambda e: e.price)"
LEAD_LAG_BETWEEN_PRODUCTS_SQL = (
    f"WITH mids AS (SELECT symbol, book_time, CAST(list_max({_PRICES.format(side='bids')}) + list_min({_PRICES.format(side='asks')}) AS DOUBLE) / 2 AS mid "
    f"FROM {_BOOKS}), windows AS (SELECT symbol, epoch_us(book_time) // 30000000 AS w, arg_max(mid, book_time) AS mid "
    "FROM mids WHERE mid IS NOT NULL GROUP BY ALL), "
    "moves AS (SELECT a.symbol, a.w, LN(a.mid / b.mid) AS move FROM windows a JOIN windows b ON a.symbol = b.symbol AND a.w = b.w + 1) "
    "SELECT l.symbol AS leader, f.symbol AS follower, CAST(lag AS INT) AS lag, COUNT(*) AS pairs, "
    "CASE WHEN COUNT(*) >= 3 AND MIN(l.move) < MAX(l.move) AND MIN(f.move) < MAX(f.move) THEN CORR(l.move, f.move) END AS correlation "
    "FROM moves l CROSS JOIN range(11) lags(lag) JOIN moves f ON f.w = l.w + lag AND f.symbol <> l.symbol GROUP BY ALL"
)
