"""Batch jobs that check the market's signals and the stored tables against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.operators import metrics, shifts, signals, snapshots, ticker
from tickvault.plans import duckdb_sql as sql
from tickvault.plans import orderbook, tickers
from tickvault.sources import tables


def trades_against_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade against the order book that stood when it happened."""
    books = signals.sound_books(tables.book_levels(spark, data_dir))
    return signals.trades_against_book(ticker.trade_tape(tables.ticker_quotes(spark, data_dir)), books)


def intent_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the mid price moved in the five minutes after each level of buy intent."""
    # Both searches read the books: a summary of one row per snapshot, computed once.
    books = tables.cut_lineage(signals.sound_books(tables.book_levels(spark, data_dir)))
    return signals.intent_backtest(metrics.window_metrics(orderbook.silver_frame(spark, data_dir)), books)


def intent_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each product's buy intent shifted lastingly, as opposed to single spikes."""
    return shifts.lasting_shifts(metrics.window_metrics(orderbook.silver_frame(spark, data_dir)), "buy_intent_percent")


def whale_wall_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each whale wall: broken, pulled, shrunk, out of view or still open."""
    return signals.wall_outcomes(snapshots.snapshot_rows(tables.book_levels(spark, data_dir)))


def gold_tables_reconciliation(spark: SparkSession, data_dir: str, gold_root: str | None = None) -> DataFrame:
    """Per day and product, the rows that make the two stored gold tables differ.

    ``gold_root`` holds both tables; without it they are written first."""
    silver = orderbook.silver_frame(spark, data_dir)
    root = gold_root or tables.new_workspace(spark, "gold")
    daily, windows = f"{root}/gold_orderbook_daily_metrics", f"{root}/gold_orderbook_30s_metrics"
    if gold_root is None:
        orderbook.write_gold_daily(silver, daily)
        orderbook.write_gold_30s(silver, windows)
    return signals.reconcile(silver, orderbook.read_gold_daily(spark, daily), orderbook.read_gold_30s(spark, windows))


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_IN_BAND = " AND ".join(sql.WARN_RULES.values())
_BOOKS = (
    "(SELECT *, CAST((best_bid + best_ask) / 2 AS DECIMAL(22,9)) AS mid FROM (SELECT symbol, book_time, "
    "MAX(price) FILTER (WHERE side = 'buy') AS best_bid, MIN(price) FILTER (WHERE side = 'sell') AS best_ask "
    f"FROM book_levels WHERE {sql.SILVER_WHERE} AND book_time IS NOT NULL AND {_IN_BAND} GROUP BY ALL) "
    "WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL)"
)

TRADES_AGAINST_BOOK_SQL = (
    "SELECT t.symbol, t.trade_id, t.time, t.price, t.size, b.book_time, b.best_bid, b.best_ask, "
    "CASE WHEN t.price > b.mid THEN 'buyer' WHEN t.price < b.mid THEN 'seller' END AS driven_by, "
    "CAST(t.price - b.mid AS DOUBLE) / CAST(b.mid AS DOUBLE) * 10000 AS distance_bps "
    f"FROM (SELECT * FROM ({tickers.TICKER_TRADE_TAPE_SQL}) WHERE symbol IN ({sql.UNIVERSE_LIST}) "
    f"AND time IS NOT NULL AND price IS NOT NULL) t ASOF LEFT JOIN {_BOOKS} b ON t.symbol = b.symbol AND t.time >= b.book_time"
)

INTENT_SIGNAL_BACKTEST_SQL = (
    "SELECT g.symbol, CAST(LEAST(FLOOR(g.buy_intent_percent / 10), 9) AS INTEGER) AS intent_bucket, COUNT(*) AS signals, "
    "AVG(CAST(x.mid - e.mid AS DOUBLE) / CAST(e.mid AS DOUBLE) * 10000) AS mean_return_bps, "
    "AVG(CASE WHEN x.mid > e.mid THEN 1.0 ELSE 0.0 END) AS rising_share "
    f"FROM (SELECT * FROM ({sql.GOLD_30S}) WHERE buy_intent_percent IS NOT NULL) g "
    f"ASOF JOIN {_BOOKS} e ON g.symbol = e.symbol AND g.window_end > e.book_time "
    f"ASOF JOIN {_BOOKS} x ON g.symbol = x.symbol AND g.window_end + INTERVAL 5 MINUTE <= x.book_time GROUP BY 1, 2"
)

WHALE_WALL_OUTCOMES_SQL = (
    f"WITH l AS (SELECT *, {sql.NOTIONAL} > 100000 AS whale, DENSE_RANK() OVER (PARTITION BY symbol ORDER BY book_time) AS n "
    f"FROM book_levels WHERE {sql.SILVER_WHERE} AND book_time IS NOT NULL), "
    "last AS (SELECT symbol, MAX(n) AS last FROM l GROUP BY ALL), "
    "s AS (SELECT symbol, side, n, MIN(price) AS low, MAX(price) AS high FROM l GROUP BY ALL), "
    "q AS (SELECT DISTINCT symbol, side, price, n FROM l), "
    "w AS (SELECT symbol, side, price, n, book_time, n - ROW_NUMBER() OVER (PARTITION BY symbol, side, price ORDER BY n) AS run "
    "FROM (SELECT DISTINCT symbol, side, price, n, book_time FROM l WHERE whale)), "
    "r AS (SELECT symbol, side, price, MIN(book_time) AS first_seen, MAX(book_time) AS last_seen, COUNT(*) AS snapshots, "
    "MAX(n) + 1 AS n FROM w GROUP BY symbol, side, price, run) "
    "SELECT r.symbol, r.side, r.price, first_seen, last_seen, snapshots, CASE WHEN r.n > last THEN 'open' "
    "WHEN q.price IS NOT NULL THEN 'shrunk' WHEN low IS NULL THEN 'unseen' "
    "WHEN (r.side = 'buy' AND high < r.price) OR (r.side = 'sell' AND low > r.price) THEN 'broken' "
    "WHEN (r.side = 'buy' AND low > r.price) OR (r.side = 'sell' AND high < r.price) THEN 'unseen' ELSE 'pulled' END AS outcome "
    "FROM r JOIN last USING (symbol) LEFT JOIN s ON s.symbol = r.symbol AND s.side = r.side AND s.n = r.n "
    "LEFT JOIN q ON q.symbol = r.symbol AND q.side = r.side AND q.n = r.n AND q.price = r.price"
)

GOLD_TABLES_RECONCILIATION_SQL = (
    f"WITH s AS (SELECT symbol, transaction_date AS f, CAST(book_time AS DATE) AS t, notional FROM {sql.silver()}), "
    "d AS (SELECT DISTINCT * FROM (SELECT f AS day, symbol FROM s UNION ALL SELECT t, symbol FROM s) WHERE day IS NOT NULL) "
    "SELECT day, d.symbol, "
    "COALESCE(SUM(notional) FILTER (WHERE f = day), 0) AS daily_notional, "
    "COALESCE(SUM(notional) FILTER (WHERE t = day), 0) AS windows_notional, "
    "COALESCE(SUM(notional) FILTER (WHERE f = day AND t IS NULL), 0) AS untimed_notional, "
    "COALESCE(SUM(notional) FILTER (WHERE f = day AND t <> day), 0) AS fetched_only_notional, "
    "COALESCE(SUM(notional) FILTER (WHERE t = day AND f IS DISTINCT FROM day), 0) AS timed_only_notional "
    "FROM d JOIN s ON d.symbol = s.symbol AND (s.f = day OR s.t = day) GROUP BY day, d.symbol"
)
