"""Batch jobs over order-book snapshots and over the 30-second series.

Snapshot jobs read cleaned levels with a known ``book_time``, remove exact
replays and analyse each snapshot (all levels of a product at one instant).
Series jobs walk each product's 30-second metrics in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions import decimals
from tickvault.operators import metrics, models, quality, sequences, snapshots, zones
from tickvault.plans import duckdb_sql as sql
from tickvault.sources import tables

# A move of buy intent, in percentage points, that raises an alert.
INTENT_SHIFT_POINTS = 20

# Weight of the newest value in the smoothed intent.
EWMA_ALPHA = 0.2

WINDOW_SECONDS = 30


def snapshot_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, de-duplicated snapshot levels of the landed book."""
    return snapshots.snapshot_rows(tables.book_levels(spark, data_dir))


def book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level rank and cumulative size and notional per snapshot side."""
    return snapshots.book_depth(snapshot_frame(spark, data_dir))


def top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best bid and ask, spread, mid and level counts per snapshot."""
    return snapshots.top_of_book(snapshot_frame(spark, data_dir))


def whale_walls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whale levels with their share of the snapshot side's notional."""
    return snapshots.whale_walls(snapshot_frame(spark, data_dir))


def top_n_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy intent per snapshot on the ten best levels of each side."""
    return snapshots.top_n_imbalance(snapshot_frame(spark, data_dir))


def liquidity_near_mid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notional within one percent of the mid on each side, per snapshot."""
    return snapshots.liquidity_near_mid(snapshot_frame(spark, data_dir))


def whale_wall_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting of each whale level."""
    return snapshots.whale_wall_lifetimes(tables.book_levels(spark, data_dir))


def top_whale_levels_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest distinct levels by notional per fetch day and product."""
    return snapshots.top_levels_by_notional(tables.book_levels(spark, data_dir))


def mid_price_volatility_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly realized volatility of the mid price per product."""
    return snapshots.mid_price_volatility(snapshots.top_of_book(snapshot_frame(spark, data_dir)))


def support_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid and ask price holding the most size per product and 30-second window."""
    return snapshots.support_resistance(snapshot_frame(spark, data_dir))


def _gold_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.window_metrics(quality.silver_orderbook(tables.book_levels(spark, data_dir)))


def intent_shift_alerts(spark: SparkSession, data_dir: str, points: int = INTENT_SHIFT_POINTS) -> DataFrame:
    """Windows whose buy intent moved at least ``points`` from the product's
    previous window with data."""
    gold = _gold_30s(spark, data_dir).select("window_start", "symbol", "buy_intent_percent")
    linked = sequences.with_previous(gold, ["symbol"], "window_start", ["buy_intent_percent"],
                                     F.to_date("window_start"))
    shift = decimals.difference("buy_intent_percent", "prev_buy_intent_percent", decimals.RATIO)
    return linked.where(F.abs(shift) >= points).select(
        "window_start",
        "symbol",
        "prev_window_start",
        F.col("prev_buy_intent_percent").alias("prev_intent"),
        "buy_intent_percent",
        shift.alias("shift"),
    )


def ewma_buy_intent(spark: SparkSession, data_dir: str, alpha: float = EWMA_ALPHA) -> DataFrame:
    """Exponentially smoothed buy intent per product across its windows."""
    gold = _gold_30s(spark, data_dir).select("window_start", "symbol", "buy_intent_percent")
    out = sequences.ewma(gold, "buy_intent_percent", alpha)
    return out.select("window_start", "symbol", "buy_intent_percent", F.col("ewma").alias("ewma_intent"))


def window_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of empty 30-second windows between a product's populated ones."""
    silver = quality.silver_orderbook(tables.book_levels(spark, data_dir)).where(F.col("book_time").isNotNull())
    populated = silver.select(metrics.window_start().alias("window_start"), "symbol").distinct()
    linked = sequences.with_previous(populated, ["symbol"], "window_start", [], F.to_date("window_start"))
    gap = F.unix_seconds("window_start") - F.unix_seconds("prev_window_start")
    return linked.where(gap > WINDOW_SECONDS).select(
        "symbol",
        F.timestamp_seconds(F.unix_seconds("prev_window_start") + WINDOW_SECONDS).alias("gap_start"),
        F.col("window_start").alias("gap_end"),
        (gap / WINDOW_SECONDS - 1).cast("bigint").alias("missing_windows"),
    )


def support_resistance_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring whale-level price zones (0.25% wide) per day, product and side."""
    return zones.zones(snapshot_frame(spark, data_dir))


def intent_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic model of "next window's mid rises" on the earlier 70% of
    the timeline and score every window with complete features."""
    snaps = snapshot_frame(spark, data_dir)
    gold = metrics.window_metrics(quality.silver_orderbook(tables.book_levels(spark, data_dir)))
    labelled = models.labelled_windows(gold, models.window_mids(snapshots.top_of_book(snaps)))
    # Training makes several passes; read the small per-window table, not the book.
    labelled = tables.cut_lineage(labelled)
    fitted = models.fit(labelled)
    return models.score(labelled, fitted)


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_SNAPS = (
    f"(SELECT DISTINCT symbol, side, price, size, total_orders, book_time, transaction_date FROM book_levels "
    f"WHERE {sql.SILVER_WHERE} AND book_time IS NOT NULL)"
)
_SNAPS_N = f"(SELECT *, {sql.NOTIONAL} AS notional FROM {_SNAPS})"
_RANK = (
    "ROW_NUMBER() OVER (PARTITION BY symbol, book_time, side ORDER BY "
    "CASE WHEN side = 'buy' THEN price END DESC NULLS LAST, CASE WHEN side = 'sell' THEN price END ASC NULLS LAST, "
    "size DESC NULLS LAST, total_orders DESC NULLS LAST)"
)

BOOK_DEPTH_SQL = (
    f"SELECT symbol, book_time, side, CAST({_RANK} AS INTEGER) AS level_rank, price, size, "
    "SUM(size) OVER (PARTITION BY symbol, book_time, side ORDER BY "
    "CASE WHEN side = 'buy' THEN price END DESC NULLS LAST, CASE WHEN side = 'sell' THEN price END ASC NULLS LAST, "
    "size DESC NULLS LAST, total_orders DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_size, "
    "SUM(notional) OVER (PARTITION BY symbol, book_time, side ORDER BY "
    "CASE WHEN side = 'buy' THEN price END DESC NULLS LAST, CASE WHEN side = 'sell' THEN price END ASC NULLS LAST, "
    "size DESC NULLS LAST, total_orders DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    f"AS cum_notional FROM {_SNAPS_N}"
)

_TOB = (
    "SELECT symbol, book_time, MAX(price) FILTER (WHERE side = 'buy') AS best_bid, "
    "MIN(price) FILTER (WHERE side = 'sell') AS best_ask, "
    f"COUNT(*) FILTER (WHERE side = 'buy') AS bid_levels, COUNT(*) FILTER (WHERE side = 'sell') AS ask_levels "
    f"FROM {_SNAPS} GROUP BY ALL"
)

TOP_OF_BOOK_SQL = (
    "SELECT symbol, book_time, best_bid, best_ask, best_ask - best_bid AS spread, "
    f"CAST((best_bid + best_ask) / 2 AS DECIMAL(22,9)) AS mid, bid_levels, ask_levels FROM ({_TOB})"
)

WHALE_WALLS_SQL = (
    "SELECT symbol, book_time, side, price, size, notional, share FROM ("
    "SELECT *, CAST(notional AS DOUBLE) / CAST(SUM(notional) OVER (PARTITION BY symbol, book_time, side) AS DOUBLE) "
    f"AS share FROM {_SNAPS_N}) WHERE notional > 100000"
)

TOP_N_IMBALANCE_SQL = (
    "SELECT symbol, book_time, b AS buy_top10_notional, s AS sell_top10_notional, "
    "CASE WHEN b + s <> 0 THEN CAST(b AS DOUBLE) / CAST(b + s AS DOUBLE) * 100 END AS imbalance_percent FROM ("
    "SELECT symbol, book_time, SUM(notional) FILTER (WHERE side = 'buy' AND r <= 10) AS b, "
    "SUM(notional) FILTER (WHERE side = 'sell' AND r <= 10) AS s FROM ("
    f"SELECT *, {_RANK} AS r FROM {_SNAPS_N}) GROUP BY ALL)"
)

LIQUIDITY_NEAR_MID_SQL = (
    "SELECT symbol, book_time, mid, "
    "COALESCE(SUM(notional) FILTER (WHERE side = 'buy' AND price >= mid * 0.99), 0) AS bid_depth_notional, "
    "COALESCE(SUM(notional) FILTER (WHERE side = 'sell' AND price <= mid * 1.01), 0) AS ask_depth_notional FROM ("
    "SELECT *, CAST((MAX(price) FILTER (WHERE side = 'buy') OVER w + MIN(price) FILTER (WHERE side = 'sell') OVER w)"
    f" / 2 AS DECIMAL(22,9)) AS mid FROM {_SNAPS_N} WINDOW w AS (PARTITION BY symbol, book_time)) "
    "WHERE mid IS NOT NULL GROUP BY ALL"
)

WHALE_WALL_LIFETIMES_SQL = (
    "SELECT symbol, side, price, MIN(book_time) AS first_seen, MAX(book_time) AS last_seen, "
    f"COUNT(DISTINCT book_time) AS snapshots, MAX(notional) AS max_notional FROM {_SNAPS_N} "
    "WHERE notional > 100000 GROUP BY ALL"
)

TOP_WHALE_LEVELS_DAILY_SQL = (
    "SELECT transaction_date, symbol, CAST(r AS INTEGER) AS rank, side, price, size, book_time, notional FROM ("
    "SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_date, symbol ORDER BY notional DESC, "
    "book_time ASC NULLS LAST, side ASC, price DESC, size DESC, total_orders DESC NULLS LAST) AS r FROM ("
    f"SELECT *, {sql.NOTIONAL} AS notional FROM (SELECT DISTINCT * FROM book_levels WHERE {sql.SILVER_WHERE}))) "
    "WHERE r <= 10"
)

MID_PRICE_VOLATILITY_HOURLY_SQL = (
    "SELECT symbol, date_trunc('hour', book_time) AS hour_start, COUNT(r) AS returns, "
    "CASE WHEN COUNT(r) >= 2 THEN STDDEV_SAMP(r) END AS volatility FROM ("
    "SELECT symbol, book_time, LN(CAST(mid AS DOUBLE) / CAST(LAG(mid) OVER (PARTITION BY symbol ORDER BY book_time) "
    f"AS DOUBLE)) AS r FROM (SELECT symbol, book_time, (best_bid + best_ask) / 2 AS mid FROM ({_TOB})) "
    "WHERE mid IS NOT NULL) WHERE r IS NOT NULL GROUP BY ALL"
)

SUPPORT_RESISTANCE_SQL = (
    "SELECT window_start, symbol, support_price, support_size, resistance_price, resistance_size, "
    "support_price - LAG(support_price) OVER w AS support_change, "
    "resistance_price - LAG(resistance_price) OVER w AS resistance_change FROM ("
    "SELECT window_start, symbol, "
    "arg_max(price, (sz, price)) FILTER (WHERE side = 'buy') AS support_price, "
    "MAX(sz) FILTER (WHERE side = 'buy') AS support_size, "
    "arg_max(price, (sz, -price)) FILTER (WHERE side = 'sell') AS resistance_price, "
    "MAX(sz) FILTER (WHERE side = 'sell') AS resistance_size FROM ("
    f"SELECT {sql.window_start()} AS window_start, symbol, side, price, SUM(size) AS sz FROM {_SNAPS} GROUP BY ALL) "
    "GROUP BY ALL) WINDOW w AS (PARTITION BY symbol ORDER BY window_start)"
)

INTENT_SHIFT_ALERTS_SQL = (
    "SELECT window_start, symbol, pw AS prev_window_start, pi AS prev_intent, buy_intent_percent, "
    "buy_intent_percent - pi AS shift FROM ("
    "SELECT *, LAG(window_start) OVER w AS pw, LAG(buy_intent_percent) OVER w AS pi "
    f"FROM ({sql.GOLD_30S}) WINDOW w AS (PARTITION BY symbol ORDER BY window_start)) "
    "WHERE ABS(buy_intent_percent - pi) >= 20"
)

WINDOW_COVERAGE_GAPS_SQL = (
    "SELECT symbol, pw + INTERVAL 30 SECOND AS gap_start, window_start AS gap_end, "
    "CAST((epoch(window_start) - epoch(pw)) / 30 - 1 AS BIGINT) AS missing_windows FROM ("
    "SELECT symbol, window_start, LAG(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS pw FROM ("
    f"SELECT DISTINCT symbol, {sql.window_start()} AS window_start FROM book_levels "
    f"WHERE {sql.SILVER_WHERE} AND book_time IS NOT NULL)) WHERE epoch(window_start) - epoch(pw) > 30"
)

# The sequential recurrence, one step per row of each product, as a recursive CTE.
EWMA_BUY_INTENT_SQL = (
    "WITH RECURSIVE g AS (SELECT window_start, symbol, buy_intent_percent, "
    "row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS n "
    f"FROM ({sql.GOLD_30S}) WHERE buy_intent_percent IS NOT NULL), "
    "e AS (SELECT window_start, symbol, buy_intent_percent, n, CAST(buy_intent_percent AS DOUBLE) AS ewma "
    "FROM g WHERE n = 1 UNION ALL SELECT g.window_start, g.symbol, g.buy_intent_percent, g.n, "
    "CAST(0.2 AS DOUBLE) * CAST(g.buy_intent_percent AS DOUBLE) + CAST(0.8 AS DOUBLE) * e.ewma "
    "FROM e JOIN g ON g.symbol = e.symbol AND g.n = e.n + 1) "
    "SELECT window_start, symbol, buy_intent_percent, ewma AS ewma_intent FROM e"
)
