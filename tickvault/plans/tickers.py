"""Batch jobs over landed ticker polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions import decimals
from tickvault.functions.rules import UNIVERSE
from tickvault.operators import metrics, quality
from tickvault.operators import snapshots as snapshots_ops
from tickvault.operators import ticker as ticker_ops
from tickvault.plans import duckdb_sql as sql
from tickvault.sources import schemas, tables


def silver_ticker(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed and enriched ticker table, stored partitioned by date then product."""
    path = out_path or f"{tables.new_workspace(spark, 'silver_ticker')}/silver_ticker"
    silver = ticker_ops.silver_ticker(tables.ticker_quotes(spark, data_dir))
    tables.write_table(silver, path, ["transaction_date", "symbol"])
    return tables.read_table(spark, path, schemas.SILVER_TICKER)


def ticker_trade_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct trade seen by the ticker polls."""
    return ticker_ops.trade_tape(tables.ticker_quotes(spark, data_dir))


def ticker_trade_vwap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded VWAP per product and trade day from the de-duplicated tape."""
    return ticker_ops.trade_vwap_daily(ticker_trade_tape(spark, data_dir))


def ticker_ohlc_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second OHLC bars of last trades per product."""
    return ticker_ops.ohlc(ticker_trade_tape(spark, data_dir))


def ticker_spread_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted spread statistics per product and fetch day."""
    return ticker_ops.spread_stats_daily(tables.ticker_quotes(spark, data_dir))


def daily_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order-book metrics of the universe joined with ticker poll counts and
    the day's last trade price.  Both sides are aggregated to (date, product)
    before the full outer join, so the join is between two small tables."""
    book = metrics.daily_metrics(quality.silver_orderbook(tables.book_levels(spark, data_dir)))
    quotes = tables.ticker_quotes(spark, data_dir).where(F.col("symbol").isin(*UNIVERSE))
    polls = quotes.groupBy("transaction_date", "symbol").agg(
        F.count(F.lit(1)).alias("ticker_polls"),
        F.max(F.when(F.col("time").isNotNull(), F.struct("time", "price"))).alias("_last"),
    )
    joined = book.join(polls, ["transaction_date", "symbol"], "full_outer")
    return joined.select(
        "transaction_date",
        "symbol",
        "vwap_buy",
        "vwap_sell",
        "buy_intent_percent",
        "buy_whale_orders",
        "sell_whale_orders",
        F.coalesce(F.col("ticker_polls"), F.lit(0)).cast("bigint").alias("ticker_polls"),
        F.col("_last.price").cast(decimals.AMOUNT).alias("last_trade_price"),
    )


def _spread_bps(ask: str, bid: str):
    mid = (F.col(ask).cast("double") + F.col(bid).cast("double")) / 2
    return F.try_divide((F.col(ask) - F.col(bid)).cast("double"), mid) * 10000


def quote_vs_book_spread_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per universe product and UTC hour of exchange time, the mean quoted spread
    of ticker polls and of order-book snapshots (top of book), in basis points of
    the mid, and their gap: a consistency check between the two feeds.  Each
    side is aggregated to (product, hour) before a full outer join of the two
    small results."""
    quotes = tables.ticker_quotes(spark, data_dir).where(
        F.col("symbol").isin(*UNIVERSE) & F.col("ask").isNotNull() & F.col("bid").isNotNull()
        & F.col("time").isNotNull()
    )
    ticker = quotes.groupBy("symbol", F.date_trunc("hour", "time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("ticker_polls"), F.avg(_spread_bps("ask", "bid")).alias("ticker_spread_bps")
    )
    tob = snapshots_ops.top_of_book(snapshots_ops.snapshot_rows(tables.book_levels(spark, data_dir)))
    book = tob.where(F.col("spread").isNotNull()).groupBy(
        "symbol", F.date_trunc("hour", "book_time").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("book_snapshots"), F.avg(_spread_bps("best_ask", "best_bid")).alias("book_spread_bps"))
    joined = ticker.join(book, ["symbol", "hour_start"], "full_outer")
    return joined.select(
        "symbol",
        "hour_start",
        F.coalesce("ticker_polls", F.lit(0)).cast("bigint").alias("ticker_polls"),
        "ticker_spread_bps",
        F.coalesce("book_snapshots", F.lit(0)).cast("bigint").alias("book_snapshots"),
        "book_spread_bps",
        (F.col("ticker_spread_bps") - F.col("book_spread_bps")).alias("spread_bps_gap"),
    )


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

SILVER_TICKER_SQL = (
    "SELECT symbol, price, bid, ask, size, volume, time, transaction_date, ask - bid AS bid_ask_spread, "
    "CAST(price * size AS DECIMAL(38,13)) AS notional_value FROM ticker_quotes"
)

_TAPE = (
    "SELECT symbol, trade_id, "
    "arg_min(price, (time IS NULL, time, price IS NULL, price, size IS NULL, size)) AS price, "
    "arg_min(size, (time IS NULL, time, price IS NULL, price, size IS NULL, size)) AS size, "
    "arg_min(time, (time IS NULL, time, price IS NULL, price, size IS NULL, size)) AS time, "
    "COUNT(*) AS polls, MIN(transaction_date) AS first_fetch_date "
    "FROM ticker_quotes WHERE trade_id IS NOT NULL GROUP BY ALL"
)

TICKER_TRADE_TAPE_SQL = _TAPE

TICKER_TRADE_VWAP_DAILY_SQL = (
    "SELECT CAST(time AS DATE) AS trade_date, symbol, COUNT(*) AS trades, SUM(size) AS total_size, "
    "SUM(CAST(price * size AS DECIMAL(38,13))) AS total_notional, "
    "CASE WHEN SUM(size) <> 0 THEN CAST(SUM(CAST(price * size AS DECIMAL(38,13))) AS DOUBLE) / "
    f"CAST(SUM(size) AS DOUBLE) END AS trade_vwap FROM ({_TAPE}) "
    "WHERE time IS NOT NULL AND price IS NOT NULL AND size IS NOT NULL GROUP BY ALL"
)

TICKER_OHLC_30S_SQL = (
    f"SELECT {sql.window_start('time')} AS window_start, symbol, arg_min(price, (time, trade_id)) AS open, "
    "MAX(price) AS high, MIN(price) AS low, arg_max(price, (time, trade_id)) AS close, COUNT(*) AS trades, "
    f"COALESCE(SUM(size), 0) AS volume FROM ({_TAPE}) WHERE time IS NOT NULL AND price IS NOT NULL GROUP BY ALL"
)

TICKER_SPREAD_STATS_DAILY_SQL = (
    "SELECT transaction_date, symbol, COUNT(*) AS polls, COUNT(*) FILTER (WHERE ask < bid) AS crossed_polls, "
    "MIN(ask - bid) AS min_spread, MAX(ask - bid) AS max_spread, AVG(CAST(ask - bid AS DOUBLE)) AS avg_spread "
    "FROM ticker_quotes WHERE ask IS NOT NULL AND bid IS NOT NULL GROUP BY ALL"
)

DAILY_MARKET_REPORT_SQL = (
    "SELECT COALESCE(b.transaction_date, t.transaction_date) AS transaction_date, "
    "COALESCE(b.symbol, t.symbol) AS symbol, b.vwap_buy, b.vwap_sell, b.buy_intent_percent, b.buy_whale_orders, "
    "b.sell_whale_orders, COALESCE(t.polls, 0) AS ticker_polls, t.last_price AS last_trade_price "
    f"FROM ({sql.GOLD_DAILY}) b FULL OUTER JOIN (SELECT transaction_date, symbol, COUNT(*) AS polls, "
    "arg_max(price, (time, price)) FILTER (WHERE time IS NOT NULL) AS last_price FROM ticker_quotes "
    f"WHERE symbol IN ({sql.UNIVERSE_LIST}) GROUP BY ALL) t "
    "ON b.transaction_date = t.transaction_date AND b.symbol = t.symbol"
)

QUOTE_VS_BOOK_SPREAD_HOURLY_SQL = (
    "SELECT COALESCE(t.symbol, b.symbol) AS symbol, COALESCE(t.hour_start, b.hour_start) AS hour_start, "
    "COALESCE(t.n, 0) AS ticker_polls, t.bps AS ticker_spread_bps, COALESCE(b.n, 0) AS book_snapshots, "
    "b.bps AS book_spread_bps, t.bps - b.bps AS spread_bps_gap FROM ("
    "SELECT symbol, date_trunc('hour', time) AS hour_start, COUNT(*) AS n, "
    "AVG(CAST(ask - bid AS DOUBLE) / ((CAST(ask AS DOUBLE) + CAST(bid AS DOUBLE)) / 2) * 10000) AS bps "
    f"FROM ticker_quotes WHERE symbol IN ({sql.UNIVERSE_LIST}) AND ask IS NOT NULL AND bid IS NOT NULL "
    "AND time IS NOT NULL GROUP BY ALL) t FULL OUTER JOIN ("
    "SELECT symbol, date_trunc('hour', book_time) AS hour_start, COUNT(*) AS n, "
    "AVG(CAST(a - b AS DOUBLE) / ((CAST(a AS DOUBLE) + CAST(b AS DOUBLE)) / 2) * 10000) AS bps FROM ("
    "SELECT symbol, book_time, MAX(price) FILTER (WHERE side = 'buy') AS b, "
    "MIN(price) FILTER (WHERE side = 'sell') AS a FROM (SELECT DISTINCT * FROM book_levels "
    f"WHERE {sql.SILVER_WHERE} AND book_time IS NOT NULL) GROUP BY ALL) WHERE a IS NOT NULL AND b IS NOT NULL "
    "GROUP BY ALL) b ON t.symbol = b.symbol AND t.hour_start = b.hour_start"
)
