"""Batch order-book jobs: clean, aggregate and serve.

Each job takes a ``SparkSession`` and the folder holding the landed tables
(``book_levels.parquet`` and friends) and returns a lazy DataFrame.  Jobs that
materialize a table write it under a fresh working folder (see
``sources.new_workspace``) unless an output path is given, and return the
table as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.rules import PRICE_BANDS
from tickvault.operators import metrics, quality, serving
from tickvault.plans import duckdb_sql as sql
from tickvault.sources import schemas, tables

# Reporting instant for the dashboard jobs.  The captured market days are
# replayed, so the dashboards report "the last day" as of this instant; pass
# ``as_of=None`` for the current time.
REPORT_AS_OF = "2026-03-04 12:00:00"

# Product shown by the single-product dashboard unless another is given.
DASHBOARD_SYMBOL = "BTC-USD"

WINDOW_SECONDS = 30


def silver_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order book, lazily, straight from the landed levels."""
    return quality.silver_orderbook(tables.book_levels(spark, data_dir))


# ---------------------------------------------------------------- silver


def write_silver(book: DataFrame, silver_path: str, quarantine_path: str | None = None,
                 report_path: str | None = None) -> list[tuple[str, str, int, int]]:
    """Write the cleaned order book partitioned by date then symbol, record the
    per-rule pass/fail counts, and optionally write the quarantined rows.

    The counts come from one global aggregate that reads only the four tested
    columns (partial counts per task, one final row), so recording them costs a
    narrow scan rather than a second pass over whole rows.  Returns the report."""
    spark = book.sparkSession
    report_df = quality.expectation_report(book)
    report = [tuple(r) for r in report_df.collect()]
    if report_path:
        spark.createDataFrame(report, schemas.EXPECTATIONS).coalesce(1).write.mode("overwrite").parquet(report_path)
    tables.write_table(quality.silver_orderbook(book), silver_path, ["transaction_date", "symbol"])
    if quarantine_path:
        tables.write_table(quality.quarantine(book), quarantine_path, ["transaction_date", "symbol"])
    return report


def silver_orderbook(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the landed order book into the silver table (with rule counts and the
    quarantine written alongside) and return the silver table."""
    root = out_dir or tables.new_workspace(spark, "silver_orderbook")
    write_silver(tables.book_levels(spark, data_dir), f"{root}/silver_orderbook",
                 f"{root}/silver_quarantine", f"{root}/silver_orderbook_rules")
    return tables.read_table(spark, f"{root}/silver_orderbook", schemas.SILVER_ORDERBOOK)


def silver_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows the drop rules remove, with the names of all rules each fails; written
    alongside the silver table (with the rule counts) and returned as stored."""
    root = out_dir or tables.new_workspace(spark, "silver_orderbook")
    write_silver(tables.book_levels(spark, data_dir), f"{root}/silver_orderbook",
                 f"{root}/silver_quarantine", f"{root}/silver_orderbook_rules")
    return tables.read_table(spark, f"{root}/silver_quarantine", schemas.QUARANTINE)


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass and fail counts for each of the nine order-book rules."""
    return quality.expectation_report(tables.book_levels(spark, data_dir))


def price_band_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows outside their product's price band, naming the rule."""
    return quality.price_band_warnings(tables.book_levels(spark, data_dir))


# ---------------------------------------------------------------- gold


def write_gold_daily(silver: DataFrame, path: str, mode: str = "overwrite", dynamic: bool = False) -> None:
    """Daily metrics, partitioned by date then symbol."""
    tables.write_table(metrics.daily_metrics(silver), path, ["transaction_date", "symbol"],
                       mode=mode, dynamic_overwrite=dynamic)


def write_gold_30s(silver: DataFrame, path: str, mode: str = "overwrite") -> None:
    """30-second metrics, partitioned by symbol and sorted by window start inside
    each file so look-back filters skip row groups."""
    tables.write_table(metrics.window_metrics(silver), path, ["symbol"], mode=mode, sort_within=["window_start"])


def read_gold_daily(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily metrics table, columns in their declared order."""
    return tables.read_table(spark, path, schemas.GOLD_DAILY)


def read_gold_30s(spark: SparkSession, path: str) -> DataFrame:
    """The stored 30-second metrics table, columns in their declared order."""
    return tables.read_table(spark, path, schemas.GOLD_30S)


def gold_daily_metrics(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Daily order-book metrics per product, stored partitioned by date and symbol."""
    path = out_path or f"{tables.new_workspace(spark, 'gold')}/gold_orderbook_daily_metrics"
    write_gold_daily(silver_frame(spark, data_dir), path)
    return read_gold_daily(spark, path)


def gold_30s_metrics(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """30-second order-book metrics per product, stored partitioned by symbol."""
    path = out_path or f"{tables.new_workspace(spark, 'gold')}/gold_orderbook_30s_metrics"
    write_gold_30s(silver_frame(spark, data_dir), path)
    return read_gold_30s(spark, path)


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-book metrics per UTC hour of exchange time and product."""
    return metrics.hourly_metrics(silver_frame(spark, data_dir))


def daily_metrics_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics for every captured product (no universe rule)."""
    silver = quality.silver_orderbook(tables.book_levels(spark, data_dir), symbols=None)
    return metrics.daily_metrics(silver)


# Notional thresholds compared by the whale sweep.
WHALE_SWEEP_THRESHOLDS = (10000, 50000, 100000, 250000, 1000000)


def whale_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whale level counts per day, product and side at several thresholds."""
    return metrics.threshold_sweep(silver_frame(spark, data_dir), WHALE_SWEEP_THRESHOLDS)


def orders_per_level_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders making up the resting levels, per day, product and side."""
    return metrics.orders_per_level(silver_frame(spark, data_dir))


def sliding_intent_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy intent over five-minute windows sliding every 30 seconds."""
    return metrics.sliding_intent(silver_frame(spark, data_dir))


# ---------------------------------------------------------------- dashboards


def _aligned_cutoff(as_of, lookback: dt.timedelta) -> Column:
    """Smallest window start at or after ``as_of − lookback``: a window starts
    after the cutoff exactly when its rows' times do, so the look-back can be
    applied to raw rows and pushed into the scan."""
    step = WINDOW_SECONDS * 1_000_000
    return F.timestamp_micros((F.ceil(F.unix_micros(serving.cutoff(as_of, lookback)) / step) * step).cast("bigint"))


def recent_gold_30s(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, gold_path: str | None = None,
                    lookback: dt.timedelta = serving.LOOKBACK) -> DataFrame:
    """The 30-second metrics of the look-back, from the stored table at ``gold_path``.

    Without one they are computed from only the landed rows whose exchange time can
    fall in it.  Either way the bound reaches the Parquet scan."""
    if gold_path is not None:
        return read_gold_30s(spark, gold_path).where(F.col("window_start") >= serving.cutoff(as_of, lookback))
    silver = silver_frame(spark, data_dir).where(F.col("book_time") >= _aligned_cutoff(as_of, lookback))
    return metrics.window_metrics(silver)


def recent_windows(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, gold_path: str | None = None) -> DataFrame:
    """All 30-second metric rows of the last day before ``as_of`` (and later)."""
    return serving.recent_windows(recent_gold_30s(spark, data_dir, as_of, gold_path), as_of)


def vwap_trend(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, gold_path: str | None = None) -> DataFrame:
    """Buy and sell VWAP per product and 30-second window over the last day before ``as_of``."""
    return serving.vwap_trend(recent_gold_30s(spark, data_dir, as_of, gold_path), as_of)


def buy_intent_trend(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, gold_path: str | None = None) -> DataFrame:
    """Buy intent per product and 30-second window over the last day before ``as_of``."""
    return serving.buy_intent_trend(recent_gold_30s(spark, data_dir, as_of, gold_path), as_of)


def notional_trend(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, gold_path: str | None = None) -> DataFrame:
    """Buy and sell notional totals per product and window over the last day before ``as_of``."""
    return serving.notional_trend(recent_gold_30s(spark, data_dir, as_of, gold_path), as_of)


def whale_trend(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, gold_path: str | None = None) -> DataFrame:
    """Whale level counts per side, product and window over the last day before ``as_of``."""
    return serving.whale_trend(recent_gold_30s(spark, data_dir, as_of, gold_path), as_of)


def market_trend(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, gold_path: str | None = None) -> DataFrame:
    """Buy minus sell notional per product and window over the last day before ``as_of``."""
    return serving.market_trend(recent_gold_30s(spark, data_dir, as_of, gold_path), as_of)


def dashboard_refresh(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF,
                      gold_path: str | None = None) -> DataFrame:
    """One refresh of all five trend queries, as SQL over the stored 30-second
    table registered by name.  The look-back predicate on ``window_start`` is
    pushed into the scan of the stored table before other columns are read."""
    if gold_path is None:
        gold_path = f"{tables.new_workspace(spark, 'gold')}/gold_orderbook_30s_metrics"
        write_gold_30s(silver_frame(spark, data_dir), gold_path)
    serving.register_views(spark, {"gold_orderbook_30s_metrics": read_gold_30s(spark, gold_path)})
    return serving.run_dashboard_sql(spark, "dashboard", as_of, "gold_orderbook_30s_metrics")


def symbol_dashboard(spark: SparkSession, data_dir: str, symbol: str = DASHBOARD_SYMBOL,
                     as_of=REPORT_AS_OF, gold_path: str | None = None) -> DataFrame:
    """The dashboard of one product, reading only that product's partition of the
    stored 30-second table."""
    if gold_path is None:
        gold_path = f"{tables.new_workspace(spark, 'gold')}/gold_orderbook_30s_metrics"
        write_gold_30s(silver_frame(spark, data_dir), gold_path)
    return serving.symbol_view(read_gold_30s(spark, gold_path), symbol, as_of)


def vwap_gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell minus buy VWAP per product and window, absolute and in basis points."""
    return serving.vwap_gap(metrics.window_metrics(silver_frame(spark, data_dir)))



def market_regime_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bullish, bearish, neutral or one-sided label per product and 30-second
    window, from the sign of buy minus sell notional."""
    return serving.market_regime(metrics.window_metrics(silver_frame(spark, data_dir)))


def market_regime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of bullish, bearish, neutral and one-sided windows per day and product."""
    return serving.regime_daily(market_regime_30s(spark, data_dir))


def whale_notional_share_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each side's resting notional held in whale levels, per window."""
    return metrics.whale_share(silver_frame(spark, data_dir))


# ---------------------------------------------------------------- cross-check SQL (DuckDB)
# Plain-SQL statements of what the jobs above return, over views named after the
# landed tables; the test suite compares each job with its statement.

GOLD_30S_METRICS_SQL = sql.GOLD_30S

GOLD_DAILY_METRICS_SQL = sql.GOLD_DAILY

RECENT_WINDOWS_SQL = f"SELECT * FROM ({sql.GOLD_30S}) WHERE window_start >= {sql.AS_OF_CUTOFF}"

VWAP_TREND_SQL = (
    f"SELECT window_start, symbol, vwap_buy, vwap_sell FROM ({sql.GOLD_30S}) "
    f"WHERE window_start >= {sql.AS_OF_CUTOFF}"
)

BUY_INTENT_TREND_SQL = (
    f"SELECT window_start, symbol, buy_intent_percent FROM ({sql.GOLD_30S}) "
    f"WHERE window_start >= {sql.AS_OF_CUTOFF}"
)

NOTIONAL_TREND_SQL = (
    f"SELECT window_start, symbol, total_buy_notional, total_sell_notional FROM ({sql.GOLD_30S}) "
    f"WHERE window_start >= {sql.AS_OF_CUTOFF}"
)

WHALE_TREND_SQL = (
    f"SELECT window_start, symbol, buy_whale_orders, sell_whale_orders FROM ({sql.GOLD_30S}) "
    f"WHERE window_start >= {sql.AS_OF_CUTOFF}"
)

MARKET_TREND_SQL = (
    f"SELECT window_start, symbol, {sql.DELTA} AS notional_delta FROM ({sql.GOLD_30S}) "
    f"WHERE window_start >= {sql.AS_OF_CUTOFF}"
)

DASHBOARD_REFRESH_SQL = (
    "SELECT window_start, symbol, vwap_buy, vwap_sell, buy_intent_percent, total_buy_notional, "
    f"total_sell_notional, buy_whale_orders, sell_whale_orders, {sql.DELTA} AS notional_delta "
    f"FROM ({sql.GOLD_30S}) WHERE window_start >= {sql.AS_OF_CUTOFF}"
)

SYMBOL_DASHBOARD_SQL = (
    "SELECT window_start, vwap_buy, vwap_sell, buy_intent_percent, total_buy_notional, "
    f"total_sell_notional, buy_whale_orders, sell_whale_orders, {sql.DELTA} AS notional_delta "
    f"FROM ({sql.GOLD_30S}) WHERE window_start >= {sql.AS_OF_CUTOFF} AND symbol = 'BTC-USD'"
)

HOURLY_METRICS_SQL = sql.metrics_query(
    "date_trunc('hour', book_time) AS hour_start, symbol", "hour_start, symbol", extra_where="book_time IS NOT NULL"
)

DAILY_METRICS_ALL_PRODUCTS_SQL = sql.metrics_query(
    "transaction_date, symbol", "transaction_date, symbol", where=sql.VALID_NO_UNIVERSE
)

SILVER_ORDERBOOK_SQL = (
    "SELECT symbol, side, price, size, total_orders, book_time, transaction_date, "
    f"{sql.NOTIONAL} AS notional_value FROM book_levels WHERE {sql.SILVER_WHERE}"
)

EXPECTATION_REPORT_SQL = " UNION ALL ".join(
    [
        f"SELECT '{name}' AS rule, 'drop' AS action, COUNT(*) FILTER (WHERE COALESCE({pred}, FALSE)) AS passed, "
        f"COUNT(*) FILTER (WHERE NOT COALESCE({pred}, FALSE)) AS failed FROM book_levels"
        for name, pred in sql.DROP_RULES.items()
    ]
    + [
        f"SELECT '{name}' AS rule, 'warn' AS action, COUNT(*) FILTER (WHERE COALESCE({pred}, FALSE)) AS passed, "
        f"COUNT(*) FILTER (WHERE NOT COALESCE({pred}, FALSE)) AS failed FROM book_levels WHERE {sql.SILVER_WHERE}"
        for name, pred in sql.WARN_RULES.items()
    ]
)

#: The same counts per day and product as landed; a price band is counted for its own product only.
DAILY_RULE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT transaction_date, symbol, '{name}' AS rule, '{action}' AS action, COUNT(*) FILTER (WHERE COALESCE({test}, FALSE)) AS passed, "
    f"COUNT(*) FILTER (WHERE NOT COALESCE({test}, FALSE)) AS failed FROM book_levels WHERE {counted} GROUP BY ALL"
    for name, action, test, counted in [
        *((name, "drop", test, "TRUE") for name, test in sql.DROP_RULES.items()),
        *((name, "warn", sql.WARN_RULES[name], f"{sql.SILVER_WHERE} AND symbol = '{product}'") for name, product, _, _ in PRICE_BANDS),
    ]
)

SILVER_QUARANTINE_SQL = (
    "SELECT symbol, side, price, size, total_orders, book_time, transaction_date, "
    "list_filter(["
    + ", ".join(f"CASE WHEN NOT COALESCE({p}, FALSE) THEN '{n}' END" for n, p in sql.DROP_RULES.items())
    + "], lambda x: x IS NOT NULL) AS failed_rules FROM book_levels WHERE NOT ("
    + " AND ".join(f"COALESCE({p}, FALSE)" for p in sql.DROP_RULES.values())
    + ")"
)

PRICE_BAND_WARNINGS_SQL = " UNION ALL ".join(
    f"SELECT symbol, side, price, size, total_orders, book_time, transaction_date, '{name}' AS rule "
    f"FROM book_levels WHERE {sql.SILVER_WHERE} AND NOT COALESCE({pred}, FALSE)"
    for name, pred in sql.WARN_RULES.items()
)

WHALE_THRESHOLD_SWEEP_SQL = (
    "SELECT transaction_date, symbol, threshold, "
    "COUNT(*) FILTER (WHERE side = 'buy' AND notional > threshold) AS buy_levels, "
    "COUNT(*) FILTER (WHERE side = 'sell' AND notional > threshold) AS sell_levels FROM ("
    "SELECT transaction_date, symbol, side, notional, "
    f"CAST(unnest([{', '.join(map(str, WHALE_SWEEP_THRESHOLDS))}]) AS BIGINT) AS threshold FROM {sql.silver()}) "
    "GROUP BY ALL"
)

ORDERS_PER_LEVEL_STATS_SQL = (
    "SELECT transaction_date, symbol, side, COUNT(*) AS levels, SUM(total_orders) AS orders, "
    "MAX(total_orders) AS max_orders, CAST(SUM(size) AS DOUBLE) / SUM(total_orders) AS avg_size_per_order "
    f"FROM book_levels WHERE {sql.SILVER_WHERE} AND total_orders > 0 GROUP BY ALL"
)

SLIDING_INTENT_5M_SQL = (
    "SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, symbol, "
    "CAST(b AS DECIMAL(38,13)) AS total_buy_notional, CAST(s AS DECIMAL(38,13)) AS total_sell_notional, "
    f"{sql.intent6('b', 's')} AS buy_intent_percent FROM ("
    "SELECT make_timestamp((bucket - k) * 30000000) AS window_start, symbol, "
    "SUM(notional) FILTER (WHERE side = 'buy') AS b, SUM(notional) FILTER (WHERE side = 'sell') AS s FROM ("
    "SELECT symbol, side, notional, epoch_us(book_time) // 30000000 AS bucket, unnest(range(10)) AS k "
    f"FROM {sql.silver()} WHERE book_time IS NOT NULL) GROUP BY ALL)"
)

VWAP_GAP_TREND_SQL = (
    "SELECT window_start, symbol, vwap_buy, vwap_sell, vwap_sell - vwap_buy AS vwap_gap, "
    "CAST(vwap_sell - vwap_buy AS DOUBLE) / ((CAST(vwap_buy AS DOUBLE) + CAST(vwap_sell AS DOUBLE)) / 2) * 10000 "
    f"AS gap_bps FROM ({sql.GOLD_30S})"
)

_REGIMES = (
    f"SELECT window_start, symbol, {sql.DELTA} AS notional_delta, buy_intent_percent, "
    f"CASE WHEN {sql.DELTA} IS NULL THEN 'one_sided' WHEN {sql.DELTA} > 0 THEN 'bullish' "
    f"WHEN {sql.DELTA} < 0 THEN 'bearish' ELSE 'neutral' END AS regime FROM ({sql.GOLD_30S})"
)

MARKET_REGIME_30S_SQL = _REGIMES

MARKET_REGIME_DAILY_SQL = (
    "SELECT CAST(window_start AS DATE) AS day, symbol, COUNT(*) AS windows, "
    "COUNT(*) FILTER (WHERE regime = 'bullish') AS bullish_windows, "
    "COUNT(*) FILTER (WHERE regime = 'bearish') AS bearish_windows, "
    "COUNT(*) FILTER (WHERE regime = 'neutral') AS neutral_windows, "
    "COUNT(*) FILTER (WHERE regime = 'one_sided') AS one_sided_windows, "
    f"SUM(notional_delta) AS net_notional_delta FROM ({_REGIMES}) GROUP BY ALL"
)

WHALE_NOTIONAL_SHARE_30S_SQL = (
    "SELECT window_start, symbol, CASE WHEN b IS NOT NULL THEN COALESCE(wb, 0) END AS buy_whale_notional, "
    "CASE WHEN s IS NOT NULL THEN COALESCE(ws, 0) END AS sell_whale_notional, "
    "CAST(CASE WHEN b IS NOT NULL THEN COALESCE(wb, 0) END AS DOUBLE) / CAST(b AS DOUBLE) AS buy_whale_share, "
    "CAST(CASE WHEN s IS NOT NULL THEN COALESCE(ws, 0) END AS DOUBLE) / CAST(s AS DOUBLE) AS sell_whale_share "
    f"FROM (SELECT {sql.window_start()} AS window_start, symbol, "
    "SUM(notional) FILTER (WHERE side = 'buy') AS b, SUM(notional) FILTER (WHERE side = 'sell') AS s, "
    "SUM(notional) FILTER (WHERE side = 'buy' AND notional > 100000) AS wb, "
    "SUM(notional) FILTER (WHERE side = 'sell' AND notional > 100000) AS ws "
    f"FROM {sql.silver()} WHERE book_time IS NOT NULL GROUP BY ALL)"
)
