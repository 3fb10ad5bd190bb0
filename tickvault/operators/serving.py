"""Dashboard queries over the 30-second metrics table.

Each trend query applies the look-back filter (``window_start >= as_of − 1 day``,
with no upper bound) and returns ``window_start, symbol`` plus its columns,
ordered by ``window_start`` then ``symbol``.  The filter is a plain comparison
with a constant, so on a stored table it is pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions import decimals

LOOKBACK = dt.timedelta(days=1)

VWAP_COLUMNS = ["vwap_buy", "vwap_sell"]
INTENT_COLUMNS = ["buy_intent_percent"]
NOTIONAL_COLUMNS = ["total_buy_notional", "total_sell_notional"]
WHALE_COLUMNS = ["buy_whale_orders", "sell_whale_orders"]


def instant(value: str | dt.datetime | None) -> Column:
    """A timestamp literal; strings are read in the session time zone (UTC).
    ``None`` means the time the query runs."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value)
    return F.lit(value).cast("timestamp")


def cutoff(as_of: str | dt.datetime | None, lookback: dt.timedelta = LOOKBACK) -> Column:
    """``as_of − lookback`` as a timestamp column (constant-folded by Catalyst)."""
    return instant(as_of) - F.lit(lookback)


def recent_windows(gold: DataFrame, as_of: str | dt.datetime | None = None,
                   lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Rows whose window starts within ``lookback`` before ``as_of`` (or later)."""
    return gold.where(F.col("window_start") >= cutoff(as_of, lookback)).orderBy("window_start", "symbol")


def notional_delta() -> Column:
    """Buy minus sell notional, exact; null if either side is null."""
    return decimals.difference("total_buy_notional", "total_sell_notional", decimals.NOTIONAL)


def _trend(gold: DataFrame, cols: list[str], as_of, lookback) -> DataFrame:
    return recent_windows(gold, as_of, lookback).select("window_start", "symbol", *cols)


def vwap_trend(gold: DataFrame, as_of=None, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """``window_start, symbol, vwap_buy, vwap_sell`` over the look-back."""
    return _trend(gold, VWAP_COLUMNS, as_of, lookback)


def buy_intent_trend(gold: DataFrame, as_of=None, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """``window_start, symbol, buy_intent_percent`` over the look-back."""
    return _trend(gold, INTENT_COLUMNS, as_of, lookback)


def notional_trend(gold: DataFrame, as_of=None, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """``window_start, symbol`` and both notional totals over the look-back."""
    return _trend(gold, NOTIONAL_COLUMNS, as_of, lookback)


def whale_trend(gold: DataFrame, as_of=None, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """``window_start, symbol`` and both whale counts over the look-back."""
    return _trend(gold, WHALE_COLUMNS, as_of, lookback)


def market_trend(gold: DataFrame, as_of=None, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Buy minus sell notional per window; no bullish or bearish label."""
    return recent_windows(gold, as_of, lookback).select("window_start", "symbol", notional_delta().alias("notional_delta"))


def dashboard(gold: DataFrame, as_of=None, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """All five trend queries answered by one scan of the 30-second table."""
    return recent_windows(gold, as_of, lookback).select(
        "window_start",
        "symbol",
        *VWAP_COLUMNS,
        *INTENT_COLUMNS,
        *NOTIONAL_COLUMNS,
        *WHALE_COLUMNS,
        notional_delta().alias("notional_delta"),
    )


def symbol_view(gold: DataFrame, symbol: str, as_of=None, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """The dashboard for one product, without the symbol column.  On a table
    partitioned by symbol the equality filter prunes every other partition."""
    return (
        gold.where(F.col("symbol") == F.lit(symbol))
        .where(F.col("window_start") >= cutoff(as_of, lookback))
        .orderBy("window_start")
        .select(
            "window_start",
            *VWAP_COLUMNS,
            *INTENT_COLUMNS,
            *NOTIONAL_COLUMNS,
            *WHALE_COLUMNS,
            notional_delta().alias("notional_delta"),
        )
    )


# The five dashboard statements as parameterized SQL over a view named by
# ``{table}``; ``:as_of`` is a timestamp parameter.
DASHBOARD_SQL = {
    "vwap_trend": "SELECT window_start, symbol, vwap_buy, vwap_sell FROM {table} "
    "WHERE window_start >= :as_of - INTERVAL 1 DAY ORDER BY window_start, symbol",
    "buy_intent_trend": "SELECT window_start, symbol, buy_intent_percent FROM {table} "
    "WHERE window_start >= :as_of - INTERVAL 1 DAY ORDER BY window_start, symbol",
    "notional_trend": "SELECT window_start, symbol, total_buy_notional, total_sell_notional FROM {table} "
    "WHERE window_start >= :as_of - INTERVAL 1 DAY ORDER BY window_start, symbol",
    "whale_trend": "SELECT window_start, symbol, buy_whale_orders, sell_whale_orders FROM {table} "
    "WHERE window_start >= :as_of - INTERVAL 1 DAY ORDER BY window_start, symbol",
    "market_trend": "SELECT window_start, symbol, CAST(TRY_CAST(total_buy_notional AS DECIMAL(37,13)) - TRY_CAST(total_sell_notional AS DECIMAL(37,13)) AS DECIMAL(38,13)) AS notional_delta "
    "FROM {table} WHERE window_start >= :as_of - INTERVAL 1 DAY ORDER BY window_start, symbol",
    "dashboard": "SELECT window_start, symbol, vwap_buy, vwap_sell, buy_intent_percent, total_buy_notional, "
    "total_sell_notional, buy_whale_orders, sell_whale_orders, "
    "CAST(TRY_CAST(total_buy_notional AS DECIMAL(37,13)) - TRY_CAST(total_sell_notional AS DECIMAL(37,13)) AS DECIMAL(38,13)) AS notional_delta FROM {table} "
    "WHERE window_start >= :as_of - INTERVAL 1 DAY ORDER BY window_start, symbol",
}


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose tables by name so the dashboard statements run as SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_dashboard_sql(spark: SparkSession, query: str, as_of: str | dt.datetime, table: str) -> DataFrame:
    """Run one of ``DASHBOARD_SQL`` against the view ``table``."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return spark.sql(DASHBOARD_SQL[query].format(table=table), args={"as_of": as_of})


def vwap_gap(gold: DataFrame) -> DataFrame:
    """Sell minus buy VWAP per window, absolute and in basis points of their mean."""
    gap = decimals.difference("vwap_sell", "vwap_buy", decimals.RATIO)
    mean = (F.col("vwap_buy").cast("double") + F.col("vwap_sell").cast("double")) / 2
    return gold.select(
        "window_start",
        "symbol",
        "vwap_buy",
        "vwap_sell",
        gap.alias("vwap_gap"),
        (F.try_divide(gap.cast("double"), mean) * 10000).alias("gap_bps"),
    )


def market_regime(gold: DataFrame, dead_band: str = "0") -> DataFrame:
    """Label each window by the sign of buy minus sell notional: ``bullish`` above
    ``dead_band``, ``bearish`` below its negative, ``neutral`` in between, and
    ``one_sided`` when a side has no rows (the delta is null)."""
    delta = notional_delta()
    band = decimals.dec(dead_band)
    label = (
        F.when(delta.isNull(), F.lit("one_sided"))
        .when(delta > band, F.lit("bullish"))
        .when(delta < -band, F.lit("bearish"))
        .otherwise(F.lit("neutral"))
    )
    return gold.select("window_start", "symbol", delta.alias("notional_delta"), "buy_intent_percent",
                       label.alias("regime"))


def regime_daily(regimes: DataFrame) -> DataFrame:
    """Windows per regime, and the summed delta, per UTC day and product."""
    return regimes.groupBy(F.to_date("window_start").alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("regime") == "bullish").alias("bullish_windows"),
        F.count_if(F.col("regime") == "bearish").alias("bearish_windows"),
        F.count_if(F.col("regime") == "neutral").alias("neutral_windows"),
        F.count_if(F.col("regime") == "one_sided").alias("one_sided_windows"),
        F.sum("notional_delta").cast(decimals.NOTIONAL).alias("net_notional_delta"),
    )
