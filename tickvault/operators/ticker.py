"""Ticker analytics: silver enrichment, the de-duplicated trade tape, traded
VWAP, OHLC bars and quoted-spread statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions import decimals
from tickvault.operators.metrics import WINDOW_WIDTH
from tickvault.sources.schemas import SILVER_TICKER, TICKER_QUOTES, TRADE_TAPE, columns


def conform_ticker(df: DataFrame) -> DataFrame:
    """The landed ticker columns with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TICKER_QUOTES.fields])


def spread() -> Column:
    """``ask − bid``, exact; negative for a crossed quote, null if either is null."""
    return decimals.difference("ask", "bid", decimals.SPREAD)


def with_spread(df: DataFrame) -> DataFrame:
    """Add ``bid_ask_spread``."""
    return df.withColumn("bid_ask_spread", spread())


def with_ticker_notional(df: DataFrame) -> DataFrame:
    """Add ``notional_value`` of the last trade."""
    return df.withColumn("notional_value", decimals.notional("price", "size"))


def silver_ticker(quotes: DataFrame) -> DataFrame:
    """Typed tickers with spread and last-trade notional; ``trade_id`` and
    ``rfq_volume`` are dropped and nothing is filtered."""
    return with_ticker_notional(with_spread(conform_ticker(quotes))).select(*columns(SILVER_TICKER))


def _earliest_key() -> Column:
    """Ordering of polls of one trade: earliest time (null last), then smaller
    price, then smaller size; ``min`` of this struct picks the defining poll."""
    return F.struct(
        F.col("time").isNull().alias("_t_null"),
        F.col("time").alias("time"),
        F.col("price").isNull().alias("_p_null"),
        F.col("price").alias("price"),
        F.col("size").isNull().alias("_s_null"),
        F.col("size").alias("size"),
    )


def tape_aggregates() -> list[Column]:
    """Aggregates of one trade's polls; all of them combine partially, so the
    same expressions maintain the tape incrementally in a stream."""
    return [
        F.min(_earliest_key()).alias("_first"),
        F.count(F.lit(1)).alias("polls"),
        F.min("transaction_date").alias("first_fetch_date"),
    ]


def finish_tape(agg: DataFrame) -> DataFrame:
    """Flatten the tape aggregates into the tape's declared columns."""
    return agg.select(
        "symbol",
        "trade_id",
        F.col("_first.price").alias("price"),
        F.col("_first.size").alias("size"),
        F.col("_first.time").alias("time"),
        F.col("polls").cast("bigint").alias("polls"),
        "first_fetch_date",
    ).select(*columns(TRADE_TAPE))


def trade_tape(quotes: DataFrame) -> DataFrame:
    """One row per distinct (symbol, trade_id) seen by the ticker polls."""
    trades = quotes.where(F.col("trade_id").isNotNull())
    return finish_tape(trades.groupBy("symbol", "trade_id").agg(*tape_aggregates()))


def trade_vwap_daily(tape: DataFrame) -> DataFrame:
    """Traded VWAP per product and UTC trade day from the de-duplicated tape."""
    trades = tape.where(F.col("time").isNotNull() & F.col("price").isNotNull() & F.col("size").isNotNull())
    agg = trades.groupBy(F.to_date("time").alias("trade_date"), "symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("size").cast(decimals.SIZE_SUM).alias("total_size"),
        F.sum(decimals.notional("price", "size")).cast(decimals.NOTIONAL).alias("total_notional"),
    )
    return agg.select(
        "trade_date",
        "symbol",
        "trades",
        "total_size",
        "total_notional",
        F.try_divide(F.col("total_notional").cast("double"), F.col("total_size").cast("double")).alias("trade_vwap"),
    )


def ohlc(tape: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """Open, high, low, close and volume of trades per product and window of
    trade time; time ties are broken by trade id text."""
    trades = tape.where(F.col("time").isNotNull() & F.col("price").isNotNull())
    agg = trades.groupBy(F.window("time", width).start.alias("window_start"), "symbol").agg(
        F.min(F.struct("time", "trade_id", "price")).alias("_open"),
        F.max(F.struct("time", "trade_id", "price")).alias("_close"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("size").alias("_volume"),
    )
    return agg.select(
        "window_start",
        "symbol",
        F.col("_open.price").alias("open"),
        "high",
        "low",
        F.col("_close.price").alias("close"),
        "trades",
        F.coalesce(F.col("_volume").cast(decimals.SIZE_SUM), F.lit(0).cast(decimals.SIZE_SUM)).alias("volume"),
    )


def spread_stats_daily(quotes: DataFrame) -> DataFrame:
    """Quoted spread statistics per product and fetch day, crossed quotes included."""
    rows = quotes.where(F.col("ask").isNotNull() & F.col("bid").isNotNull()).select(
        "transaction_date", "symbol", "ask", "bid", spread().alias("_spread")
    )
    return rows.groupBy("transaction_date", "symbol").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("ask") < F.col("bid")).alias("crossed_polls"),
        F.min("_spread").alias("min_spread"),
        F.max("_spread").alias("max_spread"),
        (F.sum("_spread").cast("double") / F.count(F.lit(1))).alias("avg_spread"),
    )
