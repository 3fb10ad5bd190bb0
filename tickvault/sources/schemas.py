"""Declared schemas for every stored table.

Readers always pass a schema, so no job infers types from files (the streaming
file source requires that, and it keeps batch reads stable when a file is
missing a column).  Column lists give the order a table is returned in, since
Parquet puts partition columns last.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_AMOUNT = DecimalType(20, 8)
_NOTIONAL = DecimalType(38, 13)
_RATIO = DecimalType(38, 6)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


BOOK_LEVELS = _schema(
    ("symbol", StringType()),
    ("side", StringType()),
    ("price", _AMOUNT),
    ("size", _AMOUNT),
    ("total_orders", IntegerType()),
    ("book_time", TimestampType()),
    ("transaction_date", DateType()),
)

TICKER_QUOTES = _schema(
    ("symbol", StringType()),
    ("ask", _AMOUNT),
    ("bid", _AMOUNT),
    ("volume", _AMOUNT),
    ("trade_id", StringType()),
    ("price", _AMOUNT),
    ("size", _AMOUNT),
    ("rfq_volume", _AMOUNT),
    ("time", TimestampType()),
    ("transaction_date", DateType()),
)

RESPONSES = _schema(
    ("capture_id", LongType()),
    ("symbol", StringType()),
    ("status_code", IntegerType()),
    ("payload", StringType()),
    ("fetched_at", TimestampType()),
)

_SIDE = ArrayType(_schema(("price", _AMOUNT), ("size", _AMOUNT), ("total_orders", IntegerType())))

BOOK_POLLS = _schema(
    ("poll_id", LongType()),
    ("symbol", StringType()),
    ("fetched_at", TimestampType()),
    ("book_time", TimestampType()),
    ("bids", _SIDE),
    ("asks", _SIDE),
)

SILVER_ORDERBOOK = StructType(BOOK_LEVELS.fields + [StructField("notional_value", _NOTIONAL, True)])

QUARANTINE = StructType(BOOK_LEVELS.fields + [StructField("failed_rules", ArrayType(StringType()), True)])

SILVER_TICKER = _schema(
    ("symbol", StringType()),
    ("price", _AMOUNT),
    ("bid", _AMOUNT),
    ("ask", _AMOUNT),
    ("size", _AMOUNT),
    ("volume", _AMOUNT),
    ("time", TimestampType()),
    ("transaction_date", DateType()),
    ("bid_ask_spread", DecimalType(21, 8)),
    ("notional_value", _NOTIONAL),
)

_METRICS = [
    ("total_buy_notional", _NOTIONAL),
    ("total_sell_notional", _NOTIONAL),
    ("vwap_buy", _RATIO),
    ("vwap_sell", _RATIO),
    ("buy_whale_orders", LongType()),
    ("sell_whale_orders", LongType()),
    ("buy_intent_percent", _RATIO),
]

GOLD_DAILY = _schema(("transaction_date", DateType()), ("symbol", StringType()), *_METRICS)

GOLD_30S = _schema(
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("symbol", StringType()),
    *_METRICS,
)

EXPECTATIONS = _schema(
    ("rule", StringType()),
    ("action", StringType()),
    ("passed", LongType()),
    ("failed", LongType()),
)

DAILY_EXPECTATIONS = StructType([*GOLD_DAILY.fields[:2], *EXPECTATIONS.fields])

TRADE_TAPE = _schema(
    ("symbol", StringType()),
    ("trade_id", StringType()),
    ("price", _AMOUNT),
    ("size", _AMOUNT),
    ("time", TimestampType()),
    ("polls", LongType()),
    ("first_fetch_date", DateType()),
)


def columns(schema: StructType) -> list[str]:
    """Column names of a schema, in order."""
    return [f.name for f in schema.fields]
