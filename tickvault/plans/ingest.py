"""Batch jobs from captured API responses: decode, land, and feed health.

The landing layout is Parquet partitioned by fetch date then product; landing
appends new files and never rewrites earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.functions import payloads
from tickvault.operators import captures, decode
from tickvault.operators import ticker as ticker_ops
from tickvault.plans import duckdb_sql as sql
from tickvault.plans import orderbook
from tickvault.sources import schemas, tables

LANDING_PARTITIONS = ["transaction_date", "symbol"]


def land(rows: DataFrame, path: str) -> None:
    """Append decoded rows to a landing folder partitioned by date then product."""
    tables.write_table(rows, path, LANDING_PARTITIONS, mode="append")


def land_book(levels: DataFrame, path: str) -> None:
    """Append decoded book levels to the order-book landing."""
    land(levels.select(*schemas.columns(schemas.BOOK_LEVELS)), path)


def land_ticker(quotes: DataFrame, path: str) -> None:
    """Append decoded ticker rows to the ticker landing."""
    land(quotes.select(*schemas.columns(schemas.TICKER_QUOTES)), path)


def ingest_book_responses(spark: SparkSession, data_dir: str, landing_path: str | None = None) -> DataFrame:
    """Decode captured order-book responses and land the levels; returns the landing."""
    path = landing_path or f"{tables.new_workspace(spark, 'landing')}/order_book"
    land_book(decode.decode_book(tables.book_responses(spark, data_dir)), path)
    return tables.read_table(spark, path, schemas.BOOK_LEVELS)


def ingest_ticker_responses(spark: SparkSession, data_dir: str, landing_path: str | None = None) -> DataFrame:
    """Decode captured ticker responses and land them; returns the landing."""
    path = landing_path or f"{tables.new_workspace(spark, 'landing')}/ticker"
    land_ticker(decode.decode_ticker(tables.ticker_responses(spark, data_dir)), path)
    return tables.read_table(spark, path, schemas.TICKER_QUOTES)


def ticker_end_to_end(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Captured ticker responses to the enriched silver ticker table."""
    root = out_dir or tables.new_workspace(spark, "ticker_pipeline")
    landed = ingest_ticker_responses(spark, data_dir, f"{root}/landing_ticker")
    tables.write_table(ticker_ops.silver_ticker(landed), f"{root}/silver_ticker", LANDING_PARTITIONS)
    return tables.read_table(spark, f"{root}/silver_ticker", schemas.SILVER_TICKER)


def orderbook_end_to_end(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Captured order-book responses to the 30-second metrics: decode and land,
    clean into silver with rule counts, then write both gold tables."""
    root = out_dir or tables.new_workspace(spark, "orderbook_pipeline")
    landed = ingest_book_responses(spark, data_dir, f"{root}/landing_order_book")
    orderbook.write_silver(landed, f"{root}/silver_orderbook", report_path=f"{root}/silver_orderbook_rules")
    silver = tables.read_table(spark, f"{root}/silver_orderbook", schemas.SILVER_ORDERBOOK)
    orderbook.write_gold_daily(silver, f"{root}/gold_orderbook_daily_metrics")
    orderbook.write_gold_30s(silver, f"{root}/gold_orderbook_30s_metrics")
    return orderbook.read_gold_30s(spark, f"{root}/gold_orderbook_30s_metrics")


def rescue_book_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the fixed book payload schema cannot hold, per successful capture."""
    return decode.rescue_book(tables.book_responses(spark, data_dir))


def rescue_ticker_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the fixed ticker payload schema cannot hold, per successful capture."""
    return decode.rescue_ticker(tables.ticker_responses(spark, data_dir))


def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly capture counts per feed, product and status, with malformed bodies."""
    return captures.status_summary(
        {"book": tables.book_responses(spark, data_dir), "ticker": tables.ticker_responses(spark, data_dir)}
    )


def response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture delay after the exchange snapshot time, per product and hour."""
    return captures.latency(tables.book_responses(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown top-level payload keys per feed and fetch day."""
    return captures.schema_drift(
        {
            "book": (tables.book_responses(spark, data_dir), payloads.BOOK_KEYS),
            "ticker": (tables.ticker_responses(spark, data_dir), payloads.TICKER_KEYS),
        }
    )



# ---------------------------------------------------------------- cross-check SQL (DuckDB)
# Independent decoders written with DuckDB's JSON functions: a number keeps its
# literal text, casts that fail give null, and times keep six fractional digits.


def _instant(text: str) -> str:
    return f"TRY_CAST(regexp_replace({text}, '(\\.[0-9]{{6}})[0-9]+', '\\1') AS TIMESTAMPTZ)"


# DuckDB evaluates both sides of AND, so the JSON type is only asked of valid JSON.
_IS_OBJECT = "(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END)"


def _ok_captures(table: str) -> str:
    return (
        f"(SELECT * FROM (SELECT * FROM {table} WHERE status_code = 200 "
        "QUALIFY row_number() OVER (PARTITION BY capture_id) = 1) "
        f"WHERE {_IS_OBJECT})"
    )


def _side(key: str, side: str) -> str:
    return (
        f"SELECT symbol, fetched_at, json_extract_string(payload, '$.time') AS t, '{side}' AS side, "
        f"unnest(CASE WHEN json_type(payload, '$.{key}') = 'ARRAY' "
        f"THEN CAST(json_extract(payload, '$.{key}') AS JSON[])[1:50] END) AS e "
        f"FROM {_ok_captures('book_responses')}"
    )


INGEST_BOOK_RESPONSES_SQL = (
    "SELECT symbol, side, TRY_CAST(json_extract_string(e, '$[0]') AS DECIMAL(20,8)) AS price, "
    "TRY_CAST(json_extract_string(e, '$[1]') AS DECIMAL(20,8)) AS size, "
    "TRY_CAST(json_extract_string(e, '$[2]') AS INTEGER) AS total_orders, "
    f"{_instant('t')} AS book_time, CAST(fetched_at AS DATE) AS transaction_date "
    f"FROM ({_side('bids', 'buy')} UNION ALL {_side('asks', 'sell')})"
)

_TICKER_FIELDS = ", ".join(
    "json_extract_string(payload, '$.trade_id') AS trade_id"
    if k == "trade_id"
    else f"TRY_CAST(json_extract_string(payload, '$.{k}') AS DECIMAL(20,8)) AS {k}"
    for k in ("ask", "bid", "volume", "trade_id", "price", "size", "rfq_volume")
)

_TIME_TEXT = "json_extract_string(payload, '$.time')"

INGEST_TICKER_RESPONSES_SQL = (
    f"SELECT symbol, {_TICKER_FIELDS}, {_instant(_TIME_TEXT)} "
    f"AS time, CAST(fetched_at AS DATE) AS transaction_date FROM {_ok_captures('ticker_responses')}"
)

TICKER_END_TO_END_SQL = (
    "SELECT symbol, price, bid, ask, size, volume, time, transaction_date, ask - bid AS bid_ask_spread, "
    f"CAST(price * size AS DECIMAL(38,13)) AS notional_value FROM ({INGEST_TICKER_RESPONSES_SQL})"
)

ORDERBOOK_END_TO_END_SQL = sql.GOLD_30S.replace("FROM book_levels", f"FROM ({INGEST_BOOK_RESPONSES_SQL})")


def _distinct(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY capture_id) = 1)"



RESPONSE_STATUS_SUMMARY_SQL = (
    "SELECT feed, symbol, date_trunc('hour', fetched_at) AS hour_start, status_code, COUNT(*) AS captures, "
    f"COUNT(*) FILTER (WHERE status_code = 200 AND NOT COALESCE({_IS_OBJECT}, FALSE)) AS malformed FROM ("
    f"SELECT 'book' AS feed, * FROM {_distinct('book_responses')} "
    f"UNION ALL SELECT 'ticker' AS feed, * FROM {_distinct('ticker_responses')}) GROUP BY ALL"
)

RESPONSE_LATENCY_SQL = (
    "SELECT symbol, date_trunc('hour', fetched_at) AS hour_start, COUNT(*) AS captures, "
    "AVG(ms) AS mean_latency_ms, MAX(ms) AS max_latency_ms, COUNT(*) FILTER (WHERE ms > 1000) AS over_1s FROM ("
    "SELECT symbol, fetched_at, (epoch_us(fetched_at) - epoch_us(t)) / 1000.0 AS ms FROM ("
    f"SELECT symbol, fetched_at, {_instant(_TIME_TEXT)} AS t FROM {_ok_captures('book_responses')}) "
    "WHERE t IS NOT NULL) GROUP BY ALL"
)


def _unknown(keys: tuple[str, ...]) -> str:
    known = ", ".join(f"'{k}'" for k in keys)
    return f"NOT list_contains([{known}], k)"


SCHEMA_DRIFT_REPORT_SQL = (
    "SELECT feed, CAST(fetched_at AS DATE) AS fetch_date, k AS unknown_key, COUNT(*) AS captures, "
    "MIN(fetched_at) AS first_seen FROM ("
    "SELECT 'book' AS feed, fetched_at, unnest(list_distinct(json_keys(payload))) AS k "
    f"FROM {_ok_captures('book_responses')} UNION ALL "
    "SELECT 'ticker' AS feed, fetched_at, unnest(list_distinct(json_keys(payload))) AS k "
    f"FROM {_ok_captures('ticker_responses')}) "
    f"WHERE (feed = 'book' AND {_unknown(payloads.BOOK_KEYS)}) "
    f"OR (feed = 'ticker' AND {_unknown(payloads.TICKER_KEYS)}) GROUP BY ALL"
)


def _unknown_map(keys: tuple[str, ...]) -> str:
    known = ", ".join(f"'{k}'" for k in keys)
    return (
        f"map_from_entries(list_transform(list_filter(json_keys(payload), lambda k: NOT list_contains([{known}], k)), "
        "lambda k: {'key': k, 'value': CAST(json_extract(payload, '$.\"' || k || '\"') AS VARCHAR)}))"
    )


def _bad_amount(text: str) -> str:
    return f"({text} IS NOT NULL AND TRY_CAST({text} AS DECIMAL(20,8)) IS NULL)"


def _entry_bad(side: str) -> str:
    price, size = "json_extract_string(e, '$[0]')", "json_extract_string(e, '$[1]')"
    return (
        f"COALESCE(len(list_filter(CASE WHEN json_type(payload, '$.{side}') = 'ARRAY' "
        f"THEN CAST(json_extract(payload, '$.{side}') AS JSON[])[1:50] END, "
        f"lambda e: {_bad_amount(price)} OR {_bad_amount(size)})), 0)"
    )


RESCUE_BOOK_DRIFT_SQL = (
    "SELECT capture_id, symbol, NOT ok AS malformed, "
    f"CASE WHEN ok THEN {_unknown_map(payloads.BOOK_KEYS)} END AS unknown_keys, "
    f"CAST(CASE WHEN ok THEN {_entry_bad('bids')} + {_entry_bad('asks')} ELSE 0 END AS INTEGER) AS bad_entries, "
    f"CASE WHEN ok THEN {_instant(_TIME_TEXT)} IS NULL ELSE TRUE END AS bad_time "
    f"FROM (SELECT *, COALESCE({_IS_OBJECT}, FALSE) AS ok FROM {_distinct('book_responses')} "
    "WHERE status_code = 200)"
)


def _bad_ticker_field(key: str) -> str:
    text = f"json_extract_string(payload, '$.{key}')"
    if key in payloads.TICKER_AMOUNTS:
        bad = _bad_amount(text)
    elif key == "trade_id":
        bad = f"({text} IS NOT NULL AND TRY_CAST({text} AS BIGINT) IS NULL)"
    else:
        bad = f"({text} IS NOT NULL AND {_instant(text)} IS NULL)"
    return f"CASE WHEN {bad} THEN '{key}' END"


RESCUE_TICKER_DRIFT_SQL = (
    "SELECT capture_id, symbol, NOT ok AS malformed, "
    f"CASE WHEN ok THEN {_unknown_map(payloads.TICKER_KEYS)} END AS unknown_keys, "
    "CASE WHEN ok THEN list_filter(["
    + ", ".join(_bad_ticker_field(k) for k in sorted(payloads.TICKER_KEYS))
    + "], lambda x: x IS NOT NULL) END AS bad_fields "
    f"FROM (SELECT *, COALESCE({_IS_OBJECT}, FALSE) AS ok FROM {_distinct('ticker_responses')} "
    "WHERE status_code = 200)"
)
