"""Decode captured exchange responses into typed rows, on the executors.

Input is a table or stream of captures ``(capture_id, symbol, status_code,
payload, fetched_at)``.  A capture delivered more than once repeats its whole
row, so keeping one row per ``capture_id`` removes re-deliveries.  Only status
200 with a JSON-object body yields rows; a bad value inside a good body becomes
null instead of failing the job or dropping the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions import payloads
from tickvault.sources.schemas import BOOK_LEVELS, TICKER_QUOTES, columns

#: Holds what the columns of a landed row can't, as a map from key to JSON text.
RESCUED = "_rescued_data"


def distinct_captures(responses: DataFrame) -> DataFrame:
    """One row per capture id (re-deliveries are exact copies)."""
    return responses.dropDuplicates(["capture_id"])


def successful_responses(responses: DataFrame) -> DataFrame:
    """Responses with status 200; any other status yields nothing downstream."""
    return responses.where(F.col("status_code") == 200)


def successful_captures(responses: DataFrame) -> DataFrame:
    """Captures with status 200, with ``fields`` (null for a body that isn't a JSON
    object) in place of the payload.  Re-deliveries are still there, to be removed
    once only what is needed is left."""
    return successful_responses(responses).withColumn("fields", payloads.fields(F.col("payload"))).drop("payload")


def stamp_ingest_date(df: DataFrame) -> DataFrame:
    """``transaction_date`` is the UTC date of the fetch, not of exchange time."""
    return df.withColumn("transaction_date", F.to_date("fetched_at"))


def parse_book(responses: DataFrame, depth: int = payloads.BOOK_DEPTH) -> DataFrame:
    """Distinct successful captures: ``bids`` and ``asks``, the first ``depth`` entries
    of each as arrays of texts in payload order, and ``time``.  A body that isn't a
    JSON object has empty sides."""
    found = F.col("fields")
    parsed = successful_captures(responses).select(
        "capture_id",
        "symbol",
        "fetched_at",
        payloads.side_entries(found, "bids", depth).alias("bids"),
        payloads.side_entries(found, "asks", depth).alias("asks"),
        payloads.text_field(found, "time").alias("time"),
    )
    return distinct_captures(parsed)


def _levels(entries: Column, side: str) -> Column:
    """One side's entries as structs."""
    return F.transform(
        entries,
        lambda e: F.struct(
            F.lit(side).alias("side"),
            F.get(e, 0).alias("price"),
            F.get(e, 1).alias("size"),
            F.get(e, 2).alias("orders"),
        ),
    )


def flatten_book(parsed: DataFrame) -> DataFrame:
    """One typed row per kept entry: bids become ``buy``, asks ``sell``; an entry
    that isn't an array gives a row of nulls."""
    levels = F.concat(_levels(F.col("bids"), "buy"), _levels(F.col("asks"), "sell"))
    exploded = stamp_ingest_date(parsed).select("symbol", "transaction_date", F.col("time").alias("_time"), F.inline(levels))
    return exploded.select(
        "symbol",
        "side",
        payloads.to_amount(F.col("price")).alias("price"),
        payloads.to_amount(F.col("size")).alias("size"),
        F.col("orders").try_cast("int").alias("total_orders"),
        payloads.to_instant(F.col("_time")).alias("book_time"),
        "transaction_date",
    ).select(*columns(BOOK_LEVELS))


def decode_book(responses: DataFrame, depth: int = payloads.BOOK_DEPTH) -> DataFrame:
    """Captured order-book responses to landed book-level rows.  Each payload is
    parsed once, and re-deliveries are removed after that."""
    return flatten_book(parse_book(responses, depth))


def parse_ticker(responses: DataFrame) -> DataFrame:
    """One typed ticker row per successful capture with a JSON-object body; keys
    other than the known ones are ignored."""
    found = F.col("fields")
    out = {
        **{k: payloads.to_amount(payloads.text_field(found, k)).alias(k) for k in payloads.TICKER_AMOUNTS},
        "trade_id": payloads.text_field(found, "trade_id").alias("trade_id"),
        "time": payloads.to_instant(payloads.text_field(found, "time")).alias("time"),
        "transaction_date": F.to_date("fetched_at").alias("transaction_date"),
        "symbol": F.col("symbol"),
    }
    known = found.isNotNull().alias("known")
    parsed = successful_captures(responses).select("capture_id", known, *[out[c] for c in columns(TICKER_QUOTES)])
    return distinct_captures(parsed).where("known")  # tested last: a filter before would parse a second time


def decode_ticker(responses: DataFrame) -> DataFrame:
    """Captured ticker responses to landed ticker rows."""
    return parse_ticker(responses).select(*columns(TICKER_QUOTES))


def _uncastable(text: Column, typed: Column) -> Column:
    """Present (non-null) text that does not convert."""
    return text.isNotNull() & typed.isNull()


def rescue_book(responses: DataFrame, depth: int = payloads.BOOK_DEPTH) -> DataFrame:
    """Per successful book capture, what the fixed payload schema cannot hold:
    a malformed body, unknown top-level keys (with their JSON text), entries that
    aren't arrays or whose price or size does not convert, and a missing or
    unparseable time."""
    found, ok = F.col("fields"), F.col("fields").isNotNull()

    def bad_entry(e: Column) -> Column:
        price, size = F.get(e, 0), F.get(e, 1)
        return e.isNull() | _uncastable(price, payloads.to_amount(price)) | _uncastable(size, payloads.to_amount(size))

    kept = F.concat(payloads.side_entries(found, "bids", depth), payloads.side_entries(found, "asks", depth))
    return distinct_captures(successful_captures(responses).select(
        "capture_id",
        "symbol",
        (~ok).alias("malformed"),
        payloads.unknown_keys(found, payloads.BOOK_KEYS).alias("unknown_keys"),
        F.when(ok, F.size(F.filter(kept, bad_entry))).otherwise(F.lit(0)).cast("int").alias("bad_entries"),
        payloads.to_instant(payloads.text_field(found, "time")).isNull().alias("bad_time"),
    ))


def _misfit(found: Column, key: str) -> Column:
    """Whether a known ticker field is there with a value that doesn't convert."""
    text = payloads.text_field(found, key)
    if key == "trade_id":
        return _uncastable(text, text.try_cast("bigint"))
    return _uncastable(text, payloads.to_instant(text) if key == "time" else payloads.to_amount(text))


def rescue_ticker(responses: DataFrame) -> DataFrame:
    """Per successful ticker capture: malformed body, unknown keys with their JSON
    text, and the sorted names of known fields present with a value that does not
    convert (amounts to ``decimal(20,8)``, ``trade_id`` to an integer, ``time``
    to an instant)."""
    found, ok = F.col("fields"), F.col("fields").isNotNull()
    flags = F.array(*[F.when(_misfit(found, k), F.lit(k)) for k in sorted(payloads.TICKER_KEYS)])
    return distinct_captures(successful_captures(responses).select(
        "capture_id",
        "symbol",
        (~ok).alias("malformed"),
        payloads.unknown_keys(found, payloads.TICKER_KEYS).alias("unknown_keys"),
        F.when(ok, F.filter(flags, lambda x: x.isNotNull())).alias("bad_fields"),
    ))


def ticker_with_rescue(responses: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """Distinct successful captures in full: the ticker columns, an amount for each key
    in ``added``, and under ``_rescued_data`` the JSON text of every value that none of
    them holds (null if there is none).  ``payload`` is kept only for a body that isn't
    a JSON object, which has no values at all."""
    found = F.col("fields")
    known = (*payloads.TICKER_KEYS, *added)
    amount = lambda key: payloads.to_amount(payloads.text_field(found, key)).alias(key)
    misfits = F.array(*[F.when(_misfit(found, k), F.lit(k)) for k in known])
    rest = F.map_filter(found, lambda k, v: ~k.isin(*known) | F.coalesce(F.array_contains(F.array_compact(misfits), k), F.lit(False)))
    typed = {
        **{k: amount(k) for k in payloads.TICKER_AMOUNTS},
        "trade_id": F.when(~_misfit(found, "trade_id"), payloads.text_field(found, "trade_id")).alias("trade_id"),
        "time": payloads.to_instant(payloads.text_field(found, "time")).alias("time"),
        "transaction_date": F.to_date("fetched_at").alias("transaction_date"),
        "symbol": F.col("symbol"),
    }
    parsed = successful_responses(responses).withColumn("fields", payloads.fields(F.col("payload"))).select(
        "capture_id", "status_code", "fetched_at",
        found.isNull().alias("malformed"),
        F.when(found.isNull(), F.col("payload")).alias("payload"),
        *[typed[c] for c in columns(TICKER_QUOTES)],
        *[amount(k) for k in added],
        F.when(F.size(rest) > 0, F.transform_values(rest, lambda k, v: F.to_json(v))).alias(RESCUED),
    )
    return distinct_captures(parsed)


def promoted(rows: DataFrame, added: Sequence[str]) -> DataFrame:
    """Rows landed before a key had its column, as if it had had one: the rescued
    value moves into the column where it converts."""
    for key in added:
        text = F.try_variant_get(F.try_parse_json(F.col(RESCUED)[key]), "$", "string")
        value = payloads.to_amount(text)
        # A JSON null is a missing value, so it needs no rescue either.
        settled = text.isNull() | value.isNotNull()
        rest = F.map_filter(RESCUED, lambda k, v: (k != key) | ~settled)
        rows = rows.withColumn(key, F.coalesce(key, value)).withColumn(RESCUED, F.when(F.size(rest) > 0, rest))
    return rows
