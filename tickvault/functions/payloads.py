"""Column expressions that read exchange API payloads (JSON text).

A payload is parsed once, into its top-level fields as variants, which keep a
bare number's digits and let every value be read on its own: one odd entry
doesn't take the rest of its side with it.  Scalars become text and are then
cast with ``try_cast``, so a bad value is null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickvault.functions.decimals import AMOUNT

# Top-level keys the order-book decoder reads.
BOOK_KEYS: tuple[str, ...] = ("bids", "asks", "time")

# Top-level keys the ticker decoder reads.
TICKER_KEYS: tuple[str, ...] = ("ask", "bid", "volume", "trade_id", "price", "size", "rfq_volume", "time")

# The six decimal amounts of a ticker payload.
TICKER_AMOUNTS: tuple[str, ...] = ("ask", "bid", "volume", "price", "size", "rfq_volume")

# Default number of entries kept per side of a book payload.
BOOK_DEPTH = 50


def fields(payload: Column) -> Column:
    """Top-level fields by key, as ``map<string,variant>``; null unless the whole
    text is one JSON object (the brackets expose anything that follows it)."""
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))), "$", "array<variant>")
    return F.transform(
        F.array(whole), lambda v: F.when(F.size(v) == 1, F.try_variant_get(F.get(v, 0), "$", "map<string,variant>"))
    )[0]


def text_field(found: Column, key: str) -> Column:
    """A field's scalar as text; null when it is missing."""
    return F.try_variant_get(found[key], "$", "string")


def side_entries(found: Column, key: str, depth: int = BOOK_DEPTH) -> Column:
    """The first ``depth`` entries of a book side in payload order, each as an array
    of texts, or null for an entry that isn't an array; empty for a missing side."""
    entries = F.slice(F.try_variant_get(found[key], "$", "array<variant>"), 1, depth)
    texts = F.transform(entries, lambda e: F.try_variant_get(e, "$", "array<string>"))
    return F.coalesce(texts, F.array().cast("array<array<string>>"))


def to_amount(text: Column) -> Column:
    """Text to ``decimal(20,8)`` rounded half up; null when not a number or when it
    needs more than 12 integer digits."""
    return text.try_cast(AMOUNT)


def to_instant(text: Column) -> Column:
    """ISO-8601 date and time to a timestamp truncated to microseconds; null if
    unparseable or if either part is missing."""
    return F.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}[T ]\d"), text.try_cast("timestamp"))


def unknown_keys(found: Column, known: tuple[str, ...]) -> Column:
    """Every top-level key outside ``known`` with its value's JSON text; null without fields."""
    return F.transform_values(F.map_filter(found, lambda k, v: ~k.isin(*known)), lambda k, v: F.to_json(v))
