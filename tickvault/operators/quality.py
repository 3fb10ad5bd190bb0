"""Order-book cleaning: drop rules, warn rules, quarantine and rule reports.

All functions take and return DataFrames and work on batch or streaming input.
The keep-filter is written as a plain conjunction so it reaches the Parquet
scan; counting uses null-safe predicates so a null test counts as a failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions import decimals
from tickvault.functions.rules import (
    PRICE_BANDS,
    UNIVERSE,
    Rule,
    all_pass,
    drop_rules,
    keep_filter,
    warn_rules,
)
from tickvault.sources.schemas import BOOK_LEVELS, columns

BOOK_COLUMNS = columns(BOOK_LEVELS)


def valid_rows(book: DataFrame, symbols: Sequence[str] | None = UNIVERSE) -> DataFrame:
    """Rows passing the drop rules (price > 0, size > 0, side exactly buy/sell,
    symbol in the universe; a null fails).  ``symbols=None`` keeps every product."""
    return book.where(keep_filter(drop_rules(symbols)))


def _keep(df: DataFrame, name: str, symbols: Sequence[str] | None = UNIVERSE) -> DataFrame:
    rule = next(r for r in drop_rules(symbols) if r.name == name)
    return df.where(rule.check())


def valid_price(df: DataFrame) -> DataFrame:
    """Drop a null or non-positive price."""
    return _keep(df, "valid_price")


def valid_size(df: DataFrame) -> DataFrame:
    """Drop a null or non-positive size."""
    return _keep(df, "valid_size")


def valid_side(df: DataFrame) -> DataFrame:
    """Keep sides exactly ``buy`` or ``sell`` (case and spaces matter)."""
    return _keep(df, "valid_side")


def valid_symbol_list(df: DataFrame, symbols: Sequence[str] = UNIVERSE) -> DataFrame:
    """Keep products in ``symbols``."""
    return _keep(df, "valid_symbol_list", symbols)


def price_band_flags(df: DataFrame, bands: Sequence[tuple[str, str, str, str]] = PRICE_BANDS) -> DataFrame:
    """Add one boolean column per warn rule, true when the row passes it; rows are
    kept either way."""
    return df.select("*", *[r.passed().alias(r.name) for r in warn_rules(bands)])


def with_book_notional(df: DataFrame) -> DataFrame:
    """Add ``notional_value = price × size`` as ``decimal(38,13)``."""
    return df.withColumn("notional_value", decimals.notional())


def conform_book(df: DataFrame) -> DataFrame:
    """Select the seven book columns with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BOOK_LEVELS.fields])


def silver_orderbook(book: DataFrame, symbols: Sequence[str] | None = UNIVERSE) -> DataFrame:
    """Cleaned order book: drop-rule survivors with their notional.  Rows failing
    only a warn rule are kept; repeated rows stay repeated."""
    return with_book_notional(valid_rows(conform_book(book), symbols))


def rule_count_columns(
    symbols: Sequence[str] | None = UNIVERSE,
    bands: Sequence[tuple[str, str, str, str]] = PRICE_BANDS,
) -> list[Column]:
    """Aggregate columns counting, per rule, rows that pass and fail.

    Drop rules are each counted over all rows; warn rules over rows that pass
    every drop rule.  Column names are ``<rule>__passed`` and ``<rule>__failed``.
    """
    drops = drop_rules(symbols)
    survives = all_pass(drops)
    cols: list[Column] = []
    for r in drops:
        cols.append(F.count_if(r.passed()).alias(f"{r.name}__passed"))
        cols.append(F.count_if(~r.passed()).alias(f"{r.name}__failed"))
    for r in warn_rules(bands):
        cols.append(F.count_if(survives & r.passed()).alias(f"{r.name}__passed"))
        cols.append(F.count_if(survives & ~r.passed()).alias(f"{r.name}__failed"))
    return cols


def rule_catalog(
    symbols: Sequence[str] | None = UNIVERSE,
    bands: Sequence[tuple[str, str, str, str]] = PRICE_BANDS,
) -> list[Rule]:
    """All nine rules, drop rules first, in reporting order."""
    return drop_rules(symbols) + warn_rules(bands)


def counts_to_report(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Turn the one-row output of ``rule_count_columns`` into one row per rule."""
    entries = [
        F.struct(
            F.lit(r.name).alias("rule"),
            F.lit(r.action).alias("action"),
            F.col(f"{r.name}__passed").cast("bigint").alias("passed"),
            F.col(f"{r.name}__failed").cast("bigint").alias("failed"),
        )
        for r in rules
    ]
    return counts.select(F.inline(F.array(*entries)))


def expectation_report(
    book: DataFrame,
    symbols: Sequence[str] | None = UNIVERSE,
    bands: Sequence[tuple[str, str, str, str]] = PRICE_BANDS,
) -> DataFrame:
    """``(rule, action, passed, failed)`` for every drop and warn rule, from a single
    global aggregate (partial counts per task, one final row)."""
    counts = book.agg(*rule_count_columns(symbols, bands))
    return counts_to_report(counts, rule_catalog(symbols, bands))


def daily_rule_counts(
    book: DataFrame,
    symbols: Sequence[str] | None = UNIVERSE,
    bands: Sequence[tuple[str, str, str, str]] = PRICE_BANDS,
) -> DataFrame:
    """The rule counts per fetch date and symbol as landed, for batch or streaming input.

    A price band is counted for its own product only, and a rule without rows to count has no row."""
    day = ["transaction_date", "symbol"]
    counts = book.groupBy(*day).agg(*rule_count_columns(symbols, bands))
    own = {name: F.col("symbol").eqNullSafe(F.lit(product)) for name, product, _, _ in bands}
    entries = [
        F.when(own.get(r.name, F.lit(True)), F.struct(
            F.lit(r.name).alias("rule"),
            F.lit(r.action).alias("action"),
            F.col(f"{r.name}__passed").alias("passed"),
            F.col(f"{r.name}__failed").alias("failed"),
        ))
        for r in rule_catalog(symbols, bands)
    ]
    counted = F.filter(F.array(*entries), lambda e: e["passed"] + e["failed"] > 0)
    return counts.select(*day, F.inline(counted))


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    names = F.array(*[F.when(~r.passed(), F.lit(r.name)) for r in rules])
    return F.filter(names, lambda n: n.isNotNull())


def quarantine(book: DataFrame, symbols: Sequence[str] | None = UNIVERSE) -> DataFrame:
    """Rows removed by the drop rules, each with every drop rule it fails.
    Together with ``silver_orderbook`` this partitions the input exactly."""
    drops = drop_rules(symbols)
    return (
        conform_book(book)
        .where(~all_pass(drops))
        .withColumn("failed_rules", failed_rule_names(drops))
    )


def price_band_warnings(
    book: DataFrame,
    symbols: Sequence[str] | None = UNIVERSE,
    bands: Sequence[tuple[str, str, str, str]] = PRICE_BANDS,
) -> DataFrame:
    """Cleaned rows whose price lies outside their product's inclusive band,
    one row per broken rule, with the rule's name."""
    broken = failed_rule_names(warn_rules(bands))
    return (
        valid_rows(conform_book(book), symbols)
        .withColumn("_broken", broken)
        .where(F.size("_broken") > 0)
        .select(*BOOK_COLUMNS, F.explode("_broken").alias("rule"))
    )
