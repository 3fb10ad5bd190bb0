"""Named data-quality rules for order-book levels.

A rule is a SQL-style predicate with a name and an action.  ``drop`` rules decide
which landed rows reach the cleaned (silver) table; ``warn`` rules only count
rows that look wrong but are kept.  A predicate that evaluates to null fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five-product analytics universe.
UNIVERSE: tuple[str, ...] = ("BTC-USD", "ETH-USD", "SOL-USD", "ADA-USD", "DOGE-USD")

# Valid order-book sides: bids are "buy", asks are "sell" (exact, case-sensitive).
SIDES: tuple[str, ...] = ("buy", "sell")

# Warn-only price bands: rule name, product, inclusive low, inclusive high.
PRICE_BANDS: tuple[tuple[str, str, str, str], ...] = (
    ("btc_price_reasonable", "BTC-USD", "10000", "1000000"),
    ("eth_price_reasonable", "ETH-USD", "500", "10000"),
    ("ada_price_reasonable", "ADA-USD", "0.1", "5"),
    ("sol_price_reasonable", "SOL-USD", "5", "1000"),
    ("doge_price_reasonable", "DOGE-USD", "0.01", "1.5"),
)

# A level whose notional is strictly above this is a "whale" level.
WHALE_THRESHOLD = 100000


@dataclass(frozen=True)
class Rule:
    """A named predicate; ``check()`` builds the Column lazily."""

    name: str
    action: str  # "drop" or "warn"
    check: Callable[[], Column]

    def passed(self) -> Column:
        """True when the row passes; a null predicate counts as a failure."""
        return F.coalesce(self.check(), F.lit(False))


def drop_rules(symbols: Sequence[str] | None = UNIVERSE) -> list[Rule]:
    """The four drop rules, in their reporting order.  ``symbols=None`` omits the
    universe rule (for reports over every captured product)."""
    rules = [
        Rule("valid_price", "drop", lambda: F.col("price") > 0),
        Rule("valid_size", "drop", lambda: F.col("size") > 0),
        Rule("valid_side", "drop", lambda: F.col("side").isin(*SIDES)),
    ]
    if symbols is not None:
        syms = tuple(symbols)
        rules.append(Rule("valid_symbol_list", "drop", lambda: F.col("symbol").isin(*syms)))
    return rules


def _band(symbol: str, low: str, high: str) -> Callable[[], Column]:
    def check() -> Column:
        return (F.col("symbol") != F.lit(symbol)) | F.col("price").between(
            F.lit(Decimal(low)), F.lit(Decimal(high))
        )

    return check


def warn_rules(bands: Sequence[tuple[str, str, str, str]] = PRICE_BANDS) -> list[Rule]:
    """One warn rule per price band."""
    return [Rule(name, "warn", _band(sym, lo, hi)) for name, sym, lo, hi in bands]


def all_pass(rules: Sequence[Rule]) -> Column:
    """True when every rule passes (nulls fail)."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passed()
    return cond


def keep_filter(rules: Sequence[Rule]) -> Column:
    """The same test as ``all_pass`` written as a plain conjunction, so Catalyst
    can push it into the Parquet scan (a null predicate drops the row in WHERE)."""
    cond = None
    for r in rules:
        cond = r.check() if cond is None else cond & r.check()
    return F.lit(True) if cond is None else cond
