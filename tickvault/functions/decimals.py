"""Exact decimal arithmetic for prices, sizes and notionals.

Prices and sizes are ``decimal(20,8)``.  Spark multiplies two of them into
``decimal(38,13)``, rounding the 16-place product half up to 13 places, which is
the notional the metrics are defined on.  Ratios are rounded half up to six
places by Spark's decimal division; ``try_divide`` turns a zero divisor into
null instead of an error under ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(20, 8)
NOTIONAL = DecimalType(38, 13)
SIZE_SUM = DecimalType(30, 8)
RATIO = DecimalType(38, 6)
SPREAD = DecimalType(21, 8)
MID = DecimalType(22, 9)
# One place narrower than NOTIONAL so that the sum of two totals stays exact.
_TOTAL_OPERAND = DecimalType(37, 13)


def col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def notional(price: str | Column = "price", size: str | Column = "size") -> Column:
    """``price × size`` as ``decimal(38,13)``, rounded half up."""
    return (col(price).cast(AMOUNT) * col(size).cast(AMOUNT)).cast(NOTIONAL)


def half_up_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` rounded half up to six places; null for a null or zero divisor."""
    return F.try_divide(col(num), col(den)).cast(RATIO)


def intent_percent(buy: str | Column, sell: str | Column) -> Column:
    """Buy share of two notional totals: ``buy / (buy + sell)`` rounded half up to
    six places, then ``× 100``.  Null when either total is null or their sum is 0.
    The operands are narrowed by one digit so the denominator is exact."""
    b = col(buy).try_cast(_TOTAL_OPERAND)
    s = col(sell).try_cast(_TOTAL_OPERAND)
    return (F.try_divide(b, b + s).cast(RATIO) * F.lit(100)).cast(RATIO)


def difference(a: str | Column, b: str | Column, dtype: DecimalType) -> Column:
    """Exact ``a − b`` in ``dtype``.  The operands are narrowed by one digit first:
    Spark widens a difference by one digit and, at precision 38, would otherwise
    drop a decimal place."""
    operand = DecimalType(dtype.precision - 1, dtype.scale)
    return (col(a).try_cast(operand) - col(b).try_cast(operand)).cast(dtype)


def midpoint(bid: str | Column, ask: str | Column) -> Column:
    """``(bid + ask) / 2`` exactly, as ``decimal(22,9)``."""
    return ((col(bid) + col(ask)) * F.lit(Decimal("0.5"))).cast(MID)


def dec(value: str | int | Decimal) -> Column:
    """A decimal literal with no binary floating point in between."""
    return F.lit(Decimal(str(value)))
