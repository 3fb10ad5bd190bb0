"""Lasting shifts of a series, found by cumulative sums.

Where a shift is found decides where the search for the next one begins, so a product's values are read in
one go.  They are one small row per window, sorted by Spark and streamed through the task, which keeps only
the current run's sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGES = "symbol string, detected_at timestamp, direction string, shift_start timestamp, baseline decimal(38,8)"
#: Values are counted in millionths, which decimals with six places fill exactly.
UNIT = 1_000_000


class _Run:
    """The search for one shift.  Sums are kept in whole numbers, ``size`` times as large."""

    def __init__(self, size: int, slack: int, limit: int):
        self.size, self.slack, self.limit = size, slack * size * UNIT, limit * size * UNIT
        self.seen = self.total = 0
        self.sums, self.starts = {"up": 0, "down": 0}, {}

    def add(self, at, value: int) -> tuple | None:
        """Take the next value; the shift if it shows one."""
        if self.seen < self.size:
            self.seen, self.total = self.seen + 1, self.total + value
            return None
        above = value * self.size - self.total
        for direction, excess in (("up", above), ("down", -above)):
            was = self.sums[direction]
            self.sums[direction] = max(0, was + excess - self.slack)
            if was == 0:
                self.starts[direction] = at
            if self.sums[direction] > self.limit:
                baseline = Decimal(self.total) / (self.size * UNIT)
                return at, direction, self.starts[direction], baseline.quantize(Decimal("1e-8"))
        return None


def lasting_shifts(values: DataFrame, value: str, size: int = 20, slack: int = 10, limit: int = 100) -> DataFrame:
    """Changes of level in each product's series of ``value`` by ``window_start``; nulls and gaps are passed over.

    The mean of a run's first ``size`` values is its baseline.  Later values add what they differ from it beyond
    ``slack``.  A sum above ``limit`` is a shift, which began when that sum last rose from 0; the next run follows."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        product, run = None, None
        for batch in batches:
            found = []
            for symbol, at, number in batch.itertuples(index=False):
                if run is None or symbol != product:
                    product, run = symbol, _Run(size, slack, limit)
                shift = run.add(at, number)
                if shift:
                    found.append((symbol, *shift))
                    run = _Run(size, slack, limit)
            if found:
                yield pd.DataFrame(found, columns=["symbol", "detected_at", "direction", "shift_start", "baseline"])

    rows = values.where(F.col(value).isNotNull()).select("symbol", "window_start", (F.col(value) * UNIT).cast("long"))
    return rows.repartition("symbol").sortWithinPartitions("symbol", "window_start").mapInPandas(scan, CHANGES)
