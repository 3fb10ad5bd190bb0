"""Lasting shifts of buy intent, against a plain walk through each series.

All series built here are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

from tickvault.operators import shifts
from tickvault.plans import orderbook, signals

START = dt.datetime(2026, 3, 2, 23, 50)
SERIES = "symbol string, window_start timestamp, intent decimal(38,6)"


def plain_shifts(values):
    """The shifts of one series of (time, value), in exact fractions."""
    found, run = [], []
    for at, value in values:
        run.append((at, Fraction(value)))
        if len(run) <= 20:
            continue
        base = sum(v for _, v in run[:20]) / 20
        for direction, sign in (("up", 1), ("down", -1)):
            total, began = Fraction(0), None
            for t, v in run[20:]:
                began = t if total == 0 else began
                total = max(Fraction(0), total + sign * (v - base) - 10)
            if total > 100:
                found.append((at, direction, began, base))
                run = []
                break
    return found


def series(levels, seed=1):
    rng, at, rows = random.Random(seed), START, []
    for level, length in levels:
        for _ in range(length):
            at += dt.timedelta(seconds=30 * rng.choice([1, 1, 1, 7]))
            rows.append((at, Decimal(rng.randrange(-6_000_000, 6_000_000)) / 1_000_000 + level))
    return rows


def shifts_of(spark, held):
    rows = [(symbol, *row) for symbol, values in held.items() for row in values]
    random.Random(2).shuffle(rows)
    found = shifts.lasting_shifts(spark.createDataFrame(rows, SERIES), "intent").collect()
    return sorted((r.symbol, r.detected_at, r.direction, r.shift_start, Fraction(r.baseline)) for r in found)


def test_planted_shifts_are_found(spark):
    held = {
        "A": series([(50, 60), (80, 40), (30, 60)]),
        "B": series([(40, 30), (52, 200)], seed=3),
        "C": series([(50, 20)]),
    }
    found = shifts_of(spark, held)
    assert found == sorted((s, *shift) for s, values in held.items() for shift in plain_shifts(values))
    assert [(s, d) for s, _, d, _, _ in found if s == "A"][:2] == [("A", "up"), ("A", "down")]
    assert abs(found[0][3] - held["A"][60][0]) <= dt.timedelta(minutes=5)


def test_single_spikes_and_nulls_are_no_shift(spark):
    steady = [(START + dt.timedelta(seconds=30 * i), Decimal(50)) for i in range(60)]
    spiked = [(at, Decimal(100) if i in (25, 40) else None if i == 30 else value) for i, (at, value) in enumerate(steady)]
    assert shifts_of(spark, {"A": steady, "B": spiked}) == []
    assert shifts.lasting_shifts(spark.createDataFrame([], SERIES), "intent").count() == 0


def test_stored_intent_equals_plain_walk(spark, data_root):
    held = {}
    for r in orderbook.gold_30s_metrics(spark, f"{data_root}/sf0.1").where("buy_intent_percent is not null").collect():
        held.setdefault(r.symbol, []).append((r.window_start, r.buy_intent_percent))
    want = sorted((s, *shift) for s, values in held.items() for shift in plain_shifts(sorted(values)))
    got = signals.intent_change_points(spark, f"{data_root}/sf0.1").collect()
    assert sorted((r.symbol, r.detected_at, r.direction, r.shift_start, Fraction(r.baseline)) for r in got) == want
    assert want
