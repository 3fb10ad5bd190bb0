"""Time-weighted depth, and products that lead or follow others.

All polls built here are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from compare import assert_same_rows
from tickvault.operators import books, polled
from tickvault.plans import books as jobs
from tickvault.sources import schemas

START = dt.datetime(2026, 3, 2, 23, 55, tzinfo=dt.timezone.utc)


def poll(i, symbol, seconds, bids, asks):
    side = lambda levels: levels and [(Decimal(p), Decimal(s), 1) for p, s in levels]
    return i, symbol, START, START + dt.timedelta(seconds=seconds), side(bids), side(asks)


def found(spark, rows):
    return books.books(spark.createDataFrame(rows, schemas.BOOK_POLLS))


def test_jobs_match_sql_statements(spark, sf_dir, duck):
    assert assert_same_rows(jobs.time_weighted_depth_hourly(spark, sf_dir), duck, jobs.TIME_WEIGHTED_DEPTH_HOURLY_SQL) > 0
    assert assert_same_rows(jobs.lead_lag_between_products(spark, sf_dir), duck, jobs.LEAD_LAG_BETWEEN_PRODUCTS_SQL, rel=1e-6) > 0


def test_books_count_for_the_time_they_stand(spark):
    rows = [
        poll(1, "A", 0, [(10, 1)], [(20, 1)]),
        poll(2, "A", 240, [(10, 3)], [(20, 1), (0, 5)]),  # until 60 seconds after midnight
        poll(3, "A", 360, None, [(20, 2)]),
        poll(4, "A", 420, [(10, 1)], [(20, 1)]),  # the next one comes too late
        poll(5, "A", 1021, [(10, 9)], [(20, 9)]),
    ]
    hours = sorted(polled.hourly_depth(found(spark, rows)).collect())
    assert [r.covered_seconds for r in hours] == [300, 120]
    assert hours[0].avg_buy_notional == pytest.approx((240 * 10 + 60 * 30) / 300)
    assert hours[1].avg_buy_notional == pytest.approx(15)
    assert hours[1].avg_sell_notional == pytest.approx(30)
    assert hours[0].buy_intent_percent == pytest.approx(100 * 14 / 34)
    again = [*rows, poll(6, "A", 300, [(10, 3)], [(20, 1)]), poll(7, "A", 100, [(10, 1)], [(20, 1)])]
    for row, same in zip(hours, sorted(polled.hourly_depth(found(spark, again)).collect())):
        assert row[:2] == same[:2] and row[2:] == pytest.approx(same[2:])


def test_a_planted_delay_is_recovered(spark):
    rng, rows = random.Random(5), []
    steps = [rng.gauss(0, 0.001) for _ in range(150)]
    for symbol, delay in (("LEAD", 0), ("LAG", 3)):
        price = 1000.0
        for i in range(150):
            price *= math.exp(steps[i - delay] if i >= delay else rng.gauss(0, 0.001))
            if not (symbol == "LAG" and 60 <= i < 65):  # a gap in polling
                rows.append(poll(len(rows), symbol, 30 * i, [(f"{price - 1:.6f}", 1)], [(f"{price + 1:.6f}", 1)]))
    rows += [poll(len(rows) + i, "FLAT", 30 * i, [(5, 1)], [(6, 1)]) for i in range(30)]
    table = {(r.leader, r.follower, r.lag): r for r in polled.lead_lag(polled.moves(found(spark, rows))).collect()}
    strong = table["LEAD", "LAG", 3]
    assert strong.correlation == pytest.approx(1, abs=1e-3)
    assert strong.pairs == 149 - 3 - 6
    assert max(abs(r.correlation) for key, r in table.items() if key[:2] == ("LEAD", "LAG") and key[2] != 3) < 0.5
    assert table["LEAD", "FLAT", 0].correlation is None
    assert table["LEAD", "LAG", 0].correlation == pytest.approx(table["LAG", "LEAD", 0].correlation)


def test_no_polls(spark):
    assert polled.hourly_depth(found(spark, [])).count() == 0
    assert polled.lead_lag(polled.moves(found(spark, []))).count() == 0
