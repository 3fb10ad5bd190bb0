"""Order-book history, events of whale walls and the cost of market orders, against walks through plain books.

All polls built here are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tickvault.operators import books
from tickvault.sources import schemas, tables
from tickvault.streaming import history

START = dt.datetime(2026, 3, 2, 23, 58, tzinfo=dt.timezone.utc)


def made_up_polls(n=60, seed=4):
    """Polls of two lasting books around midnight: repeated times, odd levels, empty sides, late and repeated polls."""
    rng, rows = random.Random(seed), []
    for symbol in ("BTC-USD", "ETH-USD"):
        standing = {side: {p: (Decimal(rng.randrange(1, 9)), 1) for p in prices} for side, prices in (("bids", range(90, 100)), ("asks", range(100, 110)))}
        for i in range(n):
            for side in standing.values():
                for price in rng.sample(list(side), 2):
                    side[price] = (Decimal(rng.randrange(0, 9)), rng.choice([1, 1, 2, None]))
            lists = [[(Decimal(p * 200), size, orders) for p, (size, orders) in side.items()] for side in standing.values()]
            lists[0] += rng.choice([[], [(None, Decimal(1), 1)], [(Decimal(19000), Decimal(2), 3)]])
            if rng.random() < 0.1:
                lists[rng.randrange(2)] = rng.choice([None, []])
            time = None if rng.random() < 0.05 else START + dt.timedelta(seconds=10 * (i - (rng.random() < 0.1)))
            rows.append((len(rows), symbol, START, time, *lists))
    rows += rng.sample(rows, 10)
    rng.shuffle(rows)
    return rows


def as_utc(time):
    return time.replace(tzinfo=dt.timezone.utc) if time.tzinfo is None else time


def plain_books(rows):
    """Per product the books in order of time, each as {(side, price): (size, orders)}."""
    first = {}
    for poll, symbol, _, time, bids, asks in rows:
        if time is not None and poll <= first.get((symbol, as_utc(time)), (poll,))[0]:
            first[symbol, as_utc(time)] = (poll, bids, asks)
    found = defaultdict(list)
    for (symbol, time), (_, bids, asks) in sorted(first.items()):
        levels = {}
        for side, entries in (("buy", bids), ("sell", asks)):
            for price, size, orders in entries or []:
                if price is not None and size is not None and price > 0 and size > 0:
                    was, held = levels.get((side, price), (0, 0))
                    levels[side, price] = (was + size, None if orders is None or held is None else held + orders)
        found[symbol].append((time, levels))
    return found


def plain_history(rows):
    out = []
    for symbol, seen in plain_books(rows).items():
        open_runs = {}
        for time, levels in seen:
            for key, (value, since) in list(open_runs.items()):
                if levels.get(key) != value:
                    out.append((symbol, *key, *value, since, time))
                    del open_runs[key]
            for key, value in levels.items():
                open_runs.setdefault(key, (value, time))
        out += [(symbol, *key, *value, since, None) for key, (value, since) in open_runs.items()]
    return out


def plain_events(rows):
    out = []
    for symbol, seen in plain_books(rows).items():
        before = {}
        for time, levels in seen:
            for key in {*before, *levels}:
                (was, _), (size, _) = before.get(key, (0, 0)), levels.get(key, (0, 0))
                old, new = was * key[1], size * key[1]
                event = "appeared" if new > 100_000 >= old else None
                if old > 100_000:
                    event = "vanished" if not size else "shrunk" if size < was else None
                if event:
                    out.append((symbol, time, *key, event, new, old))
            before = levels
    return out


def table(df):
    return sorted((tuple(as_utc(v) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()), key=repr_of)


def repr_of(row):
    return [str(v.normalize() if isinstance(v, Decimal) else v) for v in row]


def same(df, rows):
    got = table(df)
    assert len(got) == len(rows) and got == sorted(rows, key=repr_of)


@pytest.mark.parametrize("parts", [1, 4])
def test_history_is_the_same_however_polls_arrive(spark, tmp_path, parts):
    rows = made_up_polls()
    for n in range(parts):
        batch = spark.createDataFrame(rows[n::parts], schemas.BOOK_POLLS)
        for _ in range(2):  # a batch that has to run again
            history.add_polls(batch, f"{tmp_path}/history", n)
        same(history.read_wall_events(spark, f"{tmp_path}/history"), plain_events([r for m in range(n + 1) for r in rows[m::parts]]))
    same(history.read_history(spark, f"{tmp_path}/history"), plain_history(rows))
    assert {e[4] for e in plain_events(rows)} == {"appeared", "shrunk", "vanished"}
    for seconds in (-1, 95, 130.5, 10_000):
        at = START + dt.timedelta(seconds=seconds)
        want = []
        for symbol, seen in plain_books(rows).items():
            past = [(time, levels) for time, levels in seen if time <= at][-1:]
            want += [(symbol, time, *key, *value) for time, levels in past for key, value in levels.items()]
        same(history.book_at(spark, f"{tmp_path}/history", str(at)), want)


def test_stream_survives_a_stop(spark, sf_dir, tmp_path):
    polls = tables.book_polls(spark, sf_dir)
    rows = [tuple(r) for r in polls.collect()]
    for half in (0, 1):
        spark.createDataFrame(rows[half::2], schemas.BOOK_POLLS).write.mode("append").parquet(f"{tmp_path}/polls")
        history.keep_history(spark, f"{tmp_path}/polls", f"{tmp_path}/history", f"{tmp_path}/checkpoint", 2)
    plain = [(*r[:4], *([tuple(e) for e in side] if side is not None else None for side in r[4:])) for r in rows]
    same(history.read_history(spark, f"{tmp_path}/history"), plain_history(plain))
    same(history.read_wall_events(spark, f"{tmp_path}/history"), plain_events(plain))
    assert history.read_history(spark, f"{tmp_path}/history").count() < books.levels(books.books(polls)).count()


def test_order_cost_matches_a_walk_through_the_book(spark):
    rows = made_up_polls()
    got = {(r["symbol"], as_utc(r["book_time"]), r["order_side"], r["amount"]): r for r in books.market_order_cost(books.books(spark.createDataFrame(rows, schemas.BOOK_POLLS))).collect()}
    seen = 0
    for symbol, found in plain_books(rows).items():
        for time, levels in found:
            for order_side, side, sign in (("buy", "sell", 1), ("sell", "buy", -1)):
                prices = sorted((sign * price, price, size) for (s, price), (size, _) in levels.items() if s == side)
                last = 0
                for amount in books.AMOUNTS:
                    left, quantity, worst = Decimal(amount), Decimal(0), None
                    for _, price, size in prices:
                        if left > 0:
                            taken = min(size, left / price)
                            left, quantity, worst = left - (price * size if taken == size else left), quantity + taken, price
                    row, seen = got[symbol, time, order_side, amount], seen + 1
                    total = sum(p * s for _, p, s in prices)
                    assert (row["complete"], row["worst_price"], row["filled_notional"]) == (total >= amount, worst, float(min(total, amount)))
                    if worst is None:
                        assert row["average_price"] is None and row["slippage_bps"] is None
                        continue
                    average = min(total, Decimal(amount)) / quantity
                    assert row["average_price"] == pytest.approx(float(average), rel=1e-12)
                    assert row["slippage_bps"] == pytest.approx(float(abs(average - prices[0][1]) / prices[0][1] * 10_000), abs=1e-8)
                    assert sign * row["average_price"] >= last or last == 0
                    last = sign * row["average_price"]
    assert seen == len(got)


def test_order_cost_sorts_no_levels_and_no_unshuffled_polls(spark, sf_dir):
    costs = books.market_order_cost(books.books(tables.book_polls(spark, sf_dir)))
    plan = costs._jdf.queryExecution().executedPlan().toString()
    after, exchange, before = plan.partition("Exchange ")
    assert exchange and "Exchange " not in before and "Sort" not in before and "Aggregate" not in before
    assert "Window" not in after and after.count("Sort [") == 1


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], schemas.BOOK_POLLS)
    history.add_polls(none, f"{tmp_path}/history", 0)
    assert history.read_history(spark, f"{tmp_path}/history").count() == 0
    assert books.market_order_cost(books.books(none)).count() == 0
