"""Bucketed previous/next rows equal a plain per-key scan (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tickvault.operators import sequences


def test_previous_and_next_across_bucket_edges(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for sym in ("AAA", "BBB", "CCC"):
        # Sparse times over two weeks, with whole days missing, so edges span gaps.
        stamps = sorted(rng.sample(range(0, 14 * 86400, 30), 60))
        rows += [(sym, base + dt.timedelta(seconds=s), rng.randint(0, 99)) for s in stamps]
    df = spark.createDataFrame(rows, "symbol string, t timestamp, v int")
    day = F.to_date("t")
    back = {(r.symbol, r.t): (r.prev_t, r.prev_v) for r in sequences.with_previous(df, ["symbol"], "t", ["v"], day).collect()}
    fwd = {(r.symbol, r.t): (r.next_t, r.next_v)
           for r in sequences.with_previous(df, ["symbol"], "t", ["v"], day, forward=True).collect()}
    by_key = {}
    for sym, t, v in sorted(rows):
        by_key.setdefault(sym, []).append((t, v))
    for sym, series in by_key.items():
        for i, (t, v) in enumerate(series):
            prev = series[i - 1] if i else (None, None)
            nxt = series[i + 1] if i + 1 < len(series) else (None, None)
            assert back[(sym, t)] == prev
            assert fwd[(sym, t)] == nxt
