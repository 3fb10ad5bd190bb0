"""Zones against a brute-force grouping; the direction model on held-out data."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

from tickvault.operators import models, snapshots, zones
from tickvault.plans import snapshots as plans
from tickvault.sources import tables


def test_zones_match_brute_force(spark, sf_dir):
    snaps = snapshots.snapshot_rows(tables.book_levels(spark, sf_dir))
    got = {(r.zone_date, r.symbol, r.role, round(r.zone_low, 6)): r for r in zones.zones(snaps, min_snapshots=1).collect()}
    step = math.log1p(zones.ZONE_WIDTH)
    groups = defaultdict(lambda: {"times": set(), "levels": 0, "notional": Decimal(0)})
    for r in snaps.where("notional_value > 100000").collect():
        k = math.floor(math.log(float(r.price)) / step)
        g = groups[(r.book_time.date(), r.symbol, "support" if r.side == "buy" else "resistance", k)]
        g["times"].add(r.book_time)
        g["levels"] += 1
        g["notional"] += r.notional_value
    assert len(got) == len(groups)
    for (day, sym, role, k), g in groups.items():
        row = got[(day, sym, role, round(math.exp(k * step), 6))]
        assert row.snapshots == len(g["times"])
        assert row.levels == g["levels"]
        assert row.total_notional == g["notional"]


def test_direction_model_learns_a_planted_signal(spark):
    """Made-up windows whose next mid rises exactly when intent is above 50."""
    rng = random.Random(7)
    rows = []
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    for sym in ("AAA-USD", "BBB-USD"):
        mid = 100.0
        for i in range(400):
            intent = rng.uniform(0, 100)
            rows.append((start + dt.timedelta(seconds=30 * i), sym, Decimal(str(round(intent, 6))), rng.randint(0, 3),
                         rng.randint(0, 3), Decimal("100.000000"), Decimal("100.010000"), Decimal(str(round(mid, 6)))))
            mid = mid + (0.5 if intent > 50 else -0.5)
    df = spark.createDataFrame(
        rows,
        "window_start timestamp, symbol string, buy_intent_percent decimal(38,6), buy_whale_orders bigint, "
        "sell_whale_orders bigint, vwap_buy decimal(38,6), vwap_sell decimal(38,6), mid decimal(22,9)",
    )
    labelled = models.labelled_windows(df.drop("mid"), df.select("window_start", "symbol", "mid"))
    fitted = models.fit(labelled)
    assert fitted.test_rows > 100
    assert fitted.test_accuracy > 0.9


def test_direction_model_query_scores_every_complete_window(spark, sf_dir):
    out = plans.intent_direction_model(spark, sf_dir)
    rows = out.collect()
    assert rows
    assert all(0.0 <= r.rise_probability <= 1.0 for r in rows)
    assert {r.split for r in rows} <= {"train", "test"}
