"""Ticker captures landed across a schema change.  All payloads are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from tickvault.operators import decode
from tickvault.plans import evolution
from tickvault.sources import schemas, tables

ADDED = ["conversions_volume"]
GOOD = {"ask": "2.5", "bid": "2.4", "volume": "10", "trade_id": 7, "price": "2.45", "size": "1", "rfq_volume": "0", "time": "2026-03-02T10:00:00Z"}


def captures(spark, bodies, day=2):
    at = dt.datetime(2026, 3, day, 10, tzinfo=dt.timezone.utc)
    rows = [(n, "BTC-USD", 200, body if isinstance(body, str | None) else json.dumps(body), at) for n, body in bodies.items()]
    return spark.createDataFrame(rows, schemas.RESPONSES)


def rescued(row):
    return None if row[decode.RESCUED] is None else {k: json.loads(v) for k, v in row[decode.RESCUED].items()}


@pytest.fixture
def root(tmp_path):
    return str(tmp_path)


def landed(spark, root, added=ADDED):
    return {r["capture_id"]: r for r in evolution.read_ticker(spark, f"{root}/landing", added).collect()}


BODIES = {
    1: GOOD,
    2: GOOD | {"conversions_volume": "3.123456785"},
    3: GOOD | {"conversions_volume": "many", "Ask": 1, "extra": {"b": [1, None]}},
    4: GOOD | {"ask": "", "trade_id": "x1", "time": "soon", "conversions_volume": None},
    5: GOOD | {"trade_id": "8", "size": [1], "conversions_volume": 4},
    6: "{}",
}


@pytest.mark.parametrize("before", [[], [1, 2, 3, 4, 5, 6], [2, 4]])
def test_rows_do_not_depend_on_when_the_schema_changed(spark, root, before):
    first = {n: b for n, b in BODIES.items() if n in before}
    rest = {n: b for n, b in BODIES.items() if n not in before}
    evolution.land_ticker(captures(spark, first), f"{root}/landing", f"{root}/quarantine")
    evolution.land_ticker(captures(spark, rest), f"{root}/landing", f"{root}/quarantine", ADDED)
    rows = landed(spark, root)
    assert {n: r["conversions_volume"] for n, r in rows.items()} == {
        1: None, 2: Decimal("3.12345679"), 3: None, 4: None, 5: Decimal(4), 6: None,
    }
    assert {n: rescued(r) for n, r in rows.items()} == {
        1: None, 2: None, 3: {"conversions_volume": "many", "Ask": 1, "extra": {"b": [1, None]}},
        4: {"ask": "", "trade_id": "x1", "time": "soon"}, 5: {"size": [1]}, 6: None,
    }
    assert (rows[4]["ask"], rows[4]["trade_id"], rows[4]["time"], rows[5]["trade_id"], rows[5]["size"]) == (None, None, None, "8", None)


def test_files_from_before_the_change_stay(spark, root):
    evolution.land_ticker(captures(spark, {1: GOOD, 2: BODIES[2]}), f"{root}/landing", f"{root}/quarantine")
    files = lambda: {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{root}/landing") for f in names if f.startswith("part")}
    before = files()
    evolution.land_ticker(captures(spark, {2: BODIES[2], 3: BODIES[3]}), f"{root}/landing", f"{root}/quarantine", ADDED)
    assert before and before.items() < files().items()
    assert sorted(landed(spark, root)) == [1, 2, 3]  # the second delivery of 2 lands nothing
    assert os.path.isdir(f"{root}/landing/transaction_date=2026-03-02/symbol=BTC-USD")
    old = landed(spark, root, added=[])  # readers that don't know the column yet go on as before
    assert sorted(old) == [1, 2, 3] and "conversions_volume" in rescued(old[2])


def test_malformed_bodies_are_quarantined_whole(spark, root):
    bodies = {1: GOOD, 2: '{"ask": "1', 3: "[]", 4: None, 5: "<html>"}
    for _ in range(2):
        evolution.land_ticker(captures(spark, bodies), f"{root}/landing", f"{root}/quarantine", ADDED)
    held = tables.read_table(spark, f"{root}/quarantine", schemas.RESPONSES).collect()
    assert {r["capture_id"]: r["payload"] for r in held} == {n: b for n, b in bodies.items() if n != 1}
    assert len(held) == 4 and {r["status_code"] for r in held} == {200}
    assert list(landed(spark, root)) == [1]


def test_agrees_with_the_plain_decoder_and_the_drift_report(spark, sf_dir, root):
    responses = tables.ticker_responses(spark, sf_dir)
    evolution.land_ticker(responses, f"{root}/landing", f"{root}/quarantine", ADDED)
    rows = landed(spark, root)
    drift = {r["capture_id"]: r for r in decode.rescue_ticker(responses).where("not malformed").collect()}
    assert rows.keys() == drift.keys()
    for n, row in rows.items():
        want = {k: json.loads(v) for k, v in drift[n]["unknown_keys"].items() if k not in ADDED}
        assert {k: v for k, v in (rescued(row) or {}).items() if k not in [*drift[n]["bad_fields"], *ADDED]} == want
        assert set(drift[n]["bad_fields"]) <= set(rescued(row) or {})
    plain = {r["capture_id"]: r for r in decode.parse_ticker(responses).collect()}
    shared = [c for c in schemas.columns(schemas.TICKER_QUOTES) if c != "trade_id"]
    assert all([rows[n][c] for c in shared] == [plain[n][c] for c in shared] for n in rows)
