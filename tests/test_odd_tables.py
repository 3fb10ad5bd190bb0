"""All cross-check statements again, on the small tables with nulls, repeated rows
and repeated keys (``odd`` beside the scale folders)."""

from __future__ import annotations

import os

import duckdb
import pytest

import test_ingest_oracles
import test_orderbook_oracles
import test_profiles
import test_signals
import test_snapshot_oracles
import test_ticker_oracles
from compare import assert_same_rows
from conftest import TABLES
from tickvault.plans import ingest, orderbook, profiles, signals, snapshots, tickers

CASES = (
    [(orderbook, n, q) for n, q in test_orderbook_oracles.CASES]
    + [(snapshots, n, q) for n, q in test_snapshot_oracles.CASES]
    + [(tickers, n, q) for n, q in test_ticker_oracles.CASES]
    + [(profiles, n, q) for n, q in test_profiles.CASES]
    + [(ingest, n, q) for n, q in test_ingest_oracles.CASES]
    + [(signals, n, q) for n, q in test_signals.CASES]
)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("module,name,statement", CASES, ids=[c[1] for c in CASES])
def test_odd_tables_match(spark, odd_dir, odd_duck, module, name, statement):
    assert_same_rows(getattr(module, name)(spark, odd_dir), odd_duck, statement)
