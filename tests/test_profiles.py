"""Profiling jobs: exact ones against SQL, sketches against their error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from compare import assert_same_rows
from tickvault.operators import distributions
from tickvault.plans import duckdb_sql as sql
from tickvault.plans import profiles

CASES = [
    ("snapshot_dedup", profiles.SNAPSHOT_DEDUP_SQL),
    ("replay_report", profiles.REPLAY_REPORT_SQL),
    ("clock_disagreement_report", profiles.CLOCK_DISAGREEMENT_REPORT_SQL),
    ("approx_heavy_price_levels", profiles.APPROX_HEAVY_PRICE_LEVELS_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf_dir, duck, name, statement):
    assert_same_rows(getattr(profiles, name)(spark, sf_dir), duck, statement)


def _sorted_values(duck, value: str, keys: str, table: str, where: str):
    groups = defaultdict(list)
    for row in duck.execute(f"SELECT {keys}, {value} FROM {table} WHERE {where} ORDER BY {value}").fetchall():
        groups[tuple(row[:-1])].append(row[-1])
    return groups


def _rank_ok(values, picked, q, slack):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return bool(ranks) and any(abs(r - target) <= slack * n for r in ranks)


def test_size_quantiles_within_rank_bound(spark, sf_dir, duck):
    groups = _sorted_values(duck, "size", "transaction_date, symbol, side", "book_levels", sql.SILVER_WHERE)
    rows = profiles.approx_size_quantiles(spark, sf_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r.transaction_date, r.symbol, r.side)]
        assert r.rows == len(values)
        for q, picked in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, picked, q, 0.01)


def test_price_bands_within_rank_bound(spark, sf_dir, duck):
    groups = _sorted_values(duck, "price", "symbol", "book_levels", sql.SILVER_WHERE)
    rows = profiles.suggested_price_bands(spark, sf_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r.symbol,)]
        assert r.rows == len(values)
        assert _rank_ok(values, r.low_price, 0.001, 0.001)
        assert _rank_ok(values, r.high_price, 0.999, 0.001)


def test_spread_median_within_rank_bound(spark, sf_dir, duck):
    groups = _sorted_values(duck, "ask - bid", "transaction_date, symbol", "ticker_quotes",
                            "ask IS NOT NULL AND bid IS NOT NULL")
    rows = profiles.approx_spread_median(spark, sf_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r.transaction_date, r.symbol)]
        assert r.polls == len(values)
        assert _rank_ok(values, r.median_spread, 0.5, 0.01)


def test_distinct_prices_within_five_percent(spark, sf_dir, duck):
    exact = {
        tuple(r[:3]): (r[3], r[4])
        for r in duck.execute(
            "SELECT transaction_date, symbol, side, COUNT(*), COUNT(DISTINCT price) FROM book_levels "
            f"WHERE {sql.SILVER_WHERE} GROUP BY ALL"
        ).fetchall()
    }
    rows = profiles.approx_distinct_price_levels(spark, sf_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, d = exact[(r.transaction_date, r.symbol, r.side)]
        assert r.rows == n
        assert abs(r.distinct_prices - d) <= 0.05 * d


def test_quantiles_are_stored_values_beyond_double_precision(spark):
    sizes = [f"123456789012.{n:08d}" for n in range(12345600, 12345700, 7)]
    rows = spark.createDataFrame([("BTC-USD", "buy", s) for s in sizes], "symbol string, side string, text string")
    rows = rows.selectExpr("date'2026-03-02' as transaction_date", "symbol", "side", "cast(text as decimal(20,8)) as size")
    found = distributions.size_quantiles(rows).first()
    assert found["rows"] == len(sizes)
    assert {str(found[c]) for c in ("p50", "p90", "p99")} <= set(sizes)
