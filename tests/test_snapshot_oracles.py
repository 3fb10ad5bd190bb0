"""Snapshot and series jobs agree with their plain-SQL statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tickvault.plans import snapshots as sn

CASES = [
    ("book_depth", sn.BOOK_DEPTH_SQL),
    ("top_of_book", sn.TOP_OF_BOOK_SQL),
    ("whale_walls", sn.WHALE_WALLS_SQL),
    ("top_n_imbalance", sn.TOP_N_IMBALANCE_SQL),
    ("liquidity_near_mid", sn.LIQUIDITY_NEAR_MID_SQL),
    ("whale_wall_lifetimes", sn.WHALE_WALL_LIFETIMES_SQL),
    ("top_whale_levels_daily", sn.TOP_WHALE_LEVELS_DAILY_SQL),
    ("mid_price_volatility_hourly", sn.MID_PRICE_VOLATILITY_HOURLY_SQL),
    ("support_resistance", sn.SUPPORT_RESISTANCE_SQL),
    ("intent_shift_alerts", sn.INTENT_SHIFT_ALERTS_SQL),
    ("window_coverage_gaps", sn.WINDOW_COVERAGE_GAPS_SQL),
    ("ewma_buy_intent", sn.EWMA_BUY_INTENT_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf_dir, duck, name, statement):
    df = getattr(sn, name)(spark, sf_dir)
    assert_same_rows(df, duck, statement)


def test_ewma_matches_sequential_recurrence(spark, sf_dir):
    """The two-level scan equals the plain sequential recurrence per product."""
    got = {(r.symbol, r.window_start): r for r in sn.ewma_buy_intent(spark, sf_dir).collect()}
    gold = sn._gold_30s(spark, sf_dir).where("buy_intent_percent IS NOT NULL").orderBy("symbol", "window_start")
    expected = {}
    state = {}
    for r in gold.collect():
        x = float(r.buy_intent_percent)
        prev = state.get(r.symbol)
        value = x if prev is None else 0.2 * x + 0.8 * prev
        state[r.symbol] = value
        expected[(r.symbol, r.window_start)] = value
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key].ewma_intent == pytest.approx(value, rel=1e-12, abs=1e-12)
