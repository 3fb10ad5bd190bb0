"""The order-book jobs agree with their plain-SQL statements on the test tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tickvault.plans import orderbook as ob

CASES = [
    ("gold_30s_metrics", ob.GOLD_30S_METRICS_SQL),
    ("gold_daily_metrics", ob.GOLD_DAILY_METRICS_SQL),
    ("recent_windows", ob.RECENT_WINDOWS_SQL),
    ("vwap_trend", ob.VWAP_TREND_SQL),
    ("buy_intent_trend", ob.BUY_INTENT_TREND_SQL),
    ("notional_trend", ob.NOTIONAL_TREND_SQL),
    ("whale_trend", ob.WHALE_TREND_SQL),
    ("market_trend", ob.MARKET_TREND_SQL),
    ("dashboard_refresh", ob.DASHBOARD_REFRESH_SQL),
    ("symbol_dashboard", ob.SYMBOL_DASHBOARD_SQL),
    ("hourly_metrics", ob.HOURLY_METRICS_SQL),
    ("daily_metrics_all_products", ob.DAILY_METRICS_ALL_PRODUCTS_SQL),
    ("silver_orderbook", ob.SILVER_ORDERBOOK_SQL),
    ("expectation_report", ob.EXPECTATION_REPORT_SQL),
    ("silver_quarantine", ob.SILVER_QUARANTINE_SQL),
    ("price_band_warnings", ob.PRICE_BAND_WARNINGS_SQL),
    ("whale_threshold_sweep", ob.WHALE_THRESHOLD_SWEEP_SQL),
    ("orders_per_level_stats", ob.ORDERS_PER_LEVEL_STATS_SQL),
    ("sliding_intent_5m", ob.SLIDING_INTENT_5M_SQL),
    ("vwap_gap_trend", ob.VWAP_GAP_TREND_SQL),
    ("market_regime_30s", ob.MARKET_REGIME_30S_SQL),
    ("market_regime_daily", ob.MARKET_REGIME_DAILY_SQL),
    ("whale_notional_share_30s", ob.WHALE_NOTIONAL_SHARE_30S_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf_dir, duck, name, statement):
    df = getattr(ob, name)(spark, sf_dir)
    assert_same_rows(df, duck, statement)
