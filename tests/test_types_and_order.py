"""Declared output types of the metrics, and the dashboards' row order."""

from __future__ import annotations

from tickvault.operators import metrics, quality
from tickvault.plans import orderbook, snapshots
from tickvault.sources import tables

METRIC_TYPES = [
    ("total_buy_notional", "decimal(38,13)"),
    ("total_sell_notional", "decimal(38,13)"),
    ("vwap_buy", "decimal(38,6)"),
    ("vwap_sell", "decimal(38,6)"),
    ("buy_whale_orders", "bigint"),
    ("sell_whale_orders", "bigint"),
    ("buy_intent_percent", "decimal(38,6)"),
]


def test_metric_types(spark, sf_dir):
    silver = quality.silver_orderbook(tables.book_levels(spark, sf_dir))
    assert metrics.window_metrics(silver).dtypes == [
        ("window_start", "timestamp"), ("window_end", "timestamp"), ("symbol", "string"), *METRIC_TYPES]
    assert metrics.daily_metrics(silver).dtypes == [("transaction_date", "date"), ("symbol", "string"), *METRIC_TYPES]
    assert dict(orderbook.market_trend(spark, sf_dir).dtypes)["notional_delta"] == "decimal(38,13)"
    tob = dict(snapshots.top_of_book(spark, sf_dir).dtypes)
    assert (tob["spread"], tob["mid"]) == ("decimal(21,8)", "decimal(22,9)")
    depth = dict(snapshots.book_depth(spark, sf_dir).dtypes)
    assert (depth["level_rank"], depth["cum_size"], depth["cum_notional"]) == ("int", "decimal(30,8)", "decimal(38,13)")


def test_dashboards_are_ordered_by_window_then_symbol(spark, sf_dir):
    for df in (orderbook.recent_windows(spark, sf_dir), orderbook.dashboard_refresh(spark, sf_dir)):
        keys = [(r.window_start, r.symbol) for r in df.collect()]
        assert keys and keys == sorted(keys)
    one = [r.window_start for r in orderbook.symbol_dashboard(spark, sf_dir).collect()]
    assert one == sorted(one)
