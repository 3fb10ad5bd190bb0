"""Physical plans: no Python in the metric paths, one shuffle per gold aggregate,
filters and partition pruning reaching the scans."""

from __future__ import annotations

import re

import pytest

from tickvault.operators import metrics, quality, snapshots
from tickvault.plans import orderbook
from tickvault.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Print scan metadata (pushed filters, read schema) without truncation."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


def test_gold_aggregates_shuffle_once_with_pushed_filters(spark, sf_dir):
    silver = quality.silver_orderbook(tables.book_levels(spark, sf_dir))
    for df in (metrics.window_metrics(silver), metrics.daily_metrics(silver)):
        plan = _plan(df)
        assert _exchanges(plan) == 1
        assert "PushedFilters: [IsNotNull(price), IsNotNull(size), GreaterThan(price" in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_dashboard_lookback_reaches_the_raw_scan(spark, sf_dir):
    plan = _plan(orderbook.vwap_trend(spark, sf_dir))
    assert "GreaterThanOrEqual(book_time,2026-03-03 12:00:00" in plan
    assert "ReadSchema: struct<symbol:string,side:string,price:decimal(20,8),size:decimal(20,8),book_time" in plan


def test_stored_table_reads_prune_and_push(spark, sf_dir):
    refresh = _plan(orderbook.dashboard_refresh(spark, sf_dir))
    assert "GreaterThanOrEqual(window_start,2026-03-03 12:00:00" in refresh
    one = _plan(orderbook.symbol_dashboard(spark, sf_dir))
    assert re.search(r"PartitionFilters: \[isnotnull\(symbol#\d+\), \(symbol#\d+ = BTC-USD\)\]", one)


def test_dashboards_are_served_from_the_stored_table(spark, sf_dir, tmp_path):
    stored = f"{tmp_path}/gold_30s"
    orderbook.gold_30s_metrics(spark, sf_dir, stored)
    for job in (orderbook.recent_windows, orderbook.vwap_trend, orderbook.buy_intent_trend, orderbook.notional_trend,
                orderbook.whale_trend, orderbook.market_trend):
        served = job(spark, sf_dir, gold_path=stored)
        plan = _plan(served)
        assert "book_levels" not in plan and "HashAggregate" not in plan
        assert "GreaterThanOrEqual(window_start,2026-03-03 12:00:00" in plan
        assert served.count() > 0 and served.exceptAll(job(spark, sf_dir)).count() == 0


def test_snapshot_analytics_shuffle_once(spark, sf_dir):
    snaps = snapshots.snapshot_rows(tables.book_levels(spark, sf_dir))
    for df in (snapshots.book_depth(snaps), snapshots.top_of_book(snaps), snapshots.top_n_imbalance(snaps),
               snapshots.liquidity_near_mid(snaps), snapshots.whale_walls(snaps)):
        assert _exchanges(_plan(df)) == 1


def test_universe_filter_prunes_a_partitioned_landing(spark, sf_dir, tmp_path):
    from tickvault.plans import maintenance
    from tickvault.sources import schemas

    path = str(tmp_path / "landing")
    maintenance.compact(tables.book_levels(spark, sf_dir), path)
    silver = quality.silver_orderbook(tables.read_table(spark, path, schemas.BOOK_LEVELS))
    plan = _plan(metrics.daily_metrics(silver))
    assert re.search(r"PartitionFilters: \[[^\]]*symbol#\d+ IN \(BTC-USD,ETH-USD,SOL-USD,ADA-USD,DOGE-USD\)", plan)
