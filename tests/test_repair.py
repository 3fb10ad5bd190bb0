"""Outages of the landed order book filled from captured responses."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from tickvault.operators import metrics, quality
from tickvault.plans import orderbook, repair
from tickvault.sources import schemas, tables


def _same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


@pytest.fixture
def paths(tmp_path):
    return [f"{tmp_path}/{name}" for name in ("landing", "gold_30s", "gold_daily")]


def test_matches_sql_statement(spark, sf_dir, duck):
    assert_same_rows(repair.fill_outages_from_captures(spark, sf_dir), duck, repair.FILL_OUTAGES_FROM_CAPTURES_SQL)


def test_recovered_rows_reach_landing_and_daily_metrics_once(spark, sf_dir, paths):
    levels, responses = tables.book_levels(spark, sf_dir), tables.book_responses(spark, sf_dir)
    repair.land_polled(levels, *paths)
    files = {f: os.path.getmtime(f) for f in glob.glob(f"{paths[0]}/**/*.parquet", recursive=True)}
    repair.fill_outages(responses, *paths, name="first")
    landed = tables.read_table(spark, paths[0], schemas.BOOK_LEVELS)
    added = landed.count() - levels.count()
    assert added > 0
    assert all(os.path.getmtime(f) == at for f, at in files.items())
    recovered = repair.read_gold_30s(spark, paths[1]).where("recovered")
    assert recovered.count() > 0
    _same(orderbook.read_gold_daily(spark, paths[2]), metrics.daily_metrics(quality.silver_orderbook(landed)))
    before = rows_of_spark(repair.read_gold_30s(spark, paths[1]))
    for name in ("first", "second"):  # the same repair again, and another one with the same captures
        repair.fill_outages(responses, *paths, name=name)
        assert tables.read_table(spark, paths[0], schemas.BOOK_LEVELS).count() == levels.count() + added
        assert sorted(rows_of_spark(repair.read_gold_30s(spark, paths[1])), key=repr) == sorted(before, key=repr)


def test_either_side_may_be_empty(spark, sf_dir, paths):
    levels, responses = tables.book_levels(spark, sf_dir), tables.book_responses(spark, sf_dir)
    repair.land_polled(levels.limit(0), *paths)
    repair.fill_outages(responses.limit(0), *paths, name="none")
    assert repair.read_gold_30s(spark, paths[1]).count() == 0
    repair.fill_outages(responses, *paths, name="all")
    found = repair.read_gold_30s(spark, paths[1])
    assert found.count() > 0 and found.where("not recovered").count() == 0


def test_a_window_with_bad_rows_only_is_missing(spark, sf_dir, paths):
    levels, responses = tables.book_levels(spark, sf_dir), tables.book_responses(spark, sf_dir)
    repair.land_polled(levels.withColumn("size", F.lit(0).cast("decimal(20,8)")), *paths)
    repair.fill_outages(responses, *paths, name="all")
    found = repair.read_gold_30s(spark, paths[1])
    assert found.count() > 0 and found.where("not recovered").count() == 0
