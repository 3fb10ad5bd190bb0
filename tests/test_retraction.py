"""Rows with impossible prices taken back out of the stored tables."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from tickvault.operators import metrics, quality
from tickvault.plans import orderbook, retraction
from tickvault.sources import schemas, tables


def _same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


@pytest.fixture
def paths(tmp_path):
    return {name: f"{tmp_path}/{name}" for name in ("silver", "quarantine", "gold_30s", "gold_daily")}


def _store(levels, paths):
    retraction.store(levels, paths["silver"], paths["gold_30s"], paths["gold_daily"])


def test_matches_sql_statement(spark, sf_dir, duck):
    found = retraction.retract_price_warnings(spark, sf_dir)
    assert assert_same_rows(found, duck, retraction.RETRACT_PRICE_WARNINGS_SQL) > 0


def test_only_touched_partitions_are_rewritten(spark, data_root, paths):
    levels = tables.book_levels(spark, f"{data_root}/sf0.01")
    warned = quality.price_band_warnings(levels)
    one_day = warned.agg(F.min("transaction_date")).first()[0]
    levels = levels.join(warned.where(F.col("transaction_date") != one_day).drop("rule"), schemas.columns(schemas.BOOK_LEVELS), "left_anti")
    warned = quality.price_band_warnings(levels)
    touched = {f"transaction_date={r[0]}/symbol={r[1]}" for r in warned.select("transaction_date", "symbol").distinct().collect()}
    assert touched
    _store(levels, paths)
    files = {f: os.path.getmtime(f) for t in ("silver", "gold_daily") for f in glob.glob(f"{paths[t]}/*/*/*.parquet")}

    for _ in range(2):  # a second run changes nothing
        retraction.retract(spark, **paths, name="review")
        kept = {f for f, at in files.items() if os.path.exists(f) and os.path.getmtime(f) == at}
        assert {"/".join(f.split("/")[-3:-1]) for f in set(files) - kept} == touched
        _same(retraction.read_retracted(spark, paths["quarantine"]).drop("retraction"), warned)
        silver = tables.read_table(spark, paths["silver"], schemas.SILVER_ORDERBOOK)
        assert quality.price_band_warnings(silver).count() == 0
        assert silver.count() == quality.silver_orderbook(levels).count() - warned.count()
        _same(orderbook.read_gold_daily(spark, paths["gold_daily"]), metrics.daily_metrics(silver))
        _same(retraction.read_gold_30s(spark, paths["gold_30s"]).drop("restated"), metrics.window_metrics(silver))


def test_partitions_can_lose_all_rows_or_none(spark, sf_dir, paths):
    levels = tables.book_levels(spark, sf_dir)
    impossible = F.when(F.col("symbol") == "BTC-USD", F.lit(1)).otherwise(F.col("price")).cast("decimal(20,8)")
    _store(levels.withColumn("price", impossible), paths)
    for name in ("first", "second"):
        retraction.retract(spark, **paths, name=name)
        for table in ("silver", "gold_30s", "gold_daily"):
            symbols = spark.read.schema("symbol string").parquet(paths[table])
            assert symbols.where("symbol = 'BTC-USD'").count() == 0
            assert symbols.where("symbol = 'ETH-USD'").count() > 0
    assert {r[0] for r in retraction.read_retracted(spark, paths["quarantine"]).select("retraction").distinct().collect()} == {"first"}
