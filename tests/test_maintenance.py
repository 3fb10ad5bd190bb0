"""Compaction, full rebuilds and incremental daily refreshes."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from compare import rows_of_spark
from tickvault.operators import metrics, quality
from tickvault.plans import maintenance, orderbook
from tickvault.sources import tables


def _same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def test_compact_keeps_rows_and_writes_one_file_per_partition(spark, sf_dir):
    out = f"{tempfile.mkdtemp(prefix='tickvault-test-')}/book"
    compacted = maintenance.compact_landing(spark, sf_dir, out)
    _same(compacted, tables.book_levels(spark, sf_dir))
    files = glob.glob(f"{out}/transaction_date=*/symbol=*/*.parquet")
    folders = {os.path.dirname(f) for f in files}
    assert len(files) == len(folders)


def test_rebuild_replaces_tables_and_restarts_the_stream(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="tickvault-test-")
    landing = f"{root}/landing"
    tables.book_levels(spark, sf_dir).coalesce(1).write.parquet(landing)
    maintenance.stream_gold_30s(spark, landing, root)
    before = maintenance.gold_30s_stream_paths(spark, root)
    stale = orderbook.gold_daily_metrics(spark, sf_dir, f"{root}/seed")
    stale.withColumn("transaction_date", F.add_months("transaction_date", -12)).write.mode("append").partitionBy(
        "transaction_date", "symbol").parquet(f"{root}/{maintenance.GOLD_DAILY}")
    for _ in range(2):
        daily = maintenance.rebuild_gold_tables(spark, sf_dir, root)
        silver = quality.silver_orderbook(tables.book_levels(spark, sf_dir))
        _same(daily, metrics.daily_metrics(silver))
        _same(orderbook.read_gold_30s(spark, f"{root}/{maintenance.GOLD_30S}"), metrics.window_metrics(silver))
    after = maintenance.gold_30s_stream_paths(spark, root)
    assert after != before
    maintenance.stream_gold_30s(spark, landing, root)
    _same(maintenance.read_stream_gold_30s(spark, root), metrics.window_metrics(silver))


def test_upsert_touches_only_new_dates(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="tickvault-test-")
    book = tables.book_levels(spark, sf_dir)
    first = book.where(F.col("transaction_date") < F.lit(dt.date(2026, 3, 4)))
    second = book.where(F.col("transaction_date") >= F.lit(dt.date(2026, 3, 4)))
    gold = f"{root}/daily"
    maintenance.upsert_daily(spark, first, f"{root}/landing", gold, "first")
    old_files = {f: os.path.getmtime(f) for f in glob.glob(f"{gold}/transaction_date=2026-03-02/*/*.parquet")}
    for _ in range(2):  # as after a failure: the same load once more
        maintenance.upsert_daily(spark, second, f"{root}/landing", gold, "second")
    assert old_files and all(os.path.getmtime(f) == m for f, m in old_files.items())
    _same(maintenance.read_daily(spark, gold), metrics.daily_metrics(quality.silver_orderbook(book)))
