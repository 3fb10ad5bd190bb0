"""Products added to running analytics."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import rows_of_spark
from tickvault.functions.rules import UNIVERSE
from tickvault.operators import metrics, quality
from tickvault.sources import tables
from tickvault.streaming import universe

NEW = "ZENK-USD"


def _same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def _files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}


def test_added_product_is_backfilled_beside_the_others(spark, sf_dir, tmp_path):
    landing, root = f"{tmp_path}/landing", f"{tmp_path}/analytics"
    book = tables.book_levels(spark, sf_dir)
    late = F.crc32(F.concat_ws("|", "price", "size")) % 2 == 1  # most windows have rows in both halves
    late = F.coalesce(late, F.lit(False))
    book.where(~late).write.parquet(landing)
    assert universe.add_products(spark, root) == list(UNIVERSE)
    universe.run(spark, landing, root)
    before = _files(f"{root}/cohort-0")

    assert universe.add_products(spark, root, [NEW, "BTC-USD"]) == [NEW]
    assert universe.read_gold_30s(spark, root).where(F.col("symbol") == NEW).count() == 0
    universe.run(spark, landing, root)
    tables_of = lambda files: {f: at for f, at in files.items() if "_checkpoints" not in f}
    assert tables_of(_files(f"{root}/cohort-0")) == tables_of(before)

    book.where(late).write.mode("append").parquet(landing)
    universe.run(spark, landing, root)
    silver = quality.silver_orderbook(book, [*UNIVERSE, NEW])
    assert silver.where(F.col("symbol") == NEW).count() > 0
    _same(universe.read_silver(spark, root), silver)
    _same(universe.read_gold_30s(spark, root), metrics.window_metrics(silver))
    _same(universe.read_daily(spark, root), metrics.daily_metrics(silver))

    stored = _files(root)
    assert universe.add_products(spark, root, [NEW]) == []
    assert _files(root) == stored
