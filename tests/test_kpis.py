"""A KPI added to running gold tables."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from compare import rows_of_spark
from tickvault.operators import metrics, quality, serving
from tickvault.sources import tables
from tickvault.streaming import kpis

AS_OF = "2026-03-04 12:00:00"


def _same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def test_history_is_filled_in_and_served_values_stay(spark, sf_dir, tmp_path):
    silver = quality.silver_orderbook(tables.book_levels(spark, sf_dir))
    silver = silver.withColumn("total_orders", F.when(F.col("price") % 2 < 1, F.col("total_orders")))  # some unknown
    first, second = silver.randomSplit([0.5, 0.5], seed=7)
    source, root, added = f"{tmp_path}/silver", f"{tmp_path}/gold", [kpis.ORDER_BALANCE]
    first.write.parquet(source)
    kpis.run(spark, source, root)
    served = {f: os.path.getmtime(f) for t in kpis.GOLD for f in glob.glob(f"{root}/{t}/**/*.parquet", recursive=True)}
    for _ in range(2):  # adding it again changes nothing
        kpis.run(spark, source, root, added)
        assert served and all(os.path.getmtime(f) == at for f, at in served.items())
        assert kpis.read(spark, root, "gold_30s", added).agg(F.sum("buy_orders")).first() == (
            first.where("side = 'buy' and book_time is not null").agg(F.sum("total_orders")).first())
    second.write.mode("append").parquet(source)
    kpis.run(spark, source, root, added)

    silver.createOrReplaceTempView("all_silver")
    for table, day, time in (("gold_30s", "window_start", "window(book_time, '30 seconds').start"), ("gold_daily", "transaction_date", "transaction_date")):
        found = kpis.read(spark, root, table, added)
        plain = metrics.window_metrics(silver) if table == "gold_30s" else metrics.daily_metrics(silver)
        _same(found.select(plain.columns), plain)
        _same(found.select(day, "symbol", "buy_orders", "sell_orders", "buy_order_percent"), spark.sql(
            f"with t as (select {time} as day, symbol, sum(total_orders) filter (where side = 'buy') as b, "
            f"sum(total_orders) filter (where side = 'sell') as s from all_silver {'where book_time is not null' if table == 'gold_30s' else ''} group by all) "
            "select day, symbol, b, s, try_divide(double(b), b + s) * 100 from t"))
    extended = kpis.read(spark, root, "gold_30s", added)
    _same(serving.dashboard(extended, AS_OF), serving.dashboard(metrics.window_metrics(silver), AS_OF))
