"""Price bands from stored daily summaries, against the ranks of the prices themselves."""

from __future__ import annotations

import glob
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickvault.operators import quality
from tickvault.plans import profiles
from tickvault.sources import tables


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return quality.silver_orderbook(tables.book_levels(spark, f"{data_root}/sf0.1"))


def test_every_period_has_a_band_within_the_rank_error(spark, silver, data_root):
    prices = defaultdict(dict)
    for r in silver.groupBy("symbol", "transaction_date").agg(F.sort_array(F.collect_list("price")).alias("prices")).collect():
        prices[r.symbol][r.transaction_date] = r.prices
    found = profiles.price_bands_any_period(spark, f"{data_root}/sf0.1").collect()
    assert len(found) == sum(len(days) * (len(days) + 1) // 2 for days in prices.values())
    for r in found:
        held = sorted(p for day, some in prices[r.symbol].items() if r.first_date <= day <= r.last_date for p in some)
        n = len(held)
        assert r.rows == n
        for share, bound in ((0.001, r.low_price), (0.999, r.high_price)):
            assert bisect_left(held, bound) <= (share + 0.0005) * n
            assert bisect_right(held, bound) >= (share - 0.0005) * n


def test_a_new_day_leaves_earlier_summaries(spark, silver, tmp_path):
    days = sorted(r[0] for r in silver.select("transaction_date").distinct().collect())
    path = f"{tmp_path}/summaries"
    profiles.store_price_summaries(silver.where(F.col("transaction_date") < days[-1]), path)
    files = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/*/*.parquet")}
    profiles.store_price_summaries(silver.where(F.col("transaction_date") == days[-1]), path)
    assert files and all(os.path.getmtime(f) == at for f, at in files.items())
    bands = profiles.price_bands_any_period(spark, "", path)
    assert bands.agg(F.min("first_date"), F.max("last_date")).first() == (days[0], days[-1])
