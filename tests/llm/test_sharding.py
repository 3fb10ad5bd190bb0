"""Sharding: balance, stable slots, and edits that move few slots."""

import random

import pytest
from pyspark.sql import functions as F
from tickvault.llm import sharding
from tickvault.llm.common import ranked


def loads(sizes, chosen, shards):
    out = [0] * shards
    for slot, size in sizes.items():
        out[chosen[slot]] += size
    return out


def test_balance_and_growth():
    rng = random.Random(4)
    sizes = {slot: rng.randrange(1, 5000) for slot in range(0, sharding.SLOTS, 2)}
    first = sharding.assign(sizes, 40)
    before = loads(sizes, first, 40)
    assert max(before) - min(before) < 0.001 * sum(before)
    grown = sharding.assign(sizes, 41, first)
    after = loads(sizes, grown, 41)
    assert max(after) - min(after) < 0.01 * sum(after)
    moved = sum(sizes.get(s, 0) for s in range(sharding.SLOTS) if first[s] != grown[s])
    assert moved < 0.06 * sum(before)
    assert set(sharding.assign({}, 3)) == {0, 1, 2}


def test_stored_versions(spark, tmp_path):
    path = str(tmp_path / "map")
    sharding.save_map(spark, [0, 1, 0], path, 1)
    sharding.save_map(spark, [0, 1, 2], path, 2)
    assert sorted(map(tuple, sharding.load_map(spark, path).collect())) == [(0, 0), (1, 1), (2, 2)]
    assert sorted(map(tuple, sharding.load_map(spark, path, 1).collect())) == [(0, 0), (1, 1), (2, 0)]
    with pytest.raises(Exception, match="already exists"):
        sharding.save_map(spark, [0], path, 2)


def test_places_are_gapless(spark):
    rows = [(i if i % 7 else None, i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, shard int").withColumn("slot", sharding.slot_of(F.col("id"), slots=16))
    got = ranked(df, "shard", "slot", [F.col("id")], "place").collect()
    for shard in range(3):
        places = sorted(r.place for r in got if r.shard == shard)
        assert places == list(range(len(places)))
