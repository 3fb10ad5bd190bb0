"""Sharding by a fixed number of virtual slots and a stored map from slots to shards.

A row's slot depends on its key alone, so it never changes.  Shards are lists of slots: the map is
planned from the bytes in each slot, stored under a version, and edited when shards are added or
have drifted apart.  Only the rows of the slots that an edit names have to move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of every table; fixed for its life, and the most rows that planning brings to the driver.
SLOTS = 8192


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a row, from its keys; add a second key where the first may be null."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_bytes(rows: DataFrame, slot: str, size: str) -> dict[int, int]:
    """Bytes in each slot that has rows."""
    return {r[0]: r[1] or 0 for r in rows.groupBy(slot).agg(F.sum(size)).collect()}


def assign(sizes: dict[int, int], shards: int, current: list[int] | None = None, slots: int = SLOTS) -> list[int]:
    """The shard of each slot, with nearly equal bytes in all shards.

    With a ``current`` map, slots stay where they are unless their shard is gone or holds more than
    an equal share.  The largest slots are placed first, each in the shard with the fewest bytes.
    """
    share = sum(sizes.values()) / shards
    chosen, load = [-1] * slots, [0] * shards
    order = sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s))
    for slot in order if current else ():
        shard, size = current[slot], sizes.get(slot, 0)
        if shard < shards and load[shard] + size <= share:
            chosen[slot] = shard
            load[shard] += size
    heap = [(n, 0, shard) for shard, n in enumerate(load)]  # bytes, then slots, so that empty slots spread as well
    heapq.heapify(heap)
    for slot in order:
        if chosen[slot] < 0:
            n, held, shard = heap[0]
            heapq.heapreplace(heap, (n + sizes.get(slot, 0), held + 1, shard))
            chosen[slot] = shard
    return chosen


def save_map(spark: SparkSession, chosen: list[int], path: str, version: int) -> None:
    """Store a slot-to-shard map as a new version; an existing version is never replaced."""
    shards = F.split(F.lit(",".join(map(str, chosen))), ",")
    table = spark.range(0, len(chosen), 1, 1).select(F.col("id").cast("int").alias("slot"), shards[F.col("id").cast("int")].cast("int").alias("shard"))
    table.write.parquet(f"{path.rstrip('/')}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """``slot`` and ``shard`` of a stored map: the given version, or the newest."""
    table = spark.read.schema("slot int, shard int, version int").parquet(path)
    if version is None:
        version = table.agg(F.max("version")).head()[0]
    return table.where(F.col("version") == version).select("slot", "shard")
