"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree in most of their eight bytes: with at most two differing
bits, at least six bytes are equal at the same position.  The inverted index is keyed by positional
bytes, as many at once as any close pair must share.  A pair meets in a list only when its count of
shared positional bytes reaches that minimum, so pairs below it are never formed.  The bytes that a
list leaves open bound its length, and each pair that meets is verified by its differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import stored
from tickvault.llm.components import components

SHINGLE = 3
DISTANCE = 2
SEED = 42
#: Lists up to this length are compared pair by pair, longer ones by looking up each possible partner.
SHORT = 256


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash of a text's word shingles, ASCII case ignored; 0 without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    last = ends[shingle - 1 :].tolist() or [len(joined)]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], dtype="<u8")
    set_in = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of each text as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _close(prints: np.ndarray, distance: int, open_bits: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one list's fingerprints, given as rows of equally long lists, within the distance."""
    if prints.shape[1] <= SHORT:
        i, j = np.triu_indices(prints.shape[1], 1)
        a, b = prints[:, i].ravel(), prints[:, j].ravel()
        near = np.bitwise_count(a ^ b) <= distance
        return a[near], b[near]
    found = []
    for row in prints:
        row = np.sort(row)
        for n in range(1, distance + 1):
            for bits in combinations(open_bits, n):
                other = row ^ np.uint64(sum(1 << b for b in bits))
                at = np.searchsorted(row, other).clip(max=len(row) - 1)
                near = (row[at] == other) & (row < other)
                found.append((row[near], other[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct fingerprints ``print`` that differ in 1 to ``distance`` bits."""
    shared = 8 - distance  # bytes that a close pair must have in common
    kept = [c for c in combinations(range(8), shared)]
    masks = [int(np.array(sum(255 << 8 * b for b in c), dtype="u8").view("i8")) for c in kept]
    index = prints.select("print", F.posexplode(F.array(*map(F.lit, masks))).alias("bytes", "mask"))
    index = index.groupBy("bytes", F.col("print").bitwiseAND(F.col("mask")).alias("value"))
    lists = index.agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [batch["prints"].map(len)] + [batch["bytes"]] * bool((batch["prints"].map(len) > SHORT).any())
            for _, same in batch.groupby(keys):
                free = [8 * b + i for b in range(8) if b not in kept[same["bytes"].iloc[0]] for i in range(8)]
                a, b = _close(np.stack(same["prints"].tolist()).astype("<i8").view("<u8"), distance, free)
                yield pd.DataFrame({"a": a.view("<i8"), "b": b.view("<i8")})

    return lists.select("bytes", "prints").mapInPandas(verified, "a long, b long")


def roots(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``print`` and the ``root`` of its component, for fingerprints that have a close partner."""
    found = components(links(prints.select("print").distinct(), distance))
    return found.select(F.col("id").alias("print"), "root")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE
) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest id reachable over close fingerprints.

    Texts without words have fingerprint 0 and are linked like any other.  A component whose ids are
    all null has a null ``component_id``.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("print")), "prints")
    first = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    rooted = first.join(roots(rows, distance), "print", "left").withColumn("root", F.coalesce("root", "print"))
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(ids, "root").select("print", "component_id")
    return rows.join(named, "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE
) -> DataFrame:
    """Keep one document of each component, the one with the smallest id (null ids last), with all its columns.

    Of rows that share both id and text one is kept.
    """
    key, digest = F.col(doc_id), F.xxhash64(text)
    rows = docs.select(key.alias("_id"), digest.alias("_text"), fingerprint(F.col(text), shingle).alias("print"))
    rows = stored(rows, "prints")
    order = F.struct(F.col("_id").isNull().alias("missing"), "_id", "_text")
    first = rows.groupBy("print").agg(F.min(order).alias("first"))
    rooted = first.join(roots(rows, distance), "print", "left")
    kept = rooted.groupBy(F.coalesce("root", "print").alias("root")).agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first._id").alias("_id"), F.col("first._text").alias("_text"))
    whole = docs.select(F.struct("*").alias("_row"), key.alias("_id2"), digest.alias("_text2"))
    same = F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_text") == F.col("_text2"))
    return whole.join(kept, same).dropDuplicates(["_id2", "_text2"]).select("_row.*")
