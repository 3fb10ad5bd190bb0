"""Packing tokenized documents into sequences of a fixed length.

Documents are cut into full sequences and one remainder.  The histogram of piece lengths, which has
at most one entry per length whatever the corpus size, is packed longest pieces first, each into
the pack that is shortest so far.  That gives a short list of packing patterns with counts.  Pieces
then find their place by joining the patterns on their length and their rank among equal lengths.
"""

from __future__ import annotations

import heapq
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickvault.llm.common import Known, ranked, stored

SEQUENCE = 2048
#: The id that ends every document.
END = 1
#: Words whose ids a worker remembers between texts.
REMEMBERED = 1_500_000
#: Pieces numbered together when they are ranked by length.
BUCKET_ROWS = 50_000

#: ASCII signs that may follow a word, without the apostrophe.
SIGNS = string.punctuation.replace("'", "").encode()

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACES = "length long, first long, after long, many long, sequence long, offset long"


@cache
def words_of(path: str) -> Known:
    """Little-endian ids of each word, with small ASCII letters, by a tokenizer that drops white space and case.

    The tokenizer never joins a letter or digit to a sign other than an apostrophe, so a word with signs
    behind it takes the ids of both."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def ids(word: bytes) -> bytes:
        stem = word.rstrip(SIGNS)
        if 0 < len(stem) < len(word) and stem[-1:].isalnum():
            return known[stem] + known[word[len(stem) :]]
        found = tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in found)

    known = Known(ids)
    return known


def encode(text: str, path: str) -> bytes:
    """A text's ids as unsigned 32-bit little-endian numbers, with the closing id."""
    known = words_of(path)
    if len(known) >= REMEMBERED:
        known.clear()
    return b"".join(map(known.__getitem__, text.encode().lower().split())) + END.to_bytes(4, "little")


def pieces(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", size: int = SEQUENCE) -> DataFrame:
    """Cut every document's ids into pieces of at most ``size``; a null text has only the closing id."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, value in zip(batch["doc_id"], batch["text"]):
                ids = encode(value, path)
                total = len(ids) // 4
                for start in range(0, total, size):
                    part = ids[4 * start : 4 * (start + size)]
                    rows.append((key, start, len(part) // 4, zlib.crc32(part), total))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInPandas(cut, PIECES)


def plan(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (piece lengths, at most ``size`` together) and how often each is used.

    Every length adds at most two patterns, so the list is bounded by the sequence length.
    """
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    totals: list[int] = []  # a heap of the totals in ``packs``
    for length in sorted(histogram, reverse=True):
        left, grown = histogram[length], []
        while left:
            while totals and not packs[totals[0]]:
                heapq.heappop(totals)
            if not totals or totals[0] + length > size:
                fits = size // length  # only pieces of this length are left to fill new packs
                if left >= fits:
                    grown.append(((length,) * fits, left // fits))
                if left % fits:
                    grown.append(((length,) * (left % fits), 1))
                break
            pattern, count = packs[totals[0]].pop()
            used = min(left, count)
            if count > used:
                packs[totals[0]].append((pattern, count - used))
            room = (size - totals[0]) // length
            many = min(room, max(1, left // used))  # fill the pack while pieces of this length last
            grown.append((pattern + (length,) * many, used))
            left -= used * many
        for pattern, count in grown:
            packs[sum(pattern)].append((pattern, count))
            heapq.heappush(totals, sum(pattern))
    return [x for group in packs.values() for x in group]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For ranges of ranks among pieces of one length: how many lie side by side in a sequence, the
    first of their sequences and their offset in it."""
    rank: dict[int, int] = defaultdict(int)
    out, sequence = [], 0
    for pattern, count in patterns:
        offset = 0
        for length, same in groupby(pattern):
            many = len(list(same))
            out.append((length, rank[length], rank[length] + count * many, many, sequence, offset))
            rank[length] += count * many
            offset += length * many
        sequence += count
    return out


def pack(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", size: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document, with the sequence it lies in and its offset there.

    Repeated documents are packed as often as they occur.  An empty table gives no rows.
    """
    cut = stored(pieces(docs, path, doc_id, text, size), "pieces")
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    spark = docs.sparkSession
    found = spark.createDataFrame(places(plan(counts, size)), PLACES)
    buckets = 1 + sum(counts.values()) // BUCKET_ROWS
    spread = cut.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    order = [F.col("doc_id"), F.col("start"), F.col("ids_crc32")]
    rows = ranked(spread, "length", "bucket", order, "rank").join(F.broadcast(found), "length")
    nth = F.col("rank") - F.col("first")
    return rows.where("rank >= first and rank < after").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.floor(nth / F.col("many"))).alias("sequence_id"), (F.col("offset") + nth % F.col("many") * F.col("length")).alias("offset"),
    )
