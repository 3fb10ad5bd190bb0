"""Importance resampling against a plain computation, and the sort beneath it."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tickvault.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(docs, target, percent, longest, buckets):
    """Features listed one by one, and all scores sorted at once."""

    def found(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    all_docs = Counter(b for _, text in docs for b in found(text)[1])
    wanted = Counter(b for text in target for b in found(text)[1])
    s, t = all_docs.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((all_docs[b] + 1) * (t + buckets))))
    rows = []
    for doc, text in docs:
        n, features = found(text)
        weight = sum(map(gain, features))
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        score = None if doc is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc, len(features), weight, score, None, n])
    able = sorted((r for r in rows if r[5] >= 20 and r[0] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_equals_plain_computation(spark):
    rng = random.Random(5)
    words = ["Red", "green", "BLUE", "éclair", "x9", "the", "of"]
    docs = [(i * 10**7 - 10**9, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(300)]
    docs += [(1, None), (2, ""), (3, "?!"), (None, "red " * 30), (4, "green " * 40_000)]
    target = ["red red éclair", None, "x9 of"]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 2):
        found = resampling.resample(table, aims, 30, 7, longest=longest, buckets=50)
        assert sorted(map(tuple, found.collect()), key=str) == plain(docs, target, 30, longest, 50)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none, 10, 1).collect() == []
    one = spark.createDataFrame([(1, "a " * 20)], "doc_id long, text string")
    assert [r["rank"] for r in resampling.resample(one, none, 100, 1).collect()] == [1]


def test_radix_ranks_are_those_of_a_sort(spark, monkeypatch):
    monkeypatch.setattr(resampling, "DIGIT_BITS", 3)
    monkeypatch.setattr(resampling, "BLOCK_BITS", 2)
    rng = random.Random(3)
    pairs = [(rng.choice([-9, 0, 7, 7, 7, 500]), rng.randrange(-40, 40)) for _ in range(200)]
    table = spark.createDataFrame(pairs, "a long, b long").repartition(5)
    ranked = resampling.radix_ranked(table, [F.col("a"), F.col("b")], "rank").orderBy("rank").collect()
    assert [(r["a"], r["b"]) for r in ranked] == sorted(pairs)
    assert [r["rank"] for r in ranked] == list(range(1, 201))


def test_equal_keys_are_numbered_too(spark):
    table = spark.createDataFrame([(5,)] * 9, "a long")
    assert sorted(r["rank"] for r in resampling.radix_ranked(table, [F.col("a")], "rank").collect()) == list(range(1, 10))
