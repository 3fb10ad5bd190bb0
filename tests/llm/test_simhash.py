"""SimHash near-duplicates against a direct computation over small tables."""

import random

import numpy as np
import pytest
import xxhash
from tickvault.llm import simhash
from tickvault.llm.components import components


def plain_print(text):
    words = text.encode().lower().split() if text else []
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    group = {i: {i} for i in prints}
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    return {i: min(g) for i, g in group.items()}


# Made-up texts: a long one with changed words, short ones, repeats, nulls and odd white space.
def texts():
    rng = random.Random(3)
    words = [f"w{rng.randrange(60)}" for _ in range(400)]
    out = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "ONE", 5: "one two", 6: "é É x y z", 7: "a b c d"}
    for i in range(8, 60):
        changed = list(words)
        for _ in range(i % 4):
            changed[rng.randrange(400)] = "new"
        out[i] = " ".join(changed[: 400 - i % 3])
    return out


def test_fingerprints_and_groups(spark):
    rows = texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id long, text string, print string")
    got = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    want = {i: plain_print(t) for i, t in rows.items()}
    assert {i: r.print % 2**64 for i, r in got.items()} == want
    assert {i: r.component_id for i, r in got.items()} == plain_components(want)
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_components(want).values()))


def test_null_ids_and_repeated_rows(spark):
    df = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (5, "x y z"), (5, "x y z")], "doc_id long, text string")
    assert sorted(simhash.drop_near_duplicates(df).collect(), key=str) == [(5, "x y z"), (None, "a b c")]
    assert simhash.near_duplicates(df.limit(0)).collect() == []


@pytest.mark.parametrize("short", [simhash.SHORT, 2])
def test_close_pairs_of_a_dense_group(short, monkeypatch):
    """Short lists are compared pair by pair, long ones by lookup, with the same result."""
    monkeypatch.setattr(simhash, "SHORT", short)
    rng = np.random.default_rng(1)
    row = np.unique(rng.integers(0, 1 << 16, 2000, dtype=np.uint64))[:120]
    a, b = simhash._close(row[None, :], 2, list(range(16)))
    want = {(x, y) for x in row.tolist() for y in row.tolist() if x < y and (x ^ y).bit_count() <= 2}
    assert {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())} == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 40)] + [(900, 901), (901, 900)]
    got = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(8, 40)} | {901: 900}
