"""Repeated passages against a brute-force search, byte by byte."""

import random
from collections import Counter

import pytest
from tickvault.llm import repeats
from tickvault.llm.common import KEY, text_key


def texts():
    """Made-up texts that share passages around the least length, with copies, edits and runs of one character."""
    rng = random.Random(11)
    prose = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    passages = [prose(n) for n in (190, 199, 200, 230, 700)]
    out = [None, "", "short", "x" * 199, "x" * 200, "y" * 201, "z" * 900, prose(150) * 3]
    for i in range(90):
        parts = [prose(rng.randrange(0, 300))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            cut = rng.randrange(40)
            parts += [passage[cut:] if rng.random() < 0.3 else passage, prose(rng.randrange(0, 250))]
        out.append("".join(parts))
    long = prose(3000)
    out += [long, long, long[:1500] + "#" + long[1500:], long[:1000] + long[1100:]]
    return out


def brute(rows):
    data = [(t or "").encode() for t in rows]
    count = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = {b for i in range(len(d) - 199) if count[d[i : i + 200]] > 1 for b in range(i, i + 200)}
        out.append(bytes(c for i, c in enumerate(d) if i not in gone))
    return out


@pytest.mark.parametrize("group", [repeats.GROUP, 2])
def test_exactly_the_repeated_bytes_go(spark, monkeypatch, group):
    """With small and with large groups of equal anchors."""
    monkeypatch.setattr(repeats, "GROUP", group)
    rows = texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    got = df.select("*", *text_key(df.text)).join(repeats.repeated(df), KEY, "left").collect()
    want = brute(rows)
    for r in got:
        data = (r.text or "").encode()
        assert repeats.without(data, repeats.runs(r.spans)) == want[r.doc_id], r.doc_id


def test_same_rows_and_columns(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string, text_hash string")
    got = repeats.remove_repeats(df)
    assert got.columns == df.columns
    kept = {r.doc_id: r.text for r in got.collect()}
    assert kept == {i: None if t is None else b.decode(errors="ignore") for (i, t, *_), b in zip(rows, brute(t for _, t, *_ in rows))}
    assert repeats.remove_repeats(df.limit(0)).collect() == []


def test_anchors_of_chunks(monkeypatch):
    """Every stretch has one anchor, also where a text is read in chunks."""
    monkeypatch.setattr(repeats, "CHUNK", 300)
    data = random.Random(1).randbytes(2000)
    found = list(repeats.anchors(data))
    assert [s for first, _, last, _ in found for s in range(first, last + 1)] == list(range(1801))
    assert all(last <= at <= first + 152 for first, at, last, _ in found)
