"""Ranked lexical search against a plain ranking of all documents."""

import math
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tickvault.llm import lexical
from tickvault.llm.terms import terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain(docs, items, k):
    """Every document scored for every item, one by one."""
    small = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    counts = {doc: Counter(TERM.findall(small(text))) for doc, text in docs if doc is not None}
    counts = {doc: found for doc, found in counts.items() if found}
    length, df = sum(sum(c.values()) for c in counts.values()), Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = {}
        for doc, found in counts.items():
            m = 75 + 25 * sum(found.values()) * len(counts) // length
            scores[doc] = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 12 * m))
                for t in TERM.findall(small(text)) if found[t]
            )
        order = sorted((-score, doc) for doc, score in scores.items() if score)[:k]
        out += [(item, n, doc, -score) for n, (score, doc) in enumerate(order, 1)]
    return sorted(out)


def answered(spark, docs, items, k):
    found = lexical.search(spark.createDataFrame(docs, "doc_id long, text string, score string"), spark.createDataFrame(items, "item_id long, text string"), k)
    return sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect()))


def test_equals_plain_ranking(spark):
    words = "Alpha beta-GAMMA delta épée 42 the the the of".split()
    docs = [(n, " ".join(words[(n * i) % 9] for i in range(n % 13)), "x") for n in range(300)]
    docs += [(500, None, None), (501, "", "x"), (502, "... !", "x"), (None, "alpha", "x"), (503, "alpha " * 50_000 + "épée", "x")]
    items = [(1, "alpha beta gamma"), (2, "The the OF épée 42"), (3, "unheard of"), (4, None), (5, "?"), (1, "alpha beta gamma")]
    want = plain([d[:2] for d in docs], [(i, t) for i, t in items[:5]], 7)
    assert answered(spark, docs, items, 7) == want
    assert {row[0] for row in want} == {1, 2, 3}


def test_queries_taken_in_turns_give_the_same(spark, monkeypatch):
    docs = [(n, f"a{n % 3} b{n % 5} c{n % 7}", "x") for n in range(60)]
    items = [(n, f"a{n % 3} c{n % 7} c1") for n in range(9)]
    whole = answered(spark, docs, items, 4)
    monkeypatch.setattr(lexical, "QUERY_BYTES", 40)
    assert answered(spark, docs, items, 4) == whole


def test_empty_tables(spark):
    assert answered(spark, [], [(1, "a")], 3) == []
    assert answered(spark, [(1, "a", "x")], [], 3) == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 5), max_size=8), min_size=1, max_size=40), st.lists(st.integers(0, 5), min_size=1, max_size=6), st.integers(1, 4))
def test_skipping_loses_no_document(docs, query, k):
    """One batch searched with its bounds has the same best scores as one searched in full."""
    import numpy as np
    import pandas as pd

    rows = [Counter(d) for d in docs]
    as_ints = lambda values: np.fromiter(values, np.int32)
    batch = pd.DataFrame({"n": list(map(len, docs)), "terms": [as_ints(c.keys()) for c in rows], "counts": [as_ints(c.values()) for c in rows]})
    weights = np.array([5, 40, 40, 300, 700, 0])
    lists = lexical.Lists(batch, weights, len(docs), sum(map(len, docs)))
    queries = lexical.paired([Counter(query)], weights)
    groups, least = lexical.bounds(0, queries, lexical.tops(lists, queries, k))
    _, scores = lexical.best(lists, queries.counts[0], groups, max(1, least))
    _, every = lexical.best(lists, queries.counts[0], groups, 1)
    assert sorted(scores)[-k:] == sorted(every)[-k:]


def test_terms_keep_letters_beyond_ascii():
    assert terms("Ça-VA? É1_b") == ["Ça".encode(), b"va", "É1".encode(), b"b"]
