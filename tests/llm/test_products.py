"""Largest inner products against all products."""

import math

import numpy as np

from tickvault.llm import products


def plain(rows, k):
    """Every product of every tenth vector."""
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for query, q in good:
        if query % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in good if i != query and len(v) == len(q))
            out += [(query, n, i, -score) for n, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def answered(spark, rows, k):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return sorted(map(tuple, products.largest(table, table.where("vec_id % 10 = 0"), k).collect()))


def vectors(n, width, seed=1):
    return np.random.default_rng(seed).normal(size=(n, width)).round(2).tolist()


def test_equals_all_products(spark):
    rows = list(enumerate(vectors(400, 6)))
    rows += [(1000 + i, rows[3][1]) for i in range(50)]  # copies tie
    rows += [(2000, None), (2001, []), (2010, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2020, [float("nan")] * 6), (2030, [float("inf")] * 6), (None, rows[0][1])]
    rows += [(3000, [0.0] * 6), (3010, [1.0, 2.0]), (3011, [-1.0, 0.5])]
    assert answered(spark, rows, 5) == plain(rows, 5)


def test_fewer_vectors_than_asked_for(spark):
    rows = [(0, [1.0, -1.0]), (1, [-1.0, 0.0]), (2, [-2.0, 0.0])]
    assert answered(spark, rows, 5) == [(0, 1, 1, -65536), (0, 2, 2, -131072)]
    assert answered(spark, [], 5) == []


def test_large_components_stay_exact(spark):
    rows = [(i, [x * 100_000 for x in v]) for i, v in enumerate(vectors(60, 4, seed=2))]
    assert answered(spark, rows, 3) == plain(rows, 3)


def test_queries_in_blocks_give_the_same(spark, monkeypatch):
    rows = list(enumerate(vectors(200, 5, seed=3)))
    monkeypatch.setattr(products, "BLOCK", 6)
    assert answered(spark, rows, 4) == plain(rows, 4)
