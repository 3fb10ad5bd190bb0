"""Nearest neighbours against brute force: recall, exact scores, ties and odd vectors."""

import numpy as np
import pytest
from tickvault.llm import neighbours

FORM = "vec_id long, embedding array<float>"


def brute(vectors, query, k=5):
    q = vectors[query].astype(float)
    scored = []
    for i, v in vectors.items():
        if i != query:
            v = v.astype(float)
            scored.append((-float(q @ v / np.linalg.norm(q) / np.linalg.norm(v)), i))
    return sorted(scored)[:k]


def test_recall_and_scores(spark):
    rng = np.random.default_rng(5)
    middles = rng.standard_normal((20, 64))
    vectors = {i: (middles[i % 20] + 0.8 * rng.standard_normal(64)).astype(np.float32) for i in range(3000)}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], FORM)
    got = neighbours.nearest(df, df.where("vec_id % 50 = 0")).collect()
    hits = 0
    for query in range(0, 3000, 50):
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        want = brute(vectors, query)
        hits += len({i for _, i, _ in mine} & {i for _, i in want})
        for _, i, score in mine:
            a, b = vectors[query].astype(float), vectors[i].astype(float)
            assert score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), rel=1e-12, abs=1e-14)
    assert hits / 300 >= 0.9


def test_ties_and_vectors_without_direction(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.5, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [None, 1.0])]
    rows += [(6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [0.0, 1.0]), (50, [0.0, 0.0]), (None, [1.0, 0.0]), (9, [])]
    df = spark.createDataFrame(rows, FORM)
    got = neighbours.nearest(df, df.where("vec_id % 50 = 0")).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"])] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 8, 0.0)]
    assert neighbours.nearest(df.limit(0), df).collect() == []


def test_groups_are_bounded_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    rows = spark.range(1000).selectExpr("id as vec_id", "array(1d) as v", "0 as list")
    asked, index = neighbours.dealt(rows, rows, 1000)
    group = ["list", "part", "block"]
    for side in (asked, index):
        assert max(r["count"] for r in side.groupBy(group).count().collect()) < 200
    met = asked.select(*group, "vec_id").join(index.select(*group, index.vec_id.alias("other")), group)
    assert met.count() == met.select("vec_id", "other").distinct().count() == 1000 * 1000
