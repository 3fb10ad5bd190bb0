"""Approximate nearest neighbours by cosine, scanning few dimensions of most candidates.

Vectors are scaled to length one, rotated at random and grouped into lists around centres.  A query
visits the lists nearest to it.  Inside a list the vectors lie in blocks of columns.  After each
block the distance seen so far, scaled up to all dimensions, is tested against the best distances
found: a random rotation spreads a difference evenly over the dimensions, so a candidate whose
partial distance is already too large is given up with a known, small risk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.common import stored

#: Vectors that the centres are fitted on, at most; every vector is indexed.
SAMPLE = 20_000
#: Lists at most, so that the centres stay small enough for every task.
LISTS = 4096
#: Lists that every query visits at least.
VISITED = 32
#: Vectors, and queries, that one task takes together, about; longer lists and more queries are split.
BLOCK = 4096
#: Dimensions read at a time.
COLUMNS = 16
#: Strictness of the test: candidates beyond (1 + STRICT / sqrt(dimensions read)) times the limit go.
STRICT = 2.1


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``vec_id`` and ``v`` (doubles) of vectors with a direction: no nulls, no non-finite parts, not all zero."""
    v = F.col(vector).cast("array<double>")
    sound = F.size(v) > 0
    sound &= ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(v.isNotNull() & F.col(key).isNotNull() & sound).select(F.col(key).alias("vec_id"), v.alias("v"))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by their largest part first so that nothing overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).standard_normal((dimensions, dimensions)))[0]


def centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of a sample of unit vectors, by k-means on the sphere."""
    rng = np.random.default_rng(7)
    found = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), found)
    return found


def scan(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query its ``k`` (or more, on ties) best rows of one list, by the adaptive scan."""
    dimensions = vectors.shape[1]
    blocks = [(a, min(a + COLUMNS, dimensions)) for a in range(0, dimensions, COLUMNS)]
    columns = [np.ascontiguousarray(vectors[:, a:b]) for a, b in blocks]
    for n, query in enumerate(queries):
        left = np.flatnonzero(ids != own[n])
        if len(left) > 4 * k:
            first = left[:: max(1, len(left) // (4 * k))]  # a few whole distances give the limit to test against
            whole = ((vectors[first] - query) ** 2).sum(axis=1)
            limit = np.partition(whole, k - 1)[k - 1] + 1e-12
            partial = np.zeros(len(left))
            for (a, b), part in zip(blocks, columns):
                partial += ((part[left] - query[a:b]) ** 2).sum(axis=1)
                bound = limit if b == dimensions else limit * b / dimensions * (1 + STRICT / math.sqrt(b)) ** 2
                keep = partial <= bound
                left, partial = left[keep], partial[keep]
            if len(left) > k:
                left = left[partial <= np.partition(partial, k - 1)[k - 1] + 1e-9]
        yield n, left


def dealt(asked: DataFrame, index: DataFrame, queries: int) -> tuple[DataFrame, DataFrame]:
    """Queries and vectors with the ``part`` of the list and the ``block`` of queries that meet in one group.

    Every query meets every vector of its lists once, and neither side of a group grows with the tables.
    """
    parts = index.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    blocks = max(1, math.ceil(queries / BLOCK))
    index = index.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    columns = ["vec_id", "v", "list", "part", "block"]
    return asked.select(columns), index.select(columns)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", probe: float = 0.7
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's ``k`` nearest other vectors found.

    The score is the cosine of the original vectors in double precision; ties go to the smaller id.
    ``probe`` is the share of lists that a query visits, at least ``VISITED`` of them.  Vectors in
    weak clusters need most lists for a recall above 0.9; in strong ones a quarter is enough.
    Vectors that have no direction, or not the most common number of dimensions, take no part.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, key, vector)
    wanted = usable(queries, key, vector)
    sizes = rows.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "d").head()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimensions, total = sizes
    rows, wanted = rows.where(F.size("v") == dimensions), wanted.where(F.size("v") == dimensions)
    drawn = rows.where(F.rand(7) < 1.2 * SAMPLE / total).limit(SAMPLE).select("v").toPandas()["v"] if total > SAMPLE else rows.select("v").toPandas()["v"]
    turn = rotation(dimensions)
    sample = unit(np.stack(drawn.tolist())) @ turn
    lists = centres(sample, min(LISTS, max(1, math.isqrt(total))))
    visited = min(len(lists), max(VISITED, round(probe * len(lists))))
    model = spark.sparkContext.broadcast((turn, lists))

    def assigned(count: int):
        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            turn, lists = model.value
            for batch in batches:
                if len(batch):
                    near = unit(np.stack(batch["v"].tolist())) @ turn @ lists.T
                    top = np.argpartition(-near, count - 1, axis=1)[:, :count]
                    yield batch.assign(lists=list(top.astype(np.int32)))

        return assign

    form = "vec_id long, v array<double>, lists array<int>"
    index = stored(rows.mapInPandas(assigned(1), form).select("vec_id", "v", F.col("lists")[0].alias("list")), "lists")
    asked = wanted.mapInPandas(assigned(visited), form).withColumn("list", F.explode("lists"))
    asked, index = dealt(asked, index, wanted.count())

    def best(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            turn, _ = model.value
            q, v = unit(np.stack(asked["v"].tolist())), unit(np.stack(held["v"].tolist()))
            ids, own = held["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            for n, rows in scan(q @ turn, own, ids, v @ turn, k):
                scores = (v[rows] * q[n]).sum(axis=1)
                for i in np.lexsort((ids[rows], -scores))[:k]:
                    found.append((own[n], ids[rows[i]], scores[i]))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    pairs = asked.groupBy("list", "part", "block").cogroup(index.groupBy("list", "part", "block"))
    found = pairs.applyInPandas(best, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
