"""Exact search for the largest inner products of integer vectors, in three phases under one threshold.

A product is the sum of the products over a few groups of columns, so every group ranks the candidates
in a list of its own.

1. Every task gathers the best entries of its lists for each query and adds up their whole products.
2. The ``k``-th best product gathered anywhere is a safe cutoff.  It is broadcast, and every task collects
   the candidates that reach an equal share of it in at least one list; all others must stay below it.
3. The products of what was collected are resolved exactly, and those that reach the cutoff are ranked.

Queries are taken in blocks of a fixed size, each against all vectors where they lie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.common import stored

#: Queries that every task gets at once, about.
BLOCK = 8192
#: Queries multiplied with a batch of vectors at once.
ROWS = 128
#: Groups of columns.
GROUPS = 4
#: Largest component by size, so that products fit 64 bits.
LARGEST = 2**26


def scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for vectors that hold a null or a component out of range."""
    v = F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    sound = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(scale * x.cast("double")) > LARGEST))
    return F.when(sound & (F.size(vector) > 0), v)


def kinds(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest type in which all inner products of two sets of integer vectors are exact."""
    most = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def lists(queries: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """For some queries at a time the products by group of columns, as (group, query, vector)."""
    kind = kinds(queries, vectors)
    columns = np.array_split(np.arange(queries.shape[1]), min(GROUPS, queries.shape[1]))
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    for start in range(0, len(queries), ROWS):
        rows = slice(start, start + ROWS)
        yield rows, np.stack([queries[rows, c] @ vectors[:, c].T for c in columns])


def gathered(own: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best whole products of each query among the best entries of its lists, lowest first."""
    best = np.full((len(queries), k), -np.inf)
    for rows, parts in lists(queries, vectors):
        total = np.where(own[rows, None] == ids, -np.inf, parts.sum(axis=0, dtype=np.float64))
        if len(ids) > k + 1:  # one entry may be the query itself
            top = np.argpartition(parts, -k - 1, axis=2)[:, :, -k - 1 :]
            seen = np.zeros(total.shape, bool)
            np.put_along_axis(seen, np.concatenate(top, axis=1), True, axis=1)
            total[~seen] = -np.inf
        total = np.concatenate([total, np.full((len(total), k), -np.inf)], axis=1)
        best[rows] = np.sort(np.partition(total, -k, axis=1)[:, -k:], axis=1)
    return best


def collected(own: np.ndarray, queries: np.ndarray, cutoff: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple]:
    """Numbers of queries and vectors, and their products, for products that reach the query's cutoff."""
    for rows, parts in lists(queries, vectors):
        reach = (parts >= (cutoff[rows] / len(parts))[:, None]).any(axis=0) & (own[rows, None] != ids)
        q, v = np.nonzero(reach)
        scores = parts[:, q, v].astype(np.int64).sum(axis=0)
        good = scores >= cutoff[rows][q]
        yield q[good] + rows.start, v[good], scores[good]


def _answered(vectors: DataFrame, asked: pd.DataFrame, k: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of what reaches the cutoff, for one block of queries."""
    spark = vectors.sparkSession
    model = spark.sparkContext.broadcast((asked["vec_id"].to_numpy(), np.stack(asked["v"].tolist())))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, queries = model.value
        best = np.full((len(own), k), -np.inf)
        for batch in batches:
            if len(batch):
                found = gathered(own, queries, batch["vec_id"].to_numpy(), np.stack(batch["v"].tolist()), k)
                best = np.sort(np.concatenate([best, found], axis=1), axis=1)[:, -k:]
        q, n = np.nonzero(np.isfinite(best))
        yield pd.DataFrame({"query": q, "score": best[q, n]})

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    gathered_scores = vectors.mapInPandas(gather, "query int, score double")
    kth = gathered_scores.withColumn("n", F.row_number().over(order)).where(F.col("n") == k).select("query", "score").toPandas()
    cutoff = np.full(len(asked), -np.inf)
    cutoff[kth["query"]] = kth["score"] - kth["score"].abs() * 2.0**-50  # so that no rounding lifts it above a whole score
    limits = spark.sparkContext.broadcast(cutoff)

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, queries = model.value
        for batch in batches:
            if len(batch):
                ids = batch["vec_id"].to_numpy()
                for q, v, scores in collected(own, queries, limits.value, ids, np.stack(batch["v"].tolist())):
                    yield pd.DataFrame({"query_id": own[q], "vec_id": ids[v], "score": scores})

    return vectors.mapInPandas(collect, "query_id long, vec_id long, score long")


def largest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's ``k`` largest inner products with other vectors.

    Components are multiplied by ``scale`` and rounded down first.  Ties go to the smaller id.  Vectors
    that are null or empty, or hold a null, a non-finite component or one beyond ``LARGEST``, take no
    part.  Vectors meet only queries with as many components.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("long").alias("vec_id"), scaled(F.col(vector), scale).alias("v"))
        return rows.where("vec_id is not null and v is not null").withColumn("width", F.size("v"))

    rows, wanted = stored(usable(vectors), "vectors"), stored(usable(queries).distinct(), "queries")
    blocks = max(1, math.ceil(wanted.count() / BLOCK))
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    answers = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for width, block in wanted.select("width", "block").distinct().collect():
        asked = wanted.where((F.col("width") == width) & (F.col("block") == block)).select("vec_id", "v").toPandas()
        answers = answers.unionByName(stored(_answered(rows.where(F.col("width") == width), asked, k), "answers"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranks = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranks.select("query_id", "rank", "vec_id", "score")
