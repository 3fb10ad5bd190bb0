"""Ranked search for words over whole texts, skipping documents by bounds on pairs of terms.

Every document keeps the counts of the terms that occur in the queries.  The index then holds, for each
term, its highest impact on a document's score, and for pairs of a query's terms the highest joint
impact among the documents that hold both.  A document gets no more from two terms than the joint
maximum, or one term's own, which is mostly less than both terms' maxima together.  At query time
these bounds are combined: terms whose bounds together can't reach the score of the ``k``-th best
document so far don't make a document a candidate, and a candidate goes as soon as the rest can't
lift it there.  The index also says which score a query's ``k`` best documents reach at least.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.common import stored
from tickvault.llm.terms import terms

#: UTF-8 bytes of queries answered together, about; more are taken in turns, so that what every task gets stays small.
QUERY_BYTES = 8 << 20
#: Share of a document's length in the damping of its counts, in percent.
LENGTH_SHARE = 25


@dataclass
class Queries:
    """Queries as counts of numbered terms, and the pairs of terms that the index has bounds for."""

    counts: list[dict[int, int]]
    pairs: list[tuple[int, int]]
    #: Each query's terms as numbers of ``pairs``, and terms left without a partner.
    paired: list[list[int]]
    single: list[list[int]]
    weights: np.ndarray


def paired(counts: list[dict[int, int]], weights: np.ndarray) -> Queries:
    """Pair each query's terms with their neighbours by weight."""
    pairs: dict[tuple[int, int], int] = {}
    of_query, left = [], []
    for found in counts:
        order = sorted((t for t in found if weights[t] > 0), key=lambda t: (weights[t] * found[t], t))
        of_query.append([pairs.setdefault((a, b), len(pairs)) for a, b in zip(order[::2], order[1::2])])
        left.append(order[len(order) // 2 * 2 :])
    return Queries(counts, list(pairs), of_query, left, weights)


class Lists:
    """The documents and impacts of every term in a batch of documents."""

    def __init__(self, batch: pd.DataFrame, weights: np.ndarray, documents: int, length: int):
        held = batch["terms"].map(len).to_numpy()
        term = np.concatenate([*batch["terms"], np.zeros(0, np.int32)]).astype(np.int32)
        tf = np.concatenate([*batch["counts"], np.zeros(0, np.int32)]).astype(np.int64)
        damping = 100 - LENGTH_SHARE + LENGTH_SHARE * batch["n"].to_numpy(np.int64) * documents // max(length, 1)
        doc = np.repeat(np.arange(len(batch)), held)
        impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * damping[doc]))
        order = np.argsort(term, kind="stable")
        self.docs, self.impacts, self.size = doc[order], impact[order], len(batch)
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(weights)))])

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.ends[term], self.ends[term + 1]
        return self.docs[a:b], self.impacts[a:b]


def kth(values: np.ndarray, k: int) -> int:
    """The ``k``-th highest value, 0 if there are fewer."""
    return int(np.partition(values, -k)[-k]) if len(values) >= k else 0


def tops(lists: Lists, queries: Queries, k: int) -> np.ndarray:
    """For every term, then every pair: the highest impact on a document that holds it, and the ``k``-th highest."""
    found = np.zeros((len(queries.weights) + len(queries.pairs), 2), np.int64)
    for term in np.flatnonzero(np.diff(lists.ends)):
        impacts = lists.of(term)[1]
        found[term] = impacts.max(), kth(impacts, k)
    for n, (a, b) in enumerate(queries.pairs, len(queries.weights)):
        if found[a, 0] and found[b, 0]:
            (docs, first), (others, second) = lists.of(a), lists.of(b)
            _, i, j = np.intersect1d(docs, others, assume_unique=True, return_indices=True)
            if len(i):
                joint = first[i] + second[j]
                found[n] = joint.max(), kth(joint, k)
    return found


def bounds(query: int, queries: Queries, top: np.ndarray) -> tuple[list[tuple[int, tuple[int, ...]]], int]:
    """A query's terms in groups of one or two with the most that each can add, lowest first, and a score that its best documents reach."""
    count, many = queries.counts[query], len(queries.weights)
    groups, least = [], 0
    for pair in queries.paired[query]:
        (a, b), (joint, reached) = queries.pairs[pair], top[many + pair].tolist()
        both = min(count[a], count[b])
        alone = {t: count[t] * int(top[t, 0]) for t in (a, b)}
        together = joint and both * joint + (count[a] - both) * int(top[a, 0]) + (count[b] - both) * int(top[b, 0])
        groups.append((max(*alone.values(), min(together, sum(alone.values()))), (a, b)))
        least = max(least, both * reached)
    groups += [(count[t] * int(top[t, 0]), (t,)) for t in queries.single[query]]
    return sorted(groups), max([least, *(n * int(top[t, 1]) for t, n in count.items())])


def best(lists: Lists, count: dict[int, int], groups: list[tuple[int, tuple[int, ...]]], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a batch, and their scores, that score ``least`` or more."""
    below = np.cumsum([0] + [bound for bound, _ in groups])  # the most that the groups before one can add
    first = int(np.searchsorted(below[1:], least))  # groups before this one can't reach the score by themselves
    scores = np.zeros(lists.size, np.int64)
    for _, members in groups[first:]:
        for term in members:
            docs, impacts = lists.of(term)
            scores[docs] += count[term] * impacts
    left = np.flatnonzero(scores)
    for n in range(first - 1, -1, -1):
        left = left[scores[left] + below[n + 1] >= least]
        for term in groups[n][1]:
            docs, impacts = lists.of(term)
            if len(docs) and len(left):
                at = np.searchsorted(docs, left).clip(max=len(docs) - 1)
                scores[left] += np.where(docs[at] == left, count[term] * impacts[at], 0)
    left = left[scores[left] >= least]
    return left, scores[left]


def _answered(docs: DataFrame, asked: list[Counter], k: int) -> DataFrame:
    """``query`` (its number), ``rank``, ``doc_id`` and ``score`` of the best documents (columns ``doc_id`` and ``text``)."""
    spark = docs.sparkSession
    number = {term: n for n, term in enumerate(sorted(set().union(*asked)))}
    numbers = spark.sparkContext.broadcast(number)

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        rows, get = [], numbers.value.get
        for text in texts:
            words = terms(text)
            held = Counter(map(get, words))
            held.pop(None, None)
            rows.append((len(words), np.fromiter(held.keys(), np.int32, len(held)), np.fromiter(held.values(), np.int32, len(held))))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    held = stored(docs.select("doc_id", counted("text").alias("t")).select("doc_id", "t.*").where("n > 0"), "term-counts")
    documents, length = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(number), np.int64)
    for term, df in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the queries' terms at most
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    queries = paired([{number[t]: n for t, n in count.items()} for count in asked], weights)
    model = spark.sparkContext.broadcast(queries)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((len(model.value.weights) + len(model.value.pairs), 2), np.int64)
        for batch in batches:
            found = np.maximum(found, tops(Lists(batch, model.value.weights, documents, length), model.value, k))
        rows = np.flatnonzero(found[:, 0])
        yield pd.DataFrame({"list": rows, "highest": found[rows, 0], "reached": found[rows, 1]})

    top = np.zeros((len(number) + len(queries.pairs), 2), np.int64)
    maxima = held.mapInPandas(index, "list long, highest long, reached long").groupBy("list")
    for n, highest, reached in maxima.agg(F.max("highest"), F.max("reached")).collect():
        top[n] = highest, reached
    plans = spark.sparkContext.broadcast([bounds(q, queries, top) for q in range(len(asked))])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reached = [max(1, least) for _, least in plans.value]
        for batch in batches:
            lists, ids = Lists(batch, model.value.weights, documents, length), batch["doc_id"].to_numpy()
            found = []
            for q, (groups, _) in enumerate(plans.value):
                rows, scores = best(lists, model.value.counts[q], groups, reached[q])
                order = np.lexsort((ids[rows], -scores))[:k]
                reached[q] = max(reached[q], kth(scores[order], k))
                found += [(q, doc, score) for doc, score in zip(ids[rows[order]], scores[order])]
            yield pd.DataFrame(found, columns=["query", "doc_id", "score"])

    found = held.mapInPandas(search, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(
    docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: the ``k`` best documents for every item's text.

    Only documents that score above 0 count; equal scores go by ascending id.  Terms that an item
    repeats count as often.  An item that is there twice with the same text is answered once.  Rows
    without an id are no documents, and an item without a term has no answer.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    wanted = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    turns = math.ceil((wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / QUERY_BYTES)
    answers = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for turn in range(turns):
        asked = [(r["item_id"], found) for r in wanted.where(F.pmod(F.xxhash64("*"), F.lit(turns)) == turn).toLocalIterator() if (found := Counter(terms(r["text"])))]
        if asked:
            names = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(asked)], "query int, item_id long")
            found = _answered(docs, [count for _, count in asked], k).join(names, "query")
            answers = answers.unionByName(stored(found.select(answers.columns), "answers"))
    return answers
