"""Draws the documents that resemble a target corpus, by importance resampling over hashed features.

Word runs are hashed into a fixed number of buckets.  An array holds each bucket's gain, the log ratio
of its frequency in the target and in the documents, and a document's weight is the sum of the gains
of its features.  With Gumbel noise added, taking the highest scores draws without replacement in
proportion to the weights.

Scores are ranked by a radix sort, from the least to the most significant digit of the composite key of
score and id.  Every pass is a stable counting sort: blocks of rows count their digits, the counts' prefix
sums say where each block's rows with a digit begin, and every row moves to its place.  No task holds
more than a block, however many rows share a score.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.common import Known, ranked, stored
from tickvault.llm.terms import terms

BUCKETS = 10_000
#: Bits of a digit at most, and of a row's number within its block.
DIGIT_BITS, BLOCK_BITS = 12, 13
#: Features whose buckets a worker remembers.
REMEMBERED = 1_000_000


def features(text: str | None, longest: int, bucket_of: Known) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` words of a text, repeats included."""
    words = terms(text)
    if len(bucket_of) > REMEMBERED:
        bucket_of.clear()
    runs = [words] + [list(map(b" ".join, zip(*(words[i:] for i in range(n))))) for n in range(2, longest + 1)]
    return np.concatenate([np.fromiter(map(bucket_of.__getitem__, run), np.int64, len(run)) for run in runs])


def bucketed(buckets: int) -> Known:
    return Known(lambda feature: zlib.crc32(feature) % buckets)


def frequencies(rows: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, bucket_of = np.zeros(buckets, np.int64), bucketed(buckets)
        for batch in batches:
            for value in batch["text"]:
                total += np.bincount(features(value, longest, bucket_of), minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    counts = rows.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
    found = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # a row for each bucket at most
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy(np.int64)] = found["n"]
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed frequency in the target and in the documents."""
    s, t, buckets = int(documents.sum()), int(target.sum()), len(documents)
    ratio = lambda a, b: ((b + 1) * (s + buckets)) / ((a + 1) * (t + buckets))
    return np.array([math.floor(1000 * math.log(ratio(a, b))) for a, b in zip(documents.tolist(), target.tolist())])


def noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depend on the seed and a row's key alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2**32)))


def radix_ranked(rows: DataFrame, keys: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's rank from 1 by ascending long ``keys``, the first one leading.  Equal rows keep their order."""
    names = [f"_key{i}" for i in range(len(keys))]
    rows = rows.select("*", *(k.alias(n) for k, n in zip(keys, names)), F.monotonically_increasing_id().alias("_place"))
    rows = stored(rows, "unsorted")
    ends = rows.agg(*(f(n) for n in names for f in (F.min, F.max))).first()
    columns = rows.columns
    digit_starts = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each digit
    for i in reversed(range(len(keys))):
        low, high = ends[2 * i] or 0, ends[2 * i + 1] or 0
        bits = max((high - low).bit_length(), int(i == 0))  # one pass at least, as it numbers the rows
        width = math.ceil(bits / max(1, math.ceil(bits / DIGIT_BITS)))
        for shift in range(0, bits, max(1, width)):
            digit = F.shiftright(F.col(names[i]) - low, shift).bitwiseAND((1 << width) - 1).alias("_digit")
            dealt = stored(rows.select(*columns, digit, F.shiftright("_place", BLOCK_BITS).alias("_block")), "digits")
            starts = dealt.groupBy("_digit").agg(F.count("*").alias("_n"))
            starts = starts.select("_digit", F.coalesce(F.sum("_n").over(digit_starts), F.lit(0)).alias("_first"))
            moved = ranked(dealt, "_digit", "_block", [F.col("_place")], "_after").join(starts, "_digit")
            rows = moved.withColumn("_place", F.col("_first") + F.col("_after")).select(*columns)
    return rows.withColumn(name, F.col("_place") + 1).drop(*names, "_place")


def resample(
    docs: DataFrame, target: DataFrame, percent: int, seed: int, doc_id: str = "doc_id", text: str = "text",
    target_text: str = "text", longest: int = 1, buckets: int = BUCKETS, shortest: int = 20,
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``percent`` of the documents with at least ``shortest`` words are drawn and ranked from 1, highest
    score first, ties to the smaller id.  The others have a null rank, as have documents without an id,
    whose score is null too.  A null or empty text has weight 0.  Repeated rows are drawn one by one.
    """
    gain = gains(frequencies(docs, text, longest, buckets), frequencies(target, target_text, longest, buckets))
    model = docs.sparkSession.sparkContext.broadcast(gain)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        bucket_of, rows = bucketed(buckets), []
        for value in texts:
            found = features(value, longest, bucket_of)
            # n words have n + (n - 1) + ... runs
            n = len(found) if longest == 1 else len(terms(value))
            rows.append((n, len(found), int(model.value[found].sum())))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    key = F.col(doc_id).cast("long")
    rows = docs.select(key.alias("doc_id"), weighed(text).alias("w")).select("doc_id", "w.*")
    rows = stored(rows.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "weights")
    able = F.coalesce((F.col("n_words") >= shortest) & F.col("score").isNotNull(), F.lit(False))
    drawn = rows.where(able).count() * percent // 100
    order = [-F.col("score"), F.shiftright("doc_id", 32), F.col("doc_id").bitwiseAND(0xFFFFFFFF)]
    able_rows = radix_ranked(rows.where(able), order, "rank").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return able_rows.select(columns).unionByName(rows.where(~able).withColumn("rank", F.lit(None).cast("long")).select(columns))
