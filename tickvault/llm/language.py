"""Language identification by words first, then by ever shorter character n-grams.

The model holds, per language, the log frequencies of words and of character n-grams.  A text's
score is the sum over its words.  A word the model doesn't know is scored by its longest known
n-grams: five characters, else four, down to one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.common import Known

UNKNOWN = "und"
LONGEST = 5
#: Different texts that the model is fitted on, per language at most.
SAMPLE = 500
#: Words and n-grams seen less often in the sample are left to shorter n-grams.
LEAST = 2
REMEMBERED = 500_000


@dataclass
class Model:
    """``words`` and ``grams`` map a string to its log frequencies, one for each of ``languages``."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]

    def __post_init__(self):
        self.reset()

    def __reduce__(self):
        return Model, (self.languages, self.words, self.grams)

    def reset(self) -> None:
        self.rows = np.empty((1024, len(self.languages)))
        self.row_of = Known(self.add)

    def add(self, word: str) -> int:
        row = len(self.row_of)
        if row == len(self.rows):
            self.rows = np.concatenate([self.rows, np.empty_like(self.rows)])
        self.rows[row] = self.score(word)
        return row

    def score(self, word: str) -> tuple[float, ...]:
        if (known := self.words.get(word)) is not None:
            return known
        padded = f" {word} "
        for n in range(LONGEST, 0, -1):
            found = [g for i in range(len(padded) - n + 1) if (g := self.grams.get(padded[i : i + n]))]
            if found:
                return tuple(sum(x) / len(found) for x in zip(*found))
        return (0.0,) * len(self.languages)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language and its probability; ``und`` and 0 for a text without letters."""
        find, out = re.compile(r"[^\W\d_]+").findall, []
        for text in texts:
            words = find(text.lower()) if text and any(map(str.isalpha, text)) else []  # "½" is a word to ``find``
            if not words or not self.languages:
                out.append((UNKNOWN, 0.0))
                continue
            if len(self.row_of) >= REMEMBERED:
                self.reset()
            rows = list(map(self.row_of.__getitem__, words))  # may move the table, so look it up afterwards
            total = self.rows[rows].sum(axis=0)
            best = int(total.argmax())
            out.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])


def frequencies(counts: DataFrame, languages: list[str]) -> dict[str, tuple[float, ...]]:
    """Smoothed log frequencies from rows of (lang, size, term, n); ``size`` groups comparable terms."""
    by_term: dict[str, dict[str, int]] = {}
    totals: dict[tuple[str, int], int] = {}
    sizes: dict[str, int] = {}
    for lang, size, term, n in counts.toLocalIterator():
        by_term.setdefault(term, {})[lang] = n
        sizes[term] = size
        totals[lang, size] = totals.get((lang, size), 0) + n
    return {
        term: tuple(float(np.log((found.get(lang, 0) + 0.1) / (totals.get((lang, sizes[term]), 0) + 1.0))) for lang in languages)
        for term, found in by_term.items()
    }


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` different texts of each language, taken by their hash.

    Rows without text or language are left out.  The counts that reach the driver are those of the
    sample, so their size doesn't grow with the table.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    drawn = F.row_number().over(Window.partitionBy("lang").orderBy("drawn"))
    keys = rows.select("lang", F.xxhash64("text").alias("drawn")).distinct()
    keys = keys.withColumn("nth", drawn).where(F.col("nth") <= sample).select("lang", "drawn")
    taken = rows.withColumn("drawn", F.xxhash64("text")).join(keys, ["lang", "drawn"]).dropDuplicates(["lang", "drawn"])
    found = taken.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("term"))
    words = found.groupBy("lang", "term").agg(F.count("*").alias("n")).cache()
    padded = F.concat(F.lit(" "), "term", F.lit(" "))
    cuts = [
        F.transform(F.sequence(F.lit(1), F.length("term") + 3 - n), lambda i, n=n: F.substring(padded, i, F.lit(n)))
        for n in range(1, LONGEST + 1)
    ]
    long_enough = [F.when(F.length("term") + 2 >= n, cut).otherwise(F.array().cast("array<string>")) for n, cut in enumerate(cuts, 1)]
    grams = words.select("lang", F.explode(F.concat(*long_enough)).alias("term"), "n").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    often = F.col("n") >= LEAST
    try:
        return Model(
            languages,
            frequencies(words.where(often).select("lang", F.lit(0), "term", "n"), languages),
            frequencies(grams.where(often).select("lang", F.length("term"), "term", "n"), languages),
        )
    finally:
        words.unpersist()


def identify(text: Column, model: Model, df: DataFrame) -> Column:
    """Struct of ``lang_pred`` and ``score`` for each text of ``df``."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    return predict(text)
