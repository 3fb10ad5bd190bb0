"""Quality rules as a cascade: the rule that rejects the most per unit of cost comes first.

A document leaves the cascade at the first rule that rejects it, so the order decides the cost and
not the result.  Cost and selectivity are measured on a sample of rows.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import WORD, let

#: Rows that each rule is tried on to order the cascade.
SAMPLE = 500
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Rejects documents for which ``condition``, SQL over the measures of a text, is true."""

    name: str
    condition: str


#: Too short to judge, or much of it said twice.
BASE = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_words", "100 * n_repeat_words > 20 * n_words"),
)
#: Further signs of text that isn't prose; set wide, so that clean documents stay.
FURTHER = (
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule("exclamations", "2 * n_exclamations > n_words"),
    Rule("repeated_lines", "n_dup_lines > 1 and 10 * n_dup_lines > 3 * n_lines"),
)


def _repeat_words(words: Column) -> Column:
    """How many words lie in a five-word window that the text holds twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + n) for n in range(WINDOW))))

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        twice = let(placed, lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])))
        places = F.sort_array(F.transform(twice, lambda x: x["at"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        step = lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n"))
        return F.aggregate(places, start, step, lambda s: s["n"])

    repeated = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(repeated)


def measures(text: Column) -> dict[str, Column]:
    """What the rules look at, by name, for a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    found = {
        "n_words": F.size(words),
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_exclamations": F.regexp_count(text, F.lit("!")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": let(words, _repeat_words),
    }
    return {name: value.cast("long") for name, value in found.items()}


def ordered(docs: DataFrame, rules: tuple[Rule, ...], sample: int = SAMPLE) -> list[Rule]:
    """The rules by rejections per second on the first ``sample`` rows, best first.

    Spark stops reading once it has these rows, and computes only what the rule needs.
    """
    docs.select(F.lit(1)).take(sample)
    worth = []
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(bool(r[0]) for r in docs.select(F.expr(rule.condition)).take(sample))
        worth.append((rejected / (time.perf_counter() - began), rule))
    return [rule for _, rule in sorted(worth, key=lambda x: -x[0])]


def rejected_by(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects a row, else null; later rules aren't evaluated."""
    return F.coalesce(*(F.when(F.expr(r.condition), F.lit(r.name)) for r in rules), F.lit(None).cast("string"))


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = BASE + FURTHER) -> DataFrame:
    """The columns of ``docs`` as ``doc``, the measures, and ``rejected_by``: a rule's name, or null."""
    rows = docs.select(F.struct("*").alias("doc"), *(value.alias(name) for name, value in measures(F.col(text)).items()))
    return rows.withColumn("rejected_by", rejected_by(ordered(rows, rules)))


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = BASE + FURTHER) -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged."""
    return judge(docs, text, rules).where("rejected_by is null").select("doc.*")
