"""URL filtering by rules, and by character language models where no rule fits.

The URLs that the rules judge train two models, one of accepted and one of rejected URLs.  Each
predicts a character from up to four before it, leaning on shorter contexts where a longer one is
rare.  A URL's score is the mean difference of the two log likelihoods per character.  The
threshold is calibrated on judged URLs that the models haven't seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import stored

#: Characters of context at most.
ORDER = 4
#: Weight of the shorter context against the counts of the longer one.
BACKOFF = 4.0
#: One in so many judged URLs calibrates the threshold.
HELD_OUT = 5
#: Probability of a character before anything is known.
UNIFORM = 1 / 256

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    parts = r"^([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(rest, parts, 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, parts, 2)


def rule_for(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of a short list of rules that fits, else null.

    A rule is a host, which stands for its subdomains too, and the beginning of a path.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, begin = rule.partition("/")
        inside = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(inside & path.startswith(slash + begin), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _grams(text: Column) -> Column:
    """Each character of a text with the ``ORDER`` characters before it."""
    padded = F.concat(F.lit("\n" * ORDER), text)
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))


def _suffixes(gram: Column) -> Column:
    """A character with 0 to ``ORDER`` characters of context."""
    return F.array(*(F.substring(gram, ORDER + 1 - n, n + 1) for n in range(ORDER + 1)))


def train(texts: DataFrame) -> DataFrame:
    """Counts by ``gram`` for rows of (text, accepted, n): of the gram and of its context, in both classes."""
    full = texts.select(F.explode(_grams(F.col("text"))).alias("gram"), "accepted", "n")
    yes, no = F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)), F.sum(F.when(~F.col("accepted"), F.col("n")).otherwise(0))
    full = full.groupBy("gram").agg(yes.alias("yes"), no.alias("no"))
    counts = full.select(F.explode(_suffixes(F.col("gram"))).alias("gram"), "yes", "no").groupBy("gram")
    counts = counts.agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    context = F.expr("left(gram, length(gram) - 1)").alias("context")
    order = F.length("gram").alias("order")  # the padding makes contexts of different length distinct
    totals = counts.groupBy(context, order).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    return counts.select("*", context, order).join(totals, ["context", "order"]).drop("context", "order")


def gram_scores(grams: DataFrame, model: DataFrame) -> DataFrame:
    """Log likelihood ratio of each distinct ``gram``'s last character."""
    parts = grams.select(F.col("gram").alias("full"), F.posexplode(_suffixes(F.col("gram"))).alias("order", "gram"))
    found = parts.join(model, "gram").groupBy("full")
    found = found.agg(F.array_sort(F.collect_list(F.struct("order", "yes", "all_yes", "no", "all_no"))).alias("orders"))

    def longer(known: Column, x: Column) -> Column:
        yes = (x["yes"] + BACKOFF * known["yes"]) / (x["all_yes"] + BACKOFF)
        no = (x["no"] + BACKOFF * known["no"]) / (x["all_no"] + BACKOFF)
        return F.struct(yes.alias("yes"), no.alias("no"))

    start = F.struct(F.lit(UNIFORM).alias("yes"), F.lit(UNIFORM).alias("no"))
    ratio = F.aggregate("orders", start, longer, lambda p: F.log(p["yes"]) - F.log(p["no"]))
    return found.select(F.col("full").alias("gram"), ratio.alias("ratio"))


def score(texts: DataFrame, model: DataFrame) -> DataFrame:
    """``text`` and its mean log likelihood ratio, for distinct texts."""
    grams = texts.select("text", F.explode(_grams(F.col("text"))).alias("gram"))
    ratios = gram_scores(grams.select("gram").distinct(), model)
    found = grams.join(ratios, "gram", "left").groupBy("text")
    return found.agg(F.avg(F.coalesce("ratio", F.lit(0.0))).alias("score"))


def threshold(scored: DataFrame) -> float:
    """Where accepted and rejected URLs are equally likely to be misjudged, for rows of (score, accepted, n)."""
    n, x = F.col("n"), F.col("score")
    moments = scored.groupBy("accepted").agg((F.sum(n * x) / F.sum(n)).alias("mean"), (F.sum(n * x * x) / F.sum(n)).alias("square"))
    found = {r["accepted"]: (r["mean"], max(r["square"] - r["mean"] ** 2, 1e-12) ** 0.5) for r in moments.collect()}
    if len(found) < 2:
        return 0.0
    (yes, spread_yes), (no, spread_no) = found[True], found[False]
    return (yes * spread_no + no * spread_yes) / (spread_yes + spread_no)


def judge(pages: DataFrame, allow: list[str], block: list[str], url: str = "url") -> DataFrame:
    """The columns of ``pages`` as ``page``, with ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    ``verdict`` is ``allow`` or ``block``: the rule's where one fits, else the models'.  URLs without
    host and path, and all URLs where the rules judge none of one kind, score 0 and are allowed.
    """
    host, path = split_url(F.coalesce(url, F.lit("")))
    rows = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), [*allow, *block]))
    rows = rows.withColumn("text", F.concat("host", "path"))
    accepted = F.when(F.col("rule").isNotNull(), F.col("rule").isin(allow))
    texts = rows.where("text <> ''").groupBy("text", accepted.alias("accepted")).agg(F.count("*").alias("n"))
    texts = stored(texts.withColumn("held", F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0), "urls")
    model = stored(train(texts.where("accepted is not null and not held")), "url-model")
    scored = stored(score(texts.where("accepted is null or held").select("text").distinct(), model), "url-scores")
    judged = scored.join(texts.where("accepted is not null and held"), "text")
    limit = threshold(judged)
    found = rows.join(scored, "text", "left")
    passes = F.coalesce(accepted, F.col("score") >= limit, F.lit(True))
    return found.select("page", "host", "path", "rule", "score", F.when(passes, "allow").otherwise("block").alias("verdict"))
