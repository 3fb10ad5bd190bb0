"""Personal data in texts: fixed patterns, and identifiers found by the company they keep.

Emails, IP addresses, card and phone numbers are found by pattern, and so are keys: long mixed strings
that something is set to.  They are the seeds: the words before them become lexical patterns.  A pattern is trusted by how often a seed follows it among all
the places where it stands before any word, so common words earn no trust.  Trusted patterns vouch
for the strings that follow them, and after a few rounds these vouch for further patterns.  Strings
in a credible place, or credible over all their places, are reported as ``id``.  The graph holds
hashes of the strings and words, not the words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import KEY, let, stored, text_key

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "key", "id")

# The lookbehinds and possessive quantifiers change no match; they keep the search linear in long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "key": r"(?<=[=:]\x20{0,2}[\"']?)(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{32,}+",
}
#: What words are made of, and what may stand singly inside them.
SIGNS, JOINTS = r"\p{L}\p{M}\p{Nd}", "-./:_"
WORD_START = rf"(?<![{SIGNS}])(?<![{SIGNS}][{JOINTS}])"
#: Splits a text before each word.  Space and signs that may begin an email or phone number go.
BEFORE_WORD = rf"(?<![\s._%+-])[\s._%+-]*+{WORD_START}(?=[{SIGNS}])"
#: A word with a digit, of any length, and the groups that go on after single spaces as in "GB00 ABCD 1234 5".
CANDIDATE = (
    rf"{WORD_START}(?=[\p{{L}}\p{{M}}]*+(?:[{JOINTS}][\p{{L}}\p{{M}}]++)*+[{JOINTS}]?\p{{Nd}})[{SIGNS}]++(?:[{JOINTS}][{SIGNS}]++)*+"
    rf"(?:\x20(?:\p{{Lu}}++\x20)?(?=\p{{Lu}}*+\p{{Nd}})[\p{{Lu}}\p{{Nd}}]++(?![{SIGNS}])(?:[{JOINTS}][{SIGNS}]++)*+)*+"
)

#: Words before a string that serve as its patterns, and characters searched for them.
WORDS, REACH = 4, 80
ROUNDS = 3
#: Distinct strings that a pattern must precede, and doubt added to every pattern.
SUPPORT, DOUBT = 3, 1.0
#: Score from which a string, or one place of it, counts as an identifier.
CONFIDENT = 0.8

SPAN = "struct<start: int, rank: int, end: int>"
#: Lengths added up one by one, and characters replaced at once.  Work on more would grow with its square.
BLOCK, CHUNK = 256, 4096


def chunks(text: Column, size: int) -> Column:
    """A text cut into strings of ``size`` code points."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))


def _scan(lengths: Column) -> Column:
    """Running sums of a short array."""
    none = F.array().cast("array<int>")
    return F.aggregate(lengths, none, lambda sums, n: F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + n)))


def running_sums(lengths: Column) -> Column:
    """Running sums of an array that isn't empty, block by block."""

    def joined(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda total, n: total + n))
        starts = let(sums, lambda each: F.zip_with(_scan(each), each, lambda end, n: end - n))
        return F.flatten(F.zip_with(blocks, starts, lambda b, start: F.transform(_scan(b), lambda end: start + end)))

    cut = lambda all_: F.transform(F.sequence(F.lit(1), F.size(all_), F.lit(BLOCK)), lambda i: F.slice(all_, i, BLOCK))
    return let(lengths, lambda all_: let(cut(all_), joined))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap, as (start, end, value) in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(values: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), 1, F.size(values))
        ends = running_sums(F.zip_with(between, values, lambda gap, value: F.length(gap) + F.length(value)))
        return F.zip_with(ends, values, lambda end, value: F.struct(
            (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))

    none = F.array().cast("array<struct<start: int, end: int, value: string>>")
    return F.when(text.rlike(pattern), let(found, placed)).otherwise(none)


def _luhn(digits: Column) -> Column:
    """Whether a number's check digit is right."""

    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        double = 2 * digit
        return F.when(i % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda n, i: n + worth(i))
    return total % 10 == 0


def _sound(kind: str, value: Column) -> Column:
    """Whether a match is a valid entity of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _before(near: Column, start: Column) -> Column:
    """Hashes of the last ``WORDS`` words before the one at a place, the nearest first; ``near`` is the text in chunks of ``REACH``."""
    chunk = F.floor(start / REACH).cast("int")
    left = F.concat(F.coalesce(F.get(near, chunk - 1), F.lit("")), F.substring(F.coalesce(F.get(near, chunk), F.lit("")), F.lit(1), start % REACH))
    words = F.reverse(F.split(F.lower(F.concat(F.substring(left, -REACH, REACH), F.lit("x"))), BEFORE_WORD, -1))  # "x" stands for the word itself
    cut = F.when(start > REACH, 1).otherwise(0)  # the farthest word may lack its beginning
    last = let(words, lambda w: F.slice(w, 2, F.greatest(F.least(F.size(w) - 1 - cut, F.lit(WORDS)), F.lit(0))))
    return F.transform(last, lambda w: F.xxhash64(w))


def _of_kind(near: Column, searched: Column, rank: int, kind: str) -> Column:
    """The valid matches of one kind in ``searched``, as in ``entities``; the words before them are those of ``near``."""
    sound = F.filter(matches(searched, PATTERNS.get(kind, CANDIDATE)), lambda m: _sound(kind, m["value"]))
    return F.transform(sound, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
        F.xxhash64(m["value"]).alias("string"), _before(near, m["start"]).alias("patterns"),
    ))


def _replaced(text: Column, spans: Column, by: Callable[[Column, Column], Column]) -> Column:
    """``text`` with each span replaced by ``by(end of the spans so far, span)``; spans come sorted.

    A span that goes on into the next chunk is shown there as beginning before its start."""

    def one(chunk: Column, number: Column) -> Column:
        begin, end = number * CHUNK, (number + 1) * CHUNK
        inside = F.filter(spans, lambda s: (s["start"] < end) & (s["end"] > begin))

        def step(state: Column, s: Column) -> Column:
            gap = F.substring(chunk, state["at"] - begin + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
            return F.struct(
                F.greatest(state["at"], F.least(s["end"], end)).alias("at"),
                F.concat(state["out"], gap, by(state["at"], s.withField("end", F.least(s["end"], end)))).alias("out"))

        start = F.struct(begin.alias("at"), F.lit("").alias("out"))
        return F.aggregate(inside, start, step, lambda s: F.concat(s["out"], F.substring(chunk, s["at"] - begin + 1, F.lit(CHUNK))))

    return F.array_join(F.transform(chunks(text, CHUNK), one), "")


def entities(docs: DataFrame, text: str) -> DataFrame:
    """``KEY`` and ``entities`` of each text: array of (start, rank in ``KINDS``, end, string hash, patterns).

    Candidates are looked for outside the seeds, so that one next to a seed is found as well.
    """
    value, near = F.col("_text"), F.col("_near")
    rows = docs.select(F.col(text).alias("_text")).where(value.rlike(r"[@\p{Nd}]"))  # other texts hold nothing to find
    rows = rows.withColumn("_near", chunks(value, REACH))
    seeds = F.concat(*(_of_kind(near, value, rank, kind) for rank, kind in enumerate(KINDS[:-1])))
    rows = rows.withColumn("_seeds", F.array_sort(seeds))
    blank = lambda at, s: F.repeat(F.lit("\n"), F.greatest(s["end"] - F.greatest(at, s["start"]), F.lit(0)))
    rows = rows.withColumn("_rest", F.when(F.size("_seeds") > 0, _replaced(value, F.col("_seeds"), blank)).otherwise(value))
    rows = rows.withColumn("_rest", F.when(F.col("_rest").rlike(r"\p{Nd}"), F.col("_rest")).otherwise(""))  # saves the longer search
    candidates = _of_kind(near, F.col("_rest"), KINDS.index("id"), "id")
    return rows.select(*text_key(value), F.concat("_seeds", candidates).alias("entities"))


def occurrences(docs: DataFrame, text: str = "text") -> DataFrame:
    """For each ``word`` hash, how often it stands 1, 2, ... ``WORDS`` places before another word."""
    words = F.reverse(F.split(F.lower(F.col(text)), BEFORE_WORD, -1))
    words = docs.select(F.posexplode(words).alias("later", "word")).where("later > 0")
    counts = [F.count_if(F.col("later") >= distance).alias(f"n{distance}") for distance in range(1, WORDS + 1)]
    return words.groupBy(F.xxhash64("word").alias("word")).agg(*counts).select("word", F.array(*(f"n{d}" for d in range(1, WORDS + 1))).alias("seen"))


def credible(found: DataFrame, seen: DataFrame) -> DataFrame:
    """The candidates that the pattern graph finds credible, as ``string`` and the ``patterns`` before it.

    ``found`` has one ``entity`` a row and the number of ``copies`` of its text, ``seen`` comes from
    ``occurrences``.
    """
    seed = F.col("entity.rank") < KINDS.index("id")
    places = found.groupBy("entity.string", "entity.patterns", seed.alias("seed")).agg(F.sum("copies").alias("n"))
    places = stored(places, "pattern-places")
    pattern = ["distance", "word"]
    edges = places.select("*", F.posexplode_outer("patterns").alias(*pattern))
    links = edges.where("word is not null").groupBy(*pattern, "string", "seed").agg(F.sum("n").alias("n"))
    common = links.groupBy(*pattern).agg(F.count_distinct("string").alias("strings")).where(F.col("strings") >= SUPPORT)
    common = common.join(seen, "word").select(*pattern, F.get("seen", F.col("distance")).alias("total"))
    links = stored(links.join(common, pattern), "pattern-graph")
    scores = places.where("not seed").select("string").distinct().withColumn("score", F.lit(0.0))
    for _ in range(ROUNDS):
        personal = F.sum(F.col("n") * F.when(F.col("seed"), 1.0).otherwise(F.coalesce("score", F.lit(0.0))))
        trust = F.least(personal, F.col("total")) / (F.col("total") + DOUBT)
        trusted = links.join(scores, "string", "left").groupBy(*pattern, "total").agg(trust.alias("trust")).where("trust > 0")
        credit = 1 - F.exp(F.sum(F.log(1 - F.coalesce("trust", F.lit(0.0)))))
        credits = edges.where("not seed").join(trusted, pattern, "left").groupBy("string", "patterns", "n").agg(credit.alias("credit"))
        credits = stored(credits, "pattern-credits")
        scores = credits.groupBy("string").agg((F.sum(F.col("n") * F.col("credit")) / F.sum("n")).alias("score"))
    return credits.join(scores, "string").where(F.greatest("credit", "score") >= CONFIDENT).select("string", "patterns")


def spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """For each distinct text with personal data, its key and its ``spans`` by start and kind.

    Spans are (start, rank in ``KINDS``, end) in code points.  Those of the fixed patterns are always
    there; identifiers don't overlap them.
    """
    # Filtered only once they are grouped: pushed below, the filter would search every text again.
    rows = entities(docs, text).groupBy(*KEY).agg(F.first("entities").alias("entities"), F.count("*").alias("copies"))
    rows = stored(rows.where(F.size("entities") > 0), "entities")
    found = rows.select(*KEY, "copies", F.explode("entities").alias("entity"))
    ids = found.where(F.col("entity.rank") == KINDS.index("id")).select(*KEY, "entity.*")
    new = ids.join(credible(found, occurrences(docs, text)), ["string", "patterns"])
    new = new.groupBy(*KEY).agg(F.collect_list(F.struct("start", "rank", "end")).alias("new"))
    fixed = F.filter("entities", lambda e: e["rank"] < KINDS.index("id"))
    fixed = F.transform(fixed, lambda e: F.struct(e["start"].alias("start"), e["rank"].alias("rank"), e["end"].alias("end")))
    rows = rows.join(new, KEY, "left").withColumn("fixed", fixed)
    listed = F.array_sort(F.concat("fixed", F.coalesce("new", F.array().cast(f"array<{SPAN}>"))))
    return rows.select(*KEY, listed.alias("spans")).where(F.size("spans") > 0)


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data replaced by its kind, such as ``<email>``."""
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    value = F.col(f"_row.{text}")
    named = lambda at, s: F.when(s["start"] < at, "").otherwise(F.get(names, s["rank"]))
    masked = F.when(F.col("spans").isNull(), value).otherwise(_replaced(value, F.col("spans"), named))
    rows = docs.select(F.struct("*").alias("_row"), *text_key(F.col(text))).join(spans(docs, text), KEY, "left")
    return rows.select(F.col("_row").withField(text, masked).alias("_row")).select("_row.*")
