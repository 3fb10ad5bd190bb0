"""Removing long passages that occur more than once, with a suffix array over candidate places.

Texts are bytes.  Every stretch of ``LENGTH`` bytes has an anchor, the 48-byte string in it with the
lowest hash, so equal stretches have equal anchors at equal offsets.  An anchor's reach is the text
covered by all the stretches it stands for.  Most of the work is counting:

- an anchor string that occurs once belongs to no repeat;
- a whole reach that occurs again is repeated throughout;
- only where equal anchors have different reaches must the texts be compared.

There, one copy of each reach goes into a suffix array of its anchor's occurrences, ordered by the
text from the anchor on.  A scan with a stack turns the common prefixes of neighbours into the tree
of common-prefix intervals.  Each interval is split by how far its members also agree to the left:
where that differs a repeat can't be extended, which makes it maximal, with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import KEY, stored, text_key

LENGTH = 200
ANCHOR = 48
#: Reaches that one suffix array holds, some 300 bytes each; stretches of larger groups are counted one by one.
GROUP = 20_000
#: Stretches whose anchors are found together.
CHUNK = 1 << 20

KEY_TYPES = "text_hash long, text_crc long"


def _hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes from each position on."""
    n = len(data) - ANCHOR + 1
    found = np.zeros(n, dtype=np.uint64)
    for at in range(0, ANCHOR, 8):
        found ^= np.ndarray(n, "<u8", data, at, (1,))
        found *= np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


def anchors(data: bytes) -> Iterator[tuple[int, int, int, int]]:
    """(first stretch, anchor, last stretch, anchor's hash) for each anchor of a text, as positions."""
    place = np.uint64((1 << 21) - 1)
    for base in range(0, len(data) - LENGTH + 1, CHUNK):
        part = data[base : base + CHUNK + LENGTH - 1]
        hashes = _hashes(part)
        lowest = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)  # equal hashes: the first one
        width, window = 1, LENGTH - ANCHOR + 1
        while width < window:
            step = min(width, window - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        at = (lowest & place).astype(np.int64)
        last = np.append(np.flatnonzero(at[1:] != at[:-1]), len(at) - 1)
        first = np.append(0, last[:-1] + 1)
        chosen = at[last]
        yield from zip((first + base).tolist(), (chosen + base).tolist(), (last + base).tolist(), hashes[chosen].view(np.int64).tolist())


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "little") ^ int.from_bytes(b[:n], "little")
    return ((differ & -differ).bit_length() - 1) // 8 if differ else n


def intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """(common prefix, begin, end) of every interval of a sorted list, from its neighbours' common prefixes."""
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*prefixes, 0]):
        begin = i
        while stack and stack[-1][0] >= depth:
            found, begin = stack.pop()
            if found > depth:
                yield found, begin, i + 1
        if depth:
            stack.append((depth, begin))


def maximal_repeats(reaches: list[tuple[bytes, int]], length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """(index, begin, end) of each occurrence of a maximal repeat of at least ``length`` bytes.

    ``reaches`` are different texts, each with the position in it of the anchor that they share.
    """
    right = [text[at:] for text, at in reaches]
    left = [text[:at][::-1] for text, at in reaches]
    array = sorted(range(len(reaches)), key=right.__getitem__)
    rank = {i: n for n, i in enumerate(sorted(range(len(reaches)), key=left.__getitem__))}
    for depth, begin, end in intervals([_common(right[a], right[b]) for a, b in zip(array, array[1:])]):
        members = sorted(array[begin:end], key=rank.__getitem__)
        shared = [0, *(_common(left[a], left[b]) for a, b in zip(members, members[1:])), 0]
        for n, i in enumerate(members):
            back = max(shared[n], shared[n + 1])
            if back + depth >= length:
                at = reaches[i][1]
                yield i, at - back, at + depth


def _found_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text_hash, text_crc, text in zip(batch[KEY[0]], batch[KEY[1]], batch["text"]):
            data = text.encode()
            for first, at, last, gram in anchors(data):
                reach = xxhash.xxh64_intdigest(data[first : last + LENGTH])
                rows.append((text_hash, text_crc, first, at, last, gram, reach - (reach >> 63 << 64)))
        yield pd.DataFrame(rows, columns=[*KEY, "first", "at", "last", "gram", "reach"])


def _with_text(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text_hash, text_crc, text, places in zip(batch[KEY[0]], batch[KEY[1]], batch["text"], batch["places"]):
            data = text.encode()
            for p in places:
                body = data[p["first"] : p["last"] + LENGTH]
                rows.append((text_hash, text_crc, p["first"], p["at"] - p["first"], p["gram"], p["alone"], p["large"], body))
        yield pd.DataFrame(rows, columns=[*KEY, "first", "at", "gram", "alone", "large", "body"])


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for group in batch["reaches"]:
            for i, begin, end in maximal_repeats([(r["body"], r["at"]) for r in group]):
                r = group[i]
                if r["alone"]:
                    rows.append((r[KEY[0]], r[KEY[1]], r["first"] + begin, r["first"] + end))
        yield pd.DataFrame(rows, columns=[*KEY, "begin", "end"])


def repeated(docs: DataFrame, text: str = "text") -> DataFrame:
    """The key of each distinct text with repeats, and ``spans`` (begin, end), in bytes.

    The spans, which may overlap, cover exactly the bytes in any stretch of ``LENGTH`` bytes that
    starts at another place too, in the same text or another.  Null and shorter texts have none.
    """
    texts = docs.select(*text_key(F.col(text)), F.col(text).alias("text")).where(F.octet_length("text") >= LENGTH)
    places = "first int, at int, last int"
    found = stored(texts.mapInPandas(_found_anchors, f"{KEY_TYPES}, {places}, gram long, reach long"), "anchors")
    # Joins with stored aggregates rather than windows: Spark can split the places of a frequent passage over tasks.
    differ = (F.min("reach") != F.max("reach")).alias("differ")
    again = stored(found.groupBy("gram").agg(F.count("*").alias("n"), differ).where("n > 1").drop("n"), "frequent")
    found = stored(found.join(again, "gram"), "repeated-anchors")
    one = F.min(F.struct(*KEY, "first", "at", "last")).alias("one")
    reaches = stored(found.groupBy("gram", "reach", "differ").agg(F.count("*").alias("copies"), one), "distinct-reaches")

    end = (F.col("last") + LENGTH).alias("end")
    whole = found.join(reaches.where("copies > 1").select("gram", "reach"), ["gram", "reach"])
    whole = whole.select(*KEY, F.col("first").alias("begin"), end).distinct()

    different = reaches.where("differ")
    large = stored(different.groupBy("gram").agg((F.count("*") > GROUP).alias("large")), "group-sizes")
    different = different.join(large, "gram").select("gram", "copies", "large", "one.*")
    place = F.struct("first", "at", "last", "gram", (F.col("copies") == 1).alias("alone"), "large")
    compare = different.groupBy(*KEY).agg(F.collect_list(place).alias("places"))
    form = f"{KEY_TYPES}, first int, at int, gram long, alone boolean, large boolean, body binary"
    bodies = texts.join(compare, KEY).mapInPandas(_with_text, form).dropDuplicates([*KEY, "first"])
    bodies = stored(bodies, "reaches")
    groups = bodies.where("not large").groupBy("gram")
    groups = groups.agg(F.collect_list(F.struct(*KEY, "first", "at", "alone", "body")).alias("reaches")).select("reaches")
    partly = groups.mapInPandas(_compared, f"{KEY_TYPES}, begin int, end int")

    offset = F.explode(F.sequence(F.lit(0), F.octet_length("body") - LENGTH)).alias("offset")
    single = bodies.where("large").select(*KEY, "first", "alone", "body", offset)
    stretch = F.substring("body", F.col("offset") + 1, F.lit(LENGTH))
    begin = F.col("first") + F.col("offset")
    single = single.select(*KEY, begin.alias("begin"), "alone", F.xxhash64(stretch).alias("h"), F.crc32(stretch).alias("c"))
    twice = single.groupBy("h", "c").agg(F.count("*").alias("n")).where("n > 1")
    counted = single.where("alone").join(twice, ["h", "c"]).select(*KEY, "begin", (F.col("begin") + LENGTH).alias("end"))

    spans = whole.union(partly).union(counted)
    return spans.groupBy(*KEY).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def runs(spans: list | None) -> list[tuple[int, int]]:
    """Spans joined where they overlap or touch, in order."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in (spans if spans is not None else ())):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def without(data: bytes, removed: list[tuple[int, int]]) -> bytes:
    """The bytes outside the given runs."""
    edges = [0, *(x for run in removed for x in run), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with repeated stretches cut out of the texts, all their occurrences.

    A cut may fall inside a character; what is left of it is dropped as well.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        kept = [t if s is None else without(t.encode(), runs(s)).decode(errors="ignore") for t, s in zip(texts, spans)]
        return pd.Series(kept, dtype=object)

    rows = docs.select(F.struct("*").alias("_row"), *text_key(F.col(text))).join(repeated(docs, text), KEY, "left")
    return rows.select(F.col("_row").withField(text, cut(F.col(f"_row.{text}"), F.col("spans"))).alias("_row")).select("_row.*")
