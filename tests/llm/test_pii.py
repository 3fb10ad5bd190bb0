"""Personal data: spans of the fixed patterns against a plain version, and learned identifiers.

All names, numbers and keys are made up for these tests.
"""

import random
import re
import time

from tickvault.llm import pii
from tickvault.llm.common import KEY, text_key

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sound(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), rank, m.end()) for rank, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if sound(kind, m[0])]
    return sorted(found)


def texts():
    rng = random.Random(9)
    odd = [None, "", "a@b.c_d@e.f", "a@b.c.@x.y", ".@x.y@z.w", "1.2.3.4.5.6.7.8", "001.002.3.0255", "1.2.3.256", "é😀 x@y.zz",
           "4012 8888 8888 1881", "4012888888881881 7", "+1 (415) 555-0123.", "+1 415 555 0123 4012888888881881", "1" * 20000, "a" * 20000 + "@b.cc"]
    parts = ["a@b", ".c", "@", "1", "25", ".", " ", "-", "+1", "(4", "415555", "0123", "é", "\n", "4012888888881881"]
    return odd + ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(400)]


def test_fixed_patterns(spark):
    df = spark.createDataFrame([(t,) for t in texts()], "text string")
    got = {r.text: r for r in df.select("text", *text_key(df.text)).join(pii.spans(df), KEY).collect()}
    for text in texts():
        mine = [tuple(s) for s in got[text].spans if s.rank < 4] if text in got else []
        assert mine == plain(text), repr(text[:80])


def test_identifiers_are_learned_from_context(spark):
    rng = random.Random(1)
    rows = []
    for i in range(60):
        rows.append((f"please write to user{i}@mail.example about it", "s"))
        rows.append((f"the part number is {rng.getrandbits(64):016x}a1 in the list", "s"))
    secret = "please write to k3y" + "9f8e7d6c5b4a" + " about it"
    df = spark.createDataFrame([*rows, (secret, "s"), (secret, "s"), (None, "n")], "text string, spans string")
    masked = [r.text for r in pii.mask(df).collect()]
    assert masked.count("please write to <id> about it") == 2
    assert masked.count("please write to <email> about it") == 60
    assert sum("part number" in (t or "") and "<" not in t for t in masked) == 60
    assert pii.mask(df).columns == df.columns and masked.count(None) == 1
    assert pii.mask(df.limit(0)).collect() == []


def test_common_words_earn_no_trust(spark):
    rng = random.Random(3)
    rows = [(f"we asked the user{i}@mail.example today",) for i in range(40)]
    rows += [("the cat saw the dog near the house and the tree",)] * 100
    rows += [(f"see the {rng.getrandbits(64):016x}a1 commit",) for _ in range(5)]
    masked = [r.text for r in pii.mask(spark.createDataFrame(rows, "text string")).collect()]
    assert sum("commit" in t and "<" not in t for t in masked) == 5
    assert masked.count("we asked the <email> today") == 40


def test_identifiers_of_any_form(spark):
    made_up = ["X1234567A", "123456789", "123-45-6789", "GB00 ABCD 1234 5678 9012 34", "7"]
    rows = [(f"please write to user{i}@mail.example about it",) for i in range(60)]
    rows += [(f"please write to {x} about it",) for x in made_up]
    rows += [("please write to X7654321B 4012888888881881 about it",), ("it took 12 of 2019 days",)]
    masked = [r.text for r in pii.mask(spark.createDataFrame(rows, "text string")).collect()]
    assert masked.count("please write to <id> about it") == len(made_up)
    assert "please write to <id> <card> about it" in masked and "it took 12 of 2019 days" in masked


def test_keys_teach_their_context(spark):
    rng = random.Random(4)
    rows = [(f'we set token = "{rng.getrandbits(160):040x}" there',) for _ in range(12)]
    rows += [('an old token = "9f8e-7d6c5b4a" is gone',), ("see commit 9f8e7d6c5b4a39f8e7d6c5b4a39f8e7d6c5b4a3f for it",)]
    masked = [r.text for r in pii.mask(spark.createDataFrame(rows, "text string")).collect()]
    assert masked.count('we set token = "<key>" there') == 12
    assert 'an old token = "<id>" is gone' in masked and rows[-1][0] in masked


def test_long_texts_take_time_in_proportion(spark):
    def seconds(n):
        numbers = [f"{i * 7919 % 1000003}.5, n{i}" if i % 50 else f"u{i}@mail.example 10.0.{i % 250}.7" for i in range(n)]
        df = spark.createDataFrame([(" ".join(numbers),)], "text string")
        began = time.monotonic()
        masked = pii.mask(df).head().text
        assert masked.count("<email>") == masked.count("<ip>") == n // 50 and "@" not in masked
        return time.monotonic() - began

    seconds(1000)
    short, long = seconds(10_000), seconds(40_000)
    assert long < 8 * short, (short, long)
