"""Language identification: held-out accuracy on small made-up languages, and odd rows."""

import random

from pyspark.sql import functions as F
from tickvault.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["ka", "sch", "ung", "er"], "cc": ["é", "lo", "que", "aux"]}


def made_up(lang, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(rng.randrange(3, 60)))


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    rows = [(lang, made_up(lang, rng)) for lang in SYLLABLES for _ in range(150)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows[:300] + [(None, "x"), ("aa", None)], "lang string, text string")
    model = language.fit(df, sample=60)
    test = spark.createDataFrame(rows[300:], "lang string, text string")
    got = test.select("lang", language.identify(F.col("text"), model, test).alias("p")).collect()
    assert sum(r.lang == r.p.lang_pred for r in got) / len(got) > 0.97
    assert all(0 <= r.p.score <= 1 for r in got)


def test_texts_without_letters_and_no_model(spark):
    df = spark.createDataFrame([("aa", "kalo mi"), ("bb", "schung")], "lang string, text string")
    odd = spark.createDataFrame([(None,), ("",), ("12 _ ! ½",), ("ж",)], "text string")
    got = [r.p.lang_pred for r in odd.select(language.identify(F.col("text"), language.fit(df), odd).alias("p")).collect()]
    assert got[:3] == ["und"] * 3 and got[3] in ("aa", "bb")
    none = language.fit(df.limit(0))
    assert {r.p.lang_pred for r in df.select(language.identify(F.col("text"), none, df).alias("p")).collect()} == {"und"}


def test_copies_take_one_place_in_the_sample(spark):
    letters = "abcdefghijklmnopqrst"
    rows = [("aa", f"{x * 3} {x * 3}") for x in letters for _ in range(50)]
    model = language.fit(spark.createDataFrame(rows, "lang string, text string"), sample=len(letters))
    assert set(model.words) == {x * 3 for x in letters}
