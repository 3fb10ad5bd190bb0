"""Quality measures against a plain version, and the cascade's result in any order."""

import random
import re

from tickvault.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + n for i, w in enumerate(windows) if windows.count(w) > 1 for n in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_exclamations": text.count("!"), "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
    }


def texts():
    rng = random.Random(8)
    odd = [None, "", " \n\t", "a", "a b c d e", "a b c d e f", "x " * 50, "é\x1cü 😀 b\u00a0c", "a b\n\na b\r\n a b\na b", "# $ | <>"]
    return odd + ["".join(rng.choices(["a ", "b ", "c\n", "dd\t", "|", "é "], k=rng.randrange(90))) for _ in range(150)]


def test_measures(spark):
    df = spark.createDataFrame([(t, 1) for t in texts()], "text string, n_words long")
    for r in quality.judge(df).collect():
        want = plain(r.doc.text)
        assert {k: r[k] for k in want} == want, r.doc.text


def test_order_does_not_change_the_result(spark):
    df = spark.createDataFrame([(t,) for t in texts()], "text string")
    rules = quality.BASE + quality.FURTHER
    assert set(quality.ordered(quality.judge(df), rules)) == set(rules)
    kept = [sorted(r.text for r in quality.keep_good(df, rules=x).collect()) for x in (rules, rules[::-1])]
    assert kept[0] == kept[1]
    assert quality.keep_good(df).columns == df.columns
    assert quality.keep_good(df.limit(0)).collect() == []
