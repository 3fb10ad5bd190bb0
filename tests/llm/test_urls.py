"""URL filtering: rules against a plain version, and held-out accuracy of the models."""

import random

from tickvault.llm import urls

ALLOW, BLOCK = ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"]


def plain(url):
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in ALLOW + BLOCK if f".{host}".endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_rules_and_odd_urls(spark):
    odd = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/1?x#y", "http://example.org", "http://xorg/", "x://org/es/",
           "http://a.com/fr/x://y", "http://b.com?/fr/", "http://example.org/en/12", "http://nexample.org/en/12", "http://É.org/\n#"]
    df = spark.createDataFrame([(u, "h") for u in odd * 2], "url string, host string")
    got = urls.judge(df, ALLOW, BLOCK).collect()
    assert len(got) == len(df.collect())
    for r in got:
        assert (r.host, r.path, r.rule) == plain(r.page.url)
        assert r.verdict == ("block" if r.rule in BLOCK else "allow") or r.rule is None
    assert urls.judge(df.limit(0), ALLOW, BLOCK).collect() == []


def test_models_learn_from_judged_urls(spark):
    """Made-up URLs: unjudged hosts resemble either the allowed or the blocked ones."""
    rng = random.Random(6)
    good = ["news", "wiki", "school", "book"]
    bad = ["casino", "xxl-bet", "pills", "win4u"]
    rows = []
    for i in range(1200):
        kind = i % 2
        name = "-".join(rng.choices(bad if kind else good, k=2)) + str(rng.randrange(100))
        top = rng.choice(["com/de/" if kind else "com/fr/", "net/xx/"])
        rows.append((f"http://{name}.{top}{rng.choice(bad if kind else good)}", kind))
    got = urls.judge(spark.createDataFrame(rows, "url string, kind long"), ALLOW, BLOCK).where("rule is null").collect()
    assert len(got) > 400
    assert sum((r.verdict == "block") == bool(r.page.kind) for r in got) / len(got) > 0.95
