"""The whole pipeline on a small made-up corpus."""

import random

import corpus_pipeline
from test_repeats import brute


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))
    shared = prose(70)
    rows = [(i, f"{prose(80)} {shared} {prose(60)} mail user{i}@mail.example now") for i in range(40)]
    rows += [(100 + i, rows[0][1]) for i in range(5)] + [(200, "junk " * 50), (201, None), (202, "")]
    df = spark.createDataFrame([(i, t, "en", "s", 7, None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, print string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == df.columns
        docs = docs.checkpoint()
        seen.append({r.doc_id: r.text for r in docs.collect()})
    assert set(seen[0]) == set(range(40)) | set(range(100, 105))
    assert set(seen[1]) == set(range(40))
    keys = sorted(seen[1])
    assert [seen[2][k].encode() for k in keys] == brute([seen[1][k] for k in keys])
    assert all("<email>" in t and "@" not in t for t in seen[3].values())
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(40))
