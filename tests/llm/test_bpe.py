"""Byte-level BPE: the ids of the reference tokenizer, and exact round trips."""

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tickvault.llm import bpe

PATH = bpe.vocabulary("byte_bpe_multi_50k.tiktoken")
CODEC = bpe.codec(PATH)
PLAIN = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=CODEC.ranks, special_tokens={})
ODD = ["", " ", "a" * 5000, " " * 3000 + "x", "1234567890" * 40, "日本語 😀😀 é́", "abab" * 500, "it's\r\n\n\tI'LL", "\x00\x7f�"]


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text("abcdehilnorst '\n", min_size=5), st.sampled_from(ODD)))
def test_same_ids_and_round_trip(text):
    ids = CODEC.encode(text)
    assert ids == PLAIN.encode_ordinary(text)
    assert CODEC.decode(ids) == text.encode()


def test_columns(spark):
    df = spark.createDataFrame([(t,) for t in [*ODD, None]], "text string").withColumn("ids", bpe.encode(F.col("text"), PATH))
    for text, ids, decoded in df.withColumn("decoded", bpe.decode(F.col("ids"), PATH)).collect():
        assert ids == PLAIN.encode_ordinary(text or "")
        assert bytes(decoded) == (text or "").encode()
