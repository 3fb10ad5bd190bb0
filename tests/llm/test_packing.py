"""Packing: every id in exactly one place, right ids, full sequences, little padding."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from tickvault.llm import packing
from tickvault.llm.bpe import vocabulary
from tokenizers import Tokenizer

PATH = vocabulary("word_bpe_49k.json")


def check(rows, size):
    """Pieces cover documents and sequences without gaps or overlaps."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append((r.start, r.length, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in docs.values():
        at = 0
        for start, length, total in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at == total
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return sum(r.length for r in rows) / (size * len(sequences))


def test_pieces_lie_in_sequences(spark):
    rng = random.Random(1)
    # Made-up texts with odd white space, a special token's name, empty and null ones.
    texts = [None, "", " \n", "a\x1cb c", "<|endoftext|> It's", "É é ΑΣ", "hello world " * 900]
    texts += [" ".join(rng.choices(["the", "corpus", "xqzzt", "12"], k=rng.randrange(1, 120))) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(df, PATH, size=128).collect()
    assert check(rows, 128) > 0.95
    plain = Tokenizer.from_file(PATH)
    plain.encode_special_tokens = True
    for r in rows:
        ids = [*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
    assert packing.pack(df.limit(0), PATH).collect() == []


def test_words_with_signs_have_the_tokenizers_ids():
    """Made-up words whose signs might join what stands before them."""
    plain = Tokenizer.from_file(PATH)
    plain.encode_special_tokens = True
    stems = ["", "It's", "don'", "x1", "CAFÉ", "e\u0301", "É", "…", "a…", "ß", "</w>", "12", "Ⅷ", "a_b", "<|endoftext|"]
    for word in (stem + signs for stem in stems for signs in ["", ".", "...", "'", "'.", ".'s", "_", "$%,", "—.", ">", "!)", "\u0301."]):
        ids = [*plain.encode(word, add_special_tokens=False).ids, 1]
        assert packing.encode(word, PATH) == b"".join(i.to_bytes(4, "little") for i in ids), word


def test_many_empty_documents_share_few_places(spark):
    df = spark.createDataFrame([(i, "") for i in range(1000)] + [(1000, "word " * 40)], "doc_id long, text string")
    assert check(packing.pack(df, PATH, size=64).collect(), 64) > 0.95
    assert len(packing.places(packing.plan({1: 10**9, 41: 5}))) < 10


@pytest.mark.parametrize("seed", range(5))
def test_patterns_use_every_piece(seed):
    rng = random.Random(seed)
    histogram = dict(Counter(rng.choice([rng.randrange(1, 2049), 700, 3]) for _ in range(5000)))
    patterns = packing.plan(histogram)
    used = Counter()
    for lengths, count in patterns:
        assert sum(lengths) <= 2048
        for length in lengths:
            used[length] += count
    assert used == histogram
    assert len(patterns) < 3 * len(histogram)
