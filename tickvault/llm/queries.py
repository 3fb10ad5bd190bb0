"""Corpus jobs over the tables of a data folder, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import bpe, language, lexical, neighbours, packing, pii, products, quality, repeats, resampling, sharding, simhash, urls
from tickvault.llm.common import KEY, ranked, read, stored, text_key
from tickvault.sources.tables import new_workspace

#: The site rules of the corpus: hosts with the beginning of a path.
ALLOWED = ["org/", "com/fr/"]
BLOCKED = ["example.org/es/", "example.org/en/1", "com/de/"]
SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, by site rules or else by what allowed URLs look like."""
    found = urls.judge(read(spark, data_dir, "pages").select("page_id", "url"), ALLOWED, BLOCKED)
    return found.select("page.page_id", "host", "path", "rule", "verdict", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.fit(docs.where("not held_out"))
    found = docs.withColumn("found", language.identify(F.col("text"), model, docs))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, with nearly equal bytes in all shards, and its place there."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size")
    key = sharding.slot_of(F.col("doc_id")).alias("virtual_slot")
    rows = stored(read(spark, data_dir, "documents").select("doc_id", size, F.crc32(text).alias("text_crc32"), key), "slots")
    path = new_workspace(spark, "slot-map")
    sharding.save_map(spark, sharding.assign(sharding.slot_bytes(rows, "virtual_slot", "size"), SHARDS), path, 1)
    placed = rows.join(sharding.load_map(spark, path).withColumnRenamed("slot", "virtual_slot"), "virtual_slot")
    placed = ranked(placed, "shard", "virtual_slot", [F.col("doc_id"), F.col("text_crc32")], "slot")
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", F.col("slot").cast("long"), grown, "virtual_slot")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    found = quality.judge(read(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.expr(" or ".join(f"({r.condition})" for r in quality.BASE))
    measured = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc.doc_id", *measured, base.alias("base_failed"), F.isnull("rejected_by").alias("kept"), "rejected_by")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long passages that the corpus holds more than once."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digests(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            data, removed = text.encode(), repeats.runs(found)
            kept = repeats.without(data, removed)
            rows.append((len(data), len(data) - len(kept), len(removed), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("*", *text_key(F.col("text"))).join(repeats.repeated(docs), KEY, "left")
    return found.select("doc_id", digests("text", "spans").alias("d")).select("doc_id", "d.*")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: counts by kind, and the places."""
    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", *text_key(F.col("text"))).join(pii.spans(docs), KEY, "left")
    spans = F.coalesce("spans", F.array().cast(f"array<{pii.SPAN}>"))
    names = F.array(*map(F.lit, pii.KINDS))
    listed = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")
    ranks = F.transform(spans, lambda s: s["rank"])
    counts = [
        (F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(pii.KINDS)
    ]
    base = F.sha2(listed(F.filter(spans, lambda s: s["rank"] < pii.KINDS.index("key"))), 256)
    return found.select("doc_id", *counts[:4], base.alias("base_sha256"), listed(spans).alias("spans"), *counts[4:])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    return packing.pack(read(spark, data_dir, "documents"), bpe.vocabulary("word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    path = bpe.vocabulary("byte_bpe_multi_50k.tiktoken")

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        codec, rows = bpe.codec(path), []
        names = [str(i) for i in range(max(codec.bytes_of) + 1)]
        for text in texts:
            ids = codec.encode(text)
            joined = ",".join(map(names.__getitem__, ids)).encode()
            rows.append((len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read(spark, data_dir, "documents")
    return docs.select("doc_id", digests(F.coalesce("text", F.lit(""))).alias("d")).select("doc_id", "d.*")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best by their words."""
    return lexical.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return products.largest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's resemblance to the benchmark's texts, and a weighted draw of a tenth of the longer ones."""
    return resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), percent=10, seed=2024)
