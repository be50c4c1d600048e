"""Corpus jobs: each applies one operator to its whole table and returns the result per row.

``folder`` holds one ``<table>.parquet`` per table.  Texts and lists of ids are returned as
digests, so that results of two runs can be compared without moving the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.session import checkpointed, run_folder

from . import collocations, jaccard, metric_tree, mixing, page_text, pieces, quality, repeats, secret_scan, toxicity, web_archive
from .common import sha256, table


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the 32k-piece model, decode the ids, and digest both."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode(table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")
    return pieces.decode(encoded, model).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        sha256(F.array_join("piece_ids", ",")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix takes, and its source's target."""
    return mixing.mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", mixing.taken().alias("taken"), F.transform("draws", lambda x: x["shard"]).alias("shards"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and the corpus policy's verdict for every document."""
    rows = quality.ledger(table(spark, folder, "documents"))
    return quality.apply_policy(rows, quality.CORPUS_POLICY).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.fails(quality.BASE_POLICY).alias("base_failed"), "kept", "failed", "policy")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ratio = secret_scan.train(secret_scan.ordinary_identifiers(docs), secret_scan.random_strings())
    found = secret_scan.scan(docs, ratio).drop("text")
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda x: x["kind"] != "random")
    return found.select(
        "doc_id", *map(number, secret_scan.KINDS[:3]), sha256(secret_scan.joined(base)).alias("base_sha256"),
        secret_scan.joined(F.col("spans")).alias("spans"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label")).where(~held_out & F.col("label").isNotNull())
    model = toxicity.fit(checkpointed(toxicity.sampled(docs, labels)))
    scored = toxicity.score(docs, model).withColumn("held_out", held_out)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = metric_tree.scaled(table(spark, folder, "embeddings"))
    return metric_tree.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose five-word shingles are at least 75 percent alike."""
    return jaccard.similar_documents(table(spark, folder, "documents"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 200-byte strings that stand elsewhere too."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return repeats.without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return page_text.main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back, and tell how each was recorded."""
    path = run_folder(spark, "web-archive")
    web_archive.write_archives(table(spark, folder, "pages").withColumn("payload", F.encode("html", "UTF-8")), path)
    return web_archive.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest two thousand phrases of every language."""
    return collocations.collocations(table(spark, folder, "documents"))
