"""The corpus pipeline: raw documents in, token ids of a cleaned and mixed corpus out.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``run`` writes every stage's rows
as Parquet below the session's shared checkpoint folder and reads them again for the next one, so
a lost executor costs a few files, not the stages before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lendlake.llm import jaccard, mixing, pieces, quality, secret_scan
from lendlake.llm.common import mark_likely, table
from lendlake.session import checkpointed, run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the corpus policy's quality rules."""
    rows = quality.ledger(docs, docs.columns)
    return rows.where(~quality.fails(quality.CORPUS_POLICY)).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that link by similar shingles, keep the one with the smallest id.

    Rows that repeat an id are one document: the row with the smallest text stays, ties broken by
    the other columns.  Documents without an id can't be told apart by it; all of them stay."""
    linked = jaccard.similar_documents(docs.where("doc_id is not null"))
    extra = linked.groupBy("doc_id").agg(F.bool_and(F.expr("doc_id <> component_id")).alias("extra"))
    extra = checkpointed(extra.where("extra").select("doc_id"))
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Only documents that may be in question move; all others stay where they are.
    marked = mark_likely(docs, extra.union(repeated), "doc_id", "_unsure")
    unsure = marked.where("_unsure and doc_id is not null").select(docs.columns).join(extra, "doc_id", "left_anti").select(docs.columns)
    order = W.partitionBy("doc_id").orderBy(F.col("text").asc_nulls_last(), *(x for x in docs.columns if x not in ("doc_id", "text")))
    first = unsure.withColumn("_place", F.row_number().over(order)).where("_place = 1").select(docs.columns)
    return first.union(marked.where("not _unsure or doc_id is null").select(docs.columns))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of every secret; the rest of each text stays."""
    ratio = secret_scan.train(secret_scan.ordinary_identifiers(docs), secret_scan.random_strings())
    found = secret_scan.scan(docs, ratio, "secret_spans")
    return found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secret_spans"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources come near their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of every text."""
    return pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents and return the last one's rows."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
