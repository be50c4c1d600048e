"""The corpus pipeline's near-duplicate stage on a few rows."""

from __future__ import annotations

import corpus_pipeline


def test_near_duplicate_stage_keeps_one_of_each_and_rows_without_id(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(3, long, "a"), (5, long + " more", "b"), (8, "quite another text of seven words", "a"), (9, None, None), (None, long, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.source or "") for r in kept.collect()) == [(0, "c"), (3, "a"), (8, "a"), (9, "")]


def test_near_duplicate_stage_keeps_one_row_of_a_repeated_id(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(3, long, "b"), (3, long, "a"), (3, long + " more", "a"), (5, long, "a"), (8, None, "a"), (8, "another text", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(tuple, corpus_pipeline.keep_one_of_each(spark, docs, "").collect())) == [(3, long, "a"), (8, "another text", "b")]
