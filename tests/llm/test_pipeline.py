"""The corpus pipeline: stage order, unchanged columns, and whole results."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_only_remove(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(spark, stage(spark, docs, sf001), "pipeline-test")
        left = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns and len(set(left)) == len(left) and set(left) <= ids
        ids = set(left)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids
    assert len(ids) > 50


def test_run(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).count() > 50
