"""The corpus pipeline over the small tables, and over rows with nulls and repeats."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_keeps_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = docs.limit(5).selectExpr("cast(null as long) doc_id", "cast(null as string) text", "lang", "source", "n_chars")
    start = docs.unionByName(odd).unionByName(docs.limit(3)).persist()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, start, small_dir)
        assert kept.schema.simpleString() == start.schema.simpleString(), name
        assert 0.5 * start.count() < kept.count() <= start.count(), name


def test_run(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir)
    assert 50 < found.count() < 200 and found.select("doc_id").distinct().count() == found.count()
