from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.odd_rows import awkward, documents
from tickerpulse.llm.near_copies import without_copies


def test_stages_keep_the_columns_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = docs.checkpoint() if spark.sparkContext.getCheckpointDir() else docs
    assert docs.count() > before / 2
    assert docs.where("n_chars != length(text)").count() == 0
    assert docs.where("text rlike '@mail[0-9]'").count() == 0


def test_texts_with_scattered_changes_are_no_copies(spark, sf001):
    words = [f"w{i}" for i in range(200)]
    changed = [f"x{i}" if i % 40 == 20 else w for i, w in enumerate(words)]
    one_change = [*words[:100], "x", *words[101:]]
    # Shared shingles of 1 and 2: 82 % of those of four words, but 77 % of those of five.
    docs = documents(spark, {i: " ".join(t) for i, t in enumerate([words, changed, one_change], 1)})
    assert {r["doc_id"] for r in without_copies(docs, 4).collect()} == {1}
    assert {r["doc_id"] for r in corpus_pipeline.drop_copies(spark, docs, sf001).collect()} == {1, 2}


def test_stages_take_odd_and_empty_tables(spark, sf001, odd):
    given = documents(spark, awkward(), repeat=2).withColumn("meta.url", F.lit("own"))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, given, sf001).columns == given.columns, name
        assert stage(spark, given.limit(0), sf001).count() == 0, name
    assert corpus_pipeline.run(spark, odd).count() > 0
    assert os.path.isdir(odd)
