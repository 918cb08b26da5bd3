from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.odd_rows import awkward, documents
from tickerpulse.llm.mixing import Mix, document_mix, mixed, split, targets


def test_targets_share_the_budget_and_stop_at_the_cap():
    mix = Mix()
    assert targets([100, 100, 100], mix) == [200.0, 2 / 3 * 250, 1 / 3 * 250]
    assert targets([1000, 1, 1], mix)[1:] == [2.0, 2.0]
    assert targets([0, 0], mix) == [0.0, 0.0] and targets([], mix) == []


def test_splitting_tree_deals_everything_evenly():
    lots = split(np.array([100, 7, 0, 33]), 8, np.random.default_rng(1))
    assert np.array(lots).sum(axis=0).tolist() == [100, 7, 0, 33]
    assert {int(lot.sum()) for lot in lots} <= {17, 18}


def test_mix_of_a_whole_table(spark, sf001):
    rows = document_mix(spark, sf001).collect()
    assert rows and sorted(rows) == sorted(document_mix(spark, sf001).collect())
    source = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source").collect()}
    taken, target = Counter(), {}
    for r in rows:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in target.items())
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in rows)) < 1


def test_mixed_rows_and_odd_documents(spark):
    docs = documents(spark, awkward() | {i: f"text number {i} here" for i in range(20, 60)}, repeat=2)
    out = mixed(docs, Mix(shards=4))
    assert out.columns == docs.columns
    copies = Counter(r["doc_id"] for r in out.select("doc_id").collect())
    assert copies and max(copies.values()) <= 4  # every row stands twice in the table
    assert mixed(docs.limit(0)).count() == 0


def test_shards_grow_with_the_data(spark):
    docs = documents(spark, {i: f"w{i} " * 50 for i in range(2000)})
    out = mixed(docs, Mix(shards=2, shard_words=10_000))
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 15 and max(sizes) < 3 * min(sizes)
