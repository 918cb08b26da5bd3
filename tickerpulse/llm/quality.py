"""Text quality from supervised subword embeddings.

Every word and every short run of characters has a learned vector, found by
hashing. A document is the average of its vectors and a softmax layer tells its
class. A word that repeats the one before it adds one more feature, since an
average of vectors alone cannot see repetition. Vectors and layer are trained
together by stochastic gradient descent. For scoring, each vector is reduced to
the one number that the layer makes of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.batches import annotate, byte_view, shared
from tickerpulse.llm.hashing import ASCII_SPACE, SpanHasher, gram_buckets, runs
from tickerpulse.llm.samples import labelled_sample
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table

BITS, GRAMS, WIDTH = 17, (3, 4, 5), 8
#: Labelled documents of each class that are trained on, passes over them, and the first step size.
PER_LABEL, PASSES, STEP = 2000, 5, 0.5
GOOD = 0.7


class Features:
    """Hashed features of several texts, as ``(buckets, start, end)`` groups: per group, a text owns one range."""

    def __init__(self, texts: pa.Array, hasher: SpanHasher) -> None:
        data, edges = byte_view(texts)
        self.groups = []
        for n in GRAMS:
            buckets = gram_buckets(data, n, BITS)
            stop = np.maximum(edges[:-1], edges[1:] - n + 1)
            self.groups.append((buckets, np.minimum(edges[:-1], len(buckets)), np.minimum(stop, len(buckets))))
        starts, ends = runs(~ASCII_SPACE[data], edges)
        words = hasher(data, starts, ends)
        again = np.append(False, words[1:] == words[:-1])[: len(words)]
        first = np.searchsorted(starts, edges)
        again[first[:-1][first[:-1] < len(words)]] = False
        word_buckets = (words >> np.uint64(64 - BITS)).astype(np.uint32)
        repeats = np.where(again, np.uint32(1 << BITS), np.uint32((1 << BITS) + 1))
        self.groups += [(word_buckets, first[:-1], first[1:]), (repeats, first[:-1], first[1:])]

    def of(self, row: int) -> np.ndarray:
        return np.concatenate([buckets[a[row] : b[row]] for buckets, a, b in self.groups])


def train(sample: pa.Table) -> np.ndarray:
    """One number per feature and, last, the bias: their mean is the log-odds of a good text."""
    rng = np.random.default_rng(11)
    size = (1 << BITS) + 2
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (size, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    labels = sample.column("label").to_numpy()
    bags, hasher = [], SpanHasher()
    for batch in sample.select(["text"]).to_batches(max_chunksize=200):
        features = Features(batch.column(0), hasher)
        bags += [np.unique(features.of(i), return_counts=True) for i in range(batch.num_rows)]
    steps = PASSES * max(1, len(bags))
    done = 0
    for _ in range(PASSES):
        for i in rng.permutation(len(bags)).tolist():
            buckets, counts = bags[i]
            rate = STEP * (1 - done / steps)
            done += 1
            if not len(buckets):
                continue
            share = (counts / counts.sum()).astype(np.float32)
            middle = share @ vectors[buckets]
            value = middle @ layer + bias
            chance = np.exp(value - value.max())
            slope = -chance / chance.sum()
            slope[labels[i]] += 1
            back = layer @ slope
            layer += rate * np.outer(middle, slope)
            bias += rate * 0.1 * slope
            # A feature's share in one text is tiny; the factor keeps its vector moving at the layer's pace.
            vectors[buckets] += rate * np.outer(np.minimum(share * 100, 1.0), back)
    toward_good = layer[:, 1] - layer[:, 0]
    return np.append(vectors @ toward_good, bias[1] - bias[0])


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` plus ``score``, the chance (0 to 1) that the text is good.

    Null and empty texts have no evidence and get the bias alone. An existing
    ``score`` is replaced.
    """
    load = shared(docs.sparkSession, weights)

    def make():
        weights, hasher = load(), SpanHasher()

        def compute(texts: pa.Array) -> dict:
            total, count = np.zeros(len(texts)), np.zeros(len(texts), dtype=np.int64)
            for buckets, start, end in Features(texts, hasher).groups:
                sums = np.append(0.0, np.cumsum(weights[buckets]))
                total += sums[end] - sums[start]
                count += end - start
            return {"score": 1 / (1 + np.exp(-(total / np.maximum(count, 1) + weights[-1])))}

        return compute

    return annotate(docs, make, "score double")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per document its quality; a quarter of the documents, by a hash of the id, is never learned from."""
    configure(spark)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(~held_out)
    weights = train(labelled_sample(docs, labels.select("doc_id", F.col("quality").alias("label")), PER_LABEL))
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
