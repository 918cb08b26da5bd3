"""Toxic documents and the sentences that make them so, learned from document labels.

Multiple-instance learning: a document is a bag of sentences, each sentence has
a chance of being toxic, and the document is toxic unless every sentence is
clean (noisy-or). Training only needs labels of documents; the sentence model is
linear in hashed words and word beginnings, so inflected forms count too.

A text is as toxic as its most toxic passage of neighbouring sentences. Faint
evidence, which any clean text has here and there, thus doesn't add up with length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.batches import annotate, byte_view, packed, shared, unpacked
from tickerpulse.llm.hashing import SpanHasher, runs
from tickerpulse.llm.languages import LETTERS
from tickerpulse.llm.samples import labelled_sample
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table

BITS = 18
#: Bytes of a word's beginning that form a feature of their own, beside the whole word.
BEGINNINGS = (4, 5, 6)
#: Labelled documents of each class that are trained on, documents in a batch, batches in all (repeated as needed).
PER_LABEL, BATCH, STEPS = 3000, 100, 480
#: Step size, and what every weight loses per step.
STEP, SHRINK = 0.6, 0.002
#: Sentence weight before any evidence.
START = -9.0
#: Neighbouring sentences whose evidence counts together when a text is scored.
PASSAGE = 32
TOXIC = 0.5
ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", dtype=np.uint8))


class Sentences:
    """Sentences of several texts: their place, their text and the features of their words."""

    def __init__(self, texts: pa.Array, hasher: SpanHasher) -> None:
        data, edges = byte_view(texts)
        plain = LETTERS[data]
        self.starts, self.ends = runs(~ENDS[data], edges)
        self.text = np.searchsorted(edges, self.starts, side="right") - 1
        words, stops = runs(plain != 32, edges)
        hashes = hasher(plain, words, stops)
        # A word that only repeats the one before it adds nothing.
        new = np.append(True, hashes[1:] != hashes[:-1])[: len(words)]
        words, stops = words[new], stops[new]
        self.owner = np.searchsorted(self.starts, words, side="right") - 1
        spans = [stops, *(np.minimum(stops, words + n) for n in BEGINNINGS)]
        self.features = np.stack(
            [
                (hasher(plain, words, stop) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
                for kind, stop in enumerate(spans)
            ],
            axis=1,
        ).astype(np.int32)


def train(sample: pa.Table) -> np.ndarray:
    """Feature weights with the sentence bias in the last place, by gradient steps on document likelihood."""
    weights = np.zeros((1 << BITS) + 1)
    weights[-1] = START
    if not sample.num_rows:
        return weights
    text = sample.column("text").combine_chunks()
    labels = sample.column("label").to_numpy()
    bags = Sentences(text if isinstance(text, pa.Array) else text.chunk(0), SpanHasher())
    order = np.random.default_rng(7).permutation(len(labels))
    squares = np.full(len(weights), 1e-3)
    # Rare toxic documents count as much in all as the clean ones.
    balance = np.clip((labels == 0).sum() / max(1, (labels == 1).sum()), 1, 20)
    sentence_at = np.searchsorted(bags.text, np.arange(len(labels) + 1))
    word_at = np.searchsorted(bags.owner, np.arange(len(bags.starts) + 1))
    batches = np.array_split(order, max(1, len(order) // BATCH))
    for _ in range(max(1, STEPS // len(batches))):
        for batch in batches:
            sentences = np.concatenate([np.arange(sentence_at[d], sentence_at[d + 1]) for d in batch])
            if not len(sentences):
                continue
            words = np.concatenate([np.arange(word_at[s], word_at[s + 1]) for s in sentences])
            place = np.repeat(np.arange(len(sentences)), word_at[sentences + 1] - word_at[sentences])
            features = bags.features[words]
            value = weights[-1] + np.bincount(place, weights[features].sum(axis=1), len(sentences))
            document = np.repeat(np.arange(len(batch)), sentence_at[batch + 1] - sentence_at[batch])
            evidence = np.bincount(document, np.logaddexp(0, value), len(batch))
            # Slope of the document's log-likelihood by its evidence; times each sentence's own chance.
            pull = np.where(labels[batch] == 1, balance / np.expm1(np.clip(evidence, 1e-12, 50)), -1.0)
            slope = pull[document] / (1 + np.exp(-np.clip(value, -50, 50))) / len(batch)
            gradient = np.bincount(features.ravel(), np.repeat(slope[place], features.shape[1]), len(weights))
            gradient[-1] = 0
            squares += gradient**2
            weights += STEP * gradient / np.sqrt(squares)
            np.maximum(weights[:-1] - SHRINK, 0, out=weights[:-1])
    return weights


def worst_passage(value: np.ndarray, text: np.ndarray, start: float, n: int) -> np.ndarray:
    """Evidence of the most toxic passage of each of ``n`` texts, from the weights of their sentences.

    Sentences that weigh no more than ``start`` hold no evidence and add nothing.
    """
    total = np.append(0, np.cumsum(np.where(value > start, np.logaddexp(0, value), 0)))
    place = np.arange(len(value)) + 1
    first = np.searchsorted(text, text)
    worst = np.zeros(n)
    np.maximum.at(worst, text, total[place] - total[np.maximum(first, place - PASSAGE)])
    return worst


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` plus ``score`` (0 to 1) and ``toxic_spans``, the sentences that are toxic by themselves.

    Spans are in code points, ends exclusive. Null and empty texts score 0.
    Existing columns with the names of the new ones are replaced.
    """
    load = shared(docs.sparkSession, weights.astype(np.float32))

    def make():
        weights, hasher = load(), SpanHasher()

        def compute(texts: pa.Array) -> dict:
            bags = Sentences(texts, hasher)
            value = weights[-1] + np.bincount(bags.owner, weights[bags.features].sum(axis=1), len(bags.starts))
            evidence = worst_passage(value, bags.text, weights[-1], len(texts))
            spans: list[list[dict]] = [[] for _ in range(len(texts))]
            bad = np.flatnonzero(value >= 0)
            if len(bad):
                data, edges = byte_view(texts)
                letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                for s in bad.tolist():
                    row = int(bags.text[s])
                    start, end = letters[[bags.starts[s], bags.ends[s]]] - letters[edges[row]]
                    spans[row].append({"start": int(start), "end": int(end), "score": float(1 / (1 + np.exp(-value[s])))})
            return {"score": -np.expm1(-evidence), "toxic_spans": spans}

        return compute

    return annotate(docs, make, "score double, toxic_spans array<struct<start:long,end:long,score:double>>")


def without_toxic(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The rows of ``docs`` that score below the limit; null and empty texts stay."""
    return unpacked(score_toxicity(packed(docs), weights).where(F.col("score") < TOXIC), docs.columns)


def learn(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Train on a bounded sample of the documents that ``labels`` ``(doc_id, toxic)`` marks."""
    return train(labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), PER_LABEL))


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Per document its toxicity; a fifth of the documents, by a hash of the id, is never learned from."""
    configure(spark)
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    weights = learn(docs, read_table(spark, base, "labels").where(~held_out()))
    return score_toxicity(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )
