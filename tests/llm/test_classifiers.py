"""Toxicity, quality and languages: held-out accuracy on the test tables, and odd rows."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from tests.conftest import data_root
from tests.llm.odd_rows import awkward, documents
from tickerpulse.llm import languages, quality, toxicity
from tickerpulse.llm.hashing import SpanHasher


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.1")


def accuracy(result, truth, column):
    rows = result.where("held_out").join(truth, "doc_id").select("predicted", column).collect()
    assert len(rows) > 500
    return sum(r[0] == r[1] for r in rows) / len(rows)


def test_toxicity_on_held_out_documents(spark, base):
    labels = spark.read.parquet(f"{base}/labels.parquet")
    # About one label in fifty marks a text without any toxic word.
    assert accuracy(toxicity.document_toxicity(spark, base), labels, "toxic") > 0.97


def test_quality_on_held_out_documents(spark, base):
    labels = spark.read.parquet(f"{base}/labels.parquet")
    assert accuracy(quality.document_quality(spark, base), labels, "quality") > 0.98


def test_languages_on_held_out_documents(spark, base):
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    found = languages.document_languages(spark, base).withColumnRenamed("lang_pred", "predicted")
    assert accuracy(found, truth, "lang") > 0.98


# Invented texts: an insult marks the toxic ones.
TOXIC = {i: f"The day was calm and long. {'You are a vile gronk, go away.' if i % 2 else 'We had tea at noon.'} Bye" for i in range(20, 120)}


def test_toxic_sentences_are_located(spark):
    docs = documents(spark, TOXIC)
    labels = spark.createDataFrame([(i, i % 2) for i in TOXIC] + [(20, None), (5, 7)], "doc_id long, toxic int")
    weights = toxicity.learn(docs, labels)
    new = documents(spark, awkward() | {10: "É fine. Such a vile gronk you are. Fine.", 11: "A calm tea at noon"}, repeat=2)
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(new, weights).collect()}
    assert rows[10]["score"] >= 0.5 and [(s["start"], s["end"]) for s in rows[10]["toxic_spans"]] == [(7, 33)]
    assert all(rows[i]["score"] < 0.5 for i in rows if i != 10) and rows[1]["score"] == rows[2]["score"] == 0
    kept = toxicity.without_toxic(new, weights)
    assert kept.columns == new.columns and kept.count() == new.count() - 2
    assert {r["score"] for r in kept.collect()} == {"own"}
    nothing = toxicity.learn(docs.limit(0), labels)
    assert toxicity.score_toxicity(new, nothing).where("score >= 0.5").count() == 0


def test_long_clean_texts_are_not_toxic(spark):
    weights = toxicity.learn(documents(spark, TOXIC), spark.createDataFrame([(i, i % 2) for i in TOXIC], "doc_id long, toxic int"))
    calm = "We had tea. " * 20_000
    # A word that is only faintly suspicious: far from toxic in any sentence, but in all of them.
    faint = weights.copy()
    faint[toxicity.Sentences(pa.array(["tea"]), SpanHasher()).features[0, 0]] += 3
    new = documents(spark, {1: calm, 2: calm + "You are a vile gronk, go away. " + calm})
    for learned in (weights, faint):
        rows = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(new, learned).collect()}
        assert rows[1] < 0.1 and rows[2] >= 0.5
    assert [r["doc_id"] for r in toxicity.without_toxic(new, weights).collect()] == [1]


def test_quality_of_odd_rows(spark):
    bad = documents(spark, {i: "BUY!! NOW!! " * 9 if i % 2 else f"A quiet sentence about the number {i}." for i in range(60)})
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, label int")
    weights = quality.train(quality.labelled_sample(bad, labels, 100))
    new = documents(spark, awkward() | {10: "BUY!! MORE!! NOW!!", 11: "A quiet sentence about tea."}, repeat=2)
    rows = {r["doc_id"]: r["score"] for r in quality.score_quality(new, weights).collect()}
    assert rows[10] < 0.5 < rows[11] and all(0 <= s <= 1 for s in rows.values())
    assert rows[1] == rows[2]
    assert quality.train(quality.labelled_sample(bad.limit(0), labels, 100))[-1] == 0


def test_languages_of_odd_rows_and_mixtures(spark):
    english, german = "the cat and the dog with the bird ", "der hund und die katze mit dem vogel "
    labelled = spark.createDataFrame(
        [("en", english * 30), ("de", german * 30), (None, english), ("en", None)], "lang string, text string"
    )
    new = documents(spark, awkward() | {10: english * 20 + german * 60, 11: german, 12: english}, repeat=2)
    rows = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in languages.identify(new, labelled).collect()}
    assert [rows[i][0] for i in (10, 11, 12)] == ["de", "de", "en"]
    assert 0.6 < rows[10][1] < 0.9
    assert all(rows[i] == ("und", 0.0) for i in (1, 2, 3, 9))
    assert all(rows[i][0] in ("en", "de") for i in (4, 5, 6, 7, 8))
    assert {r["lang_pred"] for r in languages.identify(new, labelled.limit(0)).collect()} == {"und"}
    assert languages.identify(new.limit(0), labelled).count() == 0


def test_texts_of_many_languages(spark):
    rng = random.Random(2)
    # Six invented languages, each with letters and words of its own.
    letters = ["abcde", "fghij", "klmno", "pqrst", "uvwxy", "äöüßz"]
    words = [["".join(rng.choices(own, k=5)) for _ in range(30)] for own in letters]

    def text(share: dict[int, int]) -> str:
        return " ".join(" ".join(rng.choices(words[i], k=n)) for i, n in share.items())

    labelled = spark.createDataFrame([(f"l{i}", text({i: 3000})) for i in range(6)], "lang string, text string")
    texts = {1: text({0: 80, 1: 80, 2: 80, 3: 80, 4: 80, 5: 100}), 2: "\u2177", 3: " " * 64 + "\u2177", 4: " " * 6400 + "b"}
    rows = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in languages.identify(documents(spark, texts), labelled).collect()}
    assert rows[1][0] == "l5" and rows[1][1] == pytest.approx(0.2, abs=0.02)
    # The Roman numeral is a number, wherever it stands.
    assert rows[2] == rows[3] == ("und", 0.0) and rows[4][0] == "l0"
