from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.odd_rows import awkward, documents
from tickerpulse.llm.token_counts import Merges, TokenCounter, count_tokens

PIECES = ["a", "aa", "ab", " ", "  ", "\n", "\t", "'s", "don't", "é", "日本", "🚀", "<|endoftext|>", "12", "٣", "\x1c", "\u3000", "hello", "!!", " the", "\x00"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_library(vocabulary):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14))) for _ in range(5000)]
    texts += ["a" * 3000, "ab" * 2000, " " * 2000, "日" * 1500]
    library = Tokenizer.from_file(vocabulary)
    counter = TokenCounter(Merges(vocabulary))
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counter.count(texts) == want
    assert counter.count(texts[::-1]) == want[::-1]


def test_odd_rows(spark, vocabulary):
    texts = {i: t for i, t in awkward().items() if i != 6} | {6: "x" * 100_000}
    rows = count_tokens(documents(spark, texts, repeat=2), vocabulary, limit=3).collect()
    library = Tokenizer.from_file(vocabulary)
    assert len(rows) == 2 * len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 3)
    assert count_tokens(documents(spark, texts).limit(0), vocabulary).count() == 0


def test_slices_without_any_text(spark, vocabulary):
    counter = TokenCounter(Merges(vocabulary))
    assert counter.count([]) == [] and counter.count([None]) == [0] and counter.count(["", None, ""]) == [0, 0, 0]
    rows = count_tokens(documents(spark, {1: None, 2: "", 3: None}).coalesce(1), vocabulary).collect()
    assert [(r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in rows] == [(0, 0, False)] * 3
