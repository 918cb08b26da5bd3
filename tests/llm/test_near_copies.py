"""Near copies of documents and vectors against comparisons of every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.odd_rows import awkward, documents
from tickerpulse.llm.near_copies import find_copies, without_copies
from tickerpulse.llm.vector_links import link_vectors


def groups(ids: list[int], pairs) -> dict[int, int]:
    """Smallest connected id of each id."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(label[a], label[b])
            if label[a] != least or label[b] != least:
                label[a] = label[b] = least
                changed = True
    return label


def shingles(text: str | None) -> set:
    words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def test_copies_equal_all_pairs(spark):
    rng = random.Random(5)
    texts: dict[int | None, str | None] = dict(awkward())
    for family in range(12):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 12, 60, 150]))]
        for _ in range(rng.choice([2, 5, 40])):
            own = list(words)
            for _ in range(rng.randint(0, max(1, len(own) // 12))):
                own[rng.randrange(len(own))] = f"x{rng.randint(0, 50)}"
            texts[100 + len(texts)] = rng.choice([" ", "\n "]).join(own).upper() if rng.random() < 0.5 else " ".join(own)
    ids = [i for i in texts if i is not None]
    sets = {i: shingles(texts[i]) for i in ids}
    pairs = [
        (a, b)
        for a in ids
        for b in ids
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    want = groups(ids, pairs)
    docs = documents(spark, texts, repeat=2)
    rows = find_copies(docs).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), want[r["doc_id"]])
            assert r["kept"] == (r["doc_id"] == r["component_id"])
    left = without_copies(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {*want.values(), None}
    assert find_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [3, 40])
def test_vectors_equal_all_pairs(spark, size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(60, size))
    vectors = np.concatenate([centres, centres[:20] + rng.normal(size=(20, size)) * 0.2, np.repeat(centres[:1], 700, axis=0) * 3])
    vectors = vectors.astype(np.float32)
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    want = groups(list(range(len(vectors))), np.argwhere(near).tolist())
    odd = [None, [], [0.0] * size, [None] * size, [float("nan")] * size, [float("inf")] * size, [1.0]]
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)] + [(9000 + i, v, 1) for i, v in enumerate(odd)] + [(None, [1.0] * size, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in link_vectors(table).collect()}
    assert len(found) == len(rows)
    for i in range(len(vectors)):
        assert (found[i]["n_links"], found[i]["component_id"]) == (int(near[i].sum()), want[i])
    assert all(found[9000 + i]["n_links"] == 0 and found[9000 + i]["kept"] for i in range(len(odd)))
    assert found[None]["n_links"] == 0 and found[None]["kept"]
    assert link_vectors(table.limit(0)).count() == 0
    assert link_vectors(table.where("vec_id between 9000 and 9005")).where("n_links = 0 and kept").count() == 6
