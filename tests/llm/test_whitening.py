from __future__ import annotations

import numpy as np
import pytest

from tickerpulse.llm.whitening import LARGEST, whitened_components

SCHEMA = "vec_id long, vector array<long>, whitened string"


def expected(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Standard deviations along the components and the components, from a dense decomposition."""
    rows = np.unique(vectors, axis=0)
    centred = rows - rows.mean(axis=0)
    _, values, axes = np.linalg.svd(centred, full_matrices=False)
    return values / np.sqrt(len(rows)), axes.T


def by_id(result) -> dict[int, list]:
    out: dict[int, list] = {}
    for r in sorted(result.collect(), key=lambda r: r["component"]):
        out.setdefault(r["vec_id"], []).append(r)
    return out


@pytest.mark.parametrize("scale", [1, 1000])
def test_equals_a_dense_decomposition(spark, scale):
    rng = np.random.default_rng(4)
    # Spreads over four orders of magnitude, far from zero.
    vectors = np.rint(rng.normal(size=(300, 20)) * np.geomspace(3, 30_000, 20) * scale).astype(int) + 1_000_000
    vectors[200:] = vectors[7]
    rows = by_id(whitened_components(spark.createDataFrame([(i, v.tolist(), "own") for i, v in enumerate(vectors)], SCHEMA)))
    spread, axes = expected(vectors)
    want = (vectors - np.unique(vectors, axis=0).mean(axis=0)) @ axes[:, :16] / spread[:16]
    got = np.array([[r["whitened"] for r in rows[i]] for i in range(len(vectors))])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-7
    assert np.allclose([r["explained"] for r in rows[0]], (spread**2 / (spread**2).sum())[:16], rtol=1e-9)
    assert {r["n"] for own in rows.values() for r in own} == {200}
    assert rows[0][0]["identity_error"] < 1e-9
    total = np.unique(vectors, axis=0).sum(axis=0)
    for i, v in enumerate(vectors[:20]):
        exact = sum((200 * int(x) - int(s)) ** 2 for x, s in zip(v, total, strict=True))
        assert rows[i][0]["deviation"] == (exact if exact < 2**63 else None)


def test_odd_rows(spark):
    rows = [
        (1, [1, 5, 2], None),
        (1, [1, 5, 2], None),
        (None, [3, 5, 2], None),
        (4, [5, 5, 2], None),
        (5, None, None),
        (6, [], None),
        (7, [1, None, 2], None),
        (8, [1, 2], None),
        (9, [LARGEST * 4, 1, 1], None),
    ]
    found = by_id(whitened_components(spark.createDataFrame(rows, SCHEMA)))
    assert {i: len(r) for i, r in found.items()} == {1: 6, None: 3, 4: 3}
    # Only the first entry varies, so there is one component with variance.
    assert [abs(r["whitened"]) if r["whitened"] is not None else None for r in found[4]] == [pytest.approx(1.5**0.5), None, None]
    assert [r["explained"] for r in found[4]] == [pytest.approx(1.0), 0.0, 0.0]
    same = by_id(whitened_components(spark.createDataFrame([(i, [2, 3], None) for i in range(4)], SCHEMA)))
    assert all(r["whitened"] is None and r["n"] == 1 and r["deviation"] == 0 for own in same.values() for r in own)
    assert whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
