from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerpulse.llm import hard_negatives
from tickerpulse.llm.hard_negatives import mine

SCHEMA = "vec_id long, label int, vector array<long>, anchor_id string"


def expected(rows: list[tuple], is_anchor) -> set[tuple]:
    """Every anchor against every row, one by one."""
    good = {i: (l, v) for i, l, v, _ in rows if i is not None and l is not None and v and None not in v}
    out = set()
    for a, (label, vector) in good.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in good.items() if i != a and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out |= {(a, positive, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("anchors,others", [(512, 4096), (7, 20)])
def test_equals_every_pair(spark, monkeypatch, anchors, others):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "VECTORS", others)
    rng = np.random.default_rng(8)
    # Few different entries, so that many scores are equal; a third of the vectors are copies with one label.
    vectors = rng.integers(-2, 4, (300, 6)).tolist()
    rows = [(i, int(rng.integers(0, 4)), v, "own") for i, v in enumerate(vectors)]
    rows[100:200] = [(i, 1, vectors[5], None) for i in range(100, 200)]
    rows += [(300, None, [1] * 6, None), (None, 1, [1] * 6, None), (305, 2, None, None), (310, 2, [1, None], None), (315, 2, [], None)]
    rows += [(320, 1, [3, 3], None), (321, 1, [3, 2], None), (322, 2, [2, 2], None), (330, 9, [5] * 6, None)]
    found = mine(spark.createDataFrame(rows * 2, SCHEMA), F.col("vec_id") % 5 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, lambda i: i % 5 == 0)
    assert any(r[0] == 320 for r in got) and len(got) > 500


def test_no_rows(spark):
    assert mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
    assert mine(spark.createDataFrame([(1, 1, [2], None)], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
