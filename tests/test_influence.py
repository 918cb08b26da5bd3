"""Influence in the retweet network against a small dense solution."""

from __future__ import annotations

import numpy as np
import pytest

from tickerpulse.plans import influence
from tickerpulse.sources.feed import post_frames


def dense(edges: dict[tuple[int, int], int]) -> dict[int, float]:
    """PageRank as the solution of its linear equations."""
    accounts = sorted({a for e in edges for a in e})
    n, at = len(accounts), {a: i for i, a in enumerate(accounts)}
    follow = np.zeros((n, n))
    for (a, b), weight in edges.items():
        follow[at[b], at[a]] = weight
    out = follow.sum(axis=0)
    follow[:, out == 0] = 1.0
    follow /= follow.sum(axis=0)
    rank = np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))
    return dict(zip(accounts, rank, strict=True))


def check(rows: list, edges: dict[tuple[int, int], int]) -> None:
    want = dense(edges)
    assert len(rows) == len(want) and sum(r.influence for r in rows) == pytest.approx(1)
    for r in rows:
        assert r.influence == pytest.approx(want[r.user_id], rel=1e-8)
        weights = [w for (_, b), w in edges.items() if b == r.user_id]
        assert (r.retweets, r.retweeters) == (sum(weights), len(weights))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_influence_equals_the_dense_solution(spark, request, data):
    base = request.getfixturevalue(data)
    posts = post_frames(spark.read.parquet(f"{base}/raw_posts.parquet")).where("retweeted_id is not null").collect()
    edges: dict[tuple[int, int], int] = {}
    for p in posts:
        if p.user_id != p.retweeted_id:
            edges[p.user_id, p.retweeted_id] = edges.get((p.user_id, p.retweeted_id), 0) + 1
    check(influence.retweet_influence(spark, base).collect(), edges)


def test_cycles_hubs_and_dead_ends(spark, monkeypatch):
    # An account that retweets all others and one that all retweet; edges come in parts of seven.
    monkeypatch.setattr(influence.visits, "__defaults__", (7,))
    edges = {(0, i): 1 + i % 3 for i in range(1, 60)} | {(i, 60): 2 for i in range(30)} | {(60, 61): 1, (61, 60): 5}
    rows = [(a, b) for (a, b), n in edges.items() for _ in range(n)] + [(7, 7), (99, 99), (8, None)]
    posts = spark.createDataFrame(rows, "user_id long, retweeted_id long")
    check(influence.account_influence(posts).collect(), edges)
    assert influence.account_influence(posts.limit(0)).count() == 0
