"""Near copies of posts per ticker, against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests import plain
from tickerpulse.operators.set_links import similar_sets
from tickerpulse.plans.promotions import copied_promotions, promotions
from tickerpulse.sources.feed import post_frames


def alike(a: frozenset, b: frozenset) -> bool:
    return 5 * len(a & b) >= 4 * len(a | b)


def grouped(items: list[frozenset]) -> list[int]:
    """The smallest position reachable from each set over similar pairs."""
    label = list(range(len(items)))

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(items)):
        for j in range(i):
            if alike(items[i], items[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return [root(i) for i in range(len(items))]


def expected(posts: list) -> set[tuple]:
    by_ticker: dict[str, list] = {}
    for p in sorted(posts, key=lambda p: p.id):
        if not p.text.startswith("RT @"):
            words = frozenset(w for w in (t.lower() for t in p.text.split()) if not w.startswith(("http://", "https://", "@")))
            for ticker in set(plain.cashtags(p.text)):
                by_ticker.setdefault(ticker, []).append((p, words))
    out = set()
    for ticker, own in by_ticker.items():
        groups: dict[int, list] = {}
        for (p, _), label in zip(own, grouped([w for _, w in own]), strict=True):
            groups.setdefault(label, []).append(p)
        for g in groups.values():
            if len({p.user_id for p in g}) > 1:
                times = [p.received_at for p in g]
                out.add((ticker, g[0].id, len(g), len({p.user_id for p in g}), min(times), max(times)))
    return out


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_promotions_equal_all_pairs(spark, request, data):
    base = request.getfixturevalue(data)
    posts = post_frames(spark.read.parquet(f"{base}/raw_posts.parquet")).collect()
    got = [tuple(r) for r in copied_promotions(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(posts)


def test_a_hot_ticker_and_a_mass_copied_post(spark):
    rng = random.Random(1)
    # Made-up posts: one copied word for word, one with small changes, and many of their own.
    own = [f"w{i}" for i in range(200)]
    push = "$HOT will fly to the moon next week so buy now before it is late friends"
    rows = []
    for i in range(900):
        words = push.split() if i % 3 else rng.choices(own, k=rng.randint(1, 12))
        if i % 3 == 2:
            words[rng.randrange(1, len(words))] = rng.choice(own)
        rows.append((i, i % 40, dt.datetime(2024, 1, 1, 0, i % 60), " ".join(words) + (" $HOT" if i % 3 == 0 else "") + " https://example.com/1"))
    rows += [(1000, 1, rows[1][2], "RT @a: " + push), (1001, 1, rows[1][2], "no ticker"), (1002, 1, rows[1][2], "")]
    posts = spark.createDataFrame(rows, "id long, user_id long, received_at timestamp, text string")
    got = [tuple(r) for r in promotions(posts).collect()]
    assert set(got) == expected(posts.collect()) and max(r[2] for r in got) >= 600
    assert promotions(posts.limit(0)).count() == 0


def test_links_connect_what_similar_pairs_connect(spark):
    rng = random.Random(4)
    sets = [frozenset(rng.choices("abcdefghijkl", k=rng.randint(1, 14))) for _ in range(150)]
    sets = sorted(set(sets), key=sorted)
    links = similar_sets(spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "key int, words array<string>")).collect()
    assert all(alike(sets[a], sets[b]) for a, b in links)
    want = grouped(sets)
    label = list(range(len(sets)))
    while True:
        new = label.copy()
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == label:
            break
        label = new
    assert label == want


def test_sets_are_never_sent_whole_to_every_task(spark):
    sets = spark.range(300).selectExpr("id as key", "array(concat('a', id), concat('b', id % 7), 'c', 'd', 'e', 'f') as words")
    links = similar_sets(sets)
    assert links.count() == 0
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_only_sets_of_a_common_group_are_linked(spark):
    words = ["a", "b", "c", "d", "e"]
    rows = [(1, words, ["x"]), (2, words[:4], ["x", "y"]), (3, [*words, "f"], ["y"]), (4, words, ["z"]), (5, words[1:], ["y"])]
    sets = spark.createDataFrame(rows, "key int, words array<string>, groups array<string>")
    assert {tuple(sorted(r)) for r in similar_sets(sets, within="groups").collect()} == {(1, 2)}
    assert len({k for r in similar_sets(sets).collect() for k in r}) == 5
