"""From a small raw feed to the leaderboard, against a plain-Python result."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from tickerpulse.streaming.feed_to_board import feed_to_leaderboard

# Frames, prices and words made up for the test. 1 January 2024 was a Monday.
MONDAY, TUESDAY = "Mon Jan 01 09:00:0{} +0000 2024", "Tue Jan 02 01:00:0{} +0500 2024"
FRAMES = [
    {"created_at": MONDAY.format(1), "text": "$AA is good"},
    {"created_at": MONDAY.format(1), "text": "$AA is good", "id": 5},
    {"created_at": MONDAY.format(2), "text": "$AA and $ZZ not good"},
    {"created_at": TUESDAY.format(3), "text": "$bb GOOD stock"},
    {"created_at": MONDAY.format(4), "text": "$ZZ alone is not tracked"},
    {"created_at": "no time", "text": "$AA good"},
    {"created_at": MONDAY.format(5), "text": 7},
]


@pytest.fixture
def base(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"feed-{uuid.uuid4().hex}")
    tables = {
        "raw_posts": ([(json.dumps(f),) for f in FRAMES] + [("{cut",), ("",)], "value string"),
        "listing": ([("AA", 5.0), ("BB", 4.0), ("CC", None)], "symbol string, market_cap double"),
        "emoji_names": ([("🚀", "rocket")], "emoji string, name string"),
        "lexicon": ([("good", 1.9)], "token string, valence decimal(3,1)"),
    }
    from decimal import Decimal

    for name, (rows, schema) in tables.items():
        rows = [tuple(Decimal(str(v)) if "decimal" in schema and isinstance(v, float) else v for v in r) for r in rows]
        df = spark.createDataFrame(rows, schema)
        if name == "raw_posts":
            df = df.selectExpr("value", "timestamp'2024-01-03' AS received_at")
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def score(valence: float) -> float:
    return valence / (valence**2 + 15) ** 0.5


def test_feed_to_leaderboard(spark, base):
    rows = feed_to_leaderboard(spark, base).collect()
    got = {(r["year"], r["month"], r["day"], r["rank"]): (r["ticker"], r["count"], r["mean_score"]) for r in rows}
    plain, negated, shouted = score(1.9), score(1.9 * -0.74), score(1.9 + 0.733)
    # Tuesday 01:00 at +0500 is still Monday in UTC.
    assert got == {
        (2024, 1, 1, 1): ("AA", 2, pytest.approx((plain + negated) / 2, abs=1e-4)),
        (2024, 1, 1, 2): ("BB", 1, pytest.approx(shouted, abs=1e-4)),
        (2024, 1, 1, 3): ("ZZ", 1, pytest.approx(negated, abs=1e-4)),
    }
