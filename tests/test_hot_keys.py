"""Jobs on a topic with hot keys: one ticker in most posts, one record replayed
many times, one post retried at many offsets. Results must stay exact."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import plain
from tickerpulse.plans import topic_quality, topic_records, topic_reports


@pytest.fixture(scope="module")
def hot_base(scratch_dir, sf001):
    """A made-up topic table: 3,000 posts, 80% naming $HOT, heavy replays and retries."""
    base = os.path.join(scratch_dir, f"hot-{uuid.uuid4().hex}")
    os.makedirs(base)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    offset = 0
    for i in range(3000):
        when = t0 + dt.timedelta(minutes=7 * i)
        tags = ["$HOT"] if i % 5 else []
        tags.append(f"$T{chr(65 + i % 26)}{chr(65 + (i // 26) % 26)}")
        text = f"post {i} " + " ".join(tags)
        value = json.dumps({"created_at": when.strftime("%a %b %d %H:%M:%S +0000 %Y"), "text": text}).encode()
        rows.append((0, offset, when + dt.timedelta(seconds=30), value))
        offset += 1
    hot_record = rows[10]
    rows += [hot_record] * 400
    retried = rows[20][3]
    for k in range(300):
        rows.append((1, k, t0 + dt.timedelta(minutes=7 * 20, seconds=40 + k), retried))
    table = pa.table(
        {
            "partition": pa.array([r[0] for r in rows], pa.int32()),
            "offset": pa.array([r[1] for r in rows], pa.int64()),
            "timestamp": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
            "timestamp_type": pa.array([0] * len(rows), pa.int32()),
            "topic": pa.array(["posts"] * len(rows)),
            "key": pa.array([None] * len(rows), pa.binary()),
            "value": pa.array([r[3] for r in rows], pa.binary()),
        }
    )
    pq.write_table(table, os.path.join(base, "messages.parquet"))
    return base, rows


def test_hot_ticker_hourly_volume(spark, hot_base):
    base, rows = hot_base
    posts = {}
    for _, _, _, v in rows:
        ca, tx = plain.decode(v)
        posts[(ca, tx)] = plain.event_time(ca)
    want = collections.Counter()
    for (ca, tx), et in posts.items():
        for t in set(plain.cashtags(tx)):
            want[(t, et.replace(minute=0, second=0))] += 1
    got = {(r.ticker, r.hour_start): r.posts for r in topic_reports.hourly_mention_volume(spark, base).collect()}
    assert got == dict(want)


def test_replays_and_retries_collapse(spark, hot_base):
    base, rows = hot_base
    got = {bytes(r.value): (r.partition, r.offset, r.copies) for r in topic_records.dedupe_messages(spark, base).collect()}
    distinct_records = {(p, o): v for p, o, _, v in rows}
    copies = collections.Counter(v for v in distinct_records.values())
    assert {v: c for v, (_, _, c) in got.items()} == dict(copies)
    audit = topic_quality.offset_audit(spark, base).collect()
    by_part = {r.partition: r for r in audit}
    assert by_part[0].replayed == 400 and by_part[0].records == 3000 and by_part[0].gaps == 0
    assert by_part[1].records == 300


def test_hot_ticker_leaderboard(spark, hot_base):
    base, rows = hot_base
    top = topic_reports.calendar_day_leaderboard(spark, base).collect()
    day1 = [r for r in top if r.date == dt.date(2024, 1, 1)]
    assert day1[0].ticker == "HOT" and day1[0].rank == 1
