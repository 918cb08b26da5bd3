"""The partitioned mention store and the streaming jobs.

Streams are fed from files the tests write: the topic table split into
several files read one per micro-batch, a restart from the checkpoint in the
middle, and a replayed file holding copies of earlier records. Each stream's
final result must equal the batch job's.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import uuid

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tickerpulse.operators.ordering import positions
from tickerpulse.plans import leaderboard, topic_reports, watchlist
from tickerpulse.sources import mention_store as store
from tickerpulse.sources.topic import RECORD_SCHEMA
from tickerpulse.streaming import (
    hourly_stream,
    live_leaderboard,
    mood_alerts,
    publish_stream,
    ticker_stats_stream,
)


def fresh(root: str, name: str) -> str:
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def split_files(source: str, folder: str, parts: int, order: str) -> list[str]:
    """Write the Parquet table ``source`` sorted by ``order`` as ``parts`` files."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(source)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_store_round_trip_and_rewrite(spark, sf001, scratch_dir):
    m = spark.read.parquet(f"{sf001}/mentions.parquet")
    path = fresh(scratch_dir, "store")
    store.write_mentions(m, path, "a")
    back = store.read_mentions(spark, path)
    assert_same_rows(back.toPandas(), m.toPandas(), store.MENTION_COLUMNS)
    store.write_mentions(m, path, "a")
    assert store.read_mentions(spark, path).count() == m.count()
    store.write_mentions(m.limit(10), path, "b")
    assert store.read_mentions(spark, path).count() == m.count() + 10


def test_partition_read_lists_one_partition(spark, sf001, scratch_dir):
    m = spark.read.parquet(f"{sf001}/mentions.parquet")
    path = fresh(scratch_dir, "store")
    store.write_mentions(m, path, "a")
    part = store.read_partition(spark, path, dt.date(2024, 2, 14))
    files = {r[0] for r in part.select(F.input_file_name()).distinct().collect()}
    assert files and all("year=2024/month=2/day=3/" in f for f in files)
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day#" in plan
    want = m.where("year = 2024 and month = 2 and day = 3")
    assert_same_rows(part.toPandas(), want.toPandas(), store.MENTION_COLUMNS)


def test_positions_number_a_global_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v"), (F.col("id") % 3).alias("g"))
    numbered = positions(df, [], [F.col("v").desc()], "seq", salt=False).collect()
    assert sorted((r.seq, r.v) for r in numbered) == [(i + 1, 4999 - i) for i in range(5000)]
    grouped = positions(df, ["g"], [F.col("v").asc()], "pos").collect()
    for g in range(3):
        vals = sorted((r.pos, r.v) for r in grouped if r.g == g)
        assert [p for p, _ in vals] == list(range(1, len(vals) + 1))
        assert [v for _, v in vals] == sorted(v for _, v in vals)


@pytest.fixture(scope="module")
def topic_files(sf001, scratch_dir):
    """The sf0.01 topic as 5 files in offset order plus a replayed copy of one of them."""
    m = pd.read_parquet(f"{sf001}/messages.parquet")
    folder = fresh(scratch_dir, "topic_parts")
    split_files(f"{sf001}/messages.parquet", folder, 5, "offset")
    return folder, m


def _run_in_two_legs(spark, folder, start):
    """Run a stream over the first two files, then restart it over the rest plus a replay."""
    first = fresh(os.path.dirname(folder), "leg")
    os.makedirs(first)
    files = sorted(os.listdir(folder))
    for f in files[:2]:
        os.link(os.path.join(folder, f), os.path.join(first, f))
    def src():
        return spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(first)

    start(src()).awaitTermination()
    for f in files[2:]:
        os.link(os.path.join(folder, f), os.path.join(first, f))
    os.link(os.path.join(folder, files[1]), os.path.join(first, "part-replay.parquet"))
    q = start(src())
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture(scope="module")
def late_files(topic_files):
    """The topic's files in an order of arrival that has the oldest records last."""
    folder, _ = topic_files
    late = fresh(os.path.dirname(folder), "late")
    os.makedirs(late)
    files = sorted(os.listdir(folder))
    for i, f in enumerate([*files[1:], files[0]]):
        shutil.copyfile(os.path.join(folder, f), os.path.join(late, f))
        os.utime(os.path.join(late, f), (1_700_000_000 + 60 * i,) * 2)
    return late


def test_stream_hourly_equals_batch(spark, sf001, topic_files, scratch_dir):
    folder, _ = topic_files
    root = fresh(scratch_dir, "stream_hourly")
    _run_in_two_legs(spark, folder, lambda s: hourly_stream.start(s, f"{root}/w", f"{root}/ck"))
    closed = hourly_stream.read_windows(spark, f"{root}/w").count()
    for _ in range(2):
        hourly_stream.finish(spark, f"{root}/w", f"{root}/ck")
    windows = hourly_stream.read_windows(spark, f"{root}/w")
    assert 0 < closed < windows.count()
    got = windows.select("ticker", F.col("window_start").alias("hour_start"), "posts")
    want = topic_reports.hourly_mention_volume(spark, sf001)
    assert_same_rows(got.toPandas(), want.toPandas(), ["ticker", "hour_start", "posts"])
    # Any reader of the folder sees all of them.
    assert spark.read.parquet(f"{root}/w").count() == windows.count()
    ends = windows.where(
        F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    )
    assert ends.count() == 0


def test_stream_publish_equals_batch(spark, sf001, scratch_dir):
    folder = fresh(scratch_dir, "raw_parts")
    split_files(f"{sf001}/raw_posts.parquet", folder, 3, "received_at")
    watch = watchlist.WatchSet(watchlist.top_by_cap(spark.read.parquet(f"{sf001}/listing.parquet")))
    root = fresh(scratch_dir, "stream_publish")
    src = spark.readStream.schema(publish_stream.RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    publish_stream.start(src, watch, f"{root}/topic", f"{root}/ck").awaitTermination()
    src = spark.readStream.schema(publish_stream.RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    publish_stream.start(src, watch, f"{root}/topic", f"{root}/ck").awaitTermination()
    got = watchlist.read_published(spark, f"{root}/topic")
    want = watchlist.publish_tracked_posts(spark, sf001)
    assert_same_rows(got.toPandas(), want.toPandas(), ["created_at", "text", "value"])


def test_stream_ticker_stats_equals_batch(spark, sf001, scratch_dir):
    folder = fresh(scratch_dir, "mention_parts")
    split_files(f"{sf001}/mentions.parquet", folder, 3, "write_time")
    root = fresh(scratch_dir, "stream_stats")
    src = spark.readStream.schema(store.MENTION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    ticker_stats_stream.start(src, f"{root}/stats", f"{root}/ck").awaitTermination()
    got = ticker_stats_stream.read_stats(spark, f"{root}/stats")
    want = leaderboard.ticker_stats_job(spark, sf001).select("ticker", "count", "mean_score")
    assert_same_rows(got.toPandas(), want.toPandas(), ["ticker", "count", "mean_score"])


def test_ticker_stats_take_back_what_a_later_write_replaces(spark, scratch_dir):
    """Mentions made up for the test, in three batches; the second and third replace earlier writes."""
    folder, root = fresh(scratch_dir, "writes"), fresh(scratch_dir, "stats")

    def write(hour, ticker, score, second=1):
        return (2024, 1, 1, 9, 0, second, ticker, score, "up", "up", dt.datetime(2024, 1, 1, hour))

    batches = [
        [write(9, "AA", 0.5), write(9, "AA", 0.25, 2), write(9, "BB", 1.0)],
        [write(11, "AA", -0.5), write(8, "BB", 0.0), write(9, "CC", float("nan"))],
        [write(12, "AA", None), write(12, "AA", 0.75, 3)],
    ]
    want = [{"AA": (2, 0.375), "BB": (1, 1.0)}, {"AA": (2, -0.125), "BB": (1, 1.0), "CC": (1, None)}, {"AA": (3, 0.5), "BB": (1, 1.0), "CC": (1, None)}]
    for rows, stats in zip(batches, want, strict=True):
        spark.createDataFrame(rows, store.MENTION_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        query = ticker_stats_stream.start(spark.readStream.schema(store.MENTION_SCHEMA).parquet(folder), f"{root}/stats", f"{root}/ck")
        query.awaitTermination()
        assert {r.ticker: (r["count"], r.mean_score) for r in ticker_stats_stream.read_stats(spark, f"{root}/stats").collect()} == stats
        # The state is kept by Spark's own aggregation, without a Python call per key.
        assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["stateStoreSave"]


ALERT = ["ticker", "alert_time", "old_sentiment", "sentiment", "mentions", "mean_score"]


def test_mood_alerts_in_pieces_equal_one_batch(spark, odd, scratch_dir):
    folder = fresh(scratch_dir, "mention_parts")
    files = split_files(f"{odd}/mentions.parquet", folder, 6, "write_time")
    late = fresh(scratch_dir, "later")
    os.makedirs(late)
    for i, f in enumerate(files):  # files are read in the order of their times
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    held = [shutil.move(f, late) for f in files[3:]]
    root = fresh(scratch_dir, "alerts")
    for arriving in ([], held):
        for f in arriving:
            shutil.copy2(f, folder)
        src = spark.readStream.schema(store.MENTION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        mood_alerts.start(src, root, f"{root}/ck").awaitTermination()
    got = mood_alerts.read_alerts(spark, root).toPandas()
    assert_same_rows(got, mood_alerts.stream_mood_alerts(spark, odd).toPandas(), ALERT)
    assert len(got) > 100
    # The last batch runs again, as after a failure before its commit.
    last = max(int(b) for b in os.listdir(f"{root}/firsts") if b.isdigit())
    again = spark.read.schema(mood_alerts.FIRSTS_SCHEMA).parquet(f"{root}/firsts/{last}").toArrow()
    mood_alerts.judge(spark, spark.createDataFrame(again), last, root)
    assert_same_rows(mood_alerts.read_alerts(spark, root).toPandas(), got, ALERT)


def test_mood_alerts_of_writes_at_one_time(spark, scratch_dir):
    """Mentions made up for the test: a batch ends between writes of the same time."""
    start = dt.datetime(2024, 1, 1, 10, 30, tzinfo=dt.timezone.utc)

    def row(hours, key, score, text="a", ticker="AA"):
        return (2024, 1, 1, 9, 0, key, ticker, score, "up", text, start + dt.timedelta(hours=hours))

    batches = [
        [row(0, i, 0.5) for i in range(4)] + [row(0, 4, 0.5)],
        [row(0, 4, -0.9, "b"), row(0.1, 4, 0.9, "c"), row(3, 9, None)],  # the greater text counts: a mean of 0.22
        [row(4, i, 1.0) for i in range(10, 15)] + [row(5, 0, -1.0), row(6, 0, 0.0, ticker=None)],
        [row(60, 1, 0.0, ticker=None)],
    ]
    root = fresh(scratch_dir, "alerts")
    folder = fresh(scratch_dir, "mention_batches")
    for rows in batches:
        spark.createDataFrame(rows, store.MENTION_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        mood_alerts.start(spark.readStream.schema(store.MENTION_SCHEMA).parquet(folder), root, f"{root}/ck").awaitTermination()
    got = [(r.alert_time.hour, r.old_sentiment, r.sentiment, r.mentions, round(r.mean_score, 3)) for r in mood_alerts.read_alerts(spark, root).collect()]
    assert got == [(15, "neutral", "positive", 10, 0.61)]


def test_stream_hourly_on_an_empty_topic(spark, scratch_dir):
    folder = fresh(scratch_dir, "empty_topic")
    os.makedirs(folder)
    root = fresh(scratch_dir, "stream_hourly_empty")
    src = spark.readStream.schema(RECORD_SCHEMA).parquet(folder)
    hourly_stream.start(src, f"{root}/w", f"{root}/ck").awaitTermination()
    hourly_stream.finish(spark, f"{root}/w", f"{root}/ck")
    assert hourly_stream.read_windows(spark, f"{root}/w").count() == 0


def test_mood_alerts_of_an_empty_table(spark, scratch_dir):
    folder = fresh(scratch_dir, "empty_mentions")
    os.makedirs(folder)
    root = fresh(scratch_dir, "alerts")
    mood_alerts.start(spark.readStream.schema(store.MENTION_SCHEMA).parquet(folder), root, f"{root}/ck").awaitTermination()
    assert mood_alerts.read_alerts(spark, root).count() == 0


def test_stream_publish_join_path_equals_batch(spark, sf001, scratch_dir):
    table = watchlist.top_by_cap(spark.read.parquet(f"{sf001}/listing.parquet"))
    watch = watchlist.WatchSet(table, limit=0)
    assert watch.symbols is None
    root = fresh(scratch_dir, "stream_publish_join")
    src = spark.readStream.schema(publish_stream.RAW_SCHEMA).parquet(f"{sf001}/raw_posts.parque[t]")
    publish_stream.start(src, watch, f"{root}/topic", f"{root}/ck").awaitTermination()
    got = watchlist.read_published(spark, f"{root}/topic")
    want = watchlist.publish_tracked_posts(spark, sf001)
    assert_same_rows(got.toPandas(), want.toPandas(), ["created_at", "text", "value"])
