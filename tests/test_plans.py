"""Physical plans: what runs where, checked with the executed plan's text."""

from __future__ import annotations
from tickerpulse.plans import leaderboard, topic_reports, watchlist


def plan_of(df) -> str:
    """The final physical plan's text (after adaptive re-planning), unabridged."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_leaderboard_scope_reaches_the_scan(spark, sf001):
    plan = plan_of(leaderboard.daily_leaderboard(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line)
    assert "EqualTo(year,2024)" in scan and "EqualTo(month,1)" in scan and "EqualTo(day,1)" in scan


def test_post_dedupe_is_one_hash_aggregation(spark, sf001):
    plan = plan_of(topic_reports.hourly_mention_volume(spark, sf001))
    assert "SortAggregate" not in plan
    assert sum("Exchange hashpartitioning" in line for line in plan.splitlines()) == 2


def test_watchlist_filter_runs_before_the_shuffle(spark, sf001):
    plan = plan_of(watchlist.track_watchlist_posts(spark, sf001)).splitlines()
    exchange = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning" in line)
    below = "\n".join(plan[exchange:])
    assert "INSET" in below.upper() and "size(tracked" in below
