"""Laws the jobs must keep whatever the data: bounds, sums, partition independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tickerpulse.operators.latest import current_mentions
from tickerpulse.operators.posts import posts
from tickerpulse.plans import enrich, leaderboard, sentiment, topic_reports


def test_scores_stay_within_bounds(spark, sf001):
    lex = sentiment.lexicon_sentiment(spark, sf001)
    assert lex.where((F.col("score") <= -1) | (F.col("score") >= 1)).count() == 0
    assert lex.where(F.signum("score") != F.signum(F.col("s").cast("double"))).count() == 0
    rows = enrich.enrich_messages(spark, sf001)
    assert rows.where((F.col("sentiment_score") < -1) | (F.col("sentiment_score") > 1)).count() == 0
    per_record = rows.groupBy("partition", "offset").agg(F.count_distinct("sentiment_score").alias("n"))
    assert per_record.where(F.col("n") > 1).count() == 0


def test_ticker_counts_sum_to_current_rows(spark, sf001):
    stats = leaderboard.ticker_stats_job(spark, sf001)
    total = stats.agg(F.sum("count")).first()[0]
    current = current_mentions(spark.read.parquet(f"{sf001}/mentions.parquet"))
    assert total == current.where(F.col("ticker").isNotNull()).count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/messages.parquet")
    one = topic_reports.ticker_hours(posts(messages.coalesce(1)))
    many = topic_reports.ticker_hours(posts(messages.repartition(7, "offset")))
    assert_same_rows(one.toPandas(), many.toPandas(), ["ticker", "hour_start", "posts"])
    pairs_one = topic_reports.pairs(posts(messages.coalesce(1)))
    pairs_many = topic_reports.pairs(posts(messages.repartition(5)))
    assert_same_rows(pairs_one.toPandas(), pairs_many.toPandas(), ["ticker_a", "ticker_b", "posts"])
