"""Monday mood: the ten tickers named most on the Mondays of a month, and their mood.

The first end-to-end slice of the engine. Topic records (replays once) are
decoded, timed in UTC and scoped to one weekday of one month before anything is
shuffled. Each record's text is scored against the lexicon -- punctuation,
digits and whitespace runs become single spaces, words are lower-cased and
their valences summed exactly, then normalised -- and every cashtag occurrence
becomes a mention carrying its record's score. Tickers are ranked by mentions
(ties by ticker) and their mean score is rounded and classified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.scores import round_half_even, sentiment_class
from tickerpulse.functions.text import cashtags, strip_punctuation
from tickerpulse.functions.timeparts import weekday
from tickerpulse.operators.lexicon import score_texts
from tickerpulse.operators.once import with_columns_once
from tickerpulse.operators.posts import decoded_records
from tickerpulse.operators.ranking import by_count_then_ticker, top_k
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table


def weekday_mood(
    messages: DataFrame,
    lexicon: DataFrame,
    year: int = 2024,
    month: int = 1,
    day: int = 1,
    k: int = 10,
) -> DataFrame:
    """Top ``k`` tickers by mentions on weekday ``day`` (Monday 1) of ``year-month``."""
    recs = with_columns_once(decoded_records(messages), {"tickers": cashtags(F.col("text"))})
    scoped = recs.where(
        F.col("text").isNotNull()
        & (F.year("event_time") == year)
        & (F.month("event_time") == month)
        & (weekday(F.col("event_time")) == day)
        & (F.size("tickers") > 0)
    ).select("partition", "offset", "text", "tickers")
    distinct = scoped.dropDuplicates(["partition", "offset"])
    distinct = distinct.withColumn("stripped", strip_punctuation(F.col("text")))
    scored = score_texts(distinct, ["partition", "offset"], "stripped", lexicon, "score")
    mentions = scored.select(F.explode("tickers").alias("ticker"), "score")
    stats = mentions.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("count"), F.avg("score").alias("mean_score")
    )
    best = top_k(stats, by_count_then_ticker(), k)
    rounded = round_half_even(F.col("mean_score"), 3)
    return best.select(
        "rank",
        "ticker",
        "count",
        "mean_score",
        rounded.alias("sentiment_score"),
        sentiment_class(rounded).alias("sentiment"),
    )


def flagship_monday_mood(spark: SparkSession, base: str) -> DataFrame:
    """Top ten tickers of the Mondays of January 2024 in the topic, with their mood."""
    configure(spark)
    return weekday_mood(read_table(spark, base, "messages"), read_table(spark, base, "lexicon"))
