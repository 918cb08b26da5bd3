"""Coordinated promotion: groups of accounts that push a ticker with nearly the same post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.text import cashtags, words
from tickerpulse.operators.set_links import similar_sets
from tickerpulse.plans.graph import components
from tickerpulse.session import checkpointed, configure
from tickerpulse.sources.feed import post_frames
from tickerpulse.sources.tables import read_table

#: How the text of a retweet starts, and tokens that don't tell posts apart.
RETWEET, IGNORED = "RT @", "^(?:https?://|@)"


def word_set(text: Column) -> Column:
    """The distinct tokens of ``text`` in lower case, sorted, without links and handles."""
    lower = F.transform(words(text), lambda w: F.lower(w))
    return F.array_sort(F.array_distinct(F.filter(lower, lambda w: ~w.rlike(IGNORED))))


def promotions(posts: DataFrame) -> DataFrame:
    """Groups of near copies among the ``posts`` that name a ticker, if at least two accounts wrote them.

    Posts with the same words and tickers count as one text, so a text that is
    copied any number of times is compared once, and only with texts that name a
    common ticker.
    """
    own = posts.where(~F.col("text").startswith(RETWEET)).select(
        "id", "user_id", "received_at", word_set(F.col("text")).alias("words"), F.array_sort(F.array_distinct(cashtags(F.col("text")))).alias("tickers")
    )
    own = own.where(F.size("tickers") > 0).withColumn("key", F.sha2(F.to_json(F.struct("words", "tickers")), 256))
    texts = own.groupBy("key").agg(F.first("words").alias("words"), F.first("tickers").alias("tickers"))
    texts = checkpointed(texts.withColumn("number", F.monotonically_increasing_id()))
    named = texts.select("number", "key", "tickers")
    links = (
        similar_sets(texts.select(F.col("number").alias("key"), "words", "tickers"), within="tickers")
        .toDF("number_a", "number_b")
        .join(named.toDF("number_a", "a", "tickers_a").hint("merge"), "number_a")
        .join(named.toDF("number_b", "b", "tickers_b").hint("merge"), "number_b")
        .select(F.explode(F.array_intersect("tickers_a", "tickers_b")).alias("ticker"), "a", "b")
    )

    def place(key: str) -> Column:
        return F.concat_ws(" ", "ticker", key)

    groups = components(links.select(place("a").alias("a"), place("b").alias("b")), "a", "b").select(F.col("node").alias("place"), "label")
    rows = own.select("id", "user_id", "received_at", "key", F.explode("tickers").alias("ticker")).withColumn("place", place("key"))
    # One row per text, ticker and account first, so that no group is gathered whole.
    per_account = rows.groupBy("ticker", "place", "user_id").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    return (
        per_account.join(groups.hint("merge"), "place", "left")
        .groupBy("ticker", F.coalesce("label", "place").alias("label"))
        .agg(
            F.min("id").alias("first_id"),
            F.sum("n").alias("posts"),
            F.count_distinct("user_id").alias("authors"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .where("authors > 1")
        .drop("label")
    )


def copied_promotions(spark: SparkSession, base: str) -> DataFrame:
    """Near copies of posts that name a ticker, written by different accounts."""
    configure(spark)
    return promotions(post_frames(read_table(spark, base, "raw_posts")))
