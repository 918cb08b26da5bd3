"""Influence of accounts in the retweet network: PageRank weighted by retweets.

An account passes its rank on to those it retweets, in proportion to how often it
does. The rank of accounts that retweet nobody is spread evenly, and so is the
part that does not follow the network. Both only scale the result: it is the
share that each account gets when every account sends out one visitor, who
follows a retweet with chance 0.85 and stops otherwise, or where there is none to
follow. Visits are therefore summed up step by step over the moving visitors alone,
whose number falls at least as fast as the powers of 0.85.

Visitors are added up map-side, so an account that many retweet is no hot key. One
that retweets very many others has its edges in several parts, each of which its
visitors join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.session import checkpointed, configure
from tickerpulse.sources.feed import post_frames
from tickerpulse.sources.tables import read_table

DAMPING = 0.85
#: Share of visitors still moving at which the result is stable, steps taken in one job, and edges in one part.
STABLE, STEPS, PART = 1e-12, 6, 100_000


def retweet_edges(posts: DataFrame) -> DataFrame:
    """``(source, target, weight)``: how often each account retweets each other account."""
    kept = posts.where(F.col("retweeted_id") != F.col("user_id"))
    return kept.groupBy(F.col("user_id").alias("source"), F.col("retweeted_id").alias("target")).agg(F.count(F.lit(1)).alias("weight"))


def visits(edges: DataFrame, part: int = PART) -> DataFrame:
    """``(account, visits)`` for every account of ``edges``, up to a common factor its PageRank."""
    outgoing = edges.groupBy("source").agg(
        F.sum("weight").alias("total"), F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts")
    )
    onward = outgoing.select(F.col("source").alias("target"), F.col("parts").alias("next_parts"))
    ways = checkpointed(
        edges.join(outgoing, "source")
        .join(onward, "target", "left")
        .select(
            "source",
            F.pmod(F.xxhash64("target"), F.col("parts")).cast("int").alias("part"),
            "target",
            "next_parts",
            (DAMPING * F.col("weight") / F.col("total")).alias("share"),
        )
    )
    accounts = edges.select(F.col("source").alias("account")).union(edges.select("target")).distinct()
    start = accounts.join(outgoing.withColumnRenamed("source", "account"), "account", "left")
    moving = checkpointed(start.select("account", F.col("parts"), F.lit(1.0).alias("visits")))
    seen = moving.select("account", "visits")
    limit = STABLE * moving.count()
    while True:
        for _ in range(STEPS):
            # Accounts without outgoing edges have no parts, so their visitors stop.
            leaving = moving.select(F.col("account").alias("source"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "visits")
            moving = (
                leaving.join(ways, ["source", "part"])
                .groupBy(F.col("target").alias("account"), F.col("next_parts").alias("parts"))
                .agg(F.sum(F.col("visits") * F.col("share")).alias("visits"))
            )
            seen = seen.union(moving.select("account", "visits"))
        moving = checkpointed(moving)
        seen = checkpointed(seen.groupBy("account").agg(F.sum("visits").alias("visits")))
        if (moving.agg(F.sum("visits")).first()[0] or 0) <= limit:
            return seen


def account_influence(posts: DataFrame) -> DataFrame:
    """``(user_id, retweets, retweeters, influence)`` of every account that retweets or is retweeted."""
    edges = checkpointed(retweet_edges(posts))
    found = visits(edges)
    total = found.agg(F.sum("visits")).first()[0] or 1.0
    received = edges.groupBy(F.col("target").alias("account")).agg(F.sum("weight").alias("retweets"), F.count(F.lit(1)).alias("retweeters"))
    return found.join(received, "account", "left").select(
        F.col("account").alias("user_id"),
        F.coalesce("retweets", F.lit(0)).cast("long").alias("retweets"),
        F.coalesce("retweeters", F.lit(0)).cast("long").alias("retweeters"),
        (F.col("visits") / total).alias("influence"),
    )


def retweet_influence(spark: SparkSession, base: str) -> DataFrame:
    """Accounts of the feed by how far their posts spread."""
    configure(spark)
    return account_influence(post_frames(read_table(spark, base, "raw_posts")))
