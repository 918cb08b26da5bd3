"""Reports over the raw feed: deletions honoured, authors and their reach.

Authors are skewed -- one account can write a tenth of the feed -- so every
per-author or per-ticker figure is built from aggregations combined map-side,
and distinct counts go through a ``(ticker, author)`` or ``(author, ticker)``
aggregation first, which spreads a loud author or a hot ticker over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.text import cashtags
from tickerpulse.functions.timeparts import event_time
from tickerpulse.session import configure, run_folder
from tickerpulse.sources.feed import live_posts, post_frame_rows, post_frames
from tickerpulse.sources.tables import read_table

HLL_LG_K = 14


def with_tickers(frames: DataFrame) -> DataFrame:
    return frames.withColumn("tickers", F.array_distinct(cashtags(F.col("text"))))


def activity(frames: DataFrame) -> DataFrame:
    """Per author: posts, tagged posts, distinct tickers, first and last capture.

    One pass: each post becomes one row per distinct ticker (one row with a
    null ticker when it has none), its first row marking the post. A first
    aggregation on ``(author, ticker)`` spreads a loud author over many tasks;
    the second sums per author.
    """
    rows = with_tickers(frames).select(
        "user_id", "received_at", F.posexplode_outer("tickers").alias("pos", "ticker")
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    per_pair = rows.groupBy("user_id", "ticker").agg(
        F.count(F.when(first, 1)).alias("posts"),
        F.min("received_at").alias("first_post"),
        F.max("received_at").alias("last_post"),
    )
    tagged = F.when(F.col("ticker").isNotNull(), F.col("posts")).otherwise(0)
    return per_pair.groupBy("user_id").agg(
        F.sum("posts").alias("posts"),
        F.sum(tagged).alias("tagged"),
        F.count("ticker").alias("tickers"),
        F.min("first_post").alias("first_post"),
        F.max("last_post").alias("last_post"),
    )


def authors_per_ticker(frames: DataFrame) -> DataFrame:
    """Per ticker: distinct authors, posts and the loudest author's share."""
    rows = with_tickers(frames).select("user_id", F.explode("tickers").alias("ticker"))
    per_pair = rows.groupBy("ticker", "user_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_pair.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("authors"), F.sum("n").alias("posts"), F.max("n").alias("top")
    )
    return agg.select("ticker", "authors", "posts", (F.col("top") / F.col("posts")).alias("top_author_share"))


def approx_authors_per_ticker(frames: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per ticker, an HLL estimate of distinct authors (about 1% error, small memory).

    The sketch keeps exact coupons while a ticker has few authors, so small
    counts come out exact; sketches merge map-side before the shuffle. A
    sketch ignores repeats, so frames delivered twice need no deduplication
    and the feed is read in one pass.
    """
    rows = with_tickers(frames).select("user_id", F.explode("tickers").alias("ticker"))
    return rows.groupBy("ticker").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("authors")
    )


#: Parts in which a ticker-day's authors are ranked.
AUTHOR_BUCKETS = 64


def concentration(frames: DataFrame, top: int = 5) -> DataFrame:
    """Per UTC date and ticker: posts, authors and the share of the ``top`` loudest authors.

    Counts are aggregated per (date, ticker, author) first. The authors of one
    ticker-day are then ranked in ``AUTHOR_BUCKETS`` separate buckets, and only
    the loudest of each bucket meet, so a hot ticker's authors never gather in
    one task.
    """
    dated = with_tickers(frames).withColumn("date", F.to_date(event_time(F.col("created_at"))))
    rows = dated.where(F.col("date").isNotNull()).select("date", "user_id", F.explode("tickers").alias("ticker"))
    per_author = rows.groupBy("date", "ticker", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_author = per_author.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(AUTHOR_BUCKETS)))
    order = Window.partitionBy("date", "ticker", "bucket").orderBy(F.col("n").desc())
    ranked = per_author.withColumn("r", F.row_number().over(order))
    buckets = ranked.groupBy("date", "ticker", "bucket").agg(
        F.sum("n").alias("posts"),
        F.count(F.lit(1)).alias("authors"),
        F.collect_list(F.when(F.col("r") <= top, F.col("n"))).alias("loudest"),
    )
    agg = buckets.groupBy("date", "ticker").agg(
        F.sum("posts").alias("posts"),
        F.sum("authors").alias("authors"),
        F.slice(F.sort_array(F.flatten(F.collect_list("loudest")), asc=False), 1, top).alias("loudest"),
    )
    agg = agg.withColumn("top_posts", F.aggregate("loudest", F.lit(0).cast("bigint"), lambda s, n: s + n)).drop("loudest")
    return agg.withColumn("top_share", F.col("top_posts") / F.col("posts"))


# -- jobs -----------------------------------------------------------------------


def _raw(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, "raw_posts")


def apply_delete_notices(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned post table: each post once, deleted posts left out; written and read back."""
    out = live_posts(_raw(spark, base))
    path = run_folder(spark, "clean_posts")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def author_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per author: posts, tagged posts, tickers named and active period."""
    return activity(post_frames(_raw(spark, base)))


def distinct_authors_per_ticker(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker: authors, posts and the top author's share of them."""
    return authors_per_ticker(post_frames(_raw(spark, base)))


def approx_distinct_authors_per_ticker(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker: estimated distinct authors from a mergeable sketch."""
    return approx_authors_per_ticker(post_frame_rows(_raw(spark, base)))


def author_ticker_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker and day: how much of its talk comes from its five most active authors."""
    return concentration(post_frames(_raw(spark, base)))
