"""Reports over the posts of the topic: volume, attention, co-mentions, markup.

All of them start from :func:`tickerpulse.operators.posts.posts` -- one row per
post ``(created_at, text)`` with its UTC ``event_time`` and ``tickers`` -- and
count a post once per distinct ticker it names. Aggregations are combined
map-side before they shuffle, so a ticker named in a tenth of all posts adds
one partial row per task, not its posts, to the exchange. Windows only run on
already aggregated series (a ticker's hours or a day's tickers), whose size is
bounded by the calendar and the ticker universe rather than by the posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.text import cashtags, hashtags, is_retweet
from tickerpulse.operators.emoji_match import EmojiMatcher
from tickerpulse.operators.once import with_columns_once
from tickerpulse.operators.posts import decoded_records, has_cashtag, names_several, post_tickers, posts, valid_posts_filter
from tickerpulse.operators.ranking import by_count_then_ticker, rank_within
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table

HOUR_SECONDS = 3600


def _date(ts: str = "event_time") -> F.Column:
    return F.to_date(F.col(ts))


def ticker_hours(post_rows: DataFrame) -> DataFrame:
    """``(ticker, hour_start, posts)``: posts per ticker and UTC hour."""
    pt = post_tickers(post_rows, "event_time")
    return pt.groupBy("ticker", F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def ticker_days(post_rows: DataFrame) -> DataFrame:
    """``(date, ticker, posts)``: posts per ticker and UTC date."""
    pt = post_tickers(post_rows, "event_time")
    return pt.groupBy(_date().alias("date"), "ticker").agg(F.count(F.lit(1)).alias("posts"))


def spikes(hourly: DataFrame, min_posts: int = 10, factor: float = 3.0, hours: int = 24) -> DataFrame:
    """Hours whose count is >= ``min_posts`` and >= ``factor`` x the mean of the
    previous ``hours`` hours (missing hours count as zero)."""
    t = F.unix_seconds("hour_start")
    w = Window.partitionBy("ticker").orderBy(t).rangeBetween(-hours * HOUR_SECONDS, -1)
    with_base = hourly.withColumn(
        "baseline", F.coalesce(F.sum("posts").over(w), F.lit(0)).cast("double") / F.lit(float(hours))
    )
    return with_base.where(
        (F.col("posts") >= min_posts) & (F.col("posts") >= F.lit(factor) * F.col("baseline"))
    ).select("ticker", "hour_start", "posts", "baseline")


def pairs(post_rows: DataFrame) -> DataFrame:
    """Unordered ticker pairs named together, counted once per post.

    Each ticker of a post's sorted list is paired with those behind it, one row
    at a time, so a post naming thousands never holds all its pairs at once; the
    counts are combined map-side.
    """
    sorted_tickers = F.array_sort(F.array_distinct(F.col("tickers")))
    multi = post_rows.select(sorted_tickers.alias("t")).where(F.size("t") >= 2)
    firsts = multi.select("t", F.posexplode("t").alias("i", "ticker_a")).where(F.col("i") < F.size("t") - 1)
    return (
        firsts.select("ticker_a", F.explode(F.slice("t", F.col("i") + 2, F.size("t"))).alias("ticker_b"))
        .groupBy("ticker_a", "ticker_b")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def daily_top(daily: DataFrame, k: int = 10) -> DataFrame:
    ranked = rank_within(daily, ["date"], by_count_then_ticker("posts"))
    return ranked.where(F.col("rank") <= k).select("date", "rank", "ticker", "posts")


def rank_moves(daily: DataFrame, k: int = 10) -> DataFrame:
    """Each day's top ``k`` with the ticker's rank on the previous day."""
    ranked = rank_within(daily, ["date"], by_count_then_ticker("posts"))
    prev = ranked.select(
        F.date_add("date", 1).alias("date"), "ticker", F.col("rank").alias("prev_rank")
    )
    top = ranked.where(F.col("rank") <= k)
    out = top.join(prev, ["date", "ticker"], "left")
    return out.select(
        "date",
        "ticker",
        "rank",
        "posts",
        "prev_rank",
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("change"),
    )


def day_shares(post_rows: DataFrame) -> DataFrame:
    """Each ticker's share of the day's posts with a cashtag, in one pass.

    A post's first distinct ticker also marks the post, so summing the marks
    of a day's tickers (a window over that day's aggregated rows) gives the
    day's tagged posts without a second read of the posts.
    """
    rows = post_rows.select(
        _date().alias("date"), F.posexplode(F.array_distinct("tickers")).alias("pos", "ticker")
    )
    daily = rows.groupBy("date", "ticker").agg(
        F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("pos") == 0, 1)).alias("marks")
    )
    out = daily.withColumn("day_posts", F.sum("marks").over(Window.partitionBy("date")))
    return out.select(
        "date", "ticker", "posts", "day_posts", (F.col("posts") / F.col("day_posts")).alias("share")
    )


def untagged_per_day(post_rows: DataFrame) -> DataFrame:
    agg = post_rows.groupBy(_date().alias("date")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.size("tickers") == 0, 1)).alias("untagged"),
    )
    return agg.withColumn("share", F.col("untagged") / F.col("posts"))


def hashtags_per_day(post_rows: DataFrame) -> DataFrame:
    tags = post_rows.select(
        _date().alias("date"), F.explode(F.array_distinct(hashtags(F.col("text")))).alias("hashtag")
    )
    return tags.groupBy("date", "hashtag").agg(F.count(F.lit(1)).alias("posts"))


def retweet_shares(post_rows: DataFrame) -> DataFrame:
    pt = post_tickers(post_rows.withColumn("rt", is_retweet(F.col("text"))), "rt")
    agg = pt.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("rt"), 1)).alias("retweets")
    )
    return agg.withColumn("share", F.col("retweets") / F.col("posts"))


def first_mentions(messages: DataFrame) -> DataFrame:
    """Earliest post per ticker and the smallest record carrying it.

    A minimum needs no deduplication -- copies and retries cannot change it --
    so records go straight into one map-side combined aggregation per ticker.
    """
    recs = with_columns_once(
        decoded_records(messages).where(valid_posts_filter()),
        {"tickers": cashtags(F.col("text"))},
    )
    rows = recs.select(
        "event_time", "partition", "offset", "text", F.explode(F.array_distinct("tickers")).alias("ticker")
    )
    best = rows.groupBy("ticker").agg(F.min(F.struct("event_time", "partition", "offset", "text")).alias("m"))
    return best.select(
        "ticker",
        F.col("m.event_time").alias("first_seen"),
        F.col("m.partition").alias("partition"),
        F.col("m.offset").alias("offset"),
        F.col("m.text").alias("text"),
    )


def emoji_by_ticker(post_rows: DataFrame, emoji: EmojiMatcher) -> DataFrame:
    """Per ticker and emoji name: posts containing it and its occurrences there."""
    named = emoji.match_names(post_rows, ["created_at", "text"], "text", "names")
    with_names = named.select("tickers", "names").where(F.size("names") > 0)
    per_post = with_names.select(
        F.array_distinct("tickers").alias("tickers"),
        F.transform(
            F.array_distinct("names"),
            lambda n: F.struct(
                n.alias("name"), F.size(F.filter(F.col("names"), lambda x: x == n)).alias("n")
            ),
        ).alias("counts"),
    )
    rows = per_post.select(F.explode("tickers").alias("ticker"), "counts").select(
        "ticker", F.inline("counts")
    )
    return rows.groupBy("ticker", "name").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("n").alias("occurrences")
    )


def unlisted(post_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Tickers no listing symbol equals, with their posts and first sighting.

    Tickers are aggregated first, so the anti-join sees one row per ticker.
    """
    per_ticker = (
        post_tickers(post_rows, "event_time")
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("posts"), F.min("event_time").alias("first_seen"))
    )
    symbols = listing.select(F.col("symbol").alias("ticker"))
    return per_ticker.join(symbols, "ticker", "left_anti")


# -- jobs -----------------------------------------------------------------------


def _posts(spark: SparkSession, base: str, **kw) -> DataFrame:
    configure(spark)
    return posts(read_table(spark, base, "messages"), **kw)


def hourly_mention_volume(spark: SparkSession, base: str) -> DataFrame:
    """Distinct posts per ticker and UTC hour."""
    return ticker_hours(_posts(spark, base, where=has_cashtag()))


def mention_spikes(spark: SparkSession, base: str) -> DataFrame:
    """Ticker hours far above the ticker's own previous-day level."""
    return spikes(ticker_hours(_posts(spark, base, where=has_cashtag())))


def co_mention_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Edge list of the co-mention graph: ticker pairs and their shared posts."""
    return pairs(_posts(spark, base, where=names_several()))


def calendar_day_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """The ten most-named tickers of each UTC calendar day."""
    return daily_top(ticker_days(_posts(spark, base, where=has_cashtag())))


def rank_changes_daily(spark: SparkSession, base: str) -> DataFrame:
    """Each day's top ten and how each moved against the previous day."""
    return rank_moves(ticker_days(_posts(spark, base, where=has_cashtag())))


def mention_share_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Each ticker's share of the day's posts with a cashtag."""
    return day_shares(_posts(spark, base, where=has_cashtag()))


def posts_without_cashtags(spark: SparkSession, base: str) -> DataFrame:
    """Daily posts and how many carry no usable cashtag."""
    return untagged_per_day(_posts(spark, base))


def hashtag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily hashtag popularity."""
    return hashtags_per_day(_posts(spark, base))


def retweet_share_by_ticker(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker, posts, retweets and the retweet share."""
    return retweet_shares(_posts(spark, base, where=has_cashtag()))


def ticker_first_mention(spark: SparkSession, base: str) -> DataFrame:
    """When each ticker was first named and by which record."""
    configure(spark)
    return first_mentions(read_table(spark, base, "messages"))


def emoji_usage_by_ticker(spark: SparkSession, base: str) -> DataFrame:
    """Emoji accompanying each ticker's posts, by name."""
    emoji = EmojiMatcher(read_table(spark, base, "emoji_names"))
    return emoji_by_ticker(_posts(spark, base, where=has_cashtag()), emoji)


def unlisted_ticker_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Cashtags matching no listed symbol, with volume, for listing upkeep."""
    return unlisted(_posts(spark, base, where=has_cashtag()), read_table(spark, base, "listing"))
