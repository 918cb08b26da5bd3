"""The watchlist and the producer side: which posts are tracked and published.

The watchlist is the ``n`` listed symbols with the largest market cap (null
and NaN caps ignored, ties by symbol). It selects *posts*, not tickers: a post
is tracked when any of its cashtags is on the list, and then all of its
tickers travel with it. Up to a checked size the list is matched inside each
row as a literal set -- an ``IN`` list Spark compiles once into a hash set, a
narrow filter that runs before any shuffle; a longer list is matched with a
join against the watchlist table instead (:class:`WatchSet`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.text import cashtags
from tickerpulse.operators.once import with_columns_once
from tickerpulse.operators.posts import decoded_records, post_tickers, posts
from tickerpulse.operators.ranking import top_k
from tickerpulse.operators.sizing import broadcast_if_small, spread
from tickerpulse.session import configure, run_folder
from tickerpulse.sources.tables import read_table
from tickerpulse.sources.topic import decode, is_json_object

WATCHLIST_SIZE = 250
#: Watchlists up to this size are compiled into plans as a literal set; larger
#: ones are matched with a join against the watchlist table instead.
LITERAL_LIMIT = 10_000


def top_by_cap(listing: DataFrame, n: int = WATCHLIST_SIZE) -> DataFrame:
    """``rank, symbol, tag, market_cap`` of the ``n`` largest caps."""
    cap = F.col("market_cap")
    valid = listing.where(cap.isNotNull() & ~F.isnan(cap)).select("symbol", "market_cap")
    best = top_k(valid, [cap.desc(), F.col("symbol").asc()], n)
    return best.select(
        "rank", "symbol", F.concat(F.lit("$"), F.col("symbol")).alias("tag"), "market_cap"
    )


def on_watchlist(ticker: Column, syms: list[str]) -> Column:
    """Membership test; a literal list this long is compiled once into a hash set."""
    return ticker.isin(*sorted(syms))


def tracked(tickers: Column, syms: list[str]) -> Column:
    """Distinct watchlist symbols among ``tickers``, ascending."""
    return F.array_sort(F.array_distinct(F.filter(tickers, lambda t: on_watchlist(t, syms))))


class WatchSet:
    """A watchlist ready for matching against cashtags.

    Up to ``limit`` symbols (a size checked when the set is built) it is a
    literal set compiled into the plan and matched inside each row; beyond
    that it stays a table and rows are matched with a join.
    """

    def __init__(self, watchlist: DataFrame, limit: int = LITERAL_LIMIT):
        self.table = watchlist.select(F.col("symbol").alias("ticker"))
        rows = self.table.limit(limit + 1).collect()
        self.symbols = [r["ticker"] for r in rows] if len(rows) <= limit else None

    def tracked_rows(self, df: DataFrame, key: list[str]) -> DataFrame:
        """Rows of ``df`` (with ``tickers``) naming a watchlist symbol, plus ``tracked``.

        ``tracked`` lists the distinct matched symbols, ascending. ``key`` must
        give rows with equal keys equal tickers (copies may repeat).
        """
        if self.symbols is not None:
            out = with_columns_once(df, {"tracked": tracked(F.col("tickers"), self.symbols)})
            return out.where(F.size("tracked") > 0)
        named = df.select(*key, F.explode(F.array_distinct("tickers")).alias("ticker"))
        hits = named.join(self.table, "ticker").groupBy(*key).agg(
            F.array_sort(F.collect_set("ticker")).alias("tracked")
        )
        return df.join(hits, key)

    def semi_join(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` (with ``tickers``) naming a watchlist symbol; a row may repeat
        once per matched symbol on the join path. Works on streams too."""
        if self.symbols is not None:
            return df.where(F.exists("tickers", lambda t: on_watchlist(t, self.symbols)))
        named = df.withColumn("_ticker", F.explode(F.array_distinct("tickers")))
        return named.join(self.table.withColumnRenamed("ticker", "_ticker"), "_ticker", "left_semi").drop("_ticker")


def tracked_records(messages: DataFrame, watch: WatchSet) -> DataFrame:
    """Topic records naming a watchlist symbol, once each, with the symbols matched."""
    recs = decoded_records(messages).where(F.col("text").isNotNull())
    recs = with_columns_once(recs, {"tickers": cashtags(F.col("text"))})
    kept = watch.tracked_rows(recs, ["partition", "offset"])
    kept = kept.select("partition", "offset", "created_at", "text", "tracked")
    return kept.dropDuplicates(["partition", "offset"])


def coverage(post_rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Posts, first and last sighting of every watchlist symbol (0 / null if never)."""
    wl = broadcast_if_small(watchlist.select("rank", F.col("symbol").alias("ticker")))
    named = post_tickers(post_rows, "event_time").join(wl.select("ticker"), "ticker")
    stats = named.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    out = wl.join(stats, "ticker", "left")
    return out.select(
        "rank",
        F.col("ticker").alias("symbol"),
        F.coalesce("posts", F.lit(0)).alias("posts"),
        "first_seen",
        "last_seen",
    ).orderBy("rank")


def untracked_in_tracked(post_rows: DataFrame, watch: WatchSet, listing: DataFrame) -> DataFrame:
    """Tickers off the watchlist that ride along in tracked posts."""
    tracked_posts = watch.tracked_rows(post_rows, ["created_at", "text"])
    riders = tracked_posts.select(
        F.explode(F.array_except(F.array_distinct("tickers"), F.col("tracked"))).alias("ticker")
    )
    counted = riders.groupBy("ticker").agg(F.count(F.lit(1)).alias("posts"))
    listed = listing.select(F.col("symbol").alias("ticker"), F.lit(True).alias("listed"))
    out = counted.join(listed, "ticker", "left")
    return out.select("ticker", "posts", F.coalesce("listed", F.lit(False)).alias("on_listing"))


def post_fields(raw_posts: DataFrame) -> DataFrame:
    """Each JSON-object frame reduced to ``created_at`` and ``text`` and re-serialised."""
    frames = spread(raw_posts.select("received_at", "value")).where(is_json_object("value"))
    return decode(frames).select(
        "received_at", "created_at", "text", F.to_json(F.struct("created_at", "text")).alias("value")
    )


def tracked_frames(raw_posts: DataFrame, watch: WatchSet) -> DataFrame:
    """Feed frames with a string text naming a watchlist symbol, identical frames once.

    The watchlist filter runs on each frame before the deduplicating shuffle,
    so only tracked frames are shuffled.
    """
    frames = decode(spread(raw_posts.select("value")))
    frames = frames.where(F.col("text").isNotNull())
    frames = with_columns_once(frames, {"tickers": cashtags(F.col("text"))})
    kept = watch.tracked_rows(frames, ["value"]).select("value", "created_at", "text")
    distinct = kept.dropDuplicates(["value"])
    return distinct.select(
        "created_at", "text", F.to_json(F.struct("created_at", "text")).alias("value")
    )


def publish_text(messages: DataFrame, path: str) -> None:
    """Publish message values as UTF-8 JSON lines of a text folder (no key)."""
    messages.select("value").write.mode("errorifexists").text(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a published text folder, decoded back into their two fields."""
    lines = spark.read.text(path)
    return decode(lines).select("created_at", "text", "value")


def cap_report(listing: DataFrame) -> DataFrame:
    """Listing rows whose cap makes the watchlist cut unstable, with the reasons.

    Reasons: ``missing`` (null), ``not_a_number`` (NaN), ``zero`` and ``tied``
    (another symbol has exactly the same cap). Ties are found with an
    aggregation on the cap, so the listing is never gathered in one task.
    """
    cap = F.col("market_cap")
    valid = listing.where(cap.isNotNull() & ~F.isnan(cap))
    tied = valid.groupBy("market_cap").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1)
    joined = listing.join(tied, "market_cap", "left")
    reasons = F.filter(
        F.array(
            F.when(cap.isNull(), F.lit("missing")),
            F.when(F.isnan(cap), F.lit("not_a_number")),
            F.when(cap == 0, F.lit("zero")),
            F.when(F.col("holders").isNotNull(), F.lit("tied")),
        ),
        lambda r: r.isNotNull(),
    )
    out = joined.select("symbol", "market_cap", reasons.alias("reasons"))
    return out.where(F.size("reasons") > 0)


# -- jobs -----------------------------------------------------------------------


def _watchlist(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return top_by_cap(read_table(spark, base, "listing"))


def top_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """The 250 listed symbols with the largest market cap, with their cashtags."""
    return _watchlist(spark, base)


def track_watchlist_posts(spark: SparkSession, base: str) -> DataFrame:
    """Topic posts naming a watchlist symbol, each once, with the symbols matched."""
    return tracked_records(read_table(spark, base, "messages"), WatchSet(_watchlist(spark, base)))


def watchlist_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Posts, first and last sighting of every watchlist symbol."""
    wl = _watchlist(spark, base)
    return coverage(posts(read_table(spark, base, "messages")), wl)


def untracked_tickers_in_tracked_posts(spark: SparkSession, base: str) -> DataFrame:
    """Tickers that enter the data only because a post also named a tracked one."""
    return untracked_in_tracked(
        posts(read_table(spark, base, "messages")),
        WatchSet(_watchlist(spark, base)),
        read_table(spark, base, "listing"),
    )


def project_post_fields(spark: SparkSession, base: str) -> DataFrame:
    """Raw feed frames reduced to the two fields the topic carries."""
    configure(spark)
    return post_fields(read_table(spark, base, "raw_posts"))


def publish_tracked_posts(spark: SparkSession, base: str) -> DataFrame:
    """Producer job: watchlist from the listing, tracked feed posts published as JSON.

    Messages are written to a new folder under the shared checkpoint folder
    (the stand-in for the topic) and read back from there.
    """
    out = tracked_frames(read_table(spark, base, "raw_posts"), WatchSet(_watchlist(spark, base)))
    path = run_folder(spark, "published")
    publish_text(out, path)
    return read_published(spark, path)


def listing_cap_report(spark: SparkSession, base: str) -> DataFrame:
    """Listing rows with a missing, NaN, zero or tied market cap."""
    configure(spark)
    return cap_report(read_table(spark, base, "listing"))
