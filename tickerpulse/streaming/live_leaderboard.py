"""Keep the top-ten leaderboard of every touched weekday partition current.

A mention counts once per event second, text and ticker, however many records or
repeated cashtags carry it. The stream remembers the digests of the posts it has
seen in its state, so a micro-batch holds only posts that are new. Their mentions
are added to the stored totals, one row per partition and ticker, and the
leaderboards of the partitions they touch are ranked anew from those. A batch thus
costs as much as its own posts and the tickers of its partitions, however many
mentions lie behind them.

A partition's totals are stored twice, as of its latest two batches: each batch reads
the newest ones before it and overwrites the others. A batch that runs again finds
the same totals and gives the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.operators.emoji_match import EmojiMatcher
from tickerpulse.functions.scores import round_half_even, sentiment_class
from tickerpulse.functions.timeparts import event_time
from tickerpulse.operators.once import with_columns_once
from tickerpulse.operators.posts import valid_posts_filter
from tickerpulse.operators.ranking import by_count_then_ticker, top_k_within
from tickerpulse.plans.enrich import checked_records, enriched
from tickerpulse.session import configure, run_folder
from tickerpulse.sources.tables import read_parquet_or_empty, read_table, table_stream_path
from tickerpulse.sources.topic import decode, read_topic_stream
from tickerpulse.streaming.runner import drain, foreach_batch

PARTS = ["year", "month", "day"]
UNIQUE = ["event_second", "text", "ticker"]
TOTALS_SCHEMA = (
    "ticker string, count bigint, scored bigint, score_sum double, batch_id bigint, "
    "year int, month int, day int, slot int"
)
BOARD_COLUMNS = ["year", "month", "day", "rank", "ticker", "count", "mean_score", "sentiment_score", "sentiment"]


def new_posts(records: DataFrame) -> DataFrame:
    """The records of a stream whose post was not seen before; those without text or time are left out."""
    timed = with_columns_once(decode(records), {"event_time": event_time(F.col("created_at"))}).where(valid_posts_filter())
    post = F.concat_ws("\n", F.unix_timestamp("event_time").cast("string"), "text")
    return timed.withColumn("post", F.unhex(F.sha2(post, 256))).dropDuplicates(["post"]).select(*records.columns)


def unique_mentions(records: DataFrame, emoji: EmojiMatcher, lexicon: DataFrame) -> DataFrame:
    rows = enriched(checked_records(records), emoji, lexicon)
    rows = rows.select(
        *PARTS,
        F.date_trunc("second", "event_time").alias("event_second"),
        "text",
        "ticker",
        "sentiment_score",
    )
    return rows.groupBy(*PARTS, *UNIQUE).agg(F.max("sentiment_score").alias("sentiment_score"))


def ticker_totals(mentions: DataFrame) -> DataFrame:
    """Count and score sum of the unique ``mentions`` per partition and ticker."""
    return mentions.groupBy(*PARTS, "ticker").agg(
        F.count(F.lit(1)).alias("count"),
        F.count("sentiment_score").alias("scored"),
        F.coalesce(F.sum("sentiment_score"), F.lit(0.0)).alias("score_sum"),
    )


def boards(totals: DataFrame, k: int = 10) -> DataFrame:
    stats = totals.withColumn("mean_score", F.try_divide("score_sum", "scored"))
    ranked = top_k_within(stats, PARTS, by_count_then_ticker(), k)
    rounded = round_half_even(F.col("mean_score"), 3)
    return ranked.select(
        *PARTS, "rank", "ticker", "count", "mean_score",
        rounded.alias("sentiment_score"), sentiment_class(rounded).alias("sentiment"),
    )


def overwrite(rows: DataFrame, keys: list[str], path: str) -> None:
    """Replace the folders of ``path`` that ``rows`` belong to."""
    rows.repartition(*keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def refresh(spark: SparkSession, batch: DataFrame, batch_id: int, emoji, lexicon, totals_path: str, board_path: str) -> None:
    """Add a batch of new posts to the totals, and rank the partitions it touches."""
    added = ticker_totals(unique_mentions(batch, emoji, lexicon)).persist()
    try:
        touched = [tuple(r) for r in added.select(*PARTS).distinct().collect()]
        if not touched:
            return
        scope = reduce(
            lambda a, b: a | b,
            [(F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d) for y, m, d in touched],
        )
        stored = read_parquet_or_empty(spark, totals_path, TOTALS_SCHEMA).where(scope)
        before = stored.where(F.col("batch_id") < batch_id)
        # One row per partition: its newest totals, and the slot they lie in.
        latest = before.groupBy(*PARTS).agg(F.max(F.struct("batch_id", "slot")).alias("latest"))
        latest = F.broadcast(latest.select(*PARTS, F.col("latest.slot").alias("slot")))
        sums = [F.sum(c).alias(c) for c in ("count", "scored", "score_sum")]
        known = before.join(latest, [*PARTS, "slot"]).select(*added.columns)
        merged = added.unionByName(known).groupBy(*PARTS, "ticker").agg(*sums)
        free = F.coalesce(1 - F.col("slot"), F.lit(0)).alias("slot")
        merged = merged.join(latest, PARTS, "left").select(*added.columns, F.lit(batch_id).cast("bigint").alias("batch_id"), free)
        overwrite(merged, [*PARTS, "slot"], totals_path)
        now = read_parquet_or_empty(spark, totals_path, TOTALS_SCHEMA).where(scope & (F.col("batch_id") == batch_id))
        overwrite(boards(now), PARTS, board_path)
    finally:
        added.unpersist()


def start(records: DataFrame, emoji: EmojiMatcher, lexicon: DataFrame, totals_path: str, board_path: str,
          checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        refresh(spark, batch, batch_id, emoji, lexicon, totals_path, board_path)

    return foreach_batch(new_posts(records), write, checkpoint, "append", processing_time)


BOARD_SCHEMA = (
    "rank int, ticker string, count bigint, mean_score double, sentiment_score double, "
    "sentiment string, year int, month int, day int"
)


def read_boards(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_or_empty(spark, path, BOARD_SCHEMA).select(*BOARD_COLUMNS)


def live_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Stream the topic table through the live leaderboard; return the stored boards."""
    configure(spark)
    root = run_folder(spark, "live_leaderboard")
    emoji = EmojiMatcher(read_table(spark, base, "emoji_names"))
    lexicon = read_table(spark, base, "lexicon")
    records = read_topic_stream(spark, table_stream_path(base, "messages"))
    drain(start(records, emoji, lexicon, f"{root}/totals", f"{root}/boards", f"{root}/checkpoint"))
    return read_boards(spark, f"{root}/boards")
