"""The whole application as one live job: from the raw feed to the dashboard's leaderboards.

The producer stream filters feed frames by the watchlist and publishes them as
two-field messages. The enrichment stream reads that topic, never the feed, scores
the posts with the rule-based method and writes their mentions to the mention
store. Leaderboards are computed from the store like every other report. Both
streams keep their progress in checkpoints, and a batch that runs again replaces
what it wrote, so a restart loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.operators.emoji_match import EmojiMatcher
from tickerpulse.operators.rules import score_texts_by_rules
from tickerpulse.plans.enrich import checked_records, enriched
from tickerpulse.plans.leaderboard import all_partitions
from tickerpulse.plans.watchlist import WatchSet, top_by_cap
from tickerpulse.session import configure, run_folder
from tickerpulse.sources.mention_store import PARTITION_COLUMNS, read_mentions, write_mentions
from tickerpulse.sources.tables import read_table, table_stream_path
from tickerpulse.streaming import publish_stream
from tickerpulse.streaming.runner import drain, foreach_batch


def published_records(lines: DataFrame) -> DataFrame:
    """Published message lines with the columns of topic records; equal messages share an offset."""
    return lines.select(
        F.lit(0).alias("partition"),
        F.xxhash64("value").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.col("value").cast("binary").alias("value"),
    )


def start_enrichment(
    lines: DataFrame, emoji: EmojiMatcher, lexicon: DataFrame, store: str, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Score the published messages and add their mentions to the store."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = enriched(checked_records(published_records(batch)), emoji, lexicon, score_texts_by_rules)
        write_mentions(rows.withColumn("write_time", F.current_timestamp()), store, batch_id)

    return foreach_batch(lines, write, checkpoint, processing_time=processing_time)


def feed_to_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Stream the raw feed through producer, topic, enrichment and store; return every partition's top ten."""
    configure(spark)
    root = run_folder(spark, "feed_to_leaderboard")
    watch = WatchSet(top_by_cap(read_table(spark, base, "listing")))
    frames = spark.readStream.schema(publish_stream.RAW_SCHEMA).parquet(table_stream_path(base, "raw_posts"))
    # The topic folder has to exist before it can be read, also if nothing is ever published.
    spark.createDataFrame([], "value string").write.text(f"{root}/topic")
    drain(publish_stream.start(frames, watch, f"{root}/topic", f"{root}/producer"))
    lines = spark.readStream.text(f"{root}/topic")
    emoji = EmojiMatcher(read_table(spark, base, "emoji_names"))
    drain(start_enrichment(lines, emoji, read_table(spark, base, "lexicon"), f"{root}/mentions", f"{root}/enrichment"))
    return all_partitions(read_mentions(spark, f"{root}/mentions")).select(
        *PARTITION_COLUMNS, "rank", "ticker", "count", "mean_score", "sentiment_score", "sentiment"
    )
