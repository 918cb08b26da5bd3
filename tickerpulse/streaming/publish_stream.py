"""The producer as a stream: feed frames filtered by the watchlist, published once.

The watchlist is chosen from the listing when the job starts and matched
inside each frame (a literal set up to its size bound, a stream-static join
beyond it). A frame is published once over the
whole stream: identical frames are recognised by a SHA-256 digest of their
text kept in the state store (use the RocksDB state store provider for large
feeds). Messages go to an exactly-once text sink under a checkpoint, so a
restart resumes where it stopped without losing or repeating a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.functions.text import cashtags
from tickerpulse.plans.watchlist import WatchSet, read_published, top_by_cap
from tickerpulse.session import configure, run_folder
from tickerpulse.sources.tables import read_table, table_stream_path
from tickerpulse.sources.topic import decode
from tickerpulse.streaming.runner import drain, with_trigger

RAW_SCHEMA = "value string, received_at timestamp"


def tracked_messages(frames: DataFrame, watch: WatchSet) -> DataFrame:
    parsed = decode(frames.select("value")).where(F.col("text").isNotNull()).withColumn("tickers", cashtags(F.col("text")))
    hits = watch.semi_join(parsed)
    once = hits.withColumn("digest", F.sha2("value", 256)).dropDuplicates(["digest"])
    return once.select(F.to_json(F.struct("created_at", "text")).alias("value"))


def start(frames: DataFrame, watch: WatchSet, path: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    writer = (
        tracked_messages(frames, watch)
        .writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return with_trigger(writer, processing_time).start(path)


def stream_publish_tracked_posts(spark: SparkSession, base: str) -> DataFrame:
    """Stream the raw feed table through the producer; return what was published."""
    configure(spark)
    watch = WatchSet(top_by_cap(read_table(spark, base, "listing")))
    root = run_folder(spark, "stream_publish")
    frames = spark.readStream.schema(RAW_SCHEMA).parquet(table_stream_path(base, "raw_posts"))
    drain(start(frames, watch, f"{root}/topic", f"{root}/checkpoint"))
    return read_published(spark, f"{root}/topic")
