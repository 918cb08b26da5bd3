"""Hourly post counts per ticker in event-time windows, with a watermark.

Posts are deduplicated on ``(created_at, text)`` with the event time in the
key, so the state for a post is evicted once the watermark passes it. Each
post counts once per distinct ticker in a one-hour tumbling window. Records
more than the allowed lateness (seven days) behind the largest event time
seen are dropped by the watermark, and window state is evicted after it.

The aggregation runs in append mode: a window is written once, when the
watermark passes its end, in a folder of its micro-batch, which a repeated batch
overwrites. A stream cannot tell that its input has ended, so :func:`finish` then
appends the windows still open, read from the query's own state store (Spark's
state data source). The folder then holds every window once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.functions.text import cashtags
from tickerpulse.functions.timeparts import event_time
from tickerpulse.operators.once import with_columns_once
from tickerpulse.operators.posts import valid_posts_filter
from tickerpulse.session import configure, run_folder
from tickerpulse.sources.tables import read_parquet_or_empty, table_stream_path
from tickerpulse.sources.topic import decode, read_topic_stream
from tickerpulse.streaming.runner import drain, foreach_batch

LATENESS = "7 days"
WINDOW = "1 hour"


def hourly_counts(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    decoded = decode(records.select("timestamp", "value"))
    decoded = with_columns_once(decoded, {"event_time": event_time(F.col("created_at"))})
    post_rows = (
        decoded.where(valid_posts_filter())
        .select("created_at", "text", "event_time")
        .withWatermark("event_time", lateness)
        .dropDuplicates(["created_at", "text", "event_time"])
    )
    tagged = post_rows.select(
        "event_time", F.explode(F.array_distinct(cashtags(F.col("text")))).alias("ticker")
    )
    counted = tagged.groupBy(F.window("event_time", WINDOW).alias("w"), "ticker").agg(
        F.count(F.lit(1)).alias("posts")
    )
    return counted.select(
        "ticker",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "posts",
    )


WINDOW_SCHEMA = "ticker string, window_start timestamp, window_end timestamp, posts bigint"


def start(records: DataFrame, path: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Append every closed window to the Parquet folder ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return foreach_batch(hourly_counts(records), write, checkpoint, "append", processing_time)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows the watermark has not passed yet, from the aggregation's state.

    A query that never committed a batch has no state, and so no open windows.
    """
    try:
        meta = spark.read.format("state-metadata").load(checkpoint)
        ops = [r.operatorId for r in meta.where(F.col("operatorName") == "stateStoreSave").collect()]
    except AnalysisException:
        ops = []
    if not ops:
        return spark.createDataFrame([], WINDOW_SCHEMA)
    state = spark.read.format("statestore").option("operatorId", ops[0]).load(checkpoint)
    return state.select(
        F.col("key.ticker").alias("ticker"),
        F.col("key.window.start").alias("window_start"),
        F.col("key.window.end").alias("window_end"),
        F.col("value.count").alias("posts"),
    )


def finish(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Append the windows still open, once the input has ended and the query has stopped."""
    open_windows(spark, checkpoint).write.mode("overwrite").parquet(f"{path}/batch=end")


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """Every appended window's count."""
    return read_parquet_or_empty(spark, path, WINDOW_SCHEMA).select("ticker", "window_start", "window_end", "posts")


def stream_hourly_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Stream the topic table into hourly ticker windows; return every window's count."""
    configure(spark)
    root = run_folder(spark, "stream_hourly")
    records = read_topic_stream(spark, table_stream_path(base, "messages"))
    drain(start(records, f"{root}/windows", f"{root}/checkpoint"))
    finish(spark, f"{root}/windows", f"{root}/checkpoint")
    return read_windows(spark, f"{root}/windows")
