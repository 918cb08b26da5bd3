"""Per-ticker mention count and mean sentiment, maintained from the table's writes.

The mention table is an append log where a later write of a key replaces the
earlier row. The stream keeps, per mention key, the row currently in force (latest
``write_time``, then greatest text, then greatest score; nulls lowest): a streaming
aggregation on the RocksDB state store. Each micro-batch gives the rows in force of
the keys it touched. They are logged under the batch, partitioned as the mention
table is, so the rows that they replace are looked up in the partitions of the batch
only. What the new rows add and the replaced ones took is summed per ticker and added
to the previous version of the statistics table, written as version ``batch_id``; a
replayed batch recomputes the same log and the same version from those before it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.operators.latest import TICKER_KEY, has_score
from tickerpulse.session import configure, run_folder
from tickerpulse.sources.mention_store import MENTION_SCHEMA, PARTITION_COLUMNS
from tickerpulse.sources.tables import read_parquet_or_empty, table_stream_path
from tickerpulse.streaming.runner import drain, foreach_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
IN_FORCE_SCHEMA = "mention binary, ticker string, score double, year int, month int, day int"
STATS_SCHEMA = "ticker string, count bigint, scored bigint, score_sum double, version bigint"


def rows_in_force(mentions: DataFrame) -> DataFrame:
    """Stream of the mention keys that were written, each with the score of its row in force."""
    key = F.unhex(F.sha2(F.to_json(F.struct(*TICKER_KEY)), 256))
    score = F.when(has_score(F.col("sentiment_score")), F.col("sentiment_score").cast("double"))
    row = F.struct("write_time", "text", score.alias("score"))
    writes = mentions.select(key.alias("mention"), "ticker", *PARTITION_COLUMNS, row.alias("row"))
    best = writes.groupBy("mention", "ticker", *PARTITION_COLUMNS).agg(F.max("row").alias("row"))
    return best.select("mention", "ticker", F.col("row.score").alias("score"), *PARTITION_COLUMNS)


def replaced_rows(spark: SparkSession, log: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """The rows that were in force before ``batch_id`` for the mention keys of ``batch``."""
    touched = batch.select(*PARTITION_COLUMNS).distinct().collect()
    if batch_id == 0 or not touched:
        return batch.limit(0).select("ticker", "score")

    def within(place) -> Column:
        year, month, day = (F.col(c).eqNullSafe(F.lit(place[c])) for c in PARTITION_COLUMNS)
        return year & month & day

    logged = read_parquet_or_empty(spark, log, f"{IN_FORCE_SCHEMA}, batch bigint")
    earlier = logged.where((F.col("batch") < batch_id) & reduce(or_, map(within, touched)))
    known = earlier.join(batch.select("mention").hint("merge"), "mention", "left_semi")
    last = known.groupBy("mention").agg(F.max(F.struct("batch", "ticker", "score")).alias("row"))
    return last.select("row.ticker", "row.score")


def deltas(spark: SparkSession, log: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Log the rows in force of a batch; give what they and the rows they replace change per ticker."""
    place = f"{log}/batch={batch_id}"
    batch.hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(place)
    new = read_parquet_or_empty(spark, place, IN_FORCE_SCHEMA)
    signed = new.select("ticker", "score", F.lit(1).alias("sign")).union(
        replaced_rows(spark, log, new, batch_id).select("ticker", "score", F.lit(-1).alias("sign"))
    )
    return signed.select(
        "ticker",
        F.col("sign").alias("d_count"),
        F.when(F.col("score").isNotNull(), F.col("sign")).otherwise(0).alias("d_scored"),
        F.coalesce(F.col("sign") * F.col("score"), F.lit(0.0)).alias("d_sum"),
    )


def apply_deltas(spark: SparkSession, path: str, batch: DataFrame, batch_id: int) -> None:
    """Write version ``batch_id`` = version ``batch_id - 1`` plus this batch's deltas."""
    summed = batch.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.sum("d_count").alias("dc"), F.sum("d_scored").alias("ds"), F.sum("d_sum").alias("dsum")
    )
    if batch_id > 0:
        prev = (
            spark.read.schema(STATS_SCHEMA)
            .parquet(path)
            .where(F.col("version") == batch_id - 1)
            .drop("version")
        )
    else:
        prev = spark.createDataFrame([], "ticker string, count bigint, scored bigint, score_sum double")
    merged = prev.join(summed, "ticker", "full")
    nxt = merged.select(
        "ticker",
        (F.coalesce("count", F.lit(0)) + F.coalesce("dc", F.lit(0))).alias("count"),
        (F.coalesce("scored", F.lit(0)) + F.coalesce("ds", F.lit(0))).alias("scored"),
        (F.coalesce("score_sum", F.lit(0.0)) + F.coalesce("dsum", F.lit(0.0))).alias("score_sum"),
    ).where(F.col("count") > 0)
    (
        nxt.withColumn("version", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(path)
    )


def start(mentions: DataFrame, path: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Start the statistics stream; its keyed state lives in the RocksDB state store.

    A streaming query takes its own copy of the session settings when it
    starts, so the provider is set for the start only and then restored.
    """
    spark = mentions.sparkSession
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)

    def write(batch: DataFrame, batch_id: int) -> None:
        apply_deltas(spark, path, deltas(spark, f"{path}-rows", batch, batch_id), batch_id)

    spark.conf.set(key, ROCKSDB)
    try:
        return foreach_batch(rows_in_force(mentions), write, checkpoint, "update", processing_time)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def read_stats(spark: SparkSession, path: str) -> DataFrame:
    """The newest version: ``ticker, count, mean_score``."""
    versions = read_parquet_or_empty(spark, path, STATS_SCHEMA)
    newest = versions.agg(F.max("version").alias("version"))
    current = versions.join(newest, "version")
    return current.select(
        "ticker",
        "count",
        F.when(F.col("scored") > 0, F.col("score_sum") / F.col("scored")).alias("mean_score"),
    )


def stream_ticker_stats(spark: SparkSession, base: str) -> DataFrame:
    """Stream the mention table's writes into per-ticker statistics; return the last version."""
    configure(spark)
    root = run_folder(spark, "stream_ticker_stats")
    mentions = spark.readStream.schema(MENTION_SCHEMA).parquet(table_stream_path(base, "mentions"))
    drain(start(mentions, f"{root}/stats", f"{root}/checkpoint"))
    return read_stats(spark, f"{root}/stats")
