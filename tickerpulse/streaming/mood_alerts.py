"""Alerts for tickers whose mood over the last 24 hours changes class, while mentions are being stored.

The mentions come in the order of their write times. The stream's state keeps the first
write of every mention, so a later write of it never counts again. Under ``root`` lie:

* ``firsts/B``: the first writes of the mentions that batch ``B`` touched;
* ``moods/slot=0`` and ``slot=1``: per ticker its class, and its scores by hour of the last
  day, as of the latest two batches that ended an hour. A batch reads the newer one and
  overwrites the other;
* ``alerts/batch=B``: the alerts of the hours that ended with batch ``B``.

A batch that ends no hour only stores its own first writes. One that does reads the first
writes since the hour before, so its cost doesn't grow with the table. A batch that runs
again finds the same moods and overwrites its own files. Hours are counted from 1970.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.functions.scores import round_half_even, sentiment_class
from tickerpulse.operators.latest import TICKER_KEY, first_write, has_score
from tickerpulse.session import configure, run_folder
from tickerpulse.sources.mention_store import MENTION_SCHEMA
from tickerpulse.sources.tables import read_parquet_or_empty, table_stream_path
from tickerpulse.streaming.runner import drain, foreach_batch

#: Hours that a mood covers, and mentions it needs.
HOURS, MENTIONS = 24, 5
FIRSTS_SCHEMA = (
    "mention string, ticker string, first struct<age: bigint, text: string, sentiment_score: float>, latest timestamp"
)
#: The row without a ticker says up to which hour moods were judged.
MOODS_SCHEMA = "ticker string, hour bigint, mentions bigint, score_sum double, sentiment string, batch_id bigint"
ALERT_SCHEMA = (
    "ticker string, alert_time timestamp, old_sentiment string, sentiment string, mentions bigint, mean_score double"
)


def hour_of(time: Column) -> Column:
    return F.floor(F.unix_timestamp(time) / 3600)


def first_writes(mentions: DataFrame) -> DataFrame:
    """Stream of the mentions that were written, each with its first write so far."""
    key = F.sha2(F.to_json(F.struct(*TICKER_KEY)), 256)
    writes = mentions.select(key.alias("mention"), "ticker", "write_time", "text", "sentiment_score")
    return writes.groupBy("mention", "ticker").agg(first_write().alias("first"), F.max("write_time").alias("latest"))


def hourly_scores(firsts: DataFrame, since: int | None, until: int) -> DataFrame:
    """Per ticker and hour from ``since`` to before ``until``: scored mentions and their score sum."""
    rows = firsts.where(F.col("ticker").isNotNull()).withColumn("hour", hour_of(F.timestamp_micros(-F.col("first.age"))))
    rows = rows.where(F.col("hour") < until)
    if since is not None:
        rows = rows.where(F.col("hour") >= since)
    # Several batches may have touched a mention within the hour.
    once = rows.groupBy("mention", "ticker").agg(F.max("first").alias("first"), F.min("hour").alias("hour"))
    score = F.col("first.sentiment_score")
    return once.where(has_score(score)).groupBy("ticker", "hour").agg(
        F.count(F.lit(1)).alias("mentions"), F.sum(score.cast("double")).alias("score_sum")
    )


def moods(scores: DataFrame, since: int | None, until: int) -> DataFrame:
    """Each ticker's mood at the hours after ``since`` up to ``until`` at which it has enough mentions."""
    first = F.col("hour") + 1 if since is None else F.greatest(F.col("hour") + 1, F.lit(since + 1))
    reached = F.sequence(first, F.least(F.col("hour") + HOURS, F.lit(until)))
    spread = scores.select("ticker", F.explode(reached).alias("hour"), "mentions", "score_sum")
    summed = spread.groupBy("ticker", "hour").agg(F.sum("mentions").alias("mentions"), F.sum("score_sum").alias("score_sum"))
    mean = F.col("score_sum") / F.col("mentions")
    judged = summed.where(F.col("mentions") >= MENTIONS).withColumn("mean_score", mean)
    return judged.withColumn("sentiment", sentiment_class(round_half_even(F.col("mean_score"), 3)))


def newest_moods(spark: SparkSession, root: str, batch_id: int) -> tuple[DataFrame, Row | None, int]:
    """The moods stored before batch ``batch_id``, their row without a ticker, and the slot that is free."""
    slots = [read_parquet_or_empty(spark, f"{root}/moods/slot={i}", MOODS_SCHEMA) for i in (0, 1)]
    marks = [s.where(F.col("ticker").isNull() & (F.col("batch_id") < batch_id)).first() for s in slots]
    newest = max((0, 1), key=lambda i: -1 if marks[i] is None else marks[i].batch_id)
    if marks[newest] is None:
        return spark.createDataFrame([], MOODS_SCHEMA), None, 0
    return slots[newest].where(F.col("ticker").isNotNull()), marks[newest], 1 - newest


def judge(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Store the first writes of a batch, and the alerts of the hours that ended with it."""
    batch.write.mode("overwrite").parquet(f"{root}/firsts/{batch_id}")
    stored = spark.read.schema(FIRSTS_SCHEMA)
    now = stored.parquet(f"{root}/firsts/{batch_id}").agg(hour_of(F.max("latest"))).first()[0]
    before, mark, free = newest_moods(spark, root, batch_id)
    since, start = (None, 0) if mark is None else (mark.hour, mark.batch_id)
    if now is None or (since is not None and now <= since):
        return
    firsts = stored.parquet(*[f"{root}/firsts/{b}" for b in range(start, batch_id + 1)])
    known = before.where(F.col("sentiment").isNull()).select("ticker", "hour", "mentions", "score_sum")
    scores = hourly_scores(firsts, since, now).unionByName(known).persist()
    classes = before.where(F.col("sentiment").isNotNull()).select("ticker", "hour", "sentiment")
    classes = classes.unionByName(moods(scores, since, now), allowMissingColumns=True).persist()
    try:
        former = F.lag("sentiment").over(Window.partitionBy("ticker").orderBy("hour"))
        changed = classes.withColumn("old_sentiment", former).where(F.col("old_sentiment") != F.col("sentiment"))
        alerts = changed.withColumn("alert_time", F.timestamp_seconds(F.col("hour") * 3600))
        alerts.select("ticker", "alert_time", "old_sentiment", "sentiment", "mentions", "mean_score").write.mode(
            "overwrite"
        ).parquet(f"{root}/alerts/batch={batch_id}")
        last = classes.groupBy("ticker").agg(F.max("hour").alias("hour"), F.max_by("sentiment", "hour").alias("sentiment"))
        judged = spark.createDataFrame([(None, now)], "ticker string, hour bigint")
        kept = scores.where(F.col("hour") > now - HOURS)
        rows = kept.unionByName(last, allowMissingColumns=True).unionByName(judged, allowMissingColumns=True)
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{root}/moods/slot={free}")
    finally:
        scores.unpersist()
        classes.unpersist()


def start(mentions: DataFrame, root: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Judge the moods of a stream of stored ``mentions``; alerts are appended under ``root``."""
    spark = mentions.sparkSession
    return foreach_batch(
        first_writes(mentions), lambda batch, batch_id: judge(spark, batch, batch_id, root), checkpoint, "update", processing_time
    )


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    columns = [c.split()[0] for c in ALERT_SCHEMA.split(", ")]
    return read_parquet_or_empty(spark, f"{root}/alerts", ALERT_SCHEMA).select(*columns)


def stream_mood_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Stream the mention table's writes through the mood alerts; return all alerts."""
    configure(spark)
    root = run_folder(spark, "mood_alerts")
    mentions = spark.readStream.schema(MENTION_SCHEMA).parquet(table_stream_path(base, "mentions"))
    drain(start(mentions, root, f"{root}/checkpoint"))
    return read_alerts(spark, root)
