"""Checks on the topic itself: rejects, offsets, lateness and ingest lag.

Filters run on each record before the deduplicating shuffle -- only rejects,
or only late records, are shuffled -- and per-partition profiles aggregate
``(partition, offset)`` first, so a topic partition that holds most of the
records is still counted by many tasks.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.timeparts import seconds_between
from tickerpulse.operators.once import with_columns_once
from tickerpulse.operators.ordering import positions
from tickerpulse.operators.posts import decoded_records
from tickerpulse.operators.sizing import broadcast_if_small
from tickerpulse.session import configure, run_folder
from tickerpulse.sources.tables import read_parquet_or_empty, read_table
from tickerpulse.sources.topic import is_json_object

LATE_AFTER_SECONDS = 3600.0


def reject_reason() -> F.Column:
    """First failing check: 'bad_json', 'no_text' or 'bad_time'; null when the record passes."""
    return (
        F.when(~is_json_object("value") | F.col("value").isNull(), F.lit("bad_json"))
        .when(F.col("text").isNull(), F.lit("no_text"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )


def rejects(messages: DataFrame) -> DataFrame:
    """Records that cannot become mentions, with the reason and the raw value."""
    recs = with_columns_once(
        decoded_records(messages).select("partition", "offset", "value", "text", "event_time"),
        {"reason": reject_reason()},
    )
    bad = recs.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", F.col("value").cast("string").alias("raw")
    )
    return bad.dropDuplicates(["partition", "offset"])


def offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, replays and gaps."""
    per_record = messages.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("t0"),
        F.max("timestamp").alias("t1"),
    )
    agg = per_record.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("replayed"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
    )
    return agg.select(
        "partition",
        "first_offset",
        "last_offset",
        "records",
        "replayed",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("gaps"),
        "first_time",
        "last_time",
    )


def lagged(messages: DataFrame) -> DataFrame:
    recs = decoded_records(messages).where(F.col("event_time").isNotNull())
    return with_columns_once(
        recs.select("partition", "offset", "event_time", "broker_time"),
        {"lag": seconds_between(F.col("broker_time"), F.col("event_time"))},
    )


def late(messages: DataFrame, after: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Records that reached the broker more than ``after`` seconds after the post."""
    rows = lagged(messages).where(F.col("lag") > after)
    return rows.dropDuplicates(["partition", "offset"]).select(
        "partition", "offset", "event_time", "broker_time", F.col("lag").alias("lag_seconds")
    )


def lag_profile(messages: DataFrame, quantiles=(0.5, 0.99), after: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Per broker date: records, exact nearest-rank lag percentiles, max, late, negative.

    A nearest-rank percentile is the value at position ``ceil(q * n)`` of the
    day's sorted lags. Positions come from a distributed sort (no day is ever
    gathered in one task); only the rows at the wanted positions are kept.
    """
    rows = lagged(messages).dropDuplicates(["partition", "offset"]).select(
        F.to_date("broker_time").alias("date"), "lag"
    )
    # Positions come from a sorted copy kept in the checkpoint folder; the day
    # statistics read that copy too, so the topic is decoded once.
    numbered = positions(rows, ["date"], [F.col("lag").asc()], "pos")
    stats = numbered.groupBy("date").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("lag").alias("max_lag"),
        F.count(F.when(F.col("lag") > after, 1)).alias("late"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("negative"),
    )
    wanted = stats.select(
        "date",
        *[
            F.greatest(F.ceil(F.col("records") * F.lit(q)), F.lit(1)).cast("bigint").alias(f"r{i}")
            for i, q in enumerate(quantiles)
        ],
    )
    picks = []
    for i, _ in enumerate(quantiles):
        targets = broadcast_if_small(wanted.select("date", F.col(f"r{i}").alias("pos")))
        picks.append(numbered.join(targets, ["date", "pos"]).select("date", F.col("lag").alias(f"q{i}")))
    out = stats
    for p in picks:
        out = out.join(p, "date", "left")
    return out.select(
        "date",
        "records",
        F.col("q0").alias("p50"),
        F.col("q1").alias("p99"),
        "max_lag",
        "late",
        "negative",
    )


def write_rejects(bad: DataFrame, path: str) -> None:
    """Append rejects to the quarantine table, partitioned by reason."""
    bad.write.mode("append").partitionBy("reason").parquet(path)


# -- jobs -----------------------------------------------------------------------


def _messages(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, "messages")


def quarantine_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """Rejected topic records with their reason, written to a quarantine table and read back."""
    path = run_folder(spark, "quarantine")
    write_rejects(rejects(_messages(spark, base)), path)
    schema = "partition int, offset bigint, raw string, reason string"
    return read_parquet_or_empty(spark, path, schema).select("partition", "offset", "reason", "raw")


def offset_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: offsets seen, replays and gaps."""
    return offsets(_messages(spark, base))


def late_messages(spark: SparkSession, base: str) -> DataFrame:
    """Records that reached the broker over an hour after the post was written."""
    return late(_messages(spark, base))


def ingest_lag_stats(spark: SparkSession, base: str) -> DataFrame:
    """Daily delay profile between posting and arrival on the topic."""
    return lag_profile(_messages(spark, base))
