"""The mention table: Parquet folders partitioned by year, month and weekday.

Layout: ``<path>/year=Y/month=M/day=D/batch_id=B/part-*.parquet``. ``day`` is
the weekday (Monday 1), so one partition holds the same weekday of every week
of a month -- the unit the dashboard reads. Each write carries a batch
identity: rewriting a batch replaces its own folders (dynamic partition
overwrite) instead of adding its rows twice, which makes replayed stream
batches idempotent. Rows inside a file are sorted newest first.

Readers give the full schema explicitly, so partition values keep their types,
and filter on ``year, month, day`` so Spark lists only the matching folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.sources.tables import read_parquet_or_empty

PARTITION_COLUMNS = ["year", "month", "day"]
BATCH_COLUMN = "batch_id"

#: The stored mention schema, in column order.
MENTION_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("second", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("sentiment_score", T.FloatType()),
        T.StructField("cleaned_tweet", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("write_time", T.TimestampType()),
    ]
)
MENTION_COLUMNS = [f.name for f in MENTION_SCHEMA.fields]
STORED_SCHEMA = T.StructType(MENTION_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.StringType())])


def newest_first() -> list[Column]:
    """Sort order of a stored partition: hour, minute, second descending."""
    return [F.col("hour").desc(), F.col("minute").desc(), F.col("second").desc()]


def to_mention_schema(df: DataFrame) -> DataFrame:
    """Cast (and order) columns to :data:`MENTION_SCHEMA`; missing ones are null."""
    cols = []
    for f in MENTION_SCHEMA.fields:
        src = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def partition_of(as_of: dt.date | None = None) -> dict[str, int]:
    """The stored partition a calendar date maps to: its year, month and weekday.

    Without a date, today's UTC date is used (the live dashboard's scope).
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).date()
    return {"year": as_of.year, "month": as_of.month, "day": as_of.isoweekday()}


def partition_filter(as_of: dt.date | None = None) -> Column:
    """Predicate selecting the stored partition of ``as_of`` (today, UTC, by default)."""
    p = partition_of(as_of)
    return (F.col("year") == p["year"]) & (F.col("month") == p["month"]) & (F.col("day") == p["day"])


def write_mentions(df: DataFrame, path: str, batch_id: str | int) -> None:
    """Write ``df`` as batch ``batch_id`` of the mention table at ``path``.

    Rows are cast to the table schema, rebalanced so that AQE splits large
    partitions into several files and merges small ones, and sorted newest
    first inside each file. Only the folders of this batch are replaced.
    """
    rows = to_mention_schema(df).withColumn(BATCH_COLUMN, F.lit(str(batch_id)))
    rows = rows.hint("rebalance", *PARTITION_COLUMNS)
    rows = rows.sortWithinPartitions(*PARTITION_COLUMNS, *newest_first())
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS, BATCH_COLUMN)
        .parquet(path)
    )


def read_mentions(spark: SparkSession, path: str, with_batch: bool = False) -> DataFrame:
    """All stored mention rows (every batch), with partition columns typed."""
    df = read_parquet_or_empty(spark, path, STORED_SCHEMA)
    return df if with_batch else df.select(*MENTION_COLUMNS)


def read_partition(spark: SparkSession, path: str, as_of: dt.date | None = None) -> DataFrame:
    """Every stored row of the partition ``as_of`` maps to; other folders are not listed."""
    return read_mentions(spark, path).where(partition_filter(as_of))
