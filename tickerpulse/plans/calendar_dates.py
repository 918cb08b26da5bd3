"""Calendar dates for stored mentions, which keep only year, month and weekday.

Up to five dates fit a stored weekday. A post cannot be younger than the first write
of its mention, so the latest fitting time before that write is taken. Later writes of
the same mention don't move it.

Mentions are stored in a folder per date, ``outcome=dated/post_date=D``, which a report
on one day reads alone. Those without a possible date are kept beside them, under
``outcome=impossible`` (no such time exists) or ``outcome=early`` (written before any
fitting time).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.timeparts import weekday_dates
from tickerpulse.operators.latest import TICKER_KEY
from tickerpulse.operators.once import with_columns_once
from tickerpulse.session import configure, run_folder
from tickerpulse.sources.tables import read_parquet_or_empty, read_table

FOLDERS = ["outcome", "post_date"]
DATED_COLUMNS = ["event_time", "post_date", "first_write", "candidates", "ticker", "sentiment_score", "cleaned_tweet", "text"]
DATED_SCHEMA = (
    "event_time timestamp, first_write timestamp, candidates int, ticker string, sentiment_score float, cleaned_tweet string, "
    "text string, year int, month int, day int, hour int, minute int, second int, outcome string, post_date date"
)


def dated(mentions: DataFrame) -> DataFrame:
    """One row per mention with its ``outcome`` and, if there is one, its time and date."""
    once = mentions.groupBy(*TICKER_KEY).agg(
        F.min("write_time").alias("first_write"),
        F.max(F.struct("write_time", "text", "sentiment_score")).alias("last"),
    )

    def at(date: F.Column) -> F.Column:
        return F.try_make_timestamp("year", "month", F.dayofmonth(date), "hour", "minute", "second")

    times = F.transform(weekday_dates(F.col("year"), F.col("month"), F.col("day")), at)
    # A sixtieth second would be taken for the next minute.
    times = F.filter(times, lambda t: t.isNotNull() & (F.col("second") < 60))
    timed = with_columns_once(once, {"times": times})
    timed = with_columns_once(timed, {"fitting": F.filter("times", lambda t: t <= F.col("first_write"))})
    outcome = F.when(F.size("fitting") > 0, "dated").when(F.size("times") > 0, "early").otherwise("impossible")
    return timed.select(
        *TICKER_KEY, "first_write", "last.text", "last.sentiment_score", outcome.alias("outcome"),
        F.size("fitting").alias("candidates"), F.array_max("fitting").alias("event_time"),
    ).withColumn("post_date", F.to_date("event_time"))


def write_by_date(mentions: DataFrame, path: str) -> None:
    """Store ``mentions`` in a folder per date, those without a date apart from them."""
    rows = dated(mentions).hint("rebalance", *FOLDERS).sortWithinPartitions(*FOLDERS, "event_time")
    rows.write.mode("errorifexists").partitionBy(*FOLDERS).parquet(path)


def read_dates(spark: SparkSession, path: str, date: dt.date | None = None) -> DataFrame:
    """The dated mentions under ``path``, of all dates or of one."""
    rows = read_parquet_or_empty(spark, path, DATED_SCHEMA).where(F.col("outcome") == "dated")
    return (rows if date is None else rows.where(F.col("post_date") == F.lit(date))).select(*DATED_COLUMNS)


def restore_calendar_dates(spark: SparkSession, base: str) -> DataFrame:
    """Store the mentions by calendar date, and list those that have one."""
    configure(spark)
    path = run_folder(spark, "dated_mentions")
    write_by_date(read_table(spark, base, "mentions"), path)
    return read_dates(spark, path)
