"""Reports over the stored mention table.

Each report reads the current mentions (latest write per second, cleaned text
and ticker) unless it profiles the raw append log itself. Aggregations go
first and joins to the listing come after, so a join sees one row per ticker
(and month) rather than one per mention.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.scores import NEGATIVE_AT, POSITIVE_AT
from tickerpulse.operators.latest import (
    STORE_KEY,
    STORE_KEY_ORDER,
    current_mentions,
    latest_per_key,
)
from tickerpulse.operators.ordering import positions
from tickerpulse.session import configure, run_folder
from tickerpulse.sources.mention_store import (
    MENTION_COLUMNS,
    newest_first,
    partition_of,
    read_mentions,
    write_mentions,
)
from tickerpulse.sources.mention_table import MentionTable
from tickerpulse.sources.tables import read_table

LOOKUP_DAY = dt.date(2024, 2, 14)
NEWEST_DAY = dt.date(2024, 1, 1)


def _score() -> F.Column:
    return F.col("sentiment_score").cast("double")


def class_counts(current: DataFrame) -> DataFrame:
    s = _score()
    return (
        current.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count(F.when(s >= POSITIVE_AT, 1)).alias("positive"),
            F.count(F.when((s > NEGATIVE_AT) & (s < POSITIVE_AT), 1)).alias("neutral"),
            F.count(F.when(s <= NEGATIVE_AT, 1)).alias("negative"),
            F.count(F.when(s.isNull(), 1)).alias("unscored"),
            F.count(F.lit(1)).alias("total"),
        )
    )


def hourly_sentiment(current: DataFrame) -> DataFrame:
    return (
        current.where(F.col("ticker").isNotNull())
        .groupBy("year", "month", "day", "hour", "ticker")
        .agg(F.count(F.lit(1)).alias("count"), F.avg(_score()).alias("mean_score"))
    )


def histogram(current: DataFrame, bins: int = 20) -> DataFrame:
    """Scores per month in ``bins`` equal bins over [-1, 1]; 1.0 joins the top bin."""
    half = bins // 2
    b = F.least(F.floor(_score() * F.lit(float(half))), F.lit(half - 1)).cast("int")
    counted = (
        current.where(F.col("sentiment_score").isNotNull())
        .groupBy("year", "month", b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    month_total = F.sum("count").over(Window.partitionBy("year", "month"))
    return counted.withColumn("share", F.col("count") / month_total)


def _ticker_month(current: DataFrame) -> DataFrame:
    return (
        current.where(F.col("ticker").isNotNull())
        .groupBy("year", "month", "ticker")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(_score()).alias("scored"),
            F.sum(_score()).alias("score_sum"),
        )
    )


def sector_sentiment(current: DataFrame, listing: DataFrame) -> DataFrame:
    per = _ticker_month(current)
    lst = listing.select(F.col("symbol").alias("ticker"), "sector")
    joined = per.join(lst, "ticker")
    return joined.groupBy("year", "month", "sector").agg(
        F.sum("n").alias("mentions"),
        F.count(F.lit(1)).alias("tickers"),
        F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("mean_score"),
    )


def cap_weighted(current: DataFrame, listing: DataFrame) -> DataFrame:
    per = (
        current.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.avg(_score()).alias("mean_t"))
        .where(F.col("mean_t").isNotNull())
    )
    cap = F.col("market_cap")
    lst = listing.where(cap.isNotNull() & ~F.isnan(cap) & (cap > 0)).select(
        F.col("symbol").alias("ticker"), "sector", cap.alias("cap")
    )
    joined = per.join(lst, "ticker")
    return joined.groupBy("sector").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.sum("cap").alias("cap"),
        (F.sum(F.col("cap") * F.col("mean_t")) / F.sum("cap")).alias("weighted_score"),
    )


def partition_sizes(mentions: DataFrame) -> DataFrame:
    """Rows, keys, superseded writes, posts and tickers per stored partition.

    Distinct counts are planned by Spark as aggregations on (partition, value)
    before the count per partition, so one big partition is still spread over
    many tasks.
    """
    key5 = F.struct("hour", "minute", "second", "cleaned_tweet", "ticker")
    key4 = F.struct("hour", "minute", "second", "cleaned_tweet")
    agg = mentions.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key5).alias("keys"),
        F.count_distinct(key4).alias("posts"),
        F.count_distinct("ticker").alias("tickers"),
        F.min("write_time").alias("first_write"),
        F.max("write_time").alias("last_write"),
    )
    return agg.select(
        "year",
        "month",
        "day",
        "rows",
        "keys",
        (F.col("rows") - F.col("keys")).alias("superseded"),
        "posts",
        "tickers",
        "first_write",
        "last_write",
    )


def day_rows(table: MentionTable, as_of: dt.date) -> DataFrame:
    """The stored rows of the partition that ``as_of`` maps to; no other partition is read."""
    return table.read(table.spark.createDataFrame([partition_of(as_of)], "year int, month int, day int"))


def newest_first_rows(stored: DataFrame) -> DataFrame:
    """The current mentions among one partition's ``stored`` rows, numbered newest first.

    Order: hour, minute, second descending, then cleaned text and ticker
    ascending (nulls last) -- a total order on the current rows, so numbering
    is stable.
    """
    current = current_mentions(stored)
    order = newest_first() + [F.col("cleaned_tweet").asc_nulls_last(), F.col("ticker").asc_nulls_last()]
    numbered = positions(current, [], order, "seq", salt=False)
    return numbered.select("seq", *MENTION_COLUMNS)


# -- jobs -----------------------------------------------------------------------


def _mentions(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, "mentions").select(*MENTION_COLUMNS)


def _stored(spark: SparkSession, base: str) -> MentionTable:
    """The mentions as a stored table: partitioned by year, month and weekday, each sorted newest first."""
    table = MentionTable(spark, run_folder(spark, "mention_table"))
    table.append(_mentions(spark, base), "mentions")
    return table


def dedupe_mentions_by_ticker(spark: SparkSession, base: str) -> DataFrame:
    """The current mentions: latest write per (second, cleaned text, ticker)."""
    return current_mentions(_mentions(spark, base))


def latest_mention_per_key(spark: SparkSession, base: str) -> DataFrame:
    """The store's own key: latest write per (second, cleaned text), ticker excluded."""
    return latest_per_key(_mentions(spark, base), STORE_KEY, STORE_KEY_ORDER)


def sentiment_class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker: positive, neutral, negative and unscored current mentions."""
    return class_counts(current_mentions(_mentions(spark, base)))


def ticker_hourly_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Per partition, hour and ticker: mentions and mean sentiment."""
    return hourly_sentiment(current_mentions(_mentions(spark, base)))


def sentiment_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Monthly distribution of current mention sentiment in twenty bins."""
    return histogram(current_mentions(_mentions(spark, base)))


def sentiment_by_sector(spark: SparkSession, base: str) -> DataFrame:
    """Mentions, tickers and mean sentiment per listing sector and month."""
    return sector_sentiment(current_mentions(_mentions(spark, base)), read_table(spark, base, "listing"))


def cap_weighted_sector_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Sector sentiment with each ticker's mean weighted by its market cap."""
    return cap_weighted(current_mentions(_mentions(spark, base)), read_table(spark, base, "listing"))


def mention_partition_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Rows, keys, superseded writes, posts and tickers per stored partition."""
    return partition_sizes(_mentions(spark, base))


def mentions_for_day(spark: SparkSession, base: str) -> DataFrame:
    """Every stored row of the partition 2024-02-14 maps to (Wednesdays of February)."""
    return day_rows(_stored(spark, base), LOOKUP_DAY)


def newest_first_job(spark: SparkSession, base: str) -> DataFrame:
    """The current mentions of the Mondays of January 2024, newest first."""
    return newest_first_rows(day_rows(_stored(spark, base), NEWEST_DAY))


def write_mention_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Write the whole mention table as one batch of the partitioned store; read it back."""
    path = run_folder(spark, "mention_store")
    write_mentions(_mentions(spark, base), path, "mentions")
    return read_mentions(spark, path)
