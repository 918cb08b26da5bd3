"""The dashboard: per-ticker statistics, the top-ten leaderboard and its payload.

A leaderboard is read from the current mentions (latest write per second,
cleaned text and ticker) of one stored partition -- a year, a month and a
weekday, so it pools every such weekday of the month. Per ticker it counts the
rows and averages the non-null scores; the ten tickers with the most rows
(ties by ticker) are ranked, their mean is rounded to three decimals (halves
to even) and classified into the chart's colours. The payload serves the same
ten rows as five aligned lists plus their JSON rendering.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.scores import (
    background_colour,
    border_colour,
    round_half_even,
    sentiment_class,
)
from tickerpulse.operators.latest import current_mentions
from tickerpulse.operators.ranking import by_count_then_ticker, top_k, top_k_within
from tickerpulse.session import configure, run_folder
from tickerpulse.sources.mention_store import PARTITION_COLUMNS, partition_filter
from tickerpulse.sources.tables import read_parquet_or_empty, read_table

DASHBOARD_DAY = dt.date(2024, 1, 1)
LEADERBOARD_SIZE = 10


def ticker_stats(current: DataFrame, *group: str) -> DataFrame:
    """Per ``group`` and non-null ticker: ``count``, ``scored`` and ``mean_score``."""
    score = F.col("sentiment_score").cast("double")
    return (
        current.where(F.col("ticker").isNotNull())
        .groupBy(*group, "ticker")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.count(score).alias("scored"),
            F.avg(score).alias("mean_score"),
        )
    )


def with_classes(df: DataFrame) -> DataFrame:
    """Add rounded ``sentiment_score``, ``sentiment`` and both colours from ``mean_score``."""
    rounded = round_half_even(F.col("mean_score"), 3)
    cls = sentiment_class(rounded)
    return (
        df.withColumn("sentiment_score", rounded)
        .withColumn("sentiment", cls)
        .withColumn("border_colour", border_colour(cls))
        .withColumn("background_colour", background_colour(cls))
    )


LEADERBOARD_COLUMNS = [
    "rank",
    "ticker",
    "mean_score",
    "sentiment_score",
    "count",
    "sentiment",
    "border_colour",
    "background_colour",
]


def leaderboard(mentions: DataFrame, as_of: dt.date = DASHBOARD_DAY, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top ``k`` tickers of the stored partition ``as_of`` maps to."""
    scoped = mentions.where(partition_filter(as_of))
    stats = ticker_stats(current_mentions(scoped))
    return with_classes(top_k(stats, by_count_then_ticker(), k)).select(*LEADERBOARD_COLUMNS)


def _field(name: str):
    return lambda row: row[name]


def payload(board: DataFrame) -> DataFrame:
    """The leaderboard as one row of five aligned lists and their JSON.

    The ranked rows (at most ``k``) are gathered by a global aggregate, which
    yields exactly one row -- of empty lists when the board is empty.
    """
    rows = F.array_sort(
        F.collect_list(
            F.struct(
                "rank",
                "ticker",
                "sentiment_score",
                "count",
                "border_colour",
                "background_colour",
            )
        )
    )
    gathered = board.agg(rows.alias("rows"))
    fields = {
        "ticker": "array<string>",
        "sentiment_score": "array<double>",
        "count": "array<bigint>",
        "border_colour": "array<string>",
        "background_colour": "array<string>",
    }
    lists = gathered.select(
        *[F.transform("rows", _field(f)).cast(t).alias(f) for f, t in fields.items()]
    )
    return lists.withColumn("payload", F.to_json(F.struct(*fields)))


def all_partitions(mentions: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """The leaderboard of every stored partition (a backfill).

    The ranking window is partitioned by stored partition and runs on the
    per-ticker statistics, whose size is bounded by the ticker universe.
    """
    stats = ticker_stats(current_mentions(mentions), *PARTITION_COLUMNS)
    ranked = top_k_within(stats, PARTITION_COLUMNS, by_count_then_ticker(), k)
    return with_classes(ranked).select(*PARTITION_COLUMNS, *LEADERBOARD_COLUMNS)


BOARD_SCHEMA = (
    "rank int, ticker string, count bigint, mean_score double, sentiment_score double, sentiment string, "
    "border_colour string, background_colour string, year int, month int, day int"
)


def write_leaderboards(boards: DataFrame, path: str) -> None:
    """Store leaderboards partitioned by year, month and weekday, replacing
    only the partitions present in ``boards``."""
    (
        boards.repartition(*PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_leaderboards(spark: SparkSession, path: str) -> DataFrame:
    df = read_parquet_or_empty(spark, path, BOARD_SCHEMA)
    return df.select(*PARTITION_COLUMNS, *LEADERBOARD_COLUMNS)


# -- jobs -----------------------------------------------------------------------


def _mentions(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, "mentions")


def ticker_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker over the whole mention table: mentions, scored rows, mean score."""
    return ticker_stats(current_mentions(_mentions(spark, base)))


def top_tickers(spark: SparkSession, base: str) -> DataFrame:
    """The ten most-mentioned tickers of the whole mention table."""
    stats = ticker_stats(current_mentions(_mentions(spark, base)))
    return top_k(stats, by_count_then_ticker(), LEADERBOARD_SIZE).select(
        "rank", "ticker", "count", "mean_score"
    )


def classify_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Every ticker's rounded mean sentiment with its class and colours."""
    stats = ticker_stats(current_mentions(_mentions(spark, base)))
    return with_classes(stats).select(
        "ticker", "mean_score", "sentiment_score", "sentiment", "border_colour", "background_colour"
    )


def daily_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard's top ten for the partition of 2024-01-01 (Mondays of January)."""
    return leaderboard(_mentions(spark, base), DASHBOARD_DAY)


def leaderboard_payload(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard's top ten as the chart payload."""
    return payload(leaderboard(_mentions(spark, base), DASHBOARD_DAY))


def leaderboard_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Recompute and store the leaderboard of every partition; return what was stored."""
    boards = all_partitions(_mentions(spark, base))
    path = run_folder(spark, "leaderboards")
    write_leaderboards(boards, path)
    return read_leaderboards(spark, path)
