"""The dashboard as it was at every full hour, from the write times of the mentions.

The dashboard shows a partition (year, month, weekday) on the dates it stands for, so at
most 5 * 24 hours see it; they are numbered from 0. A write counts from the first of these
hours after it until a later write of the same mention replaces it. Each change is one
small row, added up per ticker before the hours are written out, so no hour reads the
mentions again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.timeparts import weekday_dates
from tickerpulse.operators.latest import TICKER_KEY, has_score
from tickerpulse.operators.once import with_columns_once
from tickerpulse.operators.ranking import by_count_then_ticker, top_k_within
from tickerpulse.plans.leaderboard import LEADERBOARD_SIZE, with_classes
from tickerpulse.session import configure
from tickerpulse.sources.mention_store import PARTITION_COLUMNS
from tickerpulse.sources.tables import read_table

HOUR, WEEK = 3600, 7 * 24 * 3600
HISTORY_COLUMNS = ["as_of", "rank", "ticker", "count", "mean_score", "sentiment_score", "sentiment"]


def first_hour_after(elapsed: Column) -> Column:
    """Number of the first dashboard hour later than ``elapsed`` seconds after the partition's first midnight."""
    weeks, rest = F.floor(elapsed / WEEK), F.pmod(elapsed, F.lit(WEEK))
    return F.when(elapsed < 0, 0).otherwise(24 * weeks + F.least(F.floor(rest / HOUR) + 1, F.lit(24))).cast("int")


def changes(mentions: DataFrame) -> DataFrame:
    """Per partition, ticker and hour: what the writes before it add to count, scored mentions and score sum."""
    named = mentions.where(F.col("ticker").isNotNull())
    named = with_columns_once(named, {"dates": weekday_dates(*map(F.col, PARTITION_COLUMNS))}).where(F.size("dates") > 0)
    start = F.unix_timestamp(F.element_at("dates", 1).cast("timestamp"))
    seen = with_columns_once(
        named.withColumn("hours", 24 * F.size("dates")).withColumn("start", start),
        {"slot": first_hour_after(F.unix_timestamp("write_time") - F.col("start"))},
    ).where(F.col("slot") < F.col("hours"))
    place = [*PARTITION_COLUMNS, "start", "hours"]
    shown = seen.groupBy(*TICKER_KEY, "start", "hours", "slot").agg(
        F.max(F.struct("write_time", "text", "sentiment_score")).alias("write")
    )
    score = F.col("write.sentiment_score")
    shown = shown.select(*TICKER_KEY, "start", "hours", "slot", F.when(has_score(score), score.cast("double")).alias("score"))
    mention = Window.partitionBy(*TICKER_KEY).orderBy("slot")
    stepped = shown.withColumn("former", F.lag("score").over(mention)).withColumn("write", F.row_number().over(mention))
    zero = F.lit(0.0)
    return stepped.groupBy(*place, "ticker", "slot").agg(
        F.count_if(F.col("write") == 1).alias("count"),
        (F.count("score") - F.count("former")).alias("scored"),
        F.sum(F.coalesce("score", zero) - F.coalesce("former", zero)).alias("score_sum"),
    )


def history(mentions: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """The ``k`` most-mentioned tickers at every hour that had any."""
    ticker = Window.partitionBy(*PARTITION_COLUMNS, "ticker").orderBy("slot")
    so_far = ticker.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = changes(mentions).select(
        "ticker", "start",
        *[F.sum(c).over(so_far).alias(c) for c in ("count", "scored", "score_sum")],
        F.sequence("slot", F.coalesce(F.lead("slot").over(ticker), F.col("hours")) - 1).alias("slots"),
    )
    hourly = sums.withColumn("slot", F.explode("slots"))
    as_of = F.timestamp_seconds(F.col("start") + F.floor(F.col("slot") / 24) * WEEK + F.col("slot") % 24 * HOUR)
    stats = hourly.select(as_of.alias("as_of"), "ticker", "count", F.try_divide("score_sum", "scored").alias("mean_score"))
    ranked = top_k_within(stats, ["as_of"], by_count_then_ticker(), k)
    return with_classes(ranked).select(*HISTORY_COLUMNS)


def dashboard_history(spark: SparkSession, base: str) -> DataFrame:
    """What the dashboard showed at every full hour."""
    configure(spark)
    return history(read_table(spark, base, "mentions"))
