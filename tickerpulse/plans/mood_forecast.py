"""Forecast of each ticker's mood for a date, from the mentions before it.

A ticker's mean so far is a poor guess while it has few mentions, and the mean of all
tickers ignores what is special about it. The forecast lies between them: the mean of
all counts as much as ``prior`` mentions of the ticker. How much that is follows from the
scores before the date, as their variance within tickers over the variance between
tickers, so it adapts to each data set without looking ahead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.operators.latest import TICKER_KEY, first_write, has_score
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table

FIRST, LAST = dt.date(2024, 2, 1), dt.date(2024, 4, 1)
#: Bounds of the prior, in mentions.
LEAST_PRIOR, MOST_PRIOR = 0.1, 1000.0
SUMS = ["n", "s", "ss"]


def daily_sums(mentions: DataFrame) -> DataFrame:
    """Per ticker and UTC date of the first write: mentions, sum and squared sum of their scores."""
    once = mentions.where(F.col("ticker").isNotNull()).groupBy(*TICKER_KEY).agg(first_write().alias("first"))
    score = F.col("first.sentiment_score")
    scored = once.where(has_score(score)).select(
        "ticker", F.to_date(F.timestamp_micros(-F.col("first.age"))).alias("date"), score.cast("double").alias("score")
    )
    return scored.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"), F.sum(F.col("score") ** 2).alias("ss")
    )


def known_before(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For each date and ticker mentioned before it: the sums until then, and the date's own mentions and mood."""
    ticker = Window.partitionBy("ticker").orderBy("date")
    so_far = ticker.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = daily.select(
        "ticker",
        *[F.sum(c).over(so_far).alias(c) for c in SUMS],
        F.greatest(F.date_add("date", 1), F.lit(first)).alias("start"),
        F.lead("date").over(ticker).alias("next"),
        F.lead("n").over(ticker).alias("next_n"),
        F.lead(F.col("s") / F.col("n")).over(ticker).alias("next_mood"),
    )
    rows = rows.withColumn("end", F.least(F.coalesce("next", F.lit(last)), F.lit(last))).where("start <= end")
    dates = rows.withColumn("date", F.explode(F.sequence("start", "end")))
    own = F.col("date") == F.col("next")
    return dates.select(
        "date", "ticker", *SUMS,
        F.when(own, F.col("next_n")).otherwise(0).alias("mentions"), F.when(own, F.col("next_mood")).alias("mood"),
    )


def priors(known: DataFrame) -> DataFrame:
    """Per date: the mean of all earlier scores, and how many mentions it is worth."""
    n, s = F.col("n"), F.col("s")
    sums = known.groupBy("date").agg(
        F.count(F.lit(1)).alias("tickers"), *[F.sum(c).alias(c) for c in SUMS],
        F.sum(s * s / n).alias("explained"), F.sum(n * n).alias("nn"),
    )
    within = F.try_divide(F.col("ss") - F.col("explained"), n - F.col("tickers"))
    spread = F.col("explained") - s * s / n - (F.col("tickers") - 1) * within
    between = F.try_divide(spread, n - F.col("nn") / n)
    prior = F.when(between > 0, F.least(F.greatest(within / between, F.lit(LEAST_PRIOR)), F.lit(MOST_PRIOR)))
    return sums.select("date", (s / n).alias("overall"), F.coalesce(prior, F.lit(MOST_PRIOR)).alias("prior"))


def forecasts(mentions: DataFrame, first: dt.date = FIRST, last: dt.date = LAST) -> DataFrame:
    """Forecast and actual mood of every ticker mentioned before a date, for each date from ``first`` to ``last``."""
    known = known_before(daily_sums(mentions), first, last)
    # One row per date.
    rows = known.join(F.broadcast(priors(known)), "date")
    guess = (F.col("s") + F.col("prior") * F.col("overall")) / (F.col("n") + F.col("prior"))
    bounded = F.greatest(F.least(guess, F.lit(1.0)), F.lit(-1.0))
    return rows.select("date", "ticker", "mentions", "mood", bounded.alias("forecast"))


def forecast_ticker_mood(spark: SparkSession, base: str) -> DataFrame:
    """Every ticker's forecast for each date, beside the mood that the date brought."""
    configure(spark)
    return forecasts(read_table(spark, base, "mentions"))
