"""Tickers whose daily moods move together, even when no post names both.

Every ticker becomes one row with its moods by date. Tickers are dealt over blocks,
and each pair of blocks is compared in a task of its own: sums over common dates are
products of two small matrices, so pairs of tickers never exist as rows before their
correlation is known.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.scores import normalise
from tickerpulse.functions.text import strip_punctuation
from tickerpulse.operators.lexicon import lower_words, valence_sums
from tickerpulse.operators.posts import has_cashtag, posts
from tickerpulse.session import checkpointed, configure
from tickerpulse.sources.tables import read_table

#: Common dates that two tickers need, and tickers in a block.
DATES, BLOCK = 30, 512
#: Moods that differ by no more are constant; pairs with less variance are computed one by one.
EQUAL, FLAT = 1e-12, 1e-10


def daily_moods(post_rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(ticker, date, mood)``: the mean lexicon score of the posts that name a ticker on a UTC date."""
    key = F.unhex(F.sha2(F.concat_ws("\n", "created_at", "text"), 256))
    rows = post_rows.select(
        key.alias("post"), F.to_date("event_time").alias("date"), F.array_distinct("tickers").alias("tickers"), lower_words(strip_punctuation(F.col("text"))).alias("low")
    )
    scored = valence_sums(rows.select("post", "date", "tickers", "low"), ["post"], F.col("low"), lexicon)
    named = scored.select("date", F.explode("tickers").alias("ticker"), normalise(F.col("s")).alias("score"))
    return named.groupBy("ticker", "date").agg(F.avg("score").alias("mood"))


def correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Pearson correlation of two short series; NaN if either is constant."""
    if np.ptp(x) <= EQUAL or np.ptp(y) <= EQUAL:
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def block_correlations(first: np.ndarray, second: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns, common dates and correlations of two matrices of moods by ticker and date (NaN: none)."""
    there = [~np.isnan(m) for m in (first, second)]
    # Moods around each ticker's own mean keep the differences of large sums exact enough.
    x, y = (np.where(t, m - np.nanmean(m, axis=1, keepdims=True), 0) for t, m in zip(there, (first, second), strict=True))
    a, b = (t.astype(float) for t in there)
    days = a @ b.T
    row, column = np.nonzero(days >= least)
    n, sx, sy, sxy, sxx, syy = (m[row, column] for m in (days, x @ b.T, a @ y.T, x @ y.T, x**2 @ b.T, a @ (y**2).T))
    vx, vy = n * sxx - sx**2, n * syy - sy**2
    found = (n * sxy - sx * sy) / np.sqrt(np.maximum(vx, 1e-300) * np.maximum(vy, 1e-300))
    for i in np.flatnonzero((vx < FLAT * n**2) | (vy < FLAT * n**2)):
        both = there[0][row[i]] & there[1][column[i]]
        found[i] = correlation(first[row[i], both], second[column[i], both])
    return row, column, n.astype(np.int64), np.clip(found, -1, 1)


def mood_correlations(moods: DataFrame, least: int = DATES, block: int = BLOCK) -> DataFrame:
    """``(ticker_a, ticker_b, days, correlation)`` of every two tickers with at least ``least`` common dates.

    The correlation is null if either mood is constant over these dates.
    """
    series = moods.groupBy("ticker").agg(
        F.collect_list(F.struct(F.unix_date("date").alias("date"), "mood")).alias("series")
    )
    series = checkpointed(series.where(F.size("series") >= least))
    blocks = max(1, -(-series.count() // block))
    own = series.withColumn("own", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = own.withColumn("other", other).select(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "ticker", "series")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ticker")
        dates = sorted({s["date"] for series in rows["series"] for s in series})
        at = {d: i for i, d in enumerate(dates)}
        moods = np.full((len(rows), len(dates)), np.nan)
        for mood, series in zip(moods, rows["series"], strict=True):
            mood[[at[s["date"]] for s in series]] = [s["mood"] for s in series]
        sides = [np.flatnonzero(rows["own"] == k) for k in key]
        row, column, days, found = block_correlations(moods[sides[0]], moods[sides[1]], least)
        a, b = sides[0][row], sides[1][column]
        once = a < b if key[0] == key[1] else np.full(len(a), True)
        names = rows["ticker"].to_numpy()
        return pd.DataFrame(
            {
                "ticker_a": names[np.minimum(a, b)[once]],
                "ticker_b": names[np.maximum(a, b)[once]],
                "days": days[once],
                "correlation": found[once],
            }
        )

    found = dealt.groupBy("i", "j").applyInPandas(compare, "ticker_a string, ticker_b string, days long, correlation double")
    return found.withColumn("correlation", F.nanvl("correlation", F.lit(None).cast("double")))


def ticker_mood_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of the daily moods of every two tickers that share enough dates."""
    configure(spark)
    named = posts(read_table(spark, base, "messages"), where=has_cashtag())
    return mood_correlations(daily_moods(named, read_table(spark, base, "lexicon")))
