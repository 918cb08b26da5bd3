"""Words that set a ticker's mentions apart from all others.

A word counts once per mention. Its score for a ticker is the word's share of the
ticker's mentions times the logarithm of how far that exceeds its share overall:
the word's part in the divergence between the ticker's words and everybody's.

Counts are combined per ticker and word before anything else happens, and the best
words of a ticker are found in two steps, so that the words of a much mentioned
ticker are not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.operators.latest import TICKER_KEY
from tickerpulse.operators.lexicon import lower_words
from tickerpulse.session import checkpointed, configure
from tickerpulse.sources.tables import read_table

WORDS, PARTS = 10, 64


def keywords(mentions: DataFrame, k: int = WORDS) -> DataFrame:
    """``(ticker, rank, word, mentions, share, score)``: the ``k`` most telling words of each ticker.

    Mentions without a ticker are left out, and so are the ticker's own name and
    words that are no more frequent with it than overall.
    """
    own = mentions.where(F.col("ticker").isNotNull()).select(*TICKER_KEY).distinct()
    # The empty word stands for the mention itself, so one pass counts both.
    items = F.array_append(F.array_distinct(lower_words(F.col("cleaned_tweet"))), F.lit(""))
    counts = checkpointed(own.select("ticker", F.explode(items).alias("word")).groupBy("ticker", "word").agg(F.count(F.lit(1)).alias("mentions")))
    totals = counts.where("word = ''").select("ticker", F.col("mentions").alias("total"))
    everything = totals.agg(F.sum("total")).first()[0] or 1
    overall = counts.where("word != ''").groupBy("word").agg((F.sum("mentions") / F.lit(everything)).alias("overall"))
    share = F.col("mentions") / F.col("total")
    scored = (
        counts.where(F.col("word") != F.lower("ticker"))
        .join(totals, "ticker")
        .join(overall, "word")
        .withColumn("share", share)
        .withColumn("score", F.round(F.col("share") * F.ln(F.col("share") / F.col("overall")), 9))
        .where("score > 0")
    )
    order = [F.desc("score"), F.asc("word")]
    part = F.pmod(F.xxhash64("word"), F.lit(PARTS))
    first = scored.withColumn("place", F.row_number().over(Window.partitionBy("ticker", part).orderBy(*order))).where(F.col("place") <= k)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("ticker").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("ticker", "rank", "word", "mentions", "share", "score")


def ticker_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The ten words that set each ticker's stored mentions apart."""
    configure(spark)
    return keywords(read_table(spark, base, "mentions"))
