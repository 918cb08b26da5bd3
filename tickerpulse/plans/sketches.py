"""Approximate answers in bounded memory: distinct counts, heavy hitters, quantiles.

Each uses a mergeable sketch aggregate built into Spark, so partial sketches
are built per task, merged after the shuffle, and no group is ever gathered
whole:

* distinct counts -- HLL sketches (``hll_sketch_agg``), exact while small;
* heavy hitters -- a frequent-items sketch (``approx_top_k``) whose error is
  bounded by a fraction of the total count;
* quantiles -- ``percentile_approx`` with rank error ``1 / accuracy``, which
  keeps every value while a group is small and so answers exactly there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators.latest import current_mentions
from tickerpulse.operators.posts import post_tickers, posts
from tickerpulse.operators.ranking import top_k
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table

HLL_LG_K = 14
TOP_K = 10
#: Items the frequent-items sketch tracks; its count error is a few / this of all pairs.
TOP_K_TRACKED = 20_000
QUANTILE_ACCURACY = 10_000


def tickers_per_day(tagged: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per date of ``tagged`` (``date, tickers``, at least one ticker per row):
    exact posts and estimated distinct tickers, in one aggregation.

    Each post becomes one row per distinct ticker; its first row also counts
    the post, so posts and the sketch come from the same pass.
    """
    rows = tagged.select("date", F.posexplode(F.array_distinct("tickers")).alias("pos", "ticker"))
    return rows.groupBy("date").agg(
        F.count(F.when(F.col("pos") == 0, 1)).alias("posts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ticker", lg_k)).alias("tickers"),
    )


def heavy_hitters(post_rows: DataFrame, k: int = TOP_K, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """The ``k`` most-named tickers (a post counts once per ticker), approximate counts."""
    pairs = post_tickers(post_rows)
    sketch = pairs.agg(F.expr(f"approx_top_k(ticker, {k}, {tracked})").alias("top"))
    items = sketch.select(F.posexplode("top").alias("i", "it"))
    ranked = items.select(
        F.col("it.item").alias("ticker"), F.col("it.count").cast("bigint").alias("posts")
    )
    return top_k(ranked, [F.col("posts").desc(), F.col("ticker").asc()], k).select("rank", "ticker", "posts")


def score_quantiles(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ticker: scored rows, approximate median and 90th percentile of the score."""
    s = F.col("sentiment_score").cast("double")
    scored = current.where(F.col("ticker").isNotNull() & s.isNotNull())
    q = F.percentile_approx(s, [0.5, 0.9], accuracy)
    agg = scored.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("ticker", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# -- jobs -----------------------------------------------------------------------


def approx_distinct_tickers_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Per day: posts with a cashtag and an estimate of distinct tickers named."""
    configure(spark)
    return tickers_per_day(
        posts(read_table(spark, base, "messages")).where(F.size("tickers") > 0).select(
            F.to_date("event_time").alias("date"), "tickers"
        ),
        HLL_LG_K,
    )


def approx_top_tickers(spark: SparkSession, base: str) -> DataFrame:
    """Heavy hitters of the topic: the ten most-named tickers, in one sketch pass."""
    configure(spark)
    return heavy_hitters(posts(read_table(spark, base, "messages")))


def approx_sentiment_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker: approximate median and 90th percentile of current sentiment."""
    configure(spark)
    return score_quantiles(current_mentions(read_table(spark, base, "mentions")))
