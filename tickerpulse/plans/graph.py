"""Clusters of tickers connected through posts that name them together.

Connected components of the co-mention graph by label propagation. A post
naming ``k`` tickers links them as a star around its smallest ticker, which
connects them exactly as all ``k * (k - 1) / 2`` pairs would. Every
ticker starts with its own name as label; each round a ticker takes the
smallest label among itself and its neighbours, and then the label of its
label (pointer jumping), which shortens long chains quickly. Rounds repeat
until no label changes; each round is a join of the edge list with the
labels and a map-side combined minimum, and labels are written to the shared
checkpoint folder every round to keep the plan short. The joins are merge joins, as
Spark's size estimates for checkpointed labels are too low to rule out broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators.posts import names_several, posts
from tickerpulse.session import checkpoint_root, configure
from tickerpulse.sources.tables import read_table


def _cut(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession) + "/tickerpulse/rdd")
    return df.checkpoint(eager=True)


def components(edges: DataFrame, src: str = "ticker_a", dst: str = "ticker_b") -> DataFrame:
    """``(node, label, size)``: each node of ``edges`` with its component's smallest node."""
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).union(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    )
    both = _cut(both.distinct())
    labels = _cut(both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("label")))
    labels = labels.withColumnRenamed("a", "node")
    rounds = 0
    while True:
        rounds += 1
        neighbour = both.join(labels.withColumnRenamed("node", "b").hint("merge"), "b").groupBy("a").agg(
            F.min("label").alias("nl")
        )
        step = labels.join(neighbour.withColumnRenamed("a", "node").hint("merge"), "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jumped = step.alias("s").join(
            step.alias("t").hint("merge"), F.col("s.label") == F.col("t.node"), "left"
        ).select(
            F.col("s.node").alias("node"),
            F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label"),
        )
        jumped = _cut(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old").hint("merge"), "node").where(
            F.col("label") != F.col("old")
        )
        if changed.limit(1).count() == 0:
            labels = jumped
            break
        labels = jumped
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes.hint("merge"), "label").select("node", "label", "size")


def star_edges(post_rows: DataFrame) -> DataFrame:
    """Edges linking each post's smallest ticker to each of its other tickers.

    Components only depend on which tickers are connected, so a post with
    ``k`` tickers contributes ``k - 1`` edges (a star) instead of all
    ``k * (k - 1) / 2`` pairs; repeated edges are combined map-side.
    """
    t = F.array_sort(F.array_distinct(F.col("tickers")))
    multi = post_rows.select(t.alias("t")).where(F.size("t") >= 2)
    edges = multi.select(
        F.element_at("t", 1).alias("ticker_a"), F.explode(F.slice("t", 2, 1 << 30)).alias("ticker_b")
    )
    return edges.distinct()


def co_mention_components(spark: SparkSession, base: str) -> DataFrame:
    """Ticker clusters of the co-mention graph with their smallest ticker and size."""
    configure(spark)
    edges = star_edges(posts(read_table(spark, base, "messages"), where=names_several()))
    comps = components(edges)
    return comps.select(
        F.col("node").alias("ticker"), F.col("label").alias("component"), "size"
    )
