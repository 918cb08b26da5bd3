"""Sector rotation: how each listing sector's share of the day's posts moves.

Posts (one per ``(created_at, text)``) are mapped to sectors through their
listed tickers. Per UTC date and sector: the posts naming at least one ticker
of the sector, its share of the day's posts that name any listed ticker, its
rank among the day's sectors (posts descending, sector ascending, a null sector
being a group of its own) and its rank the day before.

One pass over the posts: each post is known by a digest of its time and text, its
set of sectors is gathered per post (bounded by the number of sectors), and the
post's first sector also marks the post, so the day's total comes from the
same rows as the per-sector counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.operators.posts import post_tickers, posts
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table


def sector_days(post_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """``date, sector, posts, day_posts, share`` for every date and sector with posts."""
    digest = F.unhex(F.sha2(F.concat_ws("\n", "created_at", "text"), 256))
    with_id = post_rows.withColumn("pid", digest)
    named = post_tickers(with_id, "event_time", "pid")
    sectors = listing.select(F.col("symbol").alias("ticker"), "sector")
    joined = named.join(sectors, "ticker")
    per_post = joined.groupBy(F.to_date("event_time").alias("date"), "pid").agg(
        F.collect_set(F.struct("sector")).alias("sectors")
    )
    rows = per_post.select("date", F.posexplode("sectors").alias("pos", "s")).select(
        "date", "pos", F.col("s.sector").alias("sector")
    )
    daily = rows.groupBy("date", "sector").agg(
        F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("pos") == 0, 1)).alias("marks")
    )
    daily = daily.withColumn("day_posts", F.sum("marks").over(Window.partitionBy("date")))
    return daily.select(
        "date", "sector", "posts", "day_posts", (F.col("posts") / F.col("day_posts")).alias("share")
    )


def sector_moves(days: DataFrame) -> DataFrame:
    """Add each sector's rank of the day and of the previous day, and the change."""
    order = Window.partitionBy("date").orderBy(F.col("posts").desc(), F.col("sector").asc())
    ranked = days.withColumn("rank", F.row_number().over(order).cast("int"))
    prev = ranked.select(
        F.date_add("date", 1).alias("p_date"), F.col("sector").alias("p_sector"), F.col("rank").alias("prev_rank")
    )
    cond = (F.col("date") == F.col("p_date")) & F.col("sector").eqNullSafe(F.col("p_sector"))
    out = ranked.join(prev, cond, "left")
    return out.select(
        "date",
        "sector",
        "rank",
        "posts",
        "day_posts",
        "share",
        "prev_rank",
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("change"),
    )


def sector_rank_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per day and listing sector: posts, share of the day, rank and its change."""
    configure(spark)
    days = sector_days(posts(read_table(spark, base, "messages")), read_table(spark, base, "listing"))
    return sector_moves(days)
