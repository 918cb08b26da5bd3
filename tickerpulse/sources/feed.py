"""Frames of the social feed as captured, before any projection.

A *post frame* is a JSON object with an integer ``id``, a string ``text`` and a
``user`` object with an integer ``id``. The feed also carries delete notices
(``{"delete": {"status": {"id": ...}}}``), rate-limit notices, keep-alive
blanks and broken frames, and delivers some frames twice. Frames with the same
post id count once: the earliest captured (then the smallest frame text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.sizing import spread
from tickerpulse.sources.topic import json_object, string_field

FRAME_SCHEMA = (
    "id:bigint,text:variant,created_at:variant,user:struct<id:bigint>,"
    "delete:struct<status:struct<id:bigint>>,retweeted_status:struct<user:struct<id:bigint>>"
)


def parsed_frames(raw_posts: DataFrame) -> DataFrame:
    """``received_at, value`` plus the parsed frame fields (parsed once per row)."""
    frames = spread(raw_posts.select("received_at", "value")).select(
        "received_at", "value", F.inline(F.array(json_object(F.col("value"), FRAME_SCHEMA)))
    )
    return frames.withColumns({c: string_field(F.col(c)) for c in ("text", "created_at")})


def post_frame_rows(raw_posts: DataFrame) -> DataFrame:
    """Every post frame as captured (repeats kept): ``id, user_id, text, received_at``."""
    frames = parsed_frames(raw_posts).where(
        F.col("id").isNotNull() & F.col("text").isNotNull() & F.col("user.id").isNotNull()
    )
    return frames.select("id", F.col("user.id").alias("user_id"), "text", "received_at")


def post_frames(raw_posts: DataFrame) -> DataFrame:
    """One row per post id: ``id, user_id, created_at, text, received_at, retweeted_id``.

    ``retweeted_id`` is the account whose post this one retweets, if any.

    The kept frame is the earliest ``received_at``, then the smallest value;
    the choice is one map-side combined aggregation on the id.
    """
    frames = parsed_frames(raw_posts).where(
        F.col("id").isNotNull() & F.col("text").isNotNull() & F.col("user.id").isNotNull()
    )
    best = frames.groupBy("id").agg(
        F.min(
            F.struct(
                "received_at",
                "value",
                F.col("user.id").alias("user_id"),
                "created_at",
                "text",
                F.col("retweeted_status.user.id").alias("retweeted_id"),
            )
        ).alias("f")
    )
    return best.select(
        "id",
        F.col("f.user_id").alias("user_id"),
        F.col("f.created_at").alias("created_at"),
        F.col("f.text").alias("text"),
        F.col("f.received_at").alias("received_at"),
        F.col("f.retweeted_id").alias("retweeted_id"),
    )


def deleted_ids(raw_posts: DataFrame) -> DataFrame:
    """Distinct post ids named by delete notices."""
    return (
        parsed_frames(raw_posts)
        .select(F.col("delete.status.id").alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )


def live_posts(raw_posts: DataFrame) -> DataFrame:
    """Post frames (one per id) that no delete notice names, whenever it arrived."""
    return post_frames(raw_posts).join(deleted_ids(raw_posts), "id", "left_anti")
