"""From topic records to posts and the tickers they name.

Vocabulary used by every topic report:

* a *record* is one ``(partition, offset)``; replayed copies of it count once;
* a record's *post* is its value decoded as JSON (``created_at``, ``text``),
  with ``event_time`` parsed from ``created_at`` in UTC;
* *posts* are records with non-null text and event time, where records with
  equal ``(created_at, text)`` (producer retries) are one post;
* *cashtags* are the strict ``$LETTERS`` tokens of the text, upper-cased.

Everything per record is computed before any shuffle, and filters run before
deduplication so that only the rows a report needs cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.text import cashtags
from tickerpulse.functions.timeparts import event_time
from tickerpulse.operators.once import with_columns_once
from tickerpulse.operators.sizing import spread
from tickerpulse.sources.topic import decode

POST_KEY = ["created_at", "text"]


def decoded_records(messages: DataFrame) -> DataFrame:
    """Topic records with ``broker_time``, ``created_at``, ``text``, ``event_time``.

    One output row per input row, copies included; a coarse input is first
    spread over all task slots (:func:`tickerpulse.operators.sizing.spread`).
    """
    slim = spread(messages.select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), "value"
    ))
    return with_columns_once(decode(slim), {"event_time": event_time(F.col("created_at"))})


def records(messages: DataFrame) -> DataFrame:
    """Decoded records, one row per ``(partition, offset)``."""
    return decoded_records(messages).dropDuplicates(["partition", "offset"])


def valid_posts_filter() -> F.Column:
    return F.col("text").isNotNull() & F.col("event_time").isNotNull()


def posts(messages: DataFrame, where: F.Column | None = None) -> DataFrame:
    """One row per post ``(created_at, text)`` with ``event_time`` and ``tickers``.

    ``where`` filters records before the deduplicating shuffle (it may use
    ``text``, ``event_time``, ``broker_time`` and ``tickers``). Only the fixed-width
    event time travels through the aggregation, so it is a hash aggregation
    combined map-side; the cashtags are extracted again from the text after it.
    """
    recs = decoded_records(messages).where(valid_posts_filter())
    if where is not None:
        recs = with_columns_once(recs, {"tickers": cashtags(F.col("text"))}).where(where)
    out = recs.groupBy(*POST_KEY).agg(F.first("event_time").alias("event_time"))
    return out.withColumn("tickers", cashtags(F.col("text")))


def has_cashtag() -> F.Column:
    return F.size(F.col("tickers")) > 0


def names_several() -> F.Column:
    return F.size(F.array_distinct(F.col("tickers"))) > 1


def post_tickers(post_rows: DataFrame, *keep: str) -> DataFrame:
    """One row per post and distinct ticker it names (a post counts once per ticker)."""
    return post_rows.select(
        *keep, F.explode(F.array_distinct(F.col("tickers"))).alias("ticker")
    )
