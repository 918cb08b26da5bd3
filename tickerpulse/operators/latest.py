"""Latest row per key: the mention table's replace-on-write semantics.

The store keeps one row per key; a later write replaces an earlier one. Over
an append log of writes that is "per key, the row with the greatest
``(write_time, tie-breakers...)``", computed here as one aggregation whose
value is the maximum of a struct ordered by those columns (nulls lowest).
The aggregation is combined map-side before it shuffles, so a key written
many times -- a replayed batch, a hot post -- crosses the network once per
task, never as one large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_KEY = ["year", "month", "day", "hour", "minute", "second"]
#: The default key every report reads: one row per second, cleaned text and ticker.
TICKER_KEY = TIME_KEY + ["cleaned_tweet", "ticker"]
TICKER_KEY_ORDER = ["write_time", "text", "sentiment_score"]
#: The store's own primary key: ticker is not part of it.
STORE_KEY = TIME_KEY + ["cleaned_tweet"]
STORE_KEY_ORDER = ["write_time", "ticker", "text", "sentiment_score"]


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values.

    Columns outside ``key`` and ``order`` are carried along as later
    tie-breakers; column order of ``df`` is kept.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    out = df.groupBy(*key).agg(best)
    return out.select(*[F.col(c) if c in key else F.col(f"_best.{c}").alias(c) for c in df.columns])


def current_mentions(mentions: DataFrame) -> DataFrame:
    """The default view of the mention table: latest write per (second, text, ticker)."""
    return latest_per_key(mentions, TICKER_KEY, TICKER_KEY_ORDER)


def first_write() -> Column:
    """The earliest write of a group of mentions, as ``(age, text, sentiment_score)``.

    Of writes at the same time the one with the greatest text, then score, counts.
    ``age`` is the write time in microseconds, negated, so that the earliest is greatest.
    """
    return F.max(F.struct((-F.unix_micros("write_time")).alias("age"), "text", "sentiment_score"))


def has_score(score: Column) -> Column:
    return score.isNotNull() & ~F.isnan(score)
