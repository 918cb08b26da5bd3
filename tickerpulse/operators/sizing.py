"""Size checks that guard broadcasts and driver-side lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup table (rows) that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the table is proven to have <= ``limit`` rows.

    Above the bound the plain DataFrame is returned and Spark shuffles both
    sides (or AQE picks a strategy from runtime sizes).
    """
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work every task slot when the input is too coarse.

    A small table stored as one file with one row group is read by a single
    task, which then parses every JSON value and runs every regular expression
    alone. When the input keeps less than a quarter of the session's task slots
    busy, rows are dealt round-robin over all slots first. Larger inputs pass
    through untouched, and so do streams (their micro-batches are spread inside ``foreachBatch``).
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if 4 * df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
