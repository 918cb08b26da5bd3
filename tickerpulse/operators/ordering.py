"""Dense positions in a global sort order, without a single-task window.

``row_number()`` over a window with no partition moves every row into one
task. Here the rows are sorted with a range-partitioned sort instead (spread
over all tasks; a random tie-breaker splits long runs of equal keys), the
sorted rows are written to the shared checkpoint folder, each task's row count
per group is collected (one small row per task and group), and a row's
position is its task's offset plus its index inside the task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.operators.sizing import broadcast_if_small
from tickerpulse.session import checkpoint_root

_INDEX_BITS = 33


def _checkpointed(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession) + "/tickerpulse/rdd")
    return df.checkpoint(eager=True)


def positions(
    df: DataFrame, group: list[str], order: list[Column], pos_col: str = "pos", salt: bool = True
) -> DataFrame:
    """Add ``pos_col``: 1, 2, ... in ``order`` within each ``group`` (empty: global).

    Rows that tie on ``order`` get distinct but arbitrary positions, so use a
    total order where the numbering itself must be reproducible.
    """
    sort_cols = [F.col(g).asc() for g in group] + list(order)
    if salt:
        sort_cols.append(F.rand().asc())
    ordered = df.orderBy(*sort_cols)
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id())
    ordered = _checkpointed(ordered)
    tagged = ordered.withColumn("_task", F.shiftright(F.col("_mid"), _INDEX_BITS))
    counts = tagged.groupBy("_task", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = Window.partitionBy(*group).orderBy("_task") if group else Window.orderBy("_task")
    offsets = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_task", *group, "_first", "_before")
    joined = tagged.join(broadcast_if_small(offsets), ["_task", *group])
    pos = F.col("_before") + (F.col("_mid") - F.col("_first")) + 1
    return joined.withColumn(pos_col, pos).drop("_mid", "_task", "_first", "_before")
