"""Top-k by count, ties broken by ticker: globally or per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in ``rank_col``.

    Plans as ``TakeOrderedAndProject``: every task keeps only its best ``k``
    rows, so the final merge sees ``k`` rows per task.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within(
    df: DataFrame, group: list[str], order: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order`` (ties already broken)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_within(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group, numbered in ``rank_col``."""
    return rank_within(df, group, order, rank_col).where(F.col(rank_col) <= k)


def by_count_then_ticker(count_col: str = "count", ticker_col: str = "ticker") -> list[Column]:
    return [F.col(count_col).desc(), F.col(ticker_col).asc()]
