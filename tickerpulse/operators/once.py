"""Evaluate expensive per-row expressions exactly once.

Catalyst pushes filters below projections and substitutes the projected
expressions into the filter, so a filter that refers to a parsed JSON field or
a parsed timestamp three times would parse it three times. A generator is a
barrier to that substitution: columns produced by ``inline(array(struct(..)))``
are computed once per row and later filters refer to them as plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*df.columns, F.inline(F.array(packed)))
