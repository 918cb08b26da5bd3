"""Named Parquet tables under one base folder (``<base>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base``."""
    return spark.read.parquet(table_path(base, name))


def table_stream_path(base: str, name: str) -> str:
    """A path a file stream can watch for table ``name``.

    File streams list folders, while a table may be one Parquet file; a glob
    that matches exactly ``<name>.parquet`` (file or folder) serves both.
    """
    return f"{base.rstrip('/')}/{name}.parque[t]"


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet rows under ``path`` with ``schema``; no rows when nothing was written there yet.

    Stream sinks create their folders with the first micro-batch, so a stream
    over an empty source leaves no folder behind.
    """
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
