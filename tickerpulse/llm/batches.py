"""Run a per-text function over Arrow batches, and cut lineage through the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tickerpulse.session import run_folder

#: Text bytes handled at once inside a task; one longer text still forms a slice of its own.
SLICE_BYTES = 1_000_000


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose ``column`` holds about ``limit`` bytes, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes) - sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def annotate(
    df: DataFrame,
    make: Callable[[], Callable[..., dict[str, Any]]],
    fields: str,
    text: str = "text",
    also: Sequence[str] = (),
) -> DataFrame:
    """``df`` plus the columns ``fields`` (a DDL string) computed from column ``text``.

    ``make()`` runs once per task and returns a function from an Arrow array of
    texts (nulls included), followed by the columns named in ``also``, to one
    sequence per new column. An existing column with the name of a new one is
    replaced, the text itself too.
    """
    new = T._parse_datatype_string(fields)
    wanted = [f.name for f in new]
    names = {n.lower() for n in wanted}
    if not isinstance(df.schema[text].dataType, T.StringType):
        df = df.withColumn(text, F.col(f"`{text}`").cast("string"))
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in names]
    schema = T.StructType([*(df.schema[i] for i in kept), *new])
    inputs = [df.columns.index(c) for c in (text, *also)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [to_arrow_type(f.dataType) for f in new]
        compute = make()
        for batch in batches:
            for part in slices(batch, inputs[0]):
                out = compute(*(part.column(i) for i in inputs))
                made = [
                    v if isinstance(v := out[n], pa.Array) else pa.array(v, type=k)
                    for n, k in zip(wanted, kinds, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in kept), *made], names=[f.name for f in schema]
                )

    # Tasks find columns by position: names with dots would not be resolved here.
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))]).mapInArrow(run, schema)


def runs_of(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, pa.Table]]:
    """Consecutive rows with equal values in the first ``keys`` columns (non-null integers), across batches."""
    held: list[pa.RecordBatch] = []
    current: tuple = ()
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(i).to_numpy() for i in range(keys)], axis=1)
        starts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        edges = [0, *starts.tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            key = tuple(values[start].tolist())
            if held and key != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = key
            held.append(batch.slice(start, end - start))
    if held:
        yield current, pa.Table.from_batches(held)


def packed(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as ``(__row, text)``, so that no result column can replace one of its own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("__row"), text)


def unpacked(rows: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """The ``columns`` of what :func:`packed` made, with the text as it is now."""
    return rows.select(*[F.col(text) if c == text else F.col("__row").getField(c).alias(c) for c in columns])


def shared(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Send ``value`` to the executors once; the returned function loads it inside a task."""
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(packed.value)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` back to back, and the ``n + 1`` offsets of the texts; nulls are empty."""
    flat = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    _, offsets, data = flat.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[flat.offset : flat.offset + len(flat) + 1]
    if data is None or edges[-1] == edges[0]:
        return np.zeros(0, np.uint8), np.zeros(len(flat) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def as_bytes(texts: pa.Array) -> list[bytes | None]:
    """The texts as UTF-8 byte strings."""
    return texts.cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary()).to_pylist()


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back, so that later steps do not recompute it."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
