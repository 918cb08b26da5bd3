"""Principal components of large vector tables by shifted CholeskyQR, and whitening with them.

The centred rows ``Y`` of a tall table factor into ``Q R``. Each pass over the
table adds up the Gram matrix of its rows, whose Cholesky factor orthogonalises
them; repeating this on the rows that triangular solves give removes what
rounding left over, and the product of the factors is ``R``. A small shift keeps
the first factor defined for nearly dependent columns. ``R`` has the singular
values and right singular vectors of ``Y``, so the components come from it
without ever squaring its condition.

Vectors hold integers (quantised embeddings), so counts and sums are exact and
equal vectors can be told. Only matrices as wide as a vector leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.llm.batches import shared, stored

#: Components kept, rows that are worked on at once, and tasks that add up what all others found.
COMPONENTS, ROWS, ADDERS = 16, 4096, 8
#: Gram passes: the first is shifted, the others bring the rows to full orthogonality.
PASSES = 3
#: Components with less of the leading one's standard deviation than this have no variance.
NOTHING = 1e-12
#: Entries larger than this would be rounded.
LARGEST = 1 << 52


@dataclass
class Whitening:
    """What was learned: the exact sums of ``n`` vectors, and their components by falling variance."""

    n: int
    sums: np.ndarray
    #: One column per component.
    axes: np.ndarray
    #: Standard deviation along each component, and its share of the whole variance.
    spread: np.ndarray
    explained: np.ndarray
    #: Largest deviation of the whitened vectors' covariance from the identity.
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Integer rows minus the mean; the large common part is taken off before any rounding."""
        whole = self.sums // self.n
        return (rows - whole) - (self.sums - whole * self.n) / self.n

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whitened rows, NaN along components without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.centred(rows) @ self.axes / np.where(self.spread > 0, self.spread, np.nan)


def usable(vectors: DataFrame, column: str = "vector") -> DataFrame:
    """Rows whose vector is not null or empty, has no null and no huge entry, and is as long as most are."""
    value = F.col(column)
    good = vectors.where((F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & x.between(-LARGEST, LARGEST)))
    sizes = good.groupBy(F.size(value).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return good.where(F.size(value) == (sizes["size"] if sizes else 0))


def matrices(batches: Iterator[pa.RecordBatch], column: int, width: int) -> Iterator[np.ndarray]:
    """The vectors in ``column`` as matrices of at most ``ROWS`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.column(column).slice(start, ROWS).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def added_up(vectors: DataFrame, width: int, load: Callable[[], Callable[[np.ndarray], np.ndarray]], kind: type) -> np.ndarray | None:
    """Sum over all matrices of what the function that ``load`` returns makes of them; null without rows."""
    schema = "total binary"

    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        whole = None
        for part in parts:
            whole = part.copy() if whole is None else whole + part
        if whole is not None:
            yield pa.RecordBatch.from_arrays([pa.array([whole.astype(kind).tobytes()])], names=["total"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = load()
        return total(step(rows) for rows in matrices(batches, 0, width))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (np.frombuffer(t, dtype=kind) for b in batches for t in b.column(0).to_pylist())

    summed = vectors.mapInArrow(first, schema).repartition(ADDERS).mapInArrow(lambda b: total(unpacked(b)), schema)
    parts = [np.frombuffer(r["total"], dtype=kind) for r in summed.collect()]
    return np.sum(parts, axis=0) if parts else None


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``, column by column."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper factor of ``gram``, with as much on its diagonal as it takes."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * max(float(np.trace(gram)), np.finfo(float).tiny))


def fit(vectors: DataFrame, column: str = "vector", components: int = COMPONENTS) -> Whitening | None:
    """Learn from all rows of ``vectors``, integer arrays of one length without nulls; null without rows."""
    spark = vectors.sparkSession
    rows = stored(vectors.select(column), "whitening")
    first = rows.first()
    if first is None:
        return None
    width = len(first[0])
    totals = added_up(rows, width, lambda: lambda m: np.append(m.sum(axis=0), len(m)), np.int64)
    model = Whitening(int(totals[-1]), totals[:-1], np.eye(width), np.ones(width), np.zeros(width))

    def gram(step: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        load = shared(spark, step)

        def make() -> Callable[[np.ndarray], np.ndarray]:
            change = load()
            return lambda m: ((q := change(m)).T @ q).ravel()

        return added_up(rows, width, make, np.float64).reshape(-1, width)

    factors: list[np.ndarray] = []

    def orthogonalised(m: np.ndarray) -> np.ndarray:
        q = model.centred(m)
        for factor in factors:
            q = solved(q, factor)
        return q

    total = 0.0
    for i in range(PASSES):
        found = gram(orthogonalised)
        if i == 0:
            total = float(np.trace(found))
            if total == 0:
                break
        # The shift that keeps the first factor defined whatever the columns' condition.
        shift = 11 * (model.n * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(found, 2) if i == 0 else 0.0
        factors.append(cholesky(found, shift))
    whole = np.eye(width) if factors else np.zeros((width, width))
    for factor in factors:
        whole = factor @ whole
    _, values, axes = np.linalg.svd(whole)
    spread = np.where(values > NOTHING * max(values[0], 1e-300), values, 0)[:components] / np.sqrt(model.n)
    model.axes, model.spread = axes.T[:, :components], spread
    model.explained = spread**2 * model.n / total if total else np.zeros(len(spread))
    real = int((spread > 0).sum())
    if real:
        axes, scale = model.axes[:, :real], spread[:real]

        def whitened(m: np.ndarray) -> np.ndarray:
            return model.centred(m) @ axes / scale

        load = shared(spark, whitened)

        def make() -> Callable[[np.ndarray], np.ndarray]:
            change = load()
            return lambda m: ((w := change(m)).T @ w).ravel()

        covariance = added_up(rows, width, make, np.float64).reshape(real, real) / model.n
        model.identity_error = float(np.abs(covariance - np.eye(real)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """``vectors`` plus ``whitened``, one number per component (null along components without variance).

    A column already named ``whitened`` is replaced.
    """
    load = shared(vectors.sparkSession, model)
    vectors = vectors.drop("whitened")
    place, width = vectors.columns.index(column), len(model.sums)
    schema = T.StructType([*vectors.schema, T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                made = model.apply(next(matrices(iter([part]), place, width)))
                flat = pa.array(made.ravel(), from_pandas=True)
                ends = pa.array(np.arange(len(made) + 1) * made.shape[1], type=pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, flat)], names=schema.names)

    return vectors.mapInArrow(run, schema)


def whitened_components(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors`` ``(vec_id, vector)`` and component: how far it lies from the mean, in standard deviations.

    Each different vector is learned from once, however often it is there.
    Unusable vectors (:func:`usable`) are left out; rows without an id and
    repeated rows stay. ``deviation`` is the squared distance from the mean times
    ``n`` squared, exact, or null beyond the range of a long. ``whitened`` is null
    along components without variance.
    """
    rows = stored(usable(vectors.select("vec_id", "vector")), "whitening")
    model = fit(rows.select("vector").distinct())
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema.format(vectors.schema["vec_id"].dataType.simpleString()))
    sums = F.array(*[F.lit(int(s)) for s in model.sums])
    off = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s))
    squares = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return (
        whiten(rows.withColumn("deviation", squares), model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
