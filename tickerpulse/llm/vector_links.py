"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least 0.95 lie within a fixed distance of each
other, and so do their projections. Vectors are sorted by the grid cells of
their leading principal dimensions, cells as wide as that distance, and cut into
blocks. Two blocks are compared only if their projections are close enough in every
dimension, and within two blocks the sorted sequences are halved again and again: two
intervals whose projections are too far apart in any dimension are skipped as a whole.

Equal vectors are compared as one, which counts as often as it is there. Comparing two
intervals yields link counts per vector and just enough links to connect what is
connected, so a large group of copies never becomes a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.batches import stored
from tickerpulse.plans.graph import components
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table

COSINE = 0.95
#: Distance of unit vectors at that cosine, with room for rounding.
REACH = float(np.sqrt(2 - 2 * COSINE)) + 1e-6
#: Leading principal dimensions of the grid, and vectors (chosen by a hash of the id) they are found from.
DIMENSIONS, SAMPLE = 6, 5000
#: Vectors in a block, and in an interval that is compared without halving it further.
BLOCK, LEAF = 4096, 512
#: Single-precision cosines this close to the limit are computed again in double precision.
UNSURE = 1e-4


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` once per id, without vectors that cannot be compared."""
    value = F.col("embedding").cast("array<double>")
    good = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    some = F.exists(value, lambda x: x != 0)
    return (
        vectors.where(F.col("vec_id").isNotNull())
        .select("vec_id", value.alias("embedding"))
        .where(good & some)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """``rows`` at length one; the largest entry is taken out first, so that huge and tiny vectors keep their direction."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def leading_dimensions(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal directions of a bounded sample; any others would be as right, but skip less."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()
    units = np.zeros((len(rows), width))
    for unit, row in zip(units, rows, strict=True):
        unit[: len(row[0])] = row[0]
    units = unit_rows(units)
    _, directions = np.linalg.eigh(np.cov(units.T) if len(rows) > 1 else np.eye(width))
    return np.atleast_2d(directions)[:, ::-1][:, :DIMENSIONS]


def in_grid_order(vectors: DataFrame, width: int, axes: np.ndarray) -> DataFrame:
    """Blocks ``(block, low, high, ids, sizes, weights, data)`` of ``vectors`` ``(vec_id, embedding, weight)`` in grid order.

    ``low`` and ``high`` bound the block's projections on each of the ``axes``.
    """
    cells = ", ".join(f"c{i} int" for i in range(axes.shape[1]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1).to_pylist()
            units = np.zeros((len(lists), width))
            for unit, row in zip(units, lists, strict=True):
                unit[: len(row)] = row
            units = unit_rows(units)
            cell = np.floor(units @ axes / REACH).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(row) for row in lists], type=pa.int32()),
                    batch.column(2),
                    *(pa.array(c) for c in cell.T),
                    pa.array([u.tobytes() for u in units], type=pa.binary()),
                ],
                names=["vec_id", "size", "weight", *(f"c{i}" for i in range(cell.shape[1])), "data"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held, count, block = [], 0, TaskContext.get().partitionId() << 32

        def packed(rows: pa.Table) -> pa.RecordBatch:
            units = np.frombuffer(b"".join(rows.column("data").to_pylist()), dtype=np.float64).reshape(-1, width)
            placed = units @ axes
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([block]),
                    pa.array([placed.min(axis=0).tolist()]),
                    pa.array([placed.max(axis=0).tolist()]),
                    pa.array([rows.column("vec_id").to_numpy().astype(np.int64).tobytes()]),
                    pa.array([rows.column("size").to_numpy().astype(np.int32).tobytes()]),
                    pa.array([rows.column("weight").to_numpy().astype(np.int64).tobytes()]),
                    pa.array([units.tobytes()]),
                ],
                names=["block", "low", "high", "ids", "sizes", "weights", "data"],
            )

        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            while count >= BLOCK:
                rows = pa.Table.from_batches(held)
                yield packed(rows.slice(0, BLOCK))
                held, count, block = rows.slice(BLOCK).to_batches(), count - BLOCK, block + 1
        if count:
            yield packed(pa.Table.from_batches(held))

    order = ["size", *(f"c{i}" for i in range(axes.shape[1])), "vec_id"]
    placed = stored(vectors.mapInArrow(place, f"vec_id long, size int, weight long, {cells}, data binary"), "vectors")
    parts = max(1, -(-placed.count() // (4 * BLOCK)))
    # However finely the rows were dealt, neighbouring stretches make up full blocks.
    ordered = placed.repartitionByRange(parts, *order).sortWithinPartitions(*order).coalesce(parts)
    schema = "block long, low array<double>, high array<double>, ids binary, sizes binary, weights binary, data binary"
    return stored(ordered.mapInArrow(cut, schema), "vectors")


class Interval:
    """A stretch of vectors in grid order."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, weights: np.ndarray, units: np.ndarray, axes: np.ndarray) -> None:
        self.ids, self.sizes, self.weights, self.units = ids, sizes, weights, units
        self.short, self.placed = units.astype(np.float32), units @ axes
        self.boxes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def box(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        if (start, end) not in self.boxes:
            part = self.placed[start:end]
            self.boxes[start, end] = part.min(axis=0), part.max(axis=0)
        return self.boxes[start, end]


def close_leaves(a: Interval, b: Interval, i: tuple[int, int], j: tuple[int, int]) -> Iterator[tuple]:
    """Pairs of short intervals that may hold links, each unordered pair once if ``a`` is ``b``."""
    if a is b and j[0] < i[0]:
        return
    (low_a, high_a), (low_b, high_b) = a.box(*i), b.box(*j)
    if (low_a - high_b > REACH).any() or (low_b - high_a > REACH).any():
        return
    if max(i[1] - i[0], j[1] - j[0]) <= LEAF:
        yield i, j
        return
    halves = [((s, (s + e) // 2), ((s + e) // 2, e)) if e - s > LEAF else ((s, e),) for s, e in (i, j)]
    for x in halves[0]:
        for y in halves[1]:
            yield from close_leaves(a, b, x, y)


def connected(rows: np.ndarray, columns: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links as few edges: each linked vector with the representative of what it is connected to."""
    label = np.arange(len(ids))
    while True:
        least = np.minimum(label[rows], label[columns])
        new = label.copy()
        np.minimum.at(new, rows, least)
        np.minimum.at(new, columns, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    other = np.flatnonzero(label != np.arange(len(ids)))
    return ids[other], ids[label[other]]


def links(blocks: DataFrame, width: int, axes: np.ndarray) -> DataFrame:
    """``(vec_id, other, n)`` rows: link counts to add up per vector (``other`` null), and connecting edges."""
    def cells(room: int) -> Column:
        first = [F.floor(F.element_at(c, 1) / REACH) for c in ("low", "high")]
        return F.explode(F.sequence(first[0] - room, first[1] + room)).alias("cell")

    # Blocks meet in the cells of the first dimension; the others are checked there.
    near = blocks.select("block", "low", "high", cells(0))
    reach = blocks.select(F.col("block").alias("second"), F.col("low").alias("low_b"), F.col("high").alias("high_b"), cells(1))

    def within(low: str, high: str) -> Column:
        return F.forall(F.zip_with(low, high, lambda x, y: x - y), lambda gap: gap <= REACH)

    close = (F.col("block") <= F.col("second")) & within("low", "high_b") & within("low_b", "high")
    pairs = near.join(reach, "cell").where(close).select("block", "second").distinct()
    data = ["ids", "sizes", "weights", "data"]
    left = blocks.select("block", *data)
    right = blocks.select(F.col("block").alias("second"), *[F.col(c).alias(f"{c}_b") for c in data])
    joined = pairs.join(left, "block").join(right, "second")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from compared({n: batch.column(n)[row].as_py() for n in batch.schema.names})

    def interval(row: dict, end: str) -> Interval:
        return Interval(
            np.frombuffer(row[f"ids{end}"], np.int64),
            np.frombuffer(row[f"sizes{end}"], np.int32),
            np.frombuffer(row[f"weights{end}"], np.int64),
            np.frombuffer(row[f"data{end}"], np.float64).reshape(-1, width),
            axes,
        )

    def compared(row: dict) -> Iterator[pa.RecordBatch]:
        a = interval(row, "")
        b = a if row["block"] == row["second"] else interval(row, "_b")
        counts = [np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)]
        edges = []
        for (s, e), (t, f) in close_leaves(a, b, (0, len(a.ids)), (0, len(b.ids))):
            cosine = a.short[s:e] @ b.short[t:f].T
            near = cosine >= COSINE - UNSURE
            if a is b and s == t:
                near = np.triu(near, 1)
            if not near.any():
                continue
            x, y = np.nonzero(near)
            sure = cosine[x, y] >= COSINE + UNSURE
            for k in np.array_split(np.flatnonzero(~sure), 1 + len(x) // 10_000):
                sure[k] = np.einsum("ij,ij->i", a.units[s + x[k]], b.units[t + y[k]]) >= COSINE
            sure &= a.sizes[s + x] == b.sizes[t + y]
            x, y = x[sure], y[sure]
            if len(x):
                np.add.at(counts[0], s + x, b.weights[t + y])
                np.add.at(counts[1], t + y, a.weights[s + x])
                edges.append(connected(x, y + (e - s), np.concatenate([a.ids[s:e], b.ids[t:f]])))
        for own, n in ((a, counts[0]), (b, counts[1])):
            some = np.flatnonzero(n)
            if len(some):
                yield out(own.ids[some], None, n[some])
        if edges:
            first, second = (np.concatenate(c) for c in zip(*edges, strict=True))
            yield out(first, second, np.zeros(len(first), np.int64))

    def out(ids: np.ndarray, other: np.ndarray | None, n: np.ndarray) -> pa.RecordBatch:
        second = pa.nulls(len(ids), pa.int64()) if other is None else pa.array(other)
        return pa.RecordBatch.from_arrays([pa.array(ids), second, pa.array(n)], names=["vec_id", "other", "n"])

    return joined.mapInArrow(compare, "vec_id long, other long, n long")


def link_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors`` ``(vec_id, embedding)``.

    Vectors that are null, empty, zero or hold null or non-finite entries are
    linked with nothing, and vectors are never linked with others of a different
    length. Rows with the same id count as one vector; rows without an id are
    kept.
    """
    good = stored(usable(vectors).withColumns({"a": F.xxhash64("embedding"), "b": F.xxhash64(F.reverse("embedding"))}), "vectors")
    width = good.agg(F.max(F.size("embedding"))).first()[0]
    rows = vectors.select("vec_id")
    if width is None:
        found = rows.withColumns({"n_links": F.lit(0).cast("long"), "label": F.col("vec_id")})
    else:
        # Equal vectors have equal digests; the smallest id stands for them.
        same = good.groupBy("a", "b").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("weight"))
        different = stored(same.join(good.select("vec_id", "embedding"), "vec_id").select("vec_id", "embedding", "weight", "a", "b"), "vectors")
        axes = leading_dimensions(different, width)
        met = stored(links(in_grid_order(different.select("vec_id", "embedding", "weight"), width, axes), width, axes), "vectors")
        counts = met.where("other is null").groupBy("vec_id").agg(F.sum("n").alias("n"))
        edges = met.where("other is not null and other != vec_id").select("vec_id", "other").distinct()
        groups = components(edges, "vec_id", "other").select(F.col("node").alias("vec_id"), "label")
        own = different.select("vec_id", "weight", "a", "b").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
        answer = own.select(
            "a", "b", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("label", "vec_id").alias("label")
        )
        found = rows.join(good.select("vec_id", "a", "b").join(answer, ["a", "b"]).drop("a", "b"), "vec_id", "left")
    component = F.coalesce("label", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_links(spark: SparkSession, base: str) -> DataFrame:
    """Per vector: how many others it is linked with, its group of near copies, and whether the group keeps it."""
    configure(spark)
    return link_vectors(read_table(spark, base, "embeddings"))
