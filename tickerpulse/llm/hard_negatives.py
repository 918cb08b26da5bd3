"""Hard negatives for contrastive training: close vectors of another label, but not too close.

For each anchor, its nearest vectors of the same label are the positives. Each
positive asks for the best vectors of other labels whose score lies in a window
below its own score. The windows of an anchor overlap, so they are not searched
one by one: the positives' upper limits split the scores into disjoint slots, one
pass keeps the best few of every slot, and a window's answer is the best of its own
slot and all lower ones, down to its lower limit.

Anchors and vectors are held in blocks. Anchor blocks meet all vector blocks in an
equi-join on the anchor block and a share of the vector blocks, so the work is dealt
evenly whatever the labels are. A task keeps the best per anchor and slot over all the
blocks it sees and passes on only those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.batches import stored

#: Positives of an anchor, and negatives of a positive.
POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these hundredths of the positive's score.
LOWEST, HIGHEST = 50, 95
#: Anchors and vectors in a block, and vector blocks that one task compares with an anchor block.
ANCHORS, VECTORS, SHARE = 512, 4096, 4
#: Largest entry; inner products of vectors up to it are exact in double precision.
LARGEST = 1 << 19
NONE = np.iinfo(np.int64).min


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, vector)`` once per id, without rows that lack a value or hold a null or huge entry."""
    value = F.col("vector")
    good = F.forall(value, lambda x: x.isNotNull() & x.between(-LARGEST, LARGEST)) & (F.size(value) > 0)
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & good)
        .groupBy("vec_id")
        .agg(F.max(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
        .select("vec_id", "row.*")
    )


def blocks(vectors: DataFrame, size: int, width: int) -> DataFrame:
    """The rows of ``vectors`` in blocks ``(ids, labels, sizes, limits, data)`` of at most ``size``; short vectors end in zeros."""
    names = ["ids", "labels", "sizes", "limits", "data"]

    def packed(rows: pa.Table) -> pa.RecordBatch:
        vectors, limits = (rows.column(c).combine_chunks() for c in ("vector", "limits"))
        sizes = vectors.value_lengths().to_numpy().astype(np.int64)
        data = np.zeros((len(sizes), width), np.float32)
        data[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
        columns = [rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), sizes, limits.flatten().to_numpy(), data]
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes()]) for c in columns], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            while count >= size:
                rows = pa.Table.from_batches(held)
                yield packed(rows.slice(0, size))
                held, count = rows.slice(size).to_batches(), count - size
        if count:
            yield packed(pa.Table.from_batches(held))

    if "limits" not in vectors.columns:
        vectors = vectors.withColumn("limits", F.array().cast("array<long>"))
    return vectors.select("vec_id", "label", "vector", "limits").mapInArrow(pack, ", ".join(f"{n} binary" for n in names))


def unpacked(row: dict, prefix: str, width: int) -> tuple[np.ndarray, ...]:
    """Ids, labels, sizes, limits and vectors of a block, by ascending id."""
    ids, labels, sizes, limits = (np.frombuffer(row[f"{prefix}{c}"], np.int64) for c in ("ids", "labels", "sizes", "limits"))
    data = np.frombuffer(row[f"{prefix}data"], np.float32).reshape(-1, width)
    order = np.argsort(ids)
    return tuple(c[order] for c in (ids, labels, sizes, limits.reshape(len(ids), -1), data.astype(np.float64)))


class Best:
    """The best ``k`` vectors of every anchor of a block, by score and then by the smaller id."""

    def __init__(self, anchors: int, k: int) -> None:
        self.k = k
        self.scores = np.full((anchors, k), NONE)
        self.ids = np.zeros((anchors, k), np.int64)

    def add(self, scores: np.ndarray, wanted: np.ndarray, ids: np.ndarray) -> None:
        """Take in the ``wanted`` of the whole numbers ``scores``, whose columns are vectors by ascending id."""
        columns = len(ids)
        k = min(self.k, columns)
        # One number per score and place, so that equal scores are told apart by id.
        places = np.where(wanted, scores * columns + np.arange(columns - 1, -1, -1), NONE)
        top = np.partition(places, columns - k, axis=1)[:, columns - k :]
        found = np.where(top == NONE, NONE, top // columns)
        both, named = np.hstack([self.scores, found]), np.hstack([self.ids, ids[columns - 1 - top % columns]])
        order = np.lexsort((named, ~both), axis=1)[:, : self.k]
        self.scores, self.ids = np.take_along_axis(both, order, axis=1), np.take_along_axis(named, order, axis=1)

    def rows(self, anchors: np.ndarray, slot: int) -> pa.RecordBatch:
        row, column = np.nonzero(self.scores != NONE)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchors[row]), pa.array(np.full(len(row), slot)), pa.array(self.ids[row, column]), pa.array(self.scores[row, column])],
            names=["anchor_id", "slot", "vec_id", "score"],
        )


def best_of_all(anchors: DataFrame, others: DataFrame, width: int, slots: int, k: int, choose: Callable) -> DataFrame:
    """``(anchor_id, slot, vec_id, score, rank)``: the best ``k`` of all ``others`` per anchor and slot, ranks from 1.

    ``choose(limits, scores, same_label)`` yields for each slot which of the scores fall into it.
    """
    shares = max(1, -(-others.count() // SHARE))
    dealt = others.select(F.pmod(F.xxhash64("ids"), F.lit(shares)).alias("share"), *[F.col(c).alias(f"other_{c}") for c in others.columns])
    each = anchors.select(F.explode(F.expr(f"sequence(0L, {shares - 1}L)")).alias("share"), "*")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, own, best = None, None, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                # The join gives all partners of an anchor block one after another.
                if row["ids"] != now:
                    yield from (b.rows(own[0], slot) for slot, b in enumerate(best))
                    now, own = row["ids"], unpacked(row, "", width)
                    best = [Best(len(own[0]), k) for _ in range(slots)]
                ids, labels, sizes, _, data = unpacked(row, "other_", width)
                scores = (own[4] @ data.T).astype(np.int64)
                fit = (own[2][:, None] == sizes) & (own[0][:, None] != ids)
                for b, wanted in zip(best, choose(own[3], scores, own[1][:, None] == labels), strict=True):
                    b.add(scores, wanted & fit, ids)
        yield from (b.rows(own[0], slot) for slot, b in enumerate(best))

    met = each.join(dealt.hint("shuffle_merge"), "share")
    found = met.mapInArrow(compare, "anchor_id long, slot long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def slot_limits(positives: DataFrame) -> DataFrame:
    """``(anchor_id, limits)``: the upper limits of an anchor's windows from the highest on, then what lies below them all.

    Windows below zero are empty, since their limits change places.
    """
    scores = F.sort_array(F.collect_list(F.when(F.col("positive_score") >= 0, F.col("positive_score"))), asc=False)
    upper = F.transform("scores", lambda s: F.floor(HIGHEST * s / F.lit(100).cast("decimal(3,0)")).cast("long"))
    below = F.ceil(LOWEST * F.element_at("scores", -1) / F.lit(100).cast("decimal(3,0)")).cast("long") - 1
    return (
        positives.groupBy("anchor_id")
        .agg(scores.alias("scores"))
        .where(F.size("scores") > 0)
        .select("anchor_id", F.concat(upper, F.array_repeat(below, POSITIVES + 1 - F.size("scores"))).alias("limits"))
    )


def mine(vectors: DataFrame, anchors: Column) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` of ``vectors`` ``(vec_id, label, vector)``.

    Vectors are arrays of whole numbers; scores are their inner products. Ties go
    to the smaller id. ``anchors`` says which rows are anchors. Rows without a
    label, an id or a usable vector take no part, rows with the same id count
    once, and vectors of different length never meet. A positive without
    negatives in its window has no rows.
    """
    rows = stored(usable(vectors), "negatives")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    others = stored(blocks(rows, VECTORS, width), "negatives")
    chosen = rows.where(anchors)
    parts = max(1, -(-chosen.count() // ANCHORS))

    def same(limits: np.ndarray, scores: np.ndarray, alike: np.ndarray) -> Iterator[np.ndarray]:
        yield alike

    def in_slots(limits: np.ndarray, scores: np.ndarray, alike: np.ndarray) -> Iterator[np.ndarray]:
        for slot in range(POSITIVES):
            yield ~alike & (scores <= limits[:, slot, None]) & (scores > limits[:, slot + 1, None])

    nearest = best_of_all(blocks(chosen.repartition(parts), ANCHORS, width), others, width, 1, POSITIVES, same)
    positives = stored(
        nearest.select("anchor_id", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "negatives"
    )
    asking = chosen.join(slot_limits(positives).withColumnRenamed("anchor_id", "vec_id"), "vec_id").repartition(parts)
    winners = best_of_all(blocks(asking, ANCHORS, width), others, width, POSITIVES, NEGATIVES, in_slots).select(
        "anchor_id", "slot", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    # A window takes in its own slot and all lower ones, down to its lower limit.
    inside = (F.col("slot") >= F.col("rank") - 1) & (100 * F.col("negative_score") >= LOWEST * F.col("positive_score"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        positives.where("positive_score >= 0")
        .join(winners, "anchor_id")
        .where(inside)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= NEGATIVES)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
