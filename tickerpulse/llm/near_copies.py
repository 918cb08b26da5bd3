"""Near-duplicate documents by min-max hashing.

A document's set are its distinct shingles of a few words. Each permutation
gives two signature values, the least and the greatest shingle, so half the
hashing fills a signature; bands of it put similar documents into common
buckets. Candidates are then confirmed on the full shingle sets and linked at a
Jaccard similarity of at least 0.8, and connected documents form a group.

No bucket is expanded into all its pairs:

1. Documents with equal sets are one class, and only its smallest id goes on.
2. In each bucket every member is compared with one leader. Buckets choose
   leaders by different orders, so a group of near copies meets many of them and
   almost always hangs together after this step.
3. Only members of one bucket that are still in different groups are compared
   with each other, inside a task that holds their sets and returns links alone,
   and only if a sketch of their signatures does not rule a link out.

With 40 bands of 6 values, a pair at the threshold shares no bucket with a
chance of 0.000005, and a more similar pair even less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.batches import annotate, byte_view, runs_of, slices, stored
from tickerpulse.llm.hashing import ASCII_SPACE, LOWER, SpanHasher, mix, runs
from tickerpulse.operators.sizing import broadcast_if_small
from tickerpulse.plans.graph import components
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table

#: Words of a shingle unless the caller says otherwise; longer shingles make a stricter test.
WORDS = 4
BANDS, ROWS = 40, 6
#: Least similarity in percent.
PERCENT = 80
#: Orders by which buckets choose their leader.
ORDERS = 12
#: Signature bits (of 240) in which a linked pair differs at most: 24 are expected at the threshold, 5 deviations more allowed.
DIFFERING = 48
PERMUTATIONS = BANDS * ROWS // 2
#: Shingles of one bucket that a task compares with as many others at once (8 MB each), and rows of one comparison.
PART_SHINGLES, TILE = 1_000_000, 256


class Shingles:
    """Distinct hashes of the shingles of ``size`` words in texts; a shorter text is one shingle."""

    def __init__(self, size: int) -> None:
        self.size, self.hasher = size, SpanHasher()

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        data, edges = byte_view(texts)
        starts, ends = runs(~ASCII_SPACE[data], edges)
        words = self.hasher(LOWER[data], starts, ends)
        first = np.searchsorted(starts, edges)
        joined = words.copy()
        for i in range(1, self.size):
            joined[: len(words) - i] = mix(joined[: len(words) - i] * np.uint64(0x9E3779B97F4A7C15) + words[i:])
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= self.size:
                yield np.unique(joined[a : b - self.size + 1])
            elif b > a:
                total = np.uint64(b - a)
                for w in words[a:b]:
                    total = mix(np.array([total * np.uint64(0xD6E8FEB86659FD93) + w], dtype=np.uint64))[0]
                yield np.array([total])
            else:
                yield np.zeros(0, dtype=np.uint64)


class MinMaxSignature:
    """Least and greatest value of a set under each permutation."""

    def __init__(self) -> None:
        rng = np.random.default_rng(42)
        self.factor = (rng.integers(0, 1 << 31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
        self.offset = rng.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)[:, None]

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        low, high = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
        for i in range(0, len(values), 4096):
            part = values[i : i + 4096] * self.factor + self.offset
            np.minimum(low, part.min(axis=1), out=low)
            np.maximum(high, part.max(axis=1), out=high)
        return np.concatenate([low, high])


def signed(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` plus ``n_shingles``, ``set_key`` (equal for equal sets), ``bands`` and the ``sketch`` bits."""

    def make():
        shingles, signature = Shingles(words), MinMaxSignature()
        band_no = np.arange(BANDS, dtype=np.uint64)

        def compute(texts: pa.Array) -> dict:
            sizes, keys, bands, sketches = [], [], [], []
            for own in shingles.sets(texts):
                sizes.append(len(own))
                if not len(own):
                    keys.append(0)
                    bands.append(None)
                    sketches.append(None)
                    continue
                keys.append(int(mix(own).sum(dtype=np.uint64).astype(np.int64)))
                values = signature(own)
                key = band_no
                for column in values.reshape(ROWS, BANDS):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
                bands.append(key.astype(np.int64))
                # One well-mixed bit of each value, in four numbers.
                bits = np.zeros(256, dtype=np.uint8)
                bits[: len(values)] = mix(values.astype(np.uint64)) & np.uint64(1)
                sketches.append(np.packbits(bits).view(np.int64))
            return {"n_shingles": sizes, "set_key": keys, "bands": bands, "sketch": sketches}

        return compute

    return annotate(docs, make, "n_shingles long, set_key long, bands array<long>, sketch array<long>")


def with_shingles(texts: DataFrame, words: int) -> DataFrame:
    """``(doc_id, shingles)``: the sorted shingle hashes of each text as bytes."""

    def make():
        shingles = Shingles(words)
        return lambda texts: {"shingles": [own.tobytes() for own in shingles.sets(texts)]}

    return annotate(texts.select("doc_id", "text"), make, "shingles binary").drop("text")


def confirmed(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The ``pairs`` ``(a, b)`` whose full shingle sets are similar enough."""
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            for part in slices(batch, 3):
                keep = []
                for one, other in zip(shingles.sets(part.column(2)), shingles.sets(part.column(3)), strict=True):
                    common = len(np.intersect1d(one, other, assume_unique=True))
                    keep.append(100 * common >= PERCENT * (len(one) + len(other) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    return both.mapInArrow(check, "a long, b long")


def unlike(bucket: int, rows: pa.Table) -> Iterator[tuple[int, int]]:
    """Pairs of groups that a link within one bucket connects.

    ``rows`` holds two parts of the bucket (or the same part as both sides).
    Every candidate pair is compared in the first bucket it shares only.
    """
    part, label, size = (rows.column(c).to_numpy() for c in ("part", "label", "size"))
    sketch, bands = (np.array(rows.column(c).to_pylist(), dtype=np.int64) for c in ("sketch", "bands"))
    sketch = sketch.view(np.uint64)
    sets = [np.frombuffer(x, dtype=np.uint64) for x in rows.column("shingles").to_pylist()]
    within = part.min() == part.max()
    top: dict[int, int] = {}

    def root(x: int) -> int:
        while x in top:
            x = top[x]
        return x

    for start in range(0, len(part), TILE):
        tile = slice(start, start + TILE)
        least, most = np.minimum(size[tile, None], size), np.maximum(size[tile, None], size)
        near = (label[tile, None] != label) & (100 * least >= PERCENT * most)
        near &= np.arange(start, min(start + TILE, len(part)))[:, None] < np.arange(len(part))
        if not within:
            near &= part[tile, None] != part
        if near.any():
            differing = sum(np.bitwise_count(sketch[tile, None, i] ^ sketch[None, :, i]).astype(np.int16) for i in range(4))
            near &= differing <= DIFFERING
        x, y = np.nonzero(near)
        x += start
        for k in np.array_split(np.arange(len(x)), 1 + len(x) // 10_000):
            first = (bands[x[k]] == bands[y[k]]).argmax(axis=1)
            for i, j in zip(*(side[k][bands[x[k], first] == bucket].tolist() for side in (x, y)), strict=True):
                one, other = root(int(label[i])), root(int(label[j]))
                if one != other:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * common >= PERCENT * (len(sets[i]) + len(sets[j]) - common):
                        top[max(one, other)] = min(one, other)
                        yield min(one, other), max(one, other)


def bridges(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``(old, top)`` of groups that are linked after all.

    ``placed`` are the rows ``(bucket, a, size, sketch, label)`` of buckets with
    several groups, ``sets`` the shingles and bands of their documents. A bucket
    of more than ``PART_SHINGLES`` shingles is cut into parts, and tasks compare
    two parts at a time.
    """
    weight = placed.groupBy("bucket").agg(F.ceil(F.sum("size") / PART_SHINGLES).cast("int").alias("parts"))
    rows = placed.join(weight, "bucket").join(sets, "a").withColumn("part", F.pmod(F.xxhash64("a"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    key = ["bucket", "low", "high"]
    rows = rows.select(*key, "part", "label", "size", "sketch", "bands", "shingles")
    rows = rows.repartition(*key).sortWithinPartitions(*key)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, group in runs_of(batches, 3):
            pairs = list(unlike(key[0], group))
            if pairs:
                old, top = zip(*((b, a) for a, b in pairs), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(old, pa.int64()), pa.array(top, pa.int64())], names=["old", "top"])

    return rows.mapInArrow(compare, "old long, top long")


def linked(docs: DataFrame, firsts: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """``(node, label)`` for documents linked to others; ``members`` are the rows ``(bucket, a, size, sketch, leader)``."""
    ids = members.select(F.col("a").alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    texts = stored(texts, "copies")

    a, b = F.col("a"), F.col("leader")
    tried = members.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    edges = stored(confirmed(tried, texts, words), "copies")
    groups = stored(components(edges, "a", "b").select(F.col("node").alias("a"), "label"), "copies")

    placed = members.join(groups, "a", "left").withColumn("label", F.coalesce("label", "a")).drop("leader")
    open_buckets = placed.groupBy("bucket").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo < hi")
    placed = stored(placed.join(open_buckets.select("bucket"), "bucket", "left_semi"), "copies")
    ids = placed.select(F.col("a").alias("doc_id")).distinct()
    sets = with_shingles(texts.join(ids, "doc_id", "left_semi"), words).join(
        firsts.select("doc_id", "bands").dropDuplicates(["doc_id"]), "doc_id"
    )
    sets = sets.select(F.col("doc_id").alias("a"), "shingles", "bands")
    late = stored(bridges(placed, sets).distinct(), "copies")
    merged = components(late, "old", "top").select(F.col("node").alias("old"), F.col("label").alias("top"))
    nodes = groups.union(merged.select(F.col("old").alias("a"), F.col("old").alias("label"))).distinct()
    nodes = nodes.groupBy("a").agg(F.min("label").alias("label"))
    return nodes.join(merged, F.col("label") == F.col("old"), "left").select(
        F.col("a").alias("node"), F.coalesce("top", "label").alias("label")
    )


def find_copies(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``, by shingles of ``words`` words.

    ``component_id`` is the smallest id that links lead to; that document is
    ``kept``. Texts that are null or have no words are linked with nothing.
    Rows with the same id count as one document; rows without an id are linked
    with nothing and kept.
    """
    rows = stored(signed(docs.select("doc_id", "text"), words).drop("text"), "copies")
    filled = rows.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = stored(filled.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first_id")), "copies")

    firsts = filled.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    banded = firsts.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("a"), F.col("n_shingles").alias("size"), "sketch")
    # Ids under a mask sort differently for each order, and the mask gives the id back.
    mask = F.xxhash64(F.pmod("bucket", F.lit(ORDERS))).bitwiseAND(F.lit((1 << 62) - 1))
    ranked = F.col("a").bitwiseXOR(mask)
    buckets = banded.groupBy("bucket").agg(F.min(ranked).alias("lo"), F.max(ranked).alias("hi")).where("lo < hi")
    buckets = buckets.select("bucket", F.col("lo").bitwiseXOR(mask).alias("leader"))
    members = stored(banded.join(buckets, "bucket"), "copies")

    groups = linked(docs, firsts, members, words)
    found = rows.select("doc_id", "n_shingles", "set_key").join(classes, ["set_key", "n_shingles"], "left")
    found = found.join(groups, F.col("first_id") == F.col("node"), "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("label", "first_id", "doc_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def without_copies(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near copies keeps one document."""
    gone = find_copies(docs, words).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(broadcast_if_small(gone), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Per document its number of shingles, its group of near copies, and whether the group keeps it."""
    configure(spark)
    return find_copies(read_table(spark, base, "documents"))
