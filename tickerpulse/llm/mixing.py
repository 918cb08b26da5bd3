"""Mix document sources to target weights, dealt over shuffled output shards.

Sources share a budget of words by weight, but none gives more than a set
multiple of its own size; what it cannot give goes to the others. Each source
is cut into blocks by a hash of the document id. A source gives all its blocks
once per full pass, then further blocks in permuted order, and of one last block
the part that comes closest to the target. A splitting tree deals the drawn
blocks to the output shards: at each node a multivariate hypergeometric draw
decides how many blocks of each source go left, so every shard gets a random but
exactly balanced selection. Rows are shuffled inside their shard.

The driver handles one number per source and block (some thousands), never
documents. The same input always gives the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.batches import annotate, as_bytes, stored
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table


#: Documents in a block, on average at least.
LEAST_DOCS = 64


@dataclass(frozen=True)
class Mix:
    """Weights repeat over the sources in code-point order (a null source last).

    ``shards`` and ``blocks`` are the least numbers; more are made so that no output
    shard gets much more than ``shard_words`` words.
    """

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    budget: float = 1.5
    most: float = 2.0
    blocks: int = 4096
    shards: int = 64
    shard_words: int = 50_000_000
    seed: int = 20240101


def targets(sizes: list[int], mix: Mix) -> list[float]:
    """Words each source gives: its weight's share of the budget, stopped at ``most`` times its size."""
    weights = np.resize(np.array(mix.weights), len(sizes))
    top = mix.most * np.array(sizes, dtype=float)
    budget = min(mix.budget * sum(sizes), top.sum())
    full = np.zeros(len(sizes), dtype=bool)
    while True:
        share = np.where(full, 0.0, weights)
        given = np.where(full, top, (budget - top[full].sum()) * share / max(share.sum(), 1e-300))
        above = ~full & (given > top)
        if not above.any():
            return given.tolist()
        full |= above


def split(counts: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Deal ``counts`` items of each kind over ``shards`` lots, halving by hypergeometric draws."""
    if shards == 1:
        return [counts]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(counts, int(counts.sum()) * left // shards, method="marginals")
    return split(taken, left, rng) + split(counts - taken, shards - left, rng)


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``size``, the number of words between ASCII white space; a null text has none."""

    def make():
        def compute(texts: pa.Array) -> dict:
            return {"size": [len(t.split()) if t else 0 for t in as_bytes(texts)]}

        return compute

    return annotate(docs, make, "size long")


def doc_key(mix: Mix):
    return F.xxhash64(F.col("doc_id").cast("string"), F.lit(mix.seed))


def closest_cut(part: pd.DataFrame, wanted: float) -> tuple[int, int]:
    """A mask and a limit so that the rows with ``key ^ mask <= limit`` hold about ``wanted`` words."""
    best = (wanted, 0, np.iinfo(np.int64).min)
    keys, sizes = part["key"].to_numpy(np.int64), part["size"].to_numpy(np.int64)
    for mask in np.random.default_rng(0).integers(0, 1 << 62, 64):
        order = np.argsort(keys ^ mask, kind="stable")
        sorted_keys, given = (keys ^ mask)[order], np.cumsum(sizes[order])
        last = np.append(sorted_keys[1:] != sorted_keys[:-1], True)
        off = np.abs(given[last] - wanted)
        if len(off) and off.min() < best[0]:
            best = (off.min(), int(mask), int(sorted_keys[last][off.argmin()]))
    return best[1:]


def plan_mix(sized: DataFrame, mix: Mix) -> tuple[DataFrame, DataFrame, int]:
    """From ``(doc_id, source, size)``: a row per source, a row per source and block, and the number of shards.

    Sources: ``source, n_blocks, source_size, target``. Blocks: ``source, block``,
    the output shard of each copy (``shards``), and ``mask`` and ``cut`` where
    only a part of the block is in the last copy.
    """
    spark = sized.sparkSession
    rows = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")).collect()
    rows = sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in rows]
    wanted = targets(sizes, mix)
    total = max(1, sum(sizes))
    shards = max(mix.shards, round(sum(wanted) / mix.shard_words))
    blocks = max(mix.blocks, 8 * shards)
    # A block of many documents leaves many ways to take a part of it, so the part can come close to what is due.
    counts = [max(1, min(round(blocks * r["size"] / total), r["docs"] // LEAST_DOCS)) for r in rows]
    sources = spark.createDataFrame(
        [(r["source"], i, n, s, t) for i, (r, n, s, t) in enumerate(zip(rows, counts, sizes, wanted, strict=True))],
        "source string, source_no int, n_blocks int, source_size long, target double",
    )
    keyed = in_blocks(sized, sources, mix)
    held: dict[int, dict[int, int]] = {i: {} for i in range(len(rows))}
    for r in keyed.groupBy("source_no", "block").agg(F.sum("size").alias("size")).collect():
        held[r[0]][r[1]] = r[2]

    rng = np.random.default_rng(mix.seed)
    copies: dict[tuple[int, int], int] = {}
    partial: dict[tuple[int, int], float] = {}
    for i, (size, target) in enumerate(zip(sizes, wanted, strict=True)):
        passes = int(target // size) if size else 0
        rest = target - passes * size
        for block in rng.permutation(sorted(held[i])).tolist():
            copies[i, block] = passes + (rest > 0)
            if 0 < rest < held[i][block]:
                partial[i, block] = rest
            rest = max(0.0, rest - held[i][block])
    cuts = {}
    if partial:
        edge = spark.createDataFrame([(*k, v) for k, v in partial.items()], "source_no int, block int, rest double")

        def choose(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
            mask, cut = closest_cut(part, float(part["rest"].iloc[0]))
            return pd.DataFrame({"source_no": [key[0]], "block": [key[1]], "mask": [mask], "cut": [cut]})

        chosen = keyed.select("source_no", "block", "key", "size").join(F.broadcast(edge), ["source_no", "block"])
        for r in chosen.groupBy("source_no", "block").applyInPandas(
            choose, "source_no int, block int, mask long, cut long"
        ).collect():
            cuts[r[0], r[1]] = (r[2], r[3])

    drawn = np.array([sum(n for (s, _), n in copies.items() if s == i) for i in range(len(rows))], dtype=np.int64)
    lots = split(drawn, shards, rng) if len(rows) else []
    homes = {i: iter(np.repeat(np.arange(len(lots)), [lot[i] for lot in lots]).tolist()) for i in range(len(rows))}
    dealt = []
    order = list(copies)
    for i in rng.permutation(len(order)).tolist():
        key = order[i]
        dealt.append((*key, [next(homes[key[0]]) for _ in range(copies[key])], *cuts.get(key, (None, None))))
    return sources, spark.createDataFrame(dealt, "source_no int, block int, shards array<int>, mask long, cut long"), shards


def in_blocks(docs: DataFrame, sources: DataFrame, mix: Mix) -> DataFrame:
    """``docs`` plus the columns of ``sources``, their ``key`` and their ``block``."""
    of = sources.withColumnRenamed("source", "__source")
    return (
        docs.join(F.broadcast(of), F.col("source").eqNullSafe(F.col("__source")))
        .drop("__source")
        .withColumn("key", doc_key(mix))
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("n_blocks")).cast("int"))
    )


def drawn(docs: DataFrame, plan: tuple[DataFrame, DataFrame, int], mix: Mix) -> DataFrame:
    """``docs`` plus the columns of the plan; ``shards`` names the output shard of each copy in the mix."""
    rows = in_blocks(docs, plan[0], mix).join(F.broadcast(plan[1]), ["source_no", "block"])
    out = F.col("cut").isNotNull() & (F.col("key").bitwiseXOR(F.col("mask")) > F.col("cut"))
    return rows.withColumn("shards", F.when(out, F.slice("shards", 1, F.size("shards") - 1)).otherwise(F.col("shards")))


def mixed(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as drawn, shuffled within their output shards.

    Documents without words are never drawn on their own account but follow
    their block. Equal ids share their fate.
    """
    slim = stored(with_sizes(docs.select("doc_id", "source", "text")).drop("text"), "mixing")
    plan = plan_mix(slim, mix)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source")
    copies = drawn(rows, plan, mix).select("row", "key", F.posexplode("shards").alias("copy", "shard"))
    return (
        copies.repartitionById(plan[2], F.col("shard"))
        .sortWithinPartitions("shard", F.xxhash64("key", "copy"))
        .select("row.*")
    )


def document_mix(spark: SparkSession, base: str, mix: Mix = Mix()) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes from it."""
    configure(spark)
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    slim = stored(with_sizes(docs).drop("text"), "mixing")
    return drawn(slim, plan_mix(slim, mix), mix).select(
        "doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken")
    )
