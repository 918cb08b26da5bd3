"""Links between similar word sets: an exact self-join on equal parts.

Two sets are similar when their common words are at least four fifths of their
joint words. Then the words that only one of them has are at most a ninth of both
sizes together. If all words are dealt into more parts than that, by their hash, at
least one part is the same in both sets. So only sets that agree in a whole part are
compared; that is several words at once, which few sets share that are not alike. The
number of parts depends on the size: sizes fall into levels, and a set is dealt out
for its own level and for the next, where larger similar sets may be.

Every set also has 64 bits, of which each word flips one. Sets whose bits differ in
more places than their words may are passed over before any words are read.

A post that is copied with small changes gives a large crowd of sets that agree in a
part. Each crowd is first compared with one of its members. Whoever is linked to that
member is linked to all others that are, so only the rest is compared with everyone.
The result has enough links to connect what is connected, not every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.once import with_columns_once
from tickerpulse.session import checkpointed

#: Common words must be at least this part of the joint words: numerator and denominator.
ALIKE, OF = 4, 5
#: The sizes of a level reach up to this many times the smallest: a little more than similar sets differ.
LEVEL = 1.26


def near(size_a: Column, bits_a: Column, size_b: Column, bits_b: Column) -> Column:
    """Whether the sizes and bits of two sets leave open that they are similar."""
    alike = OF * F.least(size_a, size_b) >= ALIKE * F.greatest(size_a, size_b)
    return alike & ((OF + ALIKE) * F.bit_count(bits_a.bitwiseXOR(bits_b)) <= (OF - ALIKE) * (size_a + size_b))


def set_parts(sets: DataFrame, within: str | None) -> DataFrame:
    """``(part, key, size, bits)``: the parts by which a set can meet a similar one, in each of its groups."""
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    hashed = with_columns_once(sets, {"size": F.size("words"), "hashes": F.transform("words", lambda w: F.xxhash64(w))})
    flipped = F.aggregate(
        "hashes", zero, lambda bits, h: bits.bitwiseXOR(F.call_function("shiftleft", one, F.pmod(h, F.lit(64)).cast("int")))
    )
    level = F.floor(F.log("size") / F.log(F.lit(LEVEL))).cast("int")
    dealt = with_columns_once(hashed, {"bits": flipped, "level": level}).withColumn("level", F.explode(F.array(F.col("level"), F.col("level") + 1)))
    # More parts than words by which the largest sets of the level may differ.
    largest = F.pow(F.lit(LEVEL), F.col("level") + 1)
    dealt = with_columns_once(dealt, {"n": F.floor(2 * largest * (OF - ALIKE) / (OF + ALIKE)).cast("bigint") + 1})

    def content(part: Column) -> Column:
        own = F.filter("hashes", lambda h: F.pmod(F.shiftright(h, 6), F.col("n")) == part)
        return F.xxhash64("level", part, F.aggregate(own, zero, lambda both, h: both.bitwiseXOR(h)))

    rows = dealt.withColumn("part", F.explode(F.transform(F.sequence(zero, F.col("n") - 1), content)))
    if within is not None:
        rows = rows.withColumn("group", F.explode(within)).withColumn("part", F.xxhash64("part", "group"))
    return rows.select("part", "key", "size", "bits")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the ``pairs`` ``(a, b)`` whose sets are similar."""
    a = sets.select(F.col("key").alias("a"), F.col("words").alias("words_a"))
    b = sets.select(F.col("key").alias("b"), F.col("words").alias("words_b"))
    common = F.size(F.array_intersect("words_a", "words_b"))
    joint = F.size("words_a") + F.size("words_b") - common
    return pairs.distinct().join(a.hint("merge"), "a").join(b.hint("merge"), "b").where(OF * common >= ALIKE * joint).select("a", "b")


def similar_sets(sets: DataFrame, within: str | None = None) -> DataFrame:
    """Links ``(a, b)`` between the keys of ``sets`` ``(key, words)``, whose keys and words are distinct and not null.

    Sets are connected by the links exactly if they are connected by similar
    pairs. Empty sets are linked with nothing. ``within`` names an array column with
    the groups of each set: then this holds inside every group, and sets without a
    common group are not compared.

    The joins are merge joins: the tables here grow with the input, and Spark's
    estimates for checkpointed tables are too low to keep it from broadcasting them.
    """
    sets = checkpointed(sets.select("key", "words", *([] if within is None else [within])).where(F.size("words") > 0))
    meeting = checkpointed(set_parts(sets, within))
    crowd = meeting.groupBy("part").agg(F.min(F.struct("size", "key", "bits")).alias("one"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = checkpointed(meeting.join(crowd.select("part", "one").hint("merge"), "part"))
    first = F.col("key") == F.col("one.key")
    close = near(F.col("size"), F.col("bits"), F.col("one.size"), F.col("one.bits"))
    stars = checkpointed(verified(met.where(~first & close).select(F.col("key").alias("a"), F.col("one.key").alias("b")), sets))
    linked = stars.select(F.col("a").alias("key"), F.col("b").alias("one_key"), F.lit(True).alias("linked"))
    known = checkpointed(
        met.withColumn("one_key", F.col("one.key"))
        .join(linked.hint("merge"), ["key", "one_key"], "left")
        .select("part", "key", "size", "bits", (F.coalesce("linked", F.lit(False)) | first).alias("linked"))
    )
    apart = known.where("not linked").select("part", F.col("key").alias("a"), F.col("size").alias("size_a"), F.col("bits").alias("bits_a"))
    others = known.select("part", F.col("key").alias("b"), F.col("size").alias("size_b"), F.col("bits").alias("bits_b"), "linked")
    once = F.col("linked") | (F.col("a") < F.col("b"))
    close = near(F.col("size_a"), F.col("bits_a"), F.col("size_b"), F.col("bits_b"))
    return stars.union(verified(apart.join(others.hint("merge"), "part").where(once & close).select("a", "b"), sets)).distinct()
