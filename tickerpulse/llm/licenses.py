"""License statements in texts, found by diagonal voting.

Statements and texts are cut into rolling pairs of words. A join on the pairs'
hashes finds where pairs of a statement stand in a text. Each such place votes
for a diagonal: the word at which the statement would have to begin. A short
phrase is there where one diagonal has all its votes. A longer notice may have
words added or left out, which moves the rest of its votes to the neighbouring
diagonals, so those are merged before the share of its pairs that was met is
checked.

The words themselves are compared along with the hashes. Everything is built
from DataFrame functions, in one pass over the texts: each text sends on a row
of its own and the places found in it, which are few.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table


class Statement(NamedTuple):
    """A license statement in lower case, without punctuation; 2 to 64 words."""

    label: str
    words: str
    #: A phrase must stand there word for word.
    phrase: bool = False


#: Phrases that name a license or a reservation of rights.
PHRASES = [
    Statement("cc-by", "cc by", True),
    Statement("gpl", "general public license", True),
    Statement("reserved", "all rights reserved", True),
]
#: Names of licenses and the opening sentences of their notices.
NOTICES = [
    Statement("apache-2.0", "apache license version 2"),
    Statement("apache-2.0", "you may not use this file except in compliance with the license"),
    Statement("bsd", "bsd license"),
    Statement("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Statement("cc-by", "creative commons attribution"),
    Statement("cc-by-nc", "cc by nc"),
    Statement("cc-by-sa", "cc by sa"),
    Statement("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    Statement("mit", "mit license"),
    Statement("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Statement("mpl-2.0", "mozilla public license"),
]

#: What stands between words: ASCII but for letters and digits.
BETWEEN = r"[\p{ASCII}&&\P{Alnum}]+"
#: The one character beyond ASCII whose lower case is an ASCII letter, and another letter to stand for it.
KELVIN, OTHER = "\u212a", "\u0138"
#: Diagonals that are merged for a longer notice, the pairs it must have for that, and the share of them to be met.
SLACK, LONG, LEAST = 3, 6, 0.8
#: Key of the row that each text sends on for itself.
OWN = 0


def word_pairs(texts: DataFrame, text: str, *keep: str) -> DataFrame:
    """``(keep, n_words, at, first, second)``: every word of ``text`` with the next one, and a last row without a pair."""
    lower = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(KELVIN), F.lit(OTHER)))
    words = F.split(lower, BETWEEN)
    cut = texts.select(*keep, words.alias("words"))
    # A separator at either end leaves an empty word there.
    blank = (F.element_at("words", 1) == "").cast("int")
    last = ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    pairs = F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.size("words")).alias("b"))
    rows = cut.select(
        *keep, (F.size("words") - blank - last).alias("n_words"), blank.alias("blank"), F.posexplode(pairs).alias("place", "pair")
    )
    return rows.select(
        *keep, "n_words", (F.col("place") - F.col("blank")).alias("at"), F.col("pair.a").alias("first"), F.col("pair.b").alias("second")
    )


def key(first: Column, second: Column) -> Column:
    return F.when(second.isNull(), F.lit(OWN).cast("long")).otherwise(F.xxhash64(first, second))


def positions(spark: SparkSession, statements: Sequence[Statement]) -> DataFrame:
    """The word pairs of the statements with their place, and one row that every text's last row meets."""
    table = [
        F.struct(F.lit(i).alias("statement"), F.lit(s.label).alias("label"), F.lit(s.phrase).alias("phrase"), F.lit(s.words).alias("text"))
        for i, s in enumerate(statements)
    ]
    pairs = word_pairs(spark.range(1).select(F.inline(F.array(*table))), "text", "statement", "label", "phrase")
    own = spark.range(1).select(
        F.lit(-1).alias("statement"), F.lit("").alias("label"), F.lit(True).alias("phrase"), F.lit(1).alias("pairs"),
        F.lit(0).alias("shift"), F.lit("").alias("own_first"), F.lit(None).cast("string").alias("own_second"),
    )
    return pairs.where("second is not null").select(
        "statement", "label", "phrase", (F.col("n_words") - 1).alias("pairs"),
        F.col("at").alias("shift"), F.col("first").alias("own_first"), F.col("second").alias("own_second"),
    ).union(own)


def find_licenses(docs: DataFrame, statements: Sequence[Statement] = (*PHRASES, *NOTICES)) -> DataFrame:
    """``(doc_id, n_words, licenses)`` for each row of ``docs`` ``(doc_id, text)``.

    ``licenses`` lists ``start`` and ``end`` (words from 0, end exclusive),
    ``label``, ``phrase`` and ``share``, the part of the statement's word pairs
    that was met. All places are listed, by start. Null and empty texts have no
    words. Rows are judged one by one: repeated rows and rows without an id
    each get their own.
    """
    if any(not 2 <= len(s.words.split(" ")) <= 64 for s in statements):
        raise ValueError("a statement has 2 to 64 words")
    known = positions(docs.sparkSession, statements)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    pairs = word_pairs(texts, "text", "row", "doc_id")
    same = (key(F.col("first"), F.col("second")) == key(F.col("own_first"), F.col("own_second"))) & (
        F.col("second").isNull() | (F.col("first") == F.col("own_first")) & (F.col("second") == F.col("own_second"))
    )
    statement = ["row", "doc_id", "n_words", "statement", "label", "phrase", "pairs"]
    votes = (
        pairs.join(F.broadcast(known), same)
        .select(*statement, (F.col("at") - F.col("shift")).alias("diagonal"), F.expr("shiftleft(1L, shift)").alias("met"))
        .repartition("row")
        .groupBy(*statement, "diagonal")
        .agg(F.bit_or("met").alias("met"))
    )
    by_diagonal = Window.partitionBy("row", "statement").orderBy("diagonal")
    loose = ~F.col("phrase") & (F.col("pairs") >= LONG)
    merged = F.when(loose, F.bit_or("met").over(by_diagonal.rangeBetween(0, SLACK))).otherwise(F.col("met"))
    found = votes.withColumn("share", F.bit_count(merged) / F.col("pairs")).where((F.col("share") >= F.when(loose, LEAST).otherwise(1.0)))
    # Of neighbouring diagonals that all pass, the best one is the place.
    gap = F.col("diagonal") - F.lag("diagonal").over(by_diagonal)
    fresh = F.when(loose & (gap <= SLACK), 0).otherwise(1)
    places = (
        found.withColumn("fresh", fresh)
        .withColumn("place", F.sum("fresh").over(by_diagonal))
        .groupBy(*statement, "place")
        .agg(F.max(F.struct("share", (-F.col("diagonal")).alias("back"))).alias("best"))
    )
    start = F.greatest(-F.col("best.back"), F.lit(0)).cast("long")
    end = F.least(F.col("n_words"), F.col("pairs") + 1 - F.col("best.back")).cast("long")
    span = F.struct(start.alias("start"), end.alias("end"), "label", "phrase", F.col("best.share").alias("share"))
    return (
        places.groupBy("row", "doc_id", "n_words")
        .agg(F.array_sort(F.collect_list(F.when(F.col("statement") >= 0, span))).alias("licenses"))
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), "licenses")
    )


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Per document: where license phrases stand, which licenses it names, and how fully the best statement was met."""
    configure(spark)
    found = find_licenses(read_table(spark, base, "documents"))
    phrases = F.filter("licenses", lambda s: s["phrase"])

    def labels(spans: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))))

    starts = F.transform(phrases, lambda s: s["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
