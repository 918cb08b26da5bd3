"""Sentiment of the stored cleaned texts: lexicon sums, rule-based scores, unknown words.

Texts are the distinct non-null ``cleaned_tweet`` values of the mention table.
Each distinct text is known by its digest, and word rows carry only that, never the text, so a long text is not copied per word;
the per-word work is combined per text before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators.lexicon import lexicon_lookup, lower_words, valence_sums
from tickerpulse.operators.rules import rule_scores
from tickerpulse.functions.scores import normalise
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table


def distinct_texts(mentions: DataFrame) -> DataFrame:
    """``text_id, cleaned_tweet`` for every distinct non-null cleaned text."""
    texts = mentions.select("cleaned_tweet").where(F.col("cleaned_tweet").isNotNull()).distinct()
    return texts.withColumn("text_id", F.unhex(F.sha2("cleaned_tweet", 256)))


def lexicon_scores(mentions: DataFrame, lexicon: DataFrame) -> DataFrame:
    texts = distinct_texts(mentions)
    sums = valence_sums(texts, ["text_id"], lower_words(F.col("cleaned_tweet")), lexicon)
    raw = normalise(F.col("s"))
    return sums.select(
        "cleaned_tweet",
        F.col("words").cast("int").alias("words"),
        "matched",
        F.col("s").cast("decimal(12,1)").alias("s"),
        raw.alias("raw_score"),
        (F.rint(raw * 10000) / 10000).alias("score"),
    )


def unknown_words(mentions: DataFrame, lexicon: DataFrame) -> DataFrame:
    texts = distinct_texts(mentions)
    rows = texts.select("text_id", F.explode(lower_words(F.col("cleaned_tweet"))).alias("word"))
    lex = lexicon_lookup(lexicon).select(F.col("token").alias("word"))
    unknown = rows.join(lex, "word", "left_anti")
    per_text = unknown.groupBy("word", "text_id").agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy("word").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("texts"))


def rule_based(mentions: DataFrame, lexicon: DataFrame) -> DataFrame:
    scores = rule_scores(distinct_texts(mentions), "text_id", "cleaned_tweet", lexicon)
    return scores.select("cleaned_tweet", F.col("score").alias("sentiment_score"))


# -- jobs -----------------------------------------------------------------------


def _tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_table(spark, base, "mentions"), read_table(spark, base, "lexicon")


def lexicon_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Lexicon valence sum and normalised score of every distinct cleaned text."""
    return lexicon_scores(*_tables(spark, base))


def lexicon_unknown_words(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned words the lexicon does not know, by frequency."""
    return unknown_words(*_tables(spark, base))


def rule_based_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based score (capitals, degree words, negation, 'but') of every distinct cleaned text."""
    return rule_based(*_tables(spark, base))
