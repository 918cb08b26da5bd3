"""Prepare a training corpus: five stages from raw documents to a shuffled mix.

Each stage takes ``(spark, docs, base)``, with the side tables (``labels``,
``benchmark``) under ``base``, and returns documents. :func:`run` writes what a
stage returns to the shared checkpoint folder and reads it again for the next
one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.batches import stored
from tickerpulse.llm.decontaminate import remove_leaks
from tickerpulse.llm.mixing import mixed
from tickerpulse.llm.near_copies import without_copies
from tickerpulse.llm.pii import mask_pii
from tickerpulse.llm.toxicity import held_out, learn, without_toxic
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table

#: Words of the shingles that near copies share.
SHINGLE_WORDS = 5


def in_step(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted anew, after a change of the texts."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that are not toxic. Null and empty texts stay."""
    configure(spark)
    return without_toxic(docs, learn(docs, read_table(spark, base, "labels").where(~held_out())))


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    configure(spark)
    return without_copies(docs, SHINGLE_WORDS)


def cut_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without benchmark passages; those that are mostly such passages go."""
    configure(spark)
    return in_step(remove_leaks(docs, read_table(spark, base, "benchmark")))


def mask_personal(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with personal data and secrets replaced by their kind."""
    configure(spark)
    return in_step(mask_pii(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The shuffled mix of sources; a document may be in it up to twice."""
    configure(spark)
    return mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_copies),
    ("benchmark", cut_benchmark),
    ("personal_data", mask_personal),
    ("mix", mix_sources),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"corpus-{name}")
    return docs
