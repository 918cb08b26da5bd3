"""Per-record views of the post topic: decoding, time parts, cashtags, cleaning.

Every function here keeps one row per topic record ``(partition, offset)``
(replayed copies count once) and adds the columns one enrichment step
produces, so each step can be inspected and tested on its own. The steps are
the same column functions the enrichment job chains together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.emoji import EmojiNames
from tickerpulse.operators.emoji_match import EmojiMatcher
from tickerpulse.functions.text import (
    cashtags,
    malformed_cashtags,
    remove_markup,
    strip_markup,
    strip_punctuation,
)
from tickerpulse.functions.timeparts import time_part_columns
from tickerpulse.operators.once import with_columns_once
from tickerpulse.operators.posts import decoded_records, records
from tickerpulse.session import configure, run_folder
from tickerpulse.sources.tables import read_table

KEY = ["partition", "offset"]


def clean_text(text: F.Column, emoji: EmojiNames) -> F.Column:
    """The cleaned text that scoring and the stored key use.

    In order: emoji named (``:name:``), markup removed (links, handles,
    hashtags, RT / FAV), then ASCII punctuation, '_', digits and whitespace runs
    made single spaces and the ends trimmed. ``'RT @desk: $AAPL up 🚀 #x'``
    gives ``'AAPL up rocket'``. (The last step collapses whitespace, so the
    markup step leaves it alone.)
    """
    return strip_punctuation(remove_markup(emoji.replace(text)))


def with_clean_text(
    df: DataFrame, key: list[str], emoji: EmojiMatcher, text_col: str = "text", out_col: str = "cleaned_tweet"
) -> DataFrame:
    """``df`` plus the cleaned text of ``text_col`` (see :func:`clean_text`).

    Emoji are named by the matcher (compiled or by join, by table size); the
    other steps are column functions.
    """
    named = emoji.replace(df, key, text_col, "_named")
    return named.withColumn(out_col, strip_punctuation(remove_markup(F.col("_named")))).drop("_named")


def with_text(messages: DataFrame) -> DataFrame:
    """Distinct records whose post has a non-null text."""
    return records(messages).where(F.col("text").isNotNull())


# -- transforms ---------------------------------------------------------------


def decoded(messages: DataFrame) -> DataFrame:
    return records(messages).select(*KEY, "broker_time", "created_at", "text")


def post_times(messages: DataFrame) -> DataFrame:
    recs = records(messages).where(F.col("created_at").isNotNull())
    parts = time_part_columns(F.col("event_time"))
    return recs.select(*KEY, "created_at", "event_time", *[c.alias(n) for n, c in parts.items()])


def ticker_lists(messages: DataFrame) -> DataFrame:
    return records(messages).select(*KEY, cashtags(F.col("text")).alias("tickers"))


def mention_rows(messages: DataFrame) -> DataFrame:
    """One row per cashtag occurrence: ``pos`` (from 0) and ``ticker``."""
    recs = records(messages).where(F.col("text").isNotNull())
    return recs.select(*KEY, F.posexplode(cashtags(F.col("text"))).alias("pos", "ticker")).select(
        *KEY, F.col("pos").cast("int"), "ticker"
    )


def emoji_named(messages: DataFrame, emoji: EmojiMatcher) -> DataFrame:
    return emoji.replace(with_text(messages), KEY, "text", "cleaned").select(*KEY, "cleaned")


def markup_stripped(messages: DataFrame) -> DataFrame:
    return with_text(messages).select(*KEY, strip_markup(F.col("text")).alias("stripped"))


def punctuation_stripped(messages: DataFrame) -> DataFrame:
    return with_text(messages).select(*KEY, strip_punctuation(F.col("text")).alias("stripped"))


def cleaned(messages: DataFrame, emoji: EmojiMatcher) -> DataFrame:
    return with_clean_text(with_text(messages), KEY, emoji).select(*KEY, "cleaned_tweet")


def malformed_tokens(messages: DataFrame) -> DataFrame:
    """Tokens with '$' + letter that fail the strict cashtag rule, with counts.

    Only records holding such a token are deduplicated; counts are taken in
    two aggregations (per token and record, then per token), each combined
    map-side, so a frequent token never gathers all its rows in one task.
    """
    recs = with_columns_once(
        decoded_records(messages), {"bad": malformed_cashtags(F.col("text"))}
    ).where(F.size("bad") > 0)
    per_record = (
        recs.select(*KEY, "bad")
        .dropDuplicates(KEY)
        .select(*KEY, F.explode("bad").alias("token"))
        .groupBy("token", *KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_record.groupBy("token").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("records")
    )


def encoded(messages: DataFrame) -> DataFrame:
    """Posts serialised as keyless UTF-8 JSON message values.

    The value holds exactly the non-null ones of ``created_at`` and ``text``
    (``to_json`` leaves null fields out); decoding it gives the same strings.
    """
    recs = records(messages).where(F.col("text").isNotNull() | F.col("created_at").isNotNull())
    value = F.encode(F.to_json(F.struct("created_at", "text")), "UTF-8")
    return recs.select(
        *KEY, "created_at", "text", F.lit(None).cast("binary").alias("key"), value.alias("value")
    )


def distinct_values(messages: DataFrame) -> DataFrame:
    """One row per distinct message value with its earliest record and copy count.

    Two aggregations: replays of a record collapse on ``(value, partition,
    offset)`` first, then the records of a value are counted per value, each
    combined map-side -- so even a value sent a great many times reaches the
    last step as one partial row per task.
    """
    recs = messages.where(F.col("value").isNotNull())
    per_record = recs.groupBy("value", "partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    agg = per_record.groupBy("value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        F.col("first.timestamp").alias("broker_time"),
        "copies",
        "value",
    )


def write_messages(
    messages: DataFrame, path: str | None = None, kafka_options: dict[str, str] | None = None
) -> None:
    """Publish ``(key, value)`` messages to Kafka, or as lines of a text folder."""
    if kafka_options:
        messages.select("key", "value").write.format("kafka").options(**kafka_options).save()
    elif path:
        messages.select(F.col("value").cast("string").alias("value")).write.mode(
            "errorifexists"
        ).text(path)
    else:
        raise ValueError("give a folder or kafka_options")


# -- jobs -----------------------------------------------------------------------


def _messages(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, "messages")


def _emoji(spark: SparkSession, base: str) -> EmojiMatcher:
    return EmojiMatcher(read_table(spark, base, "emoji_names"))


def decode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Topic records flattened into post columns with a fixed two-field schema."""
    return decoded(_messages(spark, base))


def parse_post_time(spark: SparkSession, base: str) -> DataFrame:
    """UTC event time and the stored time parts (weekday as day) of each post."""
    return post_times(_messages(spark, base))


def extract_cashtags(spark: SparkSession, base: str) -> DataFrame:
    """The ticker symbols each post names as cashtags, in order, repeats kept."""
    return ticker_lists(_messages(spark, base))


def explode_mentions(spark: SparkSession, base: str) -> DataFrame:
    """One mention row per cashtag occurrence; posts without cashtags drop out."""
    return mention_rows(_messages(spark, base))


def emoji_to_text(spark: SparkSession, base: str) -> DataFrame:
    """Each post's text with every emoji replaced by ``:name:``."""
    return emoji_named(_messages(spark, base), _emoji(spark, base))


def strip_markup_job(spark: SparkSession, base: str) -> DataFrame:
    """Each post's text without links, handles, hashtags and RT / FAV."""
    return markup_stripped(_messages(spark, base))


def strip_punctuation_job(spark: SparkSession, base: str) -> DataFrame:
    """Each post's text with ASCII punctuation, '_' and digits blanked."""
    return punctuation_stripped(_messages(spark, base))


def clean_post_text(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned text of each post, as stored and scored."""
    return cleaned(_messages(spark, base), _emoji(spark, base))


def malformed_cashtags_job(spark: SparkSession, base: str) -> DataFrame:
    """Tokens that look like cashtags but fail the strict rule, with their volume."""
    return malformed_tokens(_messages(spark, base))


def encode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Posts serialised as keyless UTF-8 JSON message values, published one per line.

    The values are written to a new text folder under the shared checkpoint
    folder (the stand-in for the topic); the encoded rows are returned.
    """
    out = encoded(_messages(spark, base))
    write_messages(out, run_folder(spark, "encoded"))
    return out


def dedupe_messages(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct message value: its first record and its copies."""
    return distinct_values(_messages(spark, base))
