"""The enrichment job: topic records in, scored mention rows out.

Per record (replayed copies once): decode the JSON value with a fixed schema,
parse the UTC event time, split off rejects (bad JSON, no text, bad time) into
a quarantine table with their reason, extract the cashtags from the raw text,
and drop records without one -- they produce no mentions, so they are neither
cleaned nor scored. The remaining records are cleaned (emoji named, markup
removed, punctuation and digits blanked), scored once against the lexicon and
only then exploded into one mention row per cashtag, ``tag_pos`` counting from
0. Time parts come from the event time; ``day`` is the weekday.

The same function enriches a batch table and every micro-batch of the stream.
Rows are written to the mention store partitioned by year, month and weekday
under a batch identity, so rewriting the same input replaces its rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.operators.emoji_match import EmojiMatcher
from tickerpulse.functions.text import cashtags
from tickerpulse.functions.timeparts import time_part_columns
from tickerpulse.operators.lexicon import score_texts
from tickerpulse.operators.once import with_columns_once
from tickerpulse.operators.posts import decoded_records
from tickerpulse.plans.topic_quality import reject_reason
from tickerpulse.plans.topic_records import with_clean_text
from tickerpulse.session import configure, run_folder
from tickerpulse.sources.tables import read_parquet_or_empty, read_table

KEY = ["partition", "offset"]
ENRICHED_COLUMNS = [
    "partition",
    "offset",
    "tag_pos",
    "event_time",
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "second",
    "ticker",
    "sentiment_score",
    "cleaned_tweet",
    "text",
]
STORE_PARTITIONS = ["year", "month", "day"]


def checked_records(messages: DataFrame) -> DataFrame:
    """Decoded records with their reject ``reason`` (null when usable) and cashtags."""
    recs = decoded_records(messages)
    return with_columns_once(
        recs, {"reason": reject_reason(), "tickers": cashtags(F.col("text"))}
    )


def rejected(checked: DataFrame) -> DataFrame:
    bad = checked.where(F.col("reason").isNotNull())
    return bad.select(*KEY, "reason", F.col("value").cast("string").alias("raw")).dropDuplicates(KEY)


def enriched(checked: DataFrame, emoji: EmojiMatcher, lexicon: DataFrame, scorer: Callable = score_texts) -> DataFrame:
    """Mention rows of the usable, tagged records of ``checked``.

    ``scorer`` adds ``sentiment_score``: the plain lexicon sum by default, or
    :func:`tickerpulse.operators.rules.score_texts_by_rules`.
    """
    good = checked.where(F.col("reason").isNull() & (F.size("tickers") > 0))
    good = good.select(*KEY, "event_time", "text", "tickers").dropDuplicates(KEY)
    good = with_clean_text(good, KEY, emoji)
    scored = scorer(good, KEY, "cleaned_tweet", lexicon)
    parts = time_part_columns(F.col("event_time"))
    rows = scored.select(
        *KEY,
        "event_time",
        *[c.alias(n) for n, c in parts.items()],
        "sentiment_score",
        "cleaned_tweet",
        "text",
        F.posexplode("tickers").alias("tag_pos", "ticker"),
    )
    return rows.select(*[F.col(c).cast("int") if c == "tag_pos" else F.col(c) for c in ENRICHED_COLUMNS])


def write_enriched(rows: DataFrame, path: str, batch_id: str | int) -> None:
    """Write mention rows as batch ``batch_id``, partitioned by year, month and weekday.

    Partitions are rebalanced (AQE splits large ones into several files) and
    sorted newest first; rewriting a batch replaces only its own folders.
    """
    out = rows.withColumn("batch_id", F.lit(str(batch_id)))
    out = out.hint("rebalance", *STORE_PARTITIONS)
    out = out.sortWithinPartitions(
        *STORE_PARTITIONS, F.col("hour").desc(), F.col("minute").desc(), F.col("second").desc()
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*STORE_PARTITIONS, "batch_id")
        .parquet(path)
    )


def write_quarantine(bad: DataFrame, path: str, batch_id: str | int) -> None:
    """Write rejects of batch ``batch_id``; rewriting the batch replaces them."""
    (
        bad.withColumn("batch_id", F.lit(str(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", "reason")
        .parquet(path)
    )


ENRICHED_SCHEMA = (
    "partition int, offset bigint, tag_pos int, event_time timestamp, "
    "hour int, minute int, second int, ticker string, "
    "sentiment_score double, cleaned_tweet string, text string, "
    "year int, month int, day int, batch_id string"
)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """The stored mention rows, one per ``(partition, offset, tag_pos)``.

    A record replayed into two batches is stored twice. Enrichment is
    deterministic, so the copies are identical row for row and are folded
    here into one.
    """
    stored = read_parquet_or_empty(spark, path, ENRICHED_SCHEMA)
    latest = stored.groupBy("partition", "offset", "tag_pos").agg(
        F.max(F.struct("batch_id", *[c for c in ENRICHED_COLUMNS if c not in ("partition", "offset", "tag_pos")])).alias("r")
    )
    return latest.select(
        *[F.col(c) if c in ("partition", "offset", "tag_pos") else F.col(f"r.{c}").alias(c) for c in ENRICHED_COLUMNS]
    )


def enrich_table(
    messages: DataFrame,
    emoji: EmojiMatcher,
    lexicon: DataFrame,
    store_path: str,
    quarantine_path: str,
    batch_id: str | int,
    keep_checked: bool = False,
) -> None:
    """Enrich ``messages`` and write mentions and rejects as batch ``batch_id``.

    Rejects and mentions are two writes over the same decoded records. With
    ``keep_checked`` (for micro-batches, whose size is bounded) the decoded
    records are kept between the two writes; a whole-table run reads and
    decodes twice instead of holding the table.
    """
    checked = checked_records(messages)
    if keep_checked:
        checked = checked.persist()
    try:
        write_quarantine(rejected(checked), quarantine_path, batch_id)
        write_enriched(enriched(checked, emoji, lexicon), store_path, batch_id)
    finally:
        if keep_checked:
            checked.unpersist()


def enrich_messages(spark: SparkSession, base: str) -> DataFrame:
    """Batch enrichment of the whole topic table into the partitioned mention store."""
    configure(spark)
    root = run_folder(spark, "enrich")
    emoji = EmojiMatcher(read_table(spark, base, "emoji_names"))
    enrich_table(
        read_table(spark, base, "messages"),
        emoji,
        read_table(spark, base, "lexicon"),
        f"{root}/mentions",
        f"{root}/quarantine",
        "backfill",
    )
    return read_enriched(spark, f"{root}/mentions")


def daily_trend(mentions: DataFrame) -> DataFrame:
    """Per UTC date and ticker: mention rows, records and mean score of enriched mentions.

    Rows are first summed per record (all of a record's rows share its date
    and score), then per date and ticker, so a hot ticker's day is combined
    map-side rather than gathered in one task.
    """
    per_record = mentions.groupBy(
        F.to_date("event_time").alias("date"), "ticker", "partition", "offset"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("sentiment_score").alias("s"))
    agg = per_record.groupBy("date", "ticker").agg(
        F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("records"), F.sum("s").alias("s")
    )
    return agg.select("date", "ticker", "mentions", "records", (F.col("s") / F.col("mentions")).alias("mean_score"))


def momentum(trend: DataFrame, days: int = 7) -> DataFrame:
    """Each ticker-day's mean score against its mention-weighted mean of the previous ``days`` days.

    The window runs per ticker over the daily series (one row per day with
    mentions, so bounded by the calendar), ranging over the previous ``days``
    calendar days; ``prior_mean`` is null when the ticker had no mentions then.
    """
    day_number = F.datediff(F.col("date"), F.lit("1970-01-01"))
    w = Window.partitionBy("ticker").orderBy(day_number).rangeBetween(-days, -1)
    total = F.col("mean_score") * F.col("mentions")
    prior_n = F.sum("mentions").over(w)
    prior_s = F.sum(total).over(w)
    out = trend.withColumn("prior_mentions", F.coalesce(prior_n, F.lit(0)).cast("bigint")).withColumn(
        "prior_mean", F.try_divide(prior_s, prior_n)
    )
    return out.select(
        "date",
        "ticker",
        "mentions",
        "mean_score",
        "prior_mentions",
        "prior_mean",
        (F.col("mean_score") - F.col("prior_mean")).alias("shift"),
    )


def ticker_sentiment_momentum(spark: SparkSession, base: str) -> DataFrame:
    """Mood shifts: each ticker-day's mean lexicon score against its previous seven days."""
    configure(spark)
    emoji = EmojiMatcher(read_table(spark, base, "emoji_names"))
    rows = enriched(checked_records(read_table(spark, base, "messages")), emoji, read_table(spark, base, "lexicon"))
    return momentum(daily_trend(rows))


def ticker_sentiment_trend(spark: SparkSession, base: str) -> DataFrame:
    """Mood over time: per ticker and calendar day, mentions and mean lexicon score.

    The stored table keys partitions by weekday, so it cannot give a per-date
    series; this report enriches the topic (without writing it) and groups
    the mention rows by UTC date.
    """
    configure(spark)
    emoji = EmojiMatcher(read_table(spark, base, "emoji_names"))
    rows = enriched(checked_records(read_table(spark, base, "messages")), emoji, read_table(spark, base, "lexicon"))
    return daily_trend(rows)
