"""The enrichment as a checkpointed stream.

Each micro-batch of topic records goes through exactly the batch enrichment
(:func:`tickerpulse.plans.enrich.enrich_table`) and is written to the mention
store and the quarantine table under its micro-batch id. A batch replayed after
a failure carries the same id and overwrites its own folders, and a restart
resumes from the checkpoint, so the store ends up holding the batch
enrichment's rows, none twice. Records may arrive in any order and any time late: the stream
keeps no state that could drop them. Replayed captures of a record are folded
within their batch, and across batches when the store is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.operators.emoji_match import EmojiMatcher
from tickerpulse.plans.enrich import enrich_table, read_enriched
from tickerpulse.session import configure, run_folder
from tickerpulse.sources.tables import read_table, table_stream_path
from tickerpulse.sources.topic import read_topic_stream
from tickerpulse.streaming.runner import drain, foreach_batch

def start(
    records: DataFrame,
    emoji: EmojiMatcher,
    lexicon: DataFrame,
    store_path: str,
    quarantine_path: str,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start enriching the streaming ``records`` into the store."""

    def write(batch: DataFrame, batch_id: int) -> None:
        enrich_table(batch, emoji, lexicon, store_path, quarantine_path, batch_id, keep_checked=True)

    return foreach_batch(records, write, checkpoint, processing_time=processing_time)


def stream_enrich_messages(spark: SparkSession, base: str) -> DataFrame:
    """Stream the whole topic table through the enrichment; return the stored mentions."""
    configure(spark)
    root = run_folder(spark, "stream_enrich")
    emoji = EmojiMatcher(read_table(spark, base, "emoji_names"))
    lexicon = read_table(spark, base, "lexicon")
    records = read_topic_stream(spark, table_stream_path(base, "messages"))
    query = start(
        records, emoji, lexicon, f"{root}/mentions", f"{root}/quarantine", f"{root}/checkpoint"
    )
    drain(query)
    return read_enriched(spark, f"{root}/mentions")
