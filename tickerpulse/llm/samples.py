"""A bounded, repeatable sample of labelled texts to train a classifier on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longest text (characters) that is trained on; longer ones are still scored in full.
LONGEST = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, longest: int = LONGEST) -> pa.Table:
    """At most ``per_label`` rows ``(text, label)`` of each of the labels 0 and 1.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``. Rows are chosen by a hash of the id, so reruns agree; other or
    null labels and null texts are passed over.
    """
    short = docs.where(F.length("text") <= longest).select("doc_id", "text")
    order = F.xxhash64(F.col("doc_id").cast("string"), F.lit(1))
    chosen = None
    for label in (0, 1):
        part = labels.where(F.col("label") == label).select("doc_id", "label").orderBy(order, "doc_id").limit(per_label)
        chosen = part if chosen is None else chosen.union(part)
    rows = short.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    return rows.toArrow().sort_by([("doc_id", "ascending")]).select(["text", "label"])
