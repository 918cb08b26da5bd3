"""The post topic: records as a message broker delivers them.

A record has the broker's columns ``partition, offset, timestamp,
timestamp_type, topic, key, value``; ``value`` holds UTF-8 JSON with the
post's ``created_at`` and ``text``. The same reader serves batch jobs (a table
of captured records) and streams (a Kafka subscription, or files of records
arriving in a folder).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.operators.once import with_columns_once

#: Schema of captured topic records (the Kafka source schema, snake-cased).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Open the topic as a stream with :data:`RECORD_SCHEMA` columns.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``, ...) the
    Kafka source is used and its ``timestampType`` column renamed; this path
    needs the Kafka connector on the classpath. Otherwise ``path`` is a folder
    (or file) of captured records in Parquet, read as a file stream.
    """
    if kafka_options:
        raw = spark.readStream.format("kafka").options(**kafka_options).load()
        return raw.select(
            "partition",
            "offset",
            "timestamp",
            F.col("timestampType").alias("timestamp_type"),
            "topic",
            "key",
            "value",
        )
    if path is None:
        raise ValueError("give a records path or kafka_options")
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def json_object(value: Column, fields: str) -> Column:
    """``value`` parsed as one JSON object with the given ``fields``; null for anything else.

    The JSON parser alone would also take single quotes, an object followed by
    other text, and values that are no objects. As the only element of a strict
    array, exactly one well-formed object is left.
    """
    parsed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<struct<{fields}>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def string_field(field: Column) -> Column:
    """A field parsed as ``variant`` if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def decode(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``created_at`` and ``text`` parsed from the JSON message value.

    Values that are not a JSON object (broken, cut off) give null for both; a
    field that is missing or not a string is null; other keys are ignored;
    escapes are decoded. The value is parsed once per row (generators keep later
    filters and projections from re-parsing it, see
    :mod:`tickerpulse.operators.once`).
    """
    post = json_object(F.col(value).cast("string"), "created_at:variant,text:variant")
    parsed = records.select(*records.columns, F.inline(F.array(post)).alias("_created", "_text"))
    fields = with_columns_once(
        parsed, {"created_at": string_field(F.col("_created")), "text": string_field(F.col("_text"))}
    )
    return fields.drop("_created", "_text")


def is_json_object(value: str = "value") -> Column:
    """True when the value is exactly one JSON object (``{}`` included)."""
    return json_object(F.col(value).cast("string"), "text:variant").isNotNull()
