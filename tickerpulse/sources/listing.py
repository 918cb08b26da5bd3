"""The company listing as exchanges ship it: a headed, quoted CSV.

Read with an explicit schema (no inference), header on. Symbols stay strings
exactly as written -- the symbol ``NA`` is not a null marker, and suffixed
symbols (``ABC.W``, ``ABC^X``, ``ABC/WS``) are kept. Prices and caps arrive as
text (``$1,234.56``, ``-1.234%``, ``NaN``) and are typed here: an empty or
``NaN`` cap becomes null, and such rows can be reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: CSV header names, in file order, read as text and typed afterwards.
CSV_COLUMNS = [
    ("Symbol", "symbol"),
    ("Name", "company_name"),
    ("Last Sale", "last_sale"),
    ("Net Change", "net_change"),
    ("% Change", "pct_change"),
    ("Market Cap", "market_cap"),
    ("Country", "country"),
    ("IPO Year", "ipo_year"),
    ("Volume", "volume"),
    ("Sector", "sector"),
    ("Industry", "industry"),
]
CSV_SCHEMA = T.StructType([T.StructField(h, T.StringType()) for h, _ in CSV_COLUMNS])

LISTING_TYPES = {
    "symbol": "string",
    "company_name": "string",
    "last_sale": "double",
    "net_change": "double",
    "pct_change": "double",
    "market_cap": "double",
    "country": "string",
    "ipo_year": "int",
    "volume": "bigint",
    "sector": "string",
    "industry": "string",
}


def _empty_to_null(c: F.Column) -> F.Column:
    return F.when(c != "", c)


def typed_listing(raw: DataFrame) -> DataFrame:
    """Type the text columns of a listing read with :data:`CSV_SCHEMA`."""
    def num(name: str, drop: str | None, to: str) -> F.Column:
        cleaned = F.trim(F.col(name))
        if drop:
            cleaned = F.regexp_replace(cleaned, drop, "")
        return F.when(F.lower(cleaned) == "nan", F.lit(None).cast(to)).otherwise(cleaned.try_cast(to))

    return raw.select(
        F.col("Symbol").alias("symbol"),
        _empty_to_null(F.col("Name")).alias("company_name"),
        num("Last Sale", r"[$,]", "double").alias("last_sale"),
        num("Net Change", r",", "double").alias("net_change"),
        num("% Change", r"%", "double").alias("pct_change"),
        num("Market Cap", r",", "double").alias("market_cap"),
        _empty_to_null(F.col("Country")).alias("country"),
        num("IPO Year", None, "int").alias("ipo_year"),
        num("Volume", r",", "bigint").alias("volume"),
        _empty_to_null(F.col("Sector")).alias("sector"),
        _empty_to_null(F.col("Industry")).alias("industry"),
    )


def read_listing_text(spark: SparkSession, path: str) -> DataFrame:
    """The CSV's columns as text; quoted names may hold commas, doubled quotes and line breaks."""
    return (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a listing CSV (header on, explicit schema) into typed columns."""
    return typed_listing(read_listing_text(spark, path))


def cap_problems(raw: DataFrame) -> DataFrame:
    """Rows of a CSV-read listing whose ``Market Cap`` is missing or not a number."""
    cap = F.trim(F.col("Market Cap"))
    reason = (
        F.when(F.col("Market Cap").isNull() | (cap == ""), F.lit("missing"))
        .when(F.lower(cap) == "nan", F.lit("not_a_number"))
        .when(F.regexp_replace(cap, ",", "").try_cast("double").isNull(), F.lit("not_a_number"))
    )
    return raw.select(F.col("Symbol").alias("symbol"), F.col("Market Cap").alias("market_cap"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def read_listing_report(spark: SparkSession, path: str) -> DataFrame:
    """The cap report of the listing CSV at ``path``."""
    return cap_problems(read_listing_text(spark, path))


def load_listing(spark: SparkSession, csv_path: str, report_path: str) -> DataFrame:
    """Read the listing CSV and write the report of rows with a missing or non-numeric cap.

    The report (``symbol, market_cap, reason``) goes to ``report_path`` as
    Parquet; the typed listing is returned.
    """
    read_listing_report(spark, csv_path).write.mode("errorifexists").parquet(report_path)
    return read_listing_csv(spark, csv_path)
