"""Small document tables with every kind of awkward row, made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, key string"


def documents(spark: SparkSession, texts: dict[int | None, str | None], repeat: int = 1) -> DataFrame:
    """Documents with the given texts, null or clashing side columns, each row ``repeat`` times."""
    rows = [
        (i, t, None if i is None or i % 3 == 0 else "en", None if i is None or i % 4 == 0 else f"s{i % 4}", len(t or ""), "own", "own", None)
        for i, t in texts.items()
    ]
    return spark.createDataFrame(rows * repeat, SCHEMA)


def awkward() -> dict[int | None, str | None]:
    return {
        1: None,
        2: "",
        3: " \t\n ",
        4: "word",
        5: "a b c",
        6: "x" * 2_500_000,
        7: "many words in one text " * 40_000,
        8: "Ünïcödé 日本語 🚀 text.\u0000 End",
        9: "12 34 . ! ?",
        None: "no id at all",
    }
