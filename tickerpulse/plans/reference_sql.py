"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file beside this module is a plain SQL statement over the
tables registered as views under their names. Statements that read the
current mentions or the decoded topic start from a shared prefix of common
table expressions (``_current_mentions.sql``, ``_topic.sql``), added here.
These statements are tests of the Spark jobs, not part of them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
_PREFIXES = {
    "current": "_current_mentions.sql",
    "dec": "_topic.sql",
    "timed": "_topic.sql",
    "posts": "_topic.sql",
    "post_tickers": "_topic.sql",
}


def names() -> list[str]:
    """Queries that have a reference statement."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def statement(name: str) -> str:
    """The full statement for query ``name``, with its shared prefix if it needs one."""
    body = (HERE / f"{name}.sql").read_text()
    words = set(body.replace("(", " ").replace(")", " ").replace(",", " ").split())
    prefix = None
    for table, file in _PREFIXES.items():
        if table in words:
            prefix = file
            break
    if prefix is None:
        return body
    return (HERE / prefix).read_text() + body
