"""Block and allow lists for page addresses, matched by hashed expressions.

A rule is a host, a path and a verdict. It covers its host and all subdomains,
for paths that start with the rule's path. Each address is expanded into the
host suffixes and path prefixes that could equal a rule, the expressions meet
the rules in an equi-join on a short prefix of their digests, and the full
digests confirm the match. The longest rule decides; of two equally long ones,
the blocking one. Both sides may be tables of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators.sizing import broadcast_if_small
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table

#: Host, path and verdict of the default rules.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Verdict on addresses that no rule covers.
OTHERWISE = "allow"
#: Hexadecimal digits of the digest that the join compares.
PREFIX = 8


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of an address; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    raw = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(raw) + 1), r"^[^?#]*", 0)
    return F.coalesce(lower_ascii(raw), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = OTHERWISE) -> DataFrame:
    """``pages`` plus ``host``, ``path``, the deciding ``rule`` (null without one) and the ``verdict``.

    Null addresses and those without ``://`` have an empty host and path and get
    the verdict ``otherwise``. Repeated addresses are matched once. Existing
    columns with the names of the new ones are replaced. Rules with a null field
    are ignored.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    known = rules.select(lower_ascii(F.col("host")).alias("h"), F.col("path").alias("p"), "verdict").dropna()
    shapes = known.select(F.size(F.split("h", r"\.")).alias("labels"), F.length("p").alias("chars")).distinct().collect()
    rule = F.concat("h", "p")
    known = known.select(
        rule.alias("rule"), "verdict", F.sha2(rule, 256).alias("digest")
    ).withColumn("short", F.substring("digest", 1, PREFIX))

    host, path = host_and_path(F.col("__url"))
    urls = pages.select(F.col(f"`{url}`").alias("__url")).where(F.col("__url").isNotNull()).distinct()
    parts = urls.select("__url", host.alias("h"), path.alias("p"))
    expressions = [
        F.concat(F.substring_index("h", ".", -s["labels"]), F.substring("p", 1, s["chars"])) for s in shapes
    ]
    tried = parts.select(
        "__url", F.explode(F.array_distinct(F.array(*expressions)) if shapes else F.array().cast("array<string>")).alias("e")
    ).select("__url", F.sha2("e", 256).alias("full"))
    met = tried.withColumn("short", F.substring("full", 1, PREFIX)).join(broadcast_if_small(known), "short")
    best = met.where(F.col("full") == F.col("digest")).groupBy("__url").agg(
        F.max(F.struct(F.length("rule").alias("size"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")).alias("best")
    )
    host, path = host_and_path(F.col(f"`{url}`"))
    return pages.join(best, F.col(f"`{url}`") == F.col("__url"), "left").select(
        *[F.col(f"`{c}`") for c in pages.columns],
        host.alias("host"),
        path.alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per page: host, path, the rule that decides and its verdict."""
    configure(spark)
    pages = read_table(spark, base, "pages").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).drop("url")
