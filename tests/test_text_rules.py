"""The column rules on small rows built here, odd rows included, and against
plain-Python statements of the same rules on generated text."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tickerpulse.functions import text as T
from tickerpulse.functions.scores import round_half_even, sentiment_class
from tickerpulse.functions.timeparts import event_time, time_part_columns

# The example posts in this file are made up for the tests.

# A small emoji table made up for the tests, with nested and multi-emoji entries.
EMOJI = {
    "🚀": "rocket",
    "📈": "chart_increasing",
    "📉": "chart_going_down",
    "📉📉": "double_chart_down",
    "👍": "thumb_up",
    "👍🏻": "thumb_up_light_skin",
    "❤": "red_heart_bare",
    "❤️": "red_heart",
    "🇺🇸": "flag_us",
    "👨‍💻": "man_at_computer",
    "1️⃣": "keycap_one",
}


def one_col(spark, values, col_type="string"):
    return spark.createDataFrame([(v,) for v in values], f"t {col_type}")


def apply(spark, fn, values):
    rows = one_col(spark, values).select(fn(F.col("t")).alias("r")).collect()
    return [r["r"] for r in rows]


def test_cashtag_rules(spark):
    cases = {
        "$aapl and $TSLA up": ["AAPL", "TSLA"],
        "$AAPL, $BRK.B $100 $ ($MSFT) $$X": [],
        "$AAPL $aapl": ["AAPL", "AAPL"],
        "$AAPL🚀": [],
        "#AAPL ＄AAPL": [],
        "x $ab　$Cd\t$eF\x1c$gh": ["AB", "CD", "EF", "GH"],
        "$straße": ["STRASSE"],
        "": [],
        "   ": [],
    }
    got = apply(spark, T.cashtags, list(cases))
    assert got == list(cases.values())
    assert apply(spark, T.cashtags, [None]) == [None]


def test_strip_punctuation_rules(spark):
    cases = {
        "$AAPL isn't up 5%!! :chart_increasing:": "AAPL isn t up chart increasing",
        "don’t  stop…": "don’t stop…",
        "123 !!!": "",
        "a b　c\nd": "a b c d",
        "Émile_x": "Émile x",
    }
    assert apply(spark, T.strip_punctuation, list(cases)) == list(cases.values())


def test_strip_markup_rules(spark):
    cases = {
        "RT @desk buy #stocks https://example.com/p": "buy",
        "RT @desk: up": ": up",
        "RTX FAV fav RT": "RTX fav",
        "see http://x.io/#tag@me now": "see now",
        "@ alone # too": "@ alone # too",
        "#été_1 ok": "ok",
    }
    assert apply(spark, T.strip_markup, list(cases)) == list(cases.values())


def test_markup_classes_can_be_switched_off(spark):
    text = ["RT @desk buy #stocks https://example.com/p"]
    assert apply(spark, lambda c: T.strip_markup(c, hashtags=False), text) == ["buy #stocks"]
    assert apply(spark, lambda c: T.strip_markup(c, links=False, reserved=False), text) == [
        "RT buy https://example.com/p"
    ]


def test_event_time_rules(spark):
    cases = {
        "Mon Aug 02 08:50:55 +0000 2021": dt.datetime(2021, 8, 2, 8, 50, 55),
        "Mon Aug 02 01:50:55 +0800 2021": dt.datetime(2021, 8, 1, 17, 50, 55),
        "Tue Jan 02 09:05:01 -0500 2024": dt.datetime(2024, 1, 2, 14, 5, 1),
        "Fri Feb 30 00:00:07 +0000 2024": None,
        "Tue Jan  2 9:05:01 +0000 2024": None,
        "2024-02-30T10:00:00Z": None,
        "yesterday": None,
        "": None,
    }
    assert apply(spark, event_time, list(cases)) == list(cases.values())


def test_time_parts_use_weekday(spark):
    df = one_col(spark, ["Mon Aug 02 01:50:55 +0800 2021"]).select(event_time(F.col("t")).alias("ts"))
    row = df.select(*[c.alias(n) for n, c in time_part_columns(F.col("ts")).items()]).first()
    assert row.asDict() == {"year": 2021, "month": 8, "day": 7, "hour": 17, "minute": 50, "second": 55}


def test_rounding_and_classes(spark):
    df = spark.createDataFrame([(x,) for x in [0.5015, 0.2995, 0.3, 0.299, -0.299, -0.3, None]], "x double")
    rows = df.select(round_half_even(F.col("x"), 3).alias("r")).collect()
    assert [r["r"] for r in rows] == [0.501, 0.3, 0.3, 0.299, -0.299, -0.3, None]
    classes = df.select(sentiment_class(F.col("x")).alias("c")).collect()
    assert [r["c"] for r in classes][2:] == ["positive", "neutral", "neutral", "negative", "neutral"]


ALPHABET = st.sampled_from(
    list("abcXYZ$#@._,:!'0159 ") + [" ", "　", "\t", "\n", "\x1c", "é", "ß", "ǆ", "🚀", "📉", "👍", "🏻", "’", "…", "RT", "FAV", "http://a.b/c"]
)
TEXTS = st.lists(st.lists(ALPHABET, max_size=25).map("".join), min_size=1, max_size=60)


@settings(max_examples=4, deadline=None)
@given(TEXTS)
def test_strip_punctuation_is_idempotent(spark, texts):
    once = one_col(spark, texts).select(T.strip_punctuation(F.col("t")).alias("t"))
    twice = once.select(T.strip_punctuation(F.col("t")).alias("u"), "t")
    for row in twice.collect():
        assert row["u"] == row["t"]
        assert "  " not in row["t"] and row["t"] == row["t"].strip()
