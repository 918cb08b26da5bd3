"""Inputs that a lenient parser would misread, and tables that hold nothing."""

from __future__ import annotations

import os
import uuid

import pytest

from tickerpulse.plans import leaderboard, topic_quality
from tickerpulse.sources.listing import read_listing_csv, read_listing_report
from tickerpulse.sources.topic import decode, is_json_object

# Message values made up for the test, with their text and whether they are one JSON object.
VALUES = {
    '{"text":"ok","created_at":"now"}': ("ok", True),
    ' {"text":"\\ud83d\\ude00"} ': ("\U0001f600", True),
    '{"text":5}': (None, True),
    '{"text":{"a":"b"}}': (None, True),
    '{"text":null}': (None, True),
    "{}": (None, True),
    "{'text':'a'}": (None, False),
    '{"text":"ok"} trailing': (None, False),
    '{"text":"a"},{"text":"b"}': (None, False),
    '[{"text":"a"}]': (None, False),
    "[]": (None, False),
    "null": (None, False),
    '"text"': (None, False),
    "{bad": (None, False),
    "": (None, False),
}


def test_only_json_objects_and_strings_count(spark):
    rows = spark.createDataFrame([(v,) for v in VALUES], "value string")
    got = {r["value"]: (r["text"], r["good"]) for r in decode(rows).withColumn("good", is_json_object()).collect()}
    assert got == VALUES


def test_listing_names_with_quotes_commas_and_line_breaks(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"listing-{uuid.uuid4().hex}")
    os.makedirs(folder)
    with open(f"{folder}/listing.csv", "w", encoding="utf-8") as file:
        file.write("Symbol,Name,Last Sale,Net Change,% Change,Market Cap,Country,IPO Year,Volume,Sector,Industry\n")
        file.write('AA,"The ""Best"", Inc.",$1.50,0.1,1%,1000,Peru,2001,5,Tech,Chips\n')
        file.write('NA,"Two\nLines",$2.50,0.1,1%,,Peru,2001,5,Tech,Chips\n')
    rows = {r["symbol"]: r for r in read_listing_csv(spark, folder).collect()}
    assert {s: (r["company_name"], r["last_sale"], r["industry"]) for s, r in rows.items()} == {
        "AA": ('The "Best", Inc.', 1.5, "Chips"),
        "NA": ("Two\nLines", 2.5, "Chips"),
    }
    assert [r["symbol"] for r in read_listing_report(spark, folder).collect()] == ["NA"]


@pytest.fixture
def base(spark, sf0001, scratch_dir):
    """A topic without a bad record and an empty mention table."""
    folder = os.path.join(scratch_dir, f"tables-{uuid.uuid4().hex}")
    topic = spark.read.parquet(f"{sf0001}/messages.parquet")
    bad = topic_quality.rejects(topic).select("partition", "offset")
    topic.join(bad, ["partition", "offset"], "left_anti").write.parquet(f"{folder}/messages.parquet")
    spark.read.parquet(f"{sf0001}/mentions.parquet").limit(0).write.parquet(f"{folder}/mentions.parquet")
    return folder


def test_jobs_with_nothing_to_write(spark, base):
    assert topic_quality.quarantine_bad_messages(spark, base).count() == 0
    assert leaderboard.leaderboard_backfill(spark, base).count() == 0
