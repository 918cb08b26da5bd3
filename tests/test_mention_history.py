"""Dates, past dashboards, forecasts and recovery of stored mentions."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from tests.frames import assert_same_rows
from tickerpulse.plans import board_history, calendar_dates, mood_forecast
from tickerpulse.sources.mention_store import MENTION_SCHEMA


def utc(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def mention(written: dt.datetime, ticker="AA", score=0.5, second=7, text="up", month=1, day=1, hour=9):
    """A stored mention made up for the tests; by default of a Monday in January 2024, 09:00:07."""
    return (2024, month, day, hour, 0, second, ticker, score, text, f"{text} ${ticker}", written)


def test_dates_follow_the_first_write(spark, scratch_dir):
    rows = [
        mention(utc(2024, 1, 9)), mention(utc(2024, 1, 30), score=0.7),  # written again three weeks later
        mention(utc(2024, 1, 8, 9, 0, 7), "BB"),  # written in the very second of the post
        mention(utc(2024, 1, 8, 9, 0, 6), "CC"),
        mention(utc(2025, 1, 1), "DD"),
        mention(utc(2024, 1, 1), "EE"),  # before any Monday at nine
        mention(utc(2024, 1, 9), "FF", second=60),
        mention(utc(2024, 1, 9), "GG", day=8),
        mention(utc(2024, 1, 9), "HH", month=13),
        mention(utc(2024, 1, 9), None),
    ]
    path = f"{scratch_dir}/dated-{uuid.uuid4().hex}"
    calendar_dates.write_by_date(spark.createDataFrame(rows, MENTION_SCHEMA), path)
    got = {r.ticker: (r.post_date.day, r.candidates, round(r.sentiment_score, 3)) for r in calendar_dates.read_dates(spark, path).collect()}
    assert got == {"AA": (8, 2, 0.7), "BB": (8, 2, 0.5), "CC": (1, 1, 0.5), "DD": (29, 5, 0.5), None: (8, 2, 0.5)}
    one_day = calendar_dates.read_dates(spark, path, dt.date(2024, 1, 8))
    assert {r.ticker for r in one_day.collect()} == {"AA", "BB", None}
    assert all("post_date=2024-01-08" in r[0] for r in one_day.select(F.input_file_name()).collect())
    apart = spark.read.parquet(path).where("outcome <> 'dated'")
    assert {r.ticker: r.outcome for r in apart.collect()} == {"EE": "early", "FF": "impossible", "GG": "impossible", "HH": "impossible"}


def test_past_dashboards_ignore_later_writes(spark):
    rows = [
        mention(utc(2024, 1, 8, 10), score=0.9),
        mention(utc(2024, 1, 8, 12, 30), score=-0.9),
        mention(utc(2024, 1, 10), "BB"),
        mention(utc(2024, 1, 29, 23), "CC"),
        mention(utc(2024, 1, 8, 10), None),
    ]
    boards = board_history.history(spark.createDataFrame(rows, MENTION_SCHEMA)).collect()
    first = [(r.as_of.replace(tzinfo=None), r.sentiment) for r in sorted(boards) if r.ticker == "AA"]
    assert [(t.day, t.hour, s) for t, s in first[:4]] == [(8, 11, "positive"), (8, 12, "positive"), (8, 13, "negative"), (8, 14, "negative")]
    assert len(first) == 13 + 3 * 24
    # Written on a Wednesday, seen from the next Monday on; written in the month's last hour, never seen.
    assert min(r.as_of for r in boards if r.ticker == "BB") == dt.datetime(2024, 1, 15)
    assert {r.ticker for r in boards} == {"AA", "BB"}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_forecasts_beat_simple_guesses_without_looking_ahead(spark, request, data):
    mentions = spark.read.parquet(f"{request.getfixturevalue(data)}/mentions.parquet")
    got = mood_forecast.forecasts(mentions).toPandas()
    assert got["forecast"].between(-1, 1).all() and not got.duplicated(["date", "ticker"]).any()

    daily = mood_forecast.daily_sums(mentions).toPandas()
    cases, errors = 0, {"forecast": 0.0, "latest": 0.0, "overall": 0.0}
    for date, rows in got.groupby("date"):
        past, today = daily[daily["date"] < date], daily[daily["date"] == date].set_index("ticker")
        assert set(rows["ticker"]) == set(past["ticker"])
        latest = past.sort_values("date").groupby("ticker").last()
        for r in rows.itertuples():
            assert r.mentions == (today["n"][r.ticker] if r.ticker in today.index else 0)
            if r.mentions:
                mood = today["s"][r.ticker] / r.mentions
                assert r.mood == pytest.approx(mood)
                guesses = {"forecast": r.forecast, "latest": latest["s"][r.ticker] / latest["n"][r.ticker], "overall": past["s"].sum() / past["n"].sum()}
                cases += 1
                for name, guess in guesses.items():
                    errors[name] += (guess - mood) ** 2
    assert cases > 1000 and errors["forecast"] < 0.9 * min(errors["latest"], errors["overall"])

    cut = dt.date(2024, 3, 1)
    known = mood_forecast.forecasts(mentions.where(F.col("write_time") < F.lit(cut).cast("timestamp"))).toPandas()
    until = ["date", "ticker", "forecast"]
    assert_same_rows(known[known["date"] <= cut], got[got["date"] <= cut], until)


def test_forecast_of_a_few_mentions(spark):
    rows = [mention(utc(2024, 2, 3)), mention(utc(2024, 2, 5), "BB", None), mention(utc(2024, 2, 5), None)]
    got = mood_forecast.forecasts(spark.createDataFrame(rows, MENTION_SCHEMA), last=dt.date(2024, 2, 6)).collect()
    assert [(r.date.day, r.ticker, r.mentions, r.mood, r.forecast) for r in sorted(got)] == [(d, "AA", 0, None, 0.5) for d in (4, 5, 6)]
    assert mood_forecast.forecasts(spark.createDataFrame([], MENTION_SCHEMA)).count() == 0
