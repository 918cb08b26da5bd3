"""What sets tickers apart and what links them: keywords and mood correlations."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests import plain
from tests.frames import assert_same_rows
from tickerpulse.operators.latest import TICKER_KEY
from tickerpulse.plans.keywords import keywords, ticker_keywords
from tickerpulse.plans.mood_correlation import mood_correlations, ticker_mood_correlation


def expected_keywords(mentions: pd.DataFrame) -> pd.DataFrame:
    keys = mentions.dropna(subset=["ticker"])[TICKER_KEY].drop_duplicates()
    own, overall, total = defaultdict(Counter), Counter(), Counter()
    for ticker, text in zip(keys["ticker"], keys["cleaned_tweet"], strict=True):
        words = {w.lower() for w in text.split()}
        own[ticker].update(words)
        overall.update(words)
        total[ticker] += 1
    rows = []
    for ticker, counts in own.items():
        scored = []
        for word, n in counts.items():
            share = n / total[ticker]
            score = round(share * math.log(share / (overall[word] / total.total())), 9)
            if score > 0 and word != ticker.lower():
                scored.append((-score, word.encode(), word, n, share))
        rows += [(ticker, i, w, n, share, -s) for i, (s, _, w, n, share) in enumerate(sorted(scored)[:10], 1)]
    return pd.DataFrame(rows, columns=["ticker", "rank", "word", "mentions", "share", "score"])


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_keywords_equal_a_plain_count(spark, request, data):
    base = request.getfixturevalue(data)
    want = expected_keywords(pd.read_parquet(f"{base}/mentions.parquet"))
    assert_same_rows(ticker_keywords(spark, base).toPandas(), want, list(want.columns))
    assert keywords(spark.read.parquet(f"{base}/mentions.parquet").limit(0)).count() == 0


def expected_correlations(moods: dict[str, dict], least: int) -> dict[tuple, tuple]:
    out = {}
    for a in moods:
        for b in moods:
            days = sorted(moods[a].keys() & moods[b].keys())
            if a < b and len(days) >= least:
                x, y = (np.array([moods[t][d] for d in days]) for t in (a, b))
                flat = np.ptp(x) < 1e-12 or np.ptp(y) < 1e-12
                out[a, b] = len(days), None if flat else np.corrcoef(x, y)[0, 1]
    return out


def check(rows: list, want: dict[tuple, tuple]) -> None:
    got = {(r.ticker_a, r.ticker_b): (r.days, r.correlation) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for pair, (days, found) in want.items():
        assert got[pair][0] == days
        assert got[pair][1] == (None if found is None else pytest.approx(found, abs=1e-9))


def test_correlations_equal_pairwise_ones(spark, sf001):
    lexicon = pd.read_parquet(f"{sf001}/lexicon.parquet").set_index("token")["valence"].astype(float).to_dict()
    scores = defaultdict(list)
    for created, text in {plain.decode(v) for v in pd.read_parquet(f"{sf001}/messages.parquet")["value"]}:
        time = plain.event_time(created)
        if time is not None and text is not None:
            s = round(sum(lexicon.get(w.lower(), 0) for w in plain.strip_punctuation(text).split()), 1)
            for ticker in set(plain.cashtags(text)):
                scores[ticker, time.date()].append(s / math.sqrt(s * s + 15))
    moods = defaultdict(dict)
    for (ticker, date), own in scores.items():
        moods[ticker][date] = sum(own) / len(own)
    want = expected_correlations(moods, 30)
    assert len(want) > 10
    check(ticker_mood_correlation(spark, sf001).collect(), want)


@pytest.mark.parametrize("block", [4, 512])
def test_constant_and_gappy_moods(spark, block):
    rng = np.random.default_rng(2)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(20)]
    moods = {f"T{i}": {d: float(rng.normal()) for d in days if rng.random() < 0.7} for i in range(12)}
    moods["FLAT"] = dict.fromkeys(days, 0.1)
    # Constant but for rounding, and constant only where it meets another ticker.
    moods["NEAR"] = {d: 0.1 + 1e-17 * i for i, d in enumerate(days)}
    moods["HALF"] = {d: 0.5 if i < 10 else float(i) for i, d in enumerate(days)}
    moods["EARLY"] = {d: float(i % 3) for i, d in enumerate(days[:10])}
    rows = [(t, d, m) for t, own in moods.items() for d, m in own.items()]
    found = mood_correlations(spark.createDataFrame(rows, "ticker string, date date, mood double"), 8, block).collect()
    check(found, expected_correlations(moods, 8))
