"""Topic jobs without a SQL statement, checked against plain-Python versions
computed over the whole table."""

from __future__ import annotations

import collections
import json
import math

import pandas as pd
import pytest

from tests import plain as ref
from tickerpulse.plans import graph, sketches, topic_quality, topic_records, topic_reports, watchlist


def _records(base: str) -> pd.DataFrame:
    m = pd.read_parquet(f"{base}/messages.parquet")
    m = m.drop_duplicates(["partition", "offset"]).reset_index(drop=True)
    decoded = [ref.decode(v) for v in m["value"]]
    m["created_at"] = [d[0] for d in decoded]
    m["text"] = [d[1] for d in decoded]
    m["event_time"] = [ref.event_time(c) for c in m["created_at"]]
    m["tickers"] = [ref.cashtags(t) for t in m["text"]]
    return m


def _posts(base: str) -> pd.DataFrame:
    r = _records(base)
    r = r[r["text"].notna() & r["event_time"].notna()]
    return r.drop_duplicates(["created_at", "text"]).reset_index(drop=True)


def _emoji(base: str) -> dict[str, str]:
    e = pd.read_parquet(f"{base}/emoji_names.parquet")
    return dict(zip(e["emoji"], e["name"]))


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_cleaning_steps_match_plain_python(spark, base):
    r = _records(base)
    r = r[r["text"].notna()]
    table = _emoji(base)
    want_emoji = {(p, o): ref.emoji_replace(t, table) for p, o, t in zip(r["partition"], r["offset"], r["text"])}
    want_markup = {(p, o): ref.strip_markup(t) for p, o, t in zip(r["partition"], r["offset"], r["text"])}
    want_clean = {(p, o): ref.clean(t, table) for p, o, t in zip(r["partition"], r["offset"], r["text"])}
    got_emoji = {(x.partition, x.offset): x.cleaned for x in topic_records.emoji_to_text(spark, base).collect()}
    got_markup = {(x.partition, x.offset): x.stripped for x in topic_records.strip_markup_job(spark, base).collect()}
    got_clean = {(x.partition, x.offset): x.cleaned_tweet for x in topic_records.clean_post_text(spark, base).collect()}
    assert got_emoji == want_emoji
    assert got_markup == want_markup
    assert got_clean == want_clean


def test_malformed_cashtags(spark, base):
    r = _records(base)
    occ, recs = collections.Counter(), collections.Counter()
    for t in r["text"].dropna():
        bad = [w for w in t.split() if any(a == "$" and b.isalpha() for a, b in zip(w, w[1:]))]
        bad = [w for w in bad if not (w.startswith("$") and w[1:].isalpha())]
        occ.update(bad)
        recs.update(set(bad))
    got = {x.token: (x.occurrences, x.records) for x in topic_records.malformed_cashtags_job(spark, base).collect()}
    assert got == {k: (occ[k], recs[k]) for k in occ}


def test_encode_round_trip(spark, base):
    rows = topic_records.encode_messages(spark, base).collect()
    r = _records(base)
    assert len(rows) == int((r["text"].notna() | r["created_at"].notna()).sum())
    for x in rows:
        assert x.key is None
        obj = json.loads(bytes(x.value).decode("utf-8"))
        assert set(obj) == {k for k in ("created_at", "text") if getattr(x, k) is not None}
        assert obj.get("created_at") == x.created_at and obj.get("text") == x.text


def test_hashtag_counts(spark, base):
    p = _posts(base)
    want = collections.Counter()
    for t, et in zip(p["text"], p["event_time"]):
        for h in set(ref.hashtags(t)):
            want[(et.date(), h)] += 1
    got = {(x.date, x.hashtag): x.posts for x in topic_reports.hashtag_counts(spark, base).collect()}
    assert got == dict(want)


def test_emoji_usage_by_ticker(spark, base):
    p = _posts(base)
    table = _emoji(base)
    posts, occ = collections.Counter(), collections.Counter()
    for t, tags in zip(p["text"], p["tickers"]):
        names = collections.Counter(table[e] for e in ref.emoji_matches(t, table))
        for tk in set(tags):
            for n, c in names.items():
                posts[(tk, n)] += 1
                occ[(tk, n)] += c
    got = {(x.ticker, x.name): (x.posts, x.occurrences) for x in topic_reports.emoji_usage_by_ticker(spark, base).collect()}
    assert got == {k: (posts[k], occ[k]) for k in posts}


def _daily(p: pd.DataFrame) -> dict:
    c = collections.Counter()
    for et, tags in zip(p["event_time"], p["tickers"]):
        for tk in set(tags):
            c[(et.date(), tk)] += 1
    return c


def test_rank_changes_daily(spark, base):
    daily = _daily(_posts(base))
    by_day = collections.defaultdict(list)
    for (d, tk), n in daily.items():
        by_day[d].append((-n, tk))
    ranks = {}
    for d, items in by_day.items():
        for i, (_, tk) in enumerate(sorted(items), start=1):
            ranks[(d, tk)] = i
    import datetime as dt

    want = {}
    for (d, tk), rank in ranks.items():
        if rank <= 10:
            prev = ranks.get((d - dt.timedelta(days=1), tk))
            want[(d, tk)] = (rank, daily[(d, tk)], prev, None if prev is None else prev - rank)
    got = {
        (x.date, x.ticker): (x.rank, x.posts, x.prev_rank, x.change)
        for x in topic_reports.rank_changes_daily(spark, base).collect()
    }
    assert got == want


def test_mention_spikes(spark, sf001):
    import os

    base = os.path.join(os.path.dirname(sf001), "sf0.1")
    p = _posts(base)
    hourly = collections.Counter()
    for et, tags in zip(p["event_time"], p["tickers"]):
        h = et.replace(minute=0, second=0, microsecond=0)
        for tk in set(tags):
            hourly[(tk, h)] += 1
    import datetime as dt

    want = {}
    for (tk, h), c in hourly.items():
        base_sum = sum(hourly.get((tk, h - dt.timedelta(hours=i)), 0) for i in range(1, 25))
        baseline = base_sum / 24
        if c >= 10 and c >= 3 * baseline:
            want[(tk, h)] = (c, baseline)
    got = {(x.ticker, x.hour_start): (x.posts, x.baseline) for x in topic_reports.mention_spikes(spark, base).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1])


def test_co_mention_components(spark, base):
    p = _posts(base)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for tags in p["tickers"]:
        ts = sorted(set(tags))
        if len(ts) < 2:
            continue
        for t in ts:
            parent.setdefault(t, t)
        for t in ts[1:]:
            a, b = find(ts[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for t in parent:
        groups[find(t)].append(t)
    want = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for t in members:
            want[t] = (smallest, len(members))
    got = {x.ticker: (x.component, x.size) for x in graph.co_mention_components(spark, base).collect()}
    assert got == want


def test_ingest_lag_stats(spark, base):
    r = _records(base)
    r = r[r["event_time"].notna()]
    per_day = collections.defaultdict(list)
    for bt, et in zip(r["timestamp"], r["event_time"]):
        b = bt.tz_convert("UTC").tz_localize(None).to_pydatetime()
        lag = (b - et).total_seconds()
        per_day[b.date()].append(lag)
    got = {x.date: x for x in topic_quality.ingest_lag_stats(spark, base).collect()}
    assert set(got) == set(per_day)
    for d, lags in per_day.items():
        s = sorted(lags)
        n = len(s)
        g = got[d]
        assert g.records == n
        assert math.isclose(g.p50, s[max(math.ceil(0.5 * n), 1) - 1], abs_tol=1e-6)
        assert math.isclose(g.p99, s[max(math.ceil(0.99 * n), 1) - 1], abs_tol=1e-6)
        assert math.isclose(g.max_lag, s[-1], abs_tol=1e-6)
        assert g.late == sum(1 for x in s if x > 3600) and g.negative == sum(1 for x in s if x < 0)


def test_sketches_within_bounds(spark, base):
    p = _posts(base)
    pairs = collections.Counter()
    per_day_posts, per_day_tickers = collections.Counter(), collections.defaultdict(set)
    for et, tags in zip(p["event_time"], p["tickers"]):
        for tk in set(tags):
            pairs[tk] += 1
        if tags:
            per_day_posts[et.date()] += 1
            per_day_tickers[et.date()].update(tags)
    n_pairs = sum(pairs.values())
    top = sketches.approx_top_tickers(spark, base).collect()
    tenth = sorted(pairs.values(), reverse=True)[min(9, len(pairs) - 1)]
    for row in top:
        assert abs(row.posts - pairs[row.ticker]) <= 0.001 * n_pairs
    listed = {row.ticker for row in top}
    assert all(t in listed for t, c in pairs.items() if c > tenth + 0.002 * n_pairs)
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    for row in sketches.approx_distinct_tickers_per_day(spark, base).collect():
        exact = len(per_day_tickers[row.date])
        assert row.posts == per_day_posts[row.date]
        assert row.tickers == exact if exact <= 100 else abs(row.tickers - exact) <= 0.05 * exact


def test_untracked_tickers_in_tracked_posts(spark, sf001):
    import os

    base = os.path.join(os.path.dirname(sf001), "sf0.1")
    listing = pd.read_parquet(f"{base}/listing.parquet")
    valid = listing[listing["market_cap"].notna()]
    wl = set(
        s for s, _ in sorted(zip(valid["symbol"], valid["market_cap"]), key=lambda x: (-x[1], x[0].encode()))[:250]
    )
    listed = set(listing["symbol"])
    want = collections.Counter()
    for tags in _posts(base)["tickers"]:
        if set(tags) & wl:
            for t in set(tags) - wl:
                want[t] += 1
    got = {x.ticker: (x.posts, x.on_listing) for x in watchlist.untracked_tickers_in_tracked_posts(spark, base).collect()}
    assert got == {t: (n, t in listed) for t, n in want.items()}
    assert got, "sf0.1 has riders"


@pytest.mark.parametrize("folder", ["sf001", "sf0.1"])
def test_sector_rank_changes(spark, sf001, folder):
    import datetime as dt
    import os

    from tickerpulse.plans import sectors

    base = sf001 if folder == "sf001" else os.path.join(os.path.dirname(sf001), folder)
    listing = pd.read_parquet(f"{base}/listing.parquet")
    sector_of = {s: (None if pd.isna(x) else x) for s, x in zip(listing["symbol"], listing["sector"])}
    per_sector, per_day = collections.Counter(), collections.Counter()
    for et, tags in zip(_posts(base)["event_time"], _posts(base)["tickers"]):
        secs = {sector_of[t] for t in set(tags) if t in sector_of}
        if secs:
            per_day[et.date()] += 1
        for sec in secs:
            per_sector[(et.date(), sec)] += 1
    ranks = {}
    by_day = collections.defaultdict(list)
    for (d, sec), n in per_sector.items():
        by_day[d].append((-n, (sec is not None, sec or ""), sec))
    for d, items in by_day.items():
        for i, (_, _, sec) in enumerate(sorted(items), start=1):
            ranks[(d, sec)] = i
    want = {}
    for (d, sec), n in per_sector.items():
        prev = ranks.get((d - dt.timedelta(days=1), sec))
        want[(d, sec)] = (ranks[(d, sec)], n, per_day[d], prev, None if prev is None else prev - ranks[(d, sec)])
    rows = sectors.sector_rank_changes(spark, base).collect()
    got = {(r.date, r.sector): (r["rank"], r.posts, r.day_posts, r.prev_rank, r.change) for r in rows}
    assert got == want
    for r in rows:
        assert math.isclose(r.share, r.posts / r.day_posts)
