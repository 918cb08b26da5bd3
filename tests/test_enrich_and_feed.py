"""Enrichment, producer and feed jobs against plain-Python versions over whole tables."""

from __future__ import annotations

import collections
import json
import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import plain as ref
from tests.test_topic_jobs import _emoji, _records
from tickerpulse.plans import enrich, feed_reports, leaderboard, sentiment, watchlist


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_enrich_messages(spark, base):
    r = _records(base)
    table = _emoji(base)
    lex = pd.read_parquet(f"{base}/lexicon.parquet")
    lexicon = dict(zip(lex["token"], lex["valence"]))
    want = {}
    for p, o, t, et, tags in zip(r["partition"], r["offset"], r["text"], r["event_time"], r["tickers"]):
        if t is None or pd.isna(et):
            continue
        cleaned = ref.clean(t, table)
        score = ref.lexicon_score(cleaned.split(), lexicon)
        for i, tk in enumerate(tags):
            want[(p, o, i)] = (et, et.year, et.month, et.isoweekday(), et.hour, et.minute, et.second, tk, score, cleaned, t)
    rows = enrich.enrich_messages(spark, base).collect()
    got = {
        (x.partition, x.offset, x.tag_pos): (
            x.event_time, x.year, x.month, x.day, x.hour, x.minute, x.second, x.ticker, x.sentiment_score,
            x.cleaned_tweet, x.text,
        )
        for x in rows
    }
    assert len(rows) == len(got)
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[:8] == w[:8] and g[9:] == w[9:], k
        assert math.isclose(g[8], w[8], abs_tol=1e-12)


def _frames(base: str):
    raw = pd.read_parquet(f"{base}/raw_posts.parquet")
    out = []
    for v, rec in zip(raw["value"], raw["received_at"]):
        try:
            o = json.loads(v)
        except ValueError:
            continue
        if isinstance(o, dict):
            out.append((o, v, rec.tz_convert("UTC").tz_localize(None).to_pydatetime()))
    return out


def _post_frames(base: str) -> dict:
    best = {}
    for o, v, rec in _frames(base):
        u = o.get("user")
        if not (isinstance(o.get("id"), int) and isinstance(o.get("text"), str) and isinstance(u, dict) and isinstance(u.get("id"), int)):
            continue
        cand = (rec, v, u["id"], o.get("created_at"), o["text"])
        if o["id"] not in best or cand < best[o["id"]]:
            best[o["id"]] = cand
    return best


def test_apply_delete_notices(spark, base):
    posts = _post_frames(base)
    deleted = {
        o["delete"]["status"]["id"]
        for o, _, _ in _frames(base)
        if isinstance(o.get("delete"), dict) and isinstance(o["delete"].get("status"), dict)
    }
    want = {i: (f[2], f[3], f[4], f[0]) for i, f in posts.items() if i not in deleted}
    got = {x.id: (x.user_id, x.created_at, x.text, x.received_at) for x in feed_reports.apply_delete_notices(spark, base).collect()}
    assert got == want


def test_author_jobs(spark, base):
    posts = _post_frames(base)
    per_user = collections.defaultdict(list)
    per_ticker = collections.defaultdict(collections.Counter)
    for i, (rec, _, uid, _, text) in posts.items():
        tags = set(ref.cashtags(text))
        per_user[uid].append((rec, tags))
        for t in tags:
            per_ticker[t][uid] += 1
    want_users = {
        u: (len(v), sum(1 for _, t in v if t), len(set().union(*[t for _, t in v])), min(r for r, _ in v), max(r for r, _ in v))
        for u, v in per_user.items()
    }
    got_users = {
        x.user_id: (x.posts, x.tagged, x.tickers, x.first_post, x.last_post)
        for x in feed_reports.author_activity(spark, base).collect()
    }
    assert got_users == want_users
    got_t = {x.ticker: (x.authors, x.posts, x.top_author_share) for x in feed_reports.distinct_authors_per_ticker(spark, base).collect()}
    want_t = {t: (len(c), sum(c.values()), max(c.values()) / sum(c.values())) for t, c in per_ticker.items()}
    assert got_t.keys() == want_t.keys()
    for t in want_t:
        assert got_t[t][:2] == want_t[t][:2] and math.isclose(got_t[t][2], want_t[t][2])
    approx = {x.ticker: x.authors for x in feed_reports.approx_distinct_authors_per_ticker(spark, base).collect()}
    assert approx.keys() == want_t.keys()
    for t, (n, _, _) in want_t.items():
        assert approx[t] == n if n <= 100 else abs(approx[t] - n) <= 0.05 * n


def _watchlist(base: str) -> set[str]:
    listing = pd.read_parquet(f"{base}/listing.parquet")
    valid = listing[listing["market_cap"].notna()]
    ranked = sorted(zip(valid["symbol"], valid["market_cap"]), key=lambda x: (-x[1], x[0].encode()))
    return {s for s, _ in ranked[:250]}


def test_producer_jobs(spark, base):
    wl = _watchlist(base)
    want_fields = []
    want_pub = set()
    for o, v, rec in _frames(base):
        ca = o.get("created_at") if isinstance(o.get("created_at"), str) else None
        tx = o.get("text") if isinstance(o.get("text"), str) else None
        want_fields.append((rec, ca, tx))
        if tx is not None and set(ref.cashtags(tx)) & wl:
            want_pub.add((v, ca, tx))
    fields = watchlist.project_post_fields(spark, base).collect()
    def key(r):
        return (r[0], r[1] or "", r[2] or "", r[1] is None, r[2] is None)

    assert sorted(((x.received_at, x.created_at, x.text) for x in fields), key=key) == sorted(want_fields, key=key)
    for x in fields:
        assert json.loads(x.value) == {k: v for k, v in (("created_at", x.created_at), ("text", x.text)) if v is not None}
    pub = watchlist.publish_tracked_posts(spark, base).collect()
    assert len(pub) == len(want_pub)
    assert sorted((x.created_at or "", x.text) for x in pub) == sorted((c or "", t) for _, c, t in want_pub)
    for x in pub:
        assert json.loads(x.value) == {k: v for k, v in (("created_at", x.created_at), ("text", x.text)) if v is not None}


def test_payload_matches_leaderboard(spark, base):
    board = leaderboard.daily_leaderboard(spark, base).orderBy("rank").collect()
    payload = leaderboard.leaderboard_payload(spark, base).collect()
    assert len(payload) == 1
    p = payload[0]
    assert p.ticker == [b.ticker for b in board]
    assert p["count"] == [b["count"] for b in board]
    assert p.sentiment_score == [b.sentiment_score for b in board]
    assert p.border_colour == [b.border_colour for b in board]
    assert p.background_colour == [b.background_colour for b in board]
    assert json.loads(p.payload) == {
        "ticker": p.ticker,
        "sentiment_score": p.sentiment_score,
        "count": p["count"],
        "border_colour": p.border_colour,
        "background_colour": p.background_colour,
    }


def test_empty_scope_gives_one_row_of_empty_lists(spark, sf0001):
    import datetime as dt

    m = spark.read.parquet(f"{sf0001}/mentions.parquet")
    board = leaderboard.leaderboard(m, dt.date(1999, 1, 4))
    assert board.count() == 0
    rows = leaderboard.payload(board).collect()
    assert len(rows) == 1 and rows[0].ticker == [] and json.loads(rows[0].payload)["count"] == []


def test_rule_based_scores(spark, sf0001):
    # Texts made up for the test; the lexicon is the shipped one.
    rows = [
        ("good",), ("GOOD stock",), ("very good",), ("not good",), ("good but bad",), ("plain words",),
    ]
    m = spark.createDataFrame(rows, "cleaned_tweet string")
    lex = spark.read.parquet(f"{sf0001}/lexicon.parquet")
    got = {x.cleaned_tweet: x.sentiment_score for x in sentiment.rule_based(m, lex).collect()}
    assert got["plain words"] == 0.0
    assert got["GOOD stock"] > got["good"] > 0
    assert got["very good"] > got["good"]
    assert got["not good"] < 0
    assert all(-1 < v < 1 for v in got.values())


def test_rule_based_scores_worked_out_by_hand(spark):
    """Valence sums follow the published rules; the score is s / sqrt(s * s + 15)."""
    lex = spark.createDataFrame([("good", 1.9), ("bad", -2.5), ("no", -1.2), ("kinda", 3.0)], "token string, valence double")
    sums = {
        "good": 1.9,
        "GOOD stock": 1.9 + 0.733,
        "GOOD STOCK": 1.9,
        "HARDLY good stock": 1.9 - 0.293 + 0.733,
        "hardly bad": -2.5 + 0.293,
        "very very good": 1.9 + 0.293 + 0.293 * 0.95,
        "not very good": (1.9 + 0.293) * -0.74,
        "very not good": 1.9 * -0.74 - 0.293 * 0.95,
        "no good": 1.9 * -0.74,
        "no stock": -1.2,
        "kinda stock": 0.0,
        "kinda good": 1.9,
        "never so good": (1.9 + 0.293) * 1.25,
        "without doubt good": 1.9,
        "least good": 1.9 * -0.74,
        "good but bad": 1.9 * 0.5 - 2.5 * 1.5,
    }
    texts = spark.createDataFrame([(t,) for t in sums], "cleaned_tweet string")
    got = {x.cleaned_tweet: x.sentiment_score for x in sentiment.rule_based(texts, lex).collect()}
    assert got == {t: pytest.approx(s / math.sqrt(s * s + 15), abs=5.1e-5) for t, s in sums.items()}


def test_ticker_sentiment_trend_groups_the_enrichment(spark, base):
    rows = enrich.enrich_messages(spark, base).toPandas()
    rows["date"] = rows["event_time"].dt.date
    want = {}
    for (d, t), g in rows.groupby(["date", "ticker"]):
        want[(d, t)] = (len(g), g[["partition", "offset"]].drop_duplicates().shape[0], g["sentiment_score"].mean())
    got = {(x.date, x.ticker): (x.mentions, x.records, x.mean_score) for x in enrich.ticker_sentiment_trend(spark, base).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and math.isclose(got[k][2], want[k][2], abs_tol=1e-12)


def test_listing_cap_report(spark, base):
    listing = pd.read_parquet(f"{base}/listing.parquet")
    caps = collections.Counter(c for c in listing["market_cap"] if not math.isnan(c))
    # pandas reads a null cap as None only through the Arrow null mask.
    nulls = pq.read_table(f"{base}/listing.parquet", columns=["market_cap"]).column(0).is_null().to_pylist()
    want = {}
    for sym, cap, is_null in zip(listing["symbol"], listing["market_cap"], nulls):
        reasons = []
        if is_null:
            reasons.append("missing")
        elif math.isnan(cap):
            reasons.append("not_a_number")
        else:
            if cap == 0:
                reasons.append("zero")
            if caps[cap] > 1:
                reasons.append("tied")
        if reasons:
            want[sym] = reasons
    got = {x.symbol: x.reasons for x in watchlist.listing_cap_report(spark, base).collect()}
    assert got == want


def test_listing_csv_reader_and_cap_report(spark, scratch_dir):
    # A listing made up for the test, as an exchange ships it: quoted, headed,
    # with 'NA' as a symbol, suffixed symbols, an empty cap and a 'NaN' cap.
    import os
    import uuid

    from tickerpulse.sources.listing import load_listing

    folder = os.path.join(scratch_dir, f"listing-{uuid.uuid4().hex}")
    os.makedirs(folder)
    lines = [
        '"Symbol","Name","Last Sale","Net Change","% Change","Market Cap","Country","IPO Year","Volume","Sector","Industry"',
        '"NA","Nano Corp","$1,234.56","-1.5","-1.234%","1000000.0","United States","2001","500","Finance","Banks"',
        '"ABC.W","Abc Warrants","$0.50","0.01","","","","","10","",""',
        '"XYZ","Xyz Inc","$12.00","0.0","0.000%","NaN","Canada","","0","Energy",""',
    ]
    with open(os.path.join(folder, "listing.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = {r.symbol: r for r in load_listing(spark, folder, folder + "-report").collect()}
    assert set(got) == {"NA", "ABC.W", "XYZ"}
    na = got["NA"]
    assert (na.last_sale, na.pct_change, na.market_cap, na.ipo_year, na.volume) == (1234.56, -1.234, 1000000.0, 2001, 500)
    assert got["ABC.W"].market_cap is None and got["ABC.W"].pct_change is None and got["ABC.W"].country is None
    assert got["XYZ"].market_cap is None and got["XYZ"].industry is None
    report = {r.symbol: r.reason for r in spark.read.parquet(folder + "-report").collect()}
    assert report == {"ABC.W": "missing", "XYZ": "not_a_number"}


def test_sentiment_quantiles_within_rank_bounds(spark, base):
    from tickerpulse.plans import sketches

    current = {}
    m = pd.read_parquet(f"{base}/mentions.parquet")
    m["write_time"] = m["write_time"].astype("int64")
    key = ["year", "month", "day", "hour", "minute", "second", "cleaned_tweet", "ticker"]
    m = m.sort_values(["write_time", "text", "sentiment_score"], na_position="first", kind="mergesort")
    m = m.drop_duplicates(key, keep="last")
    for t, g in m[m["ticker"].notna() & m["sentiment_score"].notna()].groupby("ticker"):
        current[t] = sorted(float(x) for x in g["sentiment_score"])
    got = {x.ticker: x for x in sketches.approx_sentiment_quantiles(spark, base).collect()}
    assert got.keys() == current.keys()
    for t, s in current.items():
        n = len(s)
        assert got[t].n == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks, (t, q, v)
            if n <= 100:
                assert s[target - 1] == v
            else:
                assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_rule_based_punctuation_emphasis(spark, sf0001):
    from tickerpulse.operators.rules import rule_scores

    # Texts made up for the test.
    rows = [(1, "good"), (2, "good!!"), (3, "good??"), (4, "plain!!")]
    texts = spark.createDataFrame(rows, "id long, t string")
    lex = spark.read.parquet(f"{sf0001}/lexicon.parquet")
    got = {r.t: r.score for r in rule_scores(texts, "id", "t", lex, punctuation=True).collect()}
    assert got["good!!"] > got["good"] and got["good??"] > got["good"]
    assert got["plain!!"] == 0.0


def test_watchlist_join_path_matches_literal_path(spark, base):
    from tests.frames import assert_same_rows
    from tickerpulse.operators.posts import posts

    table = watchlist.top_by_cap(spark.read.parquet(f"{base}/listing.parquet"))
    small, large = watchlist.WatchSet(table), watchlist.WatchSet(table, limit=0)
    assert small.symbols is not None and large.symbols is None
    messages = spark.read.parquet(f"{base}/messages.parquet")
    cols = ["partition", "offset", "created_at", "text", "tracked"]
    assert_same_rows(
        watchlist.tracked_records(messages, large).toPandas(),
        watchlist.tracked_records(messages, small).toPandas(),
        cols,
    )
    listing = spark.read.parquet(f"{base}/listing.parquet")
    post_rows = posts(messages)
    assert_same_rows(
        watchlist.untracked_in_tracked(post_rows, large, listing).toPandas(),
        watchlist.untracked_in_tracked(post_rows, small, listing).toPandas(),
        ["ticker", "posts", "on_listing"],
    )
    raw = spark.read.parquet(f"{base}/raw_posts.parquet")
    assert_same_rows(
        watchlist.tracked_frames(raw, large).toPandas(),
        watchlist.tracked_frames(raw, small).toPandas(),
        ["created_at", "text", "value"],
    )


def test_ticker_sentiment_momentum(spark, base):
    import datetime as dt

    trend = {(x.date, x.ticker): (x.mentions, x.mean_score) for x in enrich.ticker_sentiment_trend(spark, base).collect()}
    got = {(x.date, x.ticker): x for x in enrich.ticker_sentiment_momentum(spark, base).collect()}
    assert got.keys() == trend.keys()
    for (d, t), (n, mean) in trend.items():
        prior = [trend[(d - dt.timedelta(days=k), t)] for k in range(1, 8) if (d - dt.timedelta(days=k), t) in trend]
        g = got[(d, t)]
        assert g.prior_mentions == sum(p[0] for p in prior)
        if prior:
            want = sum(p[0] * p[1] for p in prior) / sum(p[0] for p in prior)
            assert math.isclose(g.prior_mean, want, abs_tol=1e-12)
            assert math.isclose(g.shift, mean - want, abs_tol=1e-12)
        else:
            assert g.prior_mean is None and g.shift is None


def test_author_ticker_concentration(spark, base):
    per = collections.defaultdict(collections.Counter)
    for rec, _, uid, created_at, text in _post_frames(base).values():
        et = ref.event_time(created_at) if isinstance(created_at, str) else None
        if et is None:
            continue
        for t in set(ref.cashtags(text)):
            per[(et.date(), t)][uid] += 1
    got = {(x.date, x.ticker): x for x in feed_reports.author_ticker_concentration(spark, base).collect()}
    assert got.keys() == per.keys()
    for k, counts in per.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        total = sum(counts.values())
        top = sum(n for _, n in ranked[:5])
        g = got[k]
        assert (g.posts, g.authors, g.top_posts) == (total, len(counts), top)
        assert math.isclose(g.top_share, top / total)
