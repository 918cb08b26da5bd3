from __future__ import annotations

import itertools
import re

from tickerpulse.llm.url_filters import RULES, judge_urls


def plain_verdict(url: str | None, rules) -> tuple[str, str, str | None, str]:
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [
        (len(h + p), v == "block", h + p, v)
        for h, p, v in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=(0, False, None, "allow"))
    return host, path, best[2], best[3]


def test_every_url_equals_a_plain_search(spark):
    rules = [*RULES, ("a.example.org", "", "block"), ("net", "/x/y", "block"), ("net", "/x/y", "allow")]
    hosts = ["example.org", "A.Example.ORG", "badexample.org", "x.com", "com", "b.c.d.net", "", "é.com", "." * 300 + "com"]
    paths = ["", "/", "/es/", "/es", "/en/12?x=/de/", "/fr/a#b", "/de/", "?/de/", "#/fr/", "/x/yz", "/" + "p" * 5000]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "no scheme/de/", "a://b://c.com/de/"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls + urls)], "page_id long, url string, verdict string")
    table = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    rows = judge_urls(pages, table).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == plain_verdict(r["url"], rules), r["url"]
    assert {r["verdict"] for r in judge_urls(pages, table.limit(0), otherwise="block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), table).count() == 0
