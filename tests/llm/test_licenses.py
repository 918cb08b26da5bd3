from __future__ import annotations

import random
import re

from tests.llm.odd_rows import awkward, documents
from tickerpulse.llm.licenses import LEAST, NOTICES, PHRASES, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PIECES = ["CC", "by", "nc", "all", "Rights", "reserved", "general", "public", "License", "the", "ünder", "\u212a", "42", "BY"]
NOTICE = next(s for s in NOTICES if s.words.startswith("permission"))


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def phrases_in(text: str | None) -> list[tuple[int, str]]:
    own = words(text)
    found = []
    for s in PHRASES:
        phrase = s.words.split(" ")
        found += [(i, s.label) for i in range(len(own)) if own[i : i + len(phrase)] == phrase]
    return sorted(found)


def test_every_phrase_is_found_where_it_stands(spark):
    rng = random.Random(5)
    texts = {i: "".join(rng.choice(PIECES) + rng.choice([" ", "-", " \x00", "\n\n"]) for _ in range(rng.randint(0, 40))) for i in range(20, 420)}
    texts |= awkward()
    docs = documents(spark, texts, repeat=2)
    rows = find_licenses(docs).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        assert r["n_words"] == len(words(text))
        assert [(s["start"], s["label"]) for s in r["licenses"] if s["phrase"]] == phrases_in(text)
    assert find_licenses(docs.limit(0)).count() == 0


def test_notices_may_be_edited(spark):
    own = NOTICE.words.split(" ")
    added = " ".join([*own[:7], "and", "without", "condition", *own[7:]])
    left_out = " ".join(own[:5] + own[6:])
    half = " ".join(own[: len(own) // 2])
    texts = {
        1: f"Intro, words. {NOTICE.words.capitalize()}. More.",
        2: f"one two three {added} four",
        3: left_out,
        4: half,
        5: f"{NOTICE.words} and again: {NOTICE.words}",
        6: "to any of the copy of any free this " * 50,
    }
    rows = {r["doc_id"]: r["licenses"] for r in find_licenses(documents(spark, texts)).collect()}
    assert [(s["start"], s["end"], s["share"]) for s in rows[1]] == [(2, 2 + len(own), 1.0)]
    assert [s["label"] for s in rows[2]] == [s["label"] for s in rows[3]] == ["mit"]
    assert LEAST <= rows[2][0]["share"] < 1 and LEAST <= rows[3][0]["share"] < 1
    assert rows[4] == rows[6] == []
    assert [s["start"] for s in rows[5]] == [0, len(own) + 2]
