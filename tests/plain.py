"""Plain-Python statements of the post rules, used as brute-force checks.

Each function handles one post in ordinary Python (``json``, ``str.split``,
``str.isalpha``, ``datetime``); the tests run them over whole tables with
pandas and compare with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import unicodedata

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
SHAPE = re.compile(
    r"[A-Za-z]{3} (?:%s) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}" % "|".join(MONTHS)
)
WS = "".join(chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
PUNCT = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def decode(value: bytes | None) -> tuple[str | None, str | None]:
    if value is None:
        return None, None
    try:
        obj = json.loads(value.decode("utf-8"))
    except ValueError:
        return None, None
    if not isinstance(obj, dict):
        return None, None
    ca, tx = obj.get("created_at"), obj.get("text")
    return (ca if isinstance(ca, str) else None), (tx if isinstance(tx, str) else None)


def event_time(created_at: str | None) -> dt.datetime | None:
    if created_at is None or not SHAPE.fullmatch(created_at):
        return None
    try:
        t = dt.datetime.strptime(created_at[4:], "%b %d %H:%M:%S %z %Y")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def cashtags(text: str | None) -> list[str] | None:
    if text is None:
        return None
    return [w[1:].upper() for w in text.split() if w.startswith("$") and len(w) > 1 and w[1:].isalpha()]


def strip_punctuation(text: str) -> str:
    table = {ord(c): " " for c in PUNCT + "0123456789"}
    return " ".join(text.translate(table).split())


def _tag_char(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat.startswith("L") or cat == "Nd" or ch == "_"


def tag_runs(text: str, mark: str) -> list[tuple[int, int]]:
    """Spans of ``mark`` + maximal run of letters, decimal digits or '_'."""
    spans = []
    i = 0
    while i < len(text):
        if text[i] == mark:
            j = i + 1
            while j < len(text) and _tag_char(text[j]):
                j += 1
            if j > i + 1:
                spans.append((i, j))
                i = j
                continue
        i += 1
    return spans


def strip_markup(text: str) -> str:
    out = re.sub(r"https?://[^%s]*" % re.escape(WS), "", text)
    res = []
    i = 0
    while i < len(out):
        if out[i] in "@#":
            j = i + 1
            while j < len(out) and _tag_char(out[j]):
                j += 1
            if j > i + 1:
                i = j
                continue
        res.append(out[i])
        i += 1
    out = "".join(res)
    toks = re.split("([%s]+)" % re.escape(WS), out)
    kept = ["" if t in ("RT", "FAV") else t for t in toks]
    return " ".join("".join(kept).split())


def emoji_matches(text: str, table: dict[str, str]) -> list[str]:
    """Emoji found left to right, the longest table entry at each position."""
    found = []
    longest = max((len(e) for e in table), default=0)
    i = 0
    while i < len(text):
        for n in range(min(longest, len(text) - i), 0, -1):
            if text[i : i + n] in table:
                found.append(text[i : i + n])
                i += n
                break
        else:
            i += 1
    return found


def emoji_replace(text: str, table: dict[str, str]) -> str:
    out = []
    longest = max((len(e) for e in table), default=0)
    i = 0
    while i < len(text):
        for n in range(min(longest, len(text) - i), 0, -1):
            if text[i : i + n] in table:
                out.append(":" + table[text[i : i + n]] + ":")
                i += n
                break
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def clean(text: str, table: dict[str, str]) -> str:
    return strip_punctuation(strip_markup(emoji_replace(text, table)))


def lexicon_score(words: list[str], lexicon: dict[str, float]) -> float:
    s = sum(lexicon.get(w.lower(), 0) for w in words)
    s = float(s)
    return s / math.sqrt(s * s + 15)


def hashtags(text: str) -> list[str]:
    return [text[a + 1 : b].lower() for a, b in tag_runs(text, "#")]
