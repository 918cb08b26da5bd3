"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Four kinds are reported whenever their pattern and check hold: ``email``,
``ip`` (four parts up to 255), ``card`` (12 to 19 digits that pass the Luhn
check) and ``phone`` (international form, 9 to 15 digits). Two more kinds
depend on their score: ``iban`` (account numbers that pass the mod-97 check)
and ``secret`` (passwords, tokens and keys, proposed by form). Words nearby that
speak of the kind raise a span's score, words that speak of samples lower it.

Matches of one kind never overlap; a match that fails its check is dropped and
the search goes on behind it. Account numbers are tried from every word on and up
to every word end, since other words in capitals or digits may stand around them.
All patterns run in time linear in the text.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.batches import annotate
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ["email", "ip", "card", "phone", "iban", "secret"]
ALWAYS = frozenset(KINDS[:4])

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})\b)")
#: A name that ends in, or goes on from, a word for secrets, and the value it is given. Quotes may stand around both.
SECRET = re.compile(
    r"\bAKIA[A-Z0-9]{16}\b"
    r"|(?<![A-Za-z0-9])(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key)(?:[_-][A-Za-z0-9]{1,20}+){0,4}+"
    r"[\"']?[ \t]{0,3}[=:][ \t]{0,3}([\"']?)([A-Za-z0-9_+/.-]{8,}+={0,2})"
)

#: Words near a span (in lower case) that speak for its kind, and words that speak against any kind.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile"),
    "iban": ("iban", "account", "bank", "transfer"),
    "secret": ("password", "token", "key", "secret", "login"),
}
AGAINST = ("sample", "dummy", "placeholder")
#: Characters read on either side of a span, the score its kind starts with, and the least score to report.
WINDOW, LEAST = 40, 0.5
PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "secret": 0.6}


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str):
    """Each ``@`` with the longest run before it and a dotted name behind it."""
    at, free = text.find("@"), 0
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        name = DOMAIN.match(text, at + 1) if start < at else None
        if name:
            yield start, name.end()
        free = name.end() if name else at + 1
        at = text.find("@", free)


def accounts(text: str):
    """Each account number: from where one may begin, the longest run of words that passes the check."""
    free = 0
    for m in IBAN.finditer(text):
        words = m[1].split(" ") if m.start() >= free else []
        while len(account := "".join(words)) >= 15:
            if mod97(account):
                free = m.start() + len(" ".join(words))
                yield m.start(), free
                break
            words.pop()


def secrets(text: str):
    """Each secret; a plain word behind a colon is prose, unless it is quoted."""
    for m in SECRET.finditer(text):
        value = m[2] or ""
        word = not any("0" <= c <= "9" for c in value) and (value.islower() or value.isupper() or value.istitle())
        if not value:
            yield m.span()
        elif not word or m[1] or text[m.start(2) - 1] == "=":
            yield m.span(2)


def candidates(text: str):
    """``(start, end, kind)`` of every span whose pattern and check hold."""
    for start, end in emails(text):
        yield start, end, "email"
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield *m.span(), "ip"
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
            yield *m.span(), "card"
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(digits_of(m[0])) <= 15:
                yield *m.span(), "phone"
    for start, end in accounts(text):
        yield start, end, "iban"
    for start, end in secrets(text):
        yield start, end, "secret"


def score(text: str, start: int, end: int, kind: str) -> float:
    """How sure a span is: its kind's prior, moved by the words around it."""
    near = f"{text[max(0, start - WINDOW) : start]} {text[end : end + WINDOW]}".lower()
    words = set(re.findall(r"[a-z]+", near))
    shift = 0.2 * any(w in words for w in CONTEXT[kind]) - 0.4 * any(w in words for w in AGAINST)
    return round(min(1.0, max(0.0, PRIOR[kind] + shift)), 2)


def spans(text: str | None) -> list[tuple[int, int, str, float]]:
    """``(start, end, kind, score)`` in code points, ends exclusive, by start and then by kind."""
    found = [(s, e, k, score(text, s, e, k)) for s, e, k in candidates(text or "")]
    return sorted(
        (x for x in found if x[2] in ALWAYS or x[3] >= LEAST), key=lambda x: (x[0], KINDS.index(x[2]))
    )


def masked(text: str | None, found: list[tuple[int, int, str, float]]) -> str | None:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    if not found:
        return text
    out, done = [], 0
    for start, end, kind, _ in found:
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def find_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus ``pii``, the spans of each text.

    A null or empty text has no spans. Rows are judged one by one, so repeated
    rows get the same answer; a column already named ``pii`` is replaced.
    """

    def make():
        def compute(texts: pa.Array) -> dict:
            names = ("start", "end", "kind", "score")
            return {"pii": [[dict(zip(names, s, strict=True)) for s in spans(t)] for t in texts.to_pylist()]}

        return compute

    return annotate(docs, make, "pii array<struct<start:long,end:long,kind:string,score:double>>", text)


def mask_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets; a null text stays null."""

    def make():
        return lambda texts: {text: [masked(t, spans(t)) for t in texts.to_pylist()]}

    return annotate(docs, make, f"`{text}` string", text).select(*[f"`{c}`" for c in docs.columns])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    )


def document_pii(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many addresses, cards and phone numbers it holds, where, and a digest of those spans."""
    configure(spark)
    found = find_pii(read_table(spark, base, "documents").select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("pii", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(listed(of(*KINDS[:4])), 256).alias("base_sha256"),
        listed(F.col("pii")).alias("spans"),
    )
