from __future__ import annotations

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.odd_rows import awkward, documents
from tickerpulse.llm.pii import ALWAYS, find_pii, luhn, mask_pii, mod97, spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> set[tuple[int, int, str]]:
    """The four fixed kinds, straight from their patterns."""
    out = set()
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                out.add((*m.span(), kind))
    return out


PIECES = ["a@b.c", "@", ".", "_d@e.f", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "+", " ", "-", "0", "12", "(", "é", "x"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_fixed_kinds_equal_their_patterns(text):
    assert {(s, e, k) for s, e, k, _ in spans(text) if k in ALWAYS} == plain_spans(text)


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")


def test_scored_kinds_and_context():
    # Invented credentials and account numbers.
    found = spans("bank account GB82 WEST 1234 5698 7654 32, password=abcdef123456")
    assert [k for _, _, k, _ in found] == ["iban", "secret"]
    assert found[0][3] > spans("x GB82 WEST 1234 5698 7654 32")[0][3]
    assert spans("sample dummy token = aaaaaaaabbbb version") == []


def test_secrets_are_found_whole_and_in_any_case():
    # Invented tokens.
    long = "eyJh.bGci-Oi_9" * 300
    for text in (f"token = {long} end", f"TOKEN = {long} end", f"Api_Key: '{long}' end"):
        start = text.index(long)
        assert [s[:3] for s in spans(text)] == [(start, start + len(long), "secret")]


def test_account_numbers_among_other_capitals():
    # Published sample account numbers; the words around them are invented.
    one, two = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"
    for text in (f"{one} BIC NWBKGB2L", f"REF AB12 NO 4711 {one} 2024 EUR", f"{one} {two} {one}", f"{two.replace(' ', '')} {one} X"):
        want = sorted(m.span() for n in (one, two, two.replace(" ", "")) for m in re.finditer(n, text))
        assert [(s, e) for s, e, k, _ in spans(text) if k == "iban"] == want
    assert not [s for s in spans("GB82 WEST 1234 5698 7654 33 BIC") if s[2] == "iban"]


def test_odd_rows_and_masking(spark):
    texts = awkward() | {10: "write to me@example.com or 10.0.0.1", 11: "é🚀 me@example.com"}
    docs = documents(spark, texts, repeat=2)
    found = {r["doc_id"]: r["pii"] for r in find_pii(docs).collect()}
    assert [(s["start"], s["end"], s["kind"]) for s in found[11]] == [(3, 17, "email")]
    assert all(not found[i] for i in texts if i not in (10, 11))
    masked = mask_pii(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    by_id = {r["doc_id"]: r for r in masked.collect()}
    assert by_id[10]["text"] == "write to <email> or <ip>" and by_id[10]["score"] == "own"
    assert all(by_id[i]["text"] == t for i, t in awkward().items())
    assert find_pii(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "text,secret",
    [
        # Invented secrets in the forms people write them.
        ('{"password": "hunter2hunter2"}', "hunter2hunter2"),
        ("{'password':'correcthorse'}", "correcthorse"),
        ("DB_PASSWORD=hunter2hunter2", "hunter2hunter2"),
        ("access_token=abcdefgh12345678", "abcdefgh12345678"),
        ("aws_secret_access_key = wJalrXUtnFEMI/K7MDENG+bPx", "wJalrXUtnFEMI/K7MDENG+bPx"),
        ("password: hunter2hunter2\nversion: 3", "hunter2hunter2"),
        ("api-key: c2VjcmV0c2VjcmV0Zg==", "c2VjcmV0c2VjcmV0Zg=="),
        ("version 2 GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 32"),
    ],
)
def test_secrets_as_people_write_them(text, secret):
    assert [text[s:e] for s, e, _, _ in spans(text)] == [secret]


@pytest.mark.parametrize("text", ["password: necessary", "The secret: Everything", "Token: REQUIRED", "subtoken 12345678", "password:\n12345678"])
def test_prose_about_secrets_stays(text):
    assert spans(text) == []


def test_long_names_take_linear_time():
    start = time.perf_counter()
    assert spans("token_" * 200_000) == spans("password" * 200_000) == []
    assert time.perf_counter() - start < 5
