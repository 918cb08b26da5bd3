from __future__ import annotations

import random
import re
import time

import pytest

from tests.llm.odd_rows import awkward, documents
from tickerpulse.llm.decontaminate import ItemAutomaton, find_leaks, remove_leaks, words_of

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_leaks(text: str, items: dict[str, str], window: int) -> tuple[set[int], set[str]]:
    """Leaked word positions and items, comparing every window with every position."""
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text))
    hit, names = set(), set()
    for name, item in items.items():
        own = WORD.findall("".join(c.lower() if c.isascii() else c for c in item))
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit.update(range(j, j + size))
                    names.add(name)
    return hit, names


@pytest.mark.parametrize("seed", range(60))
def test_automaton_equals_brute_force(seed):
    rng = random.Random(seed)
    letters = "ab" if seed % 2 else "abcd"

    def text(n):
        return " ".join(rng.choice(letters) for _ in range(n))

    items = {str(i): text(rng.choice([0, 1, 2, 3, 4, 6, 9])) for i in range(5)}
    automaton = ItemAutomaton([(k, words_of(v.encode())) for k, v in items.items() if v], window=4)
    texts = [text(rng.randint(0, 25)) + rng.choice(["", " zz " + text(6)]) for _ in range(6)]
    for t, (spans, found) in zip(texts, automaton.leaks([words_of(t.encode()) for t in texts]), strict=True):
        hit, names = plain_leaks(t, items, 4)
        assert {i for a, b in spans for i in range(a, b)} == hit
        assert {automaton.ids[i] for i in found} == names


PASSAGE = "One two three, four five six seven. Eight nine TEN eleven twelve"


def test_leaks_in_blocks_and_removal(spark):
    texts = awkward() | {10: f"Keep this long clean beginning of the text, please, as it is. {PASSAGE}! And this end, which is no part of it.", 11: PASSAGE}
    docs = documents(spark, texts, repeat=2)
    items = spark.createDataFrame(
        [(1, PASSAGE.upper()), (2, None), (3, "..."), (1, PASSAGE), (None, "never seen anywhere"), (4, "beginning of")],
        "item_id long, text string",
    )
    one = {(r["doc_id"], r["n_words"], str(r["leak_spans"]), str(r["leak_items"])) for r in find_leaks(docs, items).collect()}
    many = {
        (r["doc_id"], r["n_words"], str(r["leak_spans"]), str(r["leak_items"]))
        for r in find_leaks(docs, items, block_words=5).collect()
    }
    assert one == many
    assert {i: names for i, _, _, names in one}[10] == "['1', '4']"
    left = remove_leaks(docs, items)
    assert left.columns == docs.columns
    rows = {r["doc_id"]: r for r in left.collect()}
    assert 11 not in rows and set(rows) == set(texts) - {11}
    assert rows[10]["text"] == "Keep this long clean  the text, please, as it is. ! And this end, which is no part of it."
    assert all(rows[i]["text"] == t for i, t in awkward().items())
    assert sorted(map(str, remove_leaks(docs, items, block_words=5).collect())) == sorted(map(str, left.collect()))
    assert find_leaks(docs, items.limit(0)).where("size(leak_spans) > 0").count() == 0
    assert remove_leaks(docs.limit(0), items).count() == 0


def test_repeated_words_take_linear_time():
    start = time.perf_counter()
    automaton = ItemAutomaton([("long", [b"a"] * 200_000), ("short", [b"a", b"a", b"a"]), ("other", [b"a", b"b"])])
    text = [b"a"] * 200_000 + [b"b"]
    assert automaton.leaks([text, [b"a"] * 2, [b"a"] * 3]) == [
        ([(0, 200_001)], {0, 1, 2}),
        ([], set()),
        ([(0, 3)], {1}),
    ]
    assert time.perf_counter() - start < 20
