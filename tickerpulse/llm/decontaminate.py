"""Benchmark decontamination: find and cut passages of test items in training texts.

The words of all test items form one generalised suffix automaton. A training
text is streamed through it word by word; at each word the automaton tells the
longest stretch ending there that also stands in some item. A stretch of at
least ``WINDOW`` words is a leak, and so is a whole item that is shorter.

Words are runs of digits, ASCII letters (without regard to case) and non-ASCII
characters. Item tables of any size work: items are taken in blocks of a
bounded number of words, and each block is one pass over the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.batches import annotate, as_bytes, packed, shared, stored, unpacked
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table

#: Consecutive item words that make a leak.
WINDOW = 10
#: Item words held by one automaton (about 100 MB); more items take further passes.
BLOCK_WORDS = 200_000
#: A text with a larger share of leaked words is removed whole instead of being cut.
MAX_SHARE = 0.5

WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
#: Lower-cases ASCII letters and turns every byte outside of words into a space.
NORMAL = bytes(b if b in WORD_BYTES else ord(chr(b).lower()) if chr(b).isalpha() and b < 128 else 32 for b in range(256))
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Slots of the table of neighbouring item words that screens texts before the automaton runs.
PAIR_SLOTS = 1 << 22


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


class ItemAutomaton:
    """Suffix automaton over the word sequences of several items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW) -> None:
        self.window = window
        self.ids = [name for name, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items_at: dict[int, set[int]] = {}
        self.short_at: dict[int, list[tuple[int, int]]] = {}
        coded = [[self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words] for _, words in items]
        for codes in coded:
            self._add(codes)
        # The state that holds the last ``window`` words of what a state matched; shorter matches come first.
        self.holder = list(range(len(self.link)))
        for state in np.argsort(self.length, kind="stable").tolist():
            if state and self.length[self.link[state]] >= window:
                self.holder[state] = self.holder[self.link[state]]
        for item, codes in enumerate(coded):
            self._mark(item, codes)
        self.least = min((min(len(c), window) for c in coded if c), default=window)
        self.pairs = np.zeros(PAIR_SLOTS, dtype=bool)
        for codes in coded:
            row = np.array(codes, dtype=np.int64)
            self.pairs[self.slot(row[:-1], row[1:])] = True

    @staticmethod
    def slot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first * 1_000_003 + second) % PAIR_SLOTS

    def _new(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, code: int, target: int) -> int:
        """The state for the strings of ``target`` that ``state`` reaches, split off if there are longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(code) == target:
            self.steps[state][code] = copy
            state = self.link[state]
        return copy

    def _add(self, codes: list[int]) -> None:
        last = 0
        for code in codes:
            if code in self.steps[last]:
                last = self._split(last, code, self.steps[last][code])
                continue
            new, state = self._new(self.length[last] + 1, {}, 0), last
            while state >= 0 and code not in self.steps[state]:
                self.steps[state][code] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, code, self.steps[state][code])
            last = new

    def _mark(self, item: int, codes: list[int]) -> None:
        """Note which items own each window, and where items shorter than a window end."""
        state = 0
        for i, code in enumerate(codes, 1):
            state = self.steps[state][code]
            if i >= self.window:
                self.items_at.setdefault(self.holder[state], set()).add(item)
        if 0 < len(codes) < self.window:
            self.short_at.setdefault(state, []).append((len(codes), item))

    def matches(self, codes: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """``(start, end, items)`` of every leak ending at a word of ``codes``."""
        state = length = 0
        for i, code in enumerate(codes, 1):
            while state and code not in self.steps[state]:
                state = self.link[state]
                length = self.length[state]
            if code not in self.steps[state]:
                continue
            state, length = self.steps[state][code], length + 1
            if length >= self.window:
                yield i - length, i, self.items_at[self.holder[state]]
            if self.short_at:
                above = self.holder[state]
                while above > 0:
                    for size, item in self.short_at.get(above, ()):
                        if size <= length:
                            yield i - size, i, {item}
                    above = self.link[above]

    def leaks(self, texts: list[list[bytes]]) -> list[tuple[list[tuple[int, int]], set[int]]]:
        """Per text its leaked stretches (word positions, merged) and the items they come from.

        Only runs of words whose every neighbouring pair stands in some item go
        through the automaton; no leak can lie elsewhere.
        """
        found: list[tuple[list[tuple[int, int]], set[int]]] = [([], set()) for _ in texts]
        if not self.vocabulary:
            return found
        sizes = np.array([len(t) + 1 for t in texts])
        lookup = self.vocabulary.get
        codes = np.fromiter(
            chain.from_iterable(chain(map(lookup, t, repeat(0)), (0,)) for t in texts), np.int64, sizes.sum()
        )
        known = codes > 0
        joined = known[:-1] & known[1:] & self.pairs[self.slot(codes[:-1], codes[1:])]
        begins = np.flatnonzero(known & ~np.concatenate(([False], joined)))
        ends = np.flatnonzero(known & ~np.concatenate((joined, [False]))) + 1
        long_enough = ends - begins >= self.least
        firsts = np.cumsum(sizes) - sizes
        for begin, end in zip(begins[long_enough].tolist(), ends[long_enough].tolist(), strict=True):
            row = int(np.searchsorted(firsts, begin, side="right")) - 1
            base = begin - int(firsts[row])
            for start, stop, items in self.matches(codes[begin:end].tolist()):
                found[row][0].append((base + start, base + stop))
                found[row][1].update(items)
        return [(merged(spans), items) for spans, items in found]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping stretches as one; stretches that only touch stay apart."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def blocks(items: DataFrame, limit: int = BLOCK_WORDS) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Items in runs of at most ``limit`` words (one longer item forms a run of its own)."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        words = words_of(bytes(row[1]) if row[1] is not None else None)
        if block and size + len(words) > limit:
            yield block
            block, size = [], 0
        if words:
            block.append((row[0], words))
            size += len(words)
    yield block


def without(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the words of ``spans`` and what stands between them."""
    if not spans:
        return text
    data = text.encode()
    places = [m.span() for m in WORD.finditer(data)]
    keep, done = [], 0
    for start, end in spans:
        keep.append(data[done : places[start][0]])
        done = places[end - 1][1]
    return b"".join([*keep, data[done:]]).decode()


def find_leaks(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS, cut: bool = False
) -> DataFrame:
    """``docs`` plus ``n_words``, ``leak_spans`` (word positions, ends exclusive) and ``leak_items`` (sorted ids).

    With ``cut`` the leaks are also taken out of the text. Texts and items that
    are null or have no words neither leak nor cause leaks. Repeated items count
    once; an item without an id still marks the words it shares but is not
    listed. Existing columns with the names of the new ones are replaced.
    """
    fields = "n_words long, leak_spans array<struct<start:long,end:long>>, leak_items array<string>"
    rest = blocks(items, block_words)
    block, first = next(rest), True
    while block is not None:
        following = next(rest, None)
        load = shared(docs.sparkSession, ItemAutomaton(block, window))
        last = following is None

        def make(load=load, last=last):
            automaton = load()

            def compute(texts: pa.Array, *earlier: pa.Array) -> dict:
                words = [words_of(t) for t in as_bytes(texts)]
                found = automaton.leaks(words)
                spans = [s for s, _ in found]
                names = [{automaton.ids[i] for i in items} - {None} for _, items in found]
                if earlier:
                    spans = [
                        merged(s + [(o["start"], o["end"]) for o in old])
                        for s, old in zip(spans, earlier[0].to_pylist(), strict=True)
                    ]
                    names = [n.union(old) for n, old in zip(names, earlier[1].to_pylist(), strict=True)]
                out = {
                    "n_words": [len(w) for w in words],
                    "leak_spans": [[{"start": a, "end": b} for a, b in s] for s in spans],
                    "leak_items": [sorted(n) for n in names],
                }
                if cut and last:
                    out["text"] = [without(t, s) for t, s in zip(texts.to_pylist(), spans, strict=True)]
                return out

            return compute

        docs = annotate(
            docs if first else stored(docs, "leaks"),
            make,
            f"{fields}, text string" if cut and last else fields,
            also=() if first else ("leak_spans", "leak_items"),
        )
        block, first = following, False
    return docs


def leaked_words() -> Column:
    return F.aggregate("leak_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def remove_leaks(docs: DataFrame, items: DataFrame, max_share: float = MAX_SHARE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with leaks cut out of the texts; texts that are mostly leaks go altogether."""
    found = find_leaks(packed(docs), items, block_words=block_words, cut=True)
    return unpacked(found.where(leaked_words() <= max_share * F.col("n_words")), docs.columns)


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, those that stand in benchmark passages, and the items they come from."""
    configure(spark)
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, base, "benchmark"))
    hit = leaked_words()
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "leak_items"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
