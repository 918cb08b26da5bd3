"""Token counts under a byte-level BPE vocabulary, by rank-synchronous array merging.

Texts are cut into pre-tokens as the vocabulary's own library cuts them. All
pre-tokens not met before are held as one ragged array of symbols; in every
round each of them merges all places of its own lowest-rank pair at once, until
none has a pair left. The surviving symbols are its tokens. Counts of short
pieces are kept while a task runs, so common words are merged once.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.batches import annotate, shared
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table

#: The split pattern of byte-level BPE vocabularies.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stands for the count of a word with white space at its ends, which binds to its neighbours.
LOOSE = -(1 << 50)
#: Words whose counts a task remembers, and the longest word worth remembering.
REMEMBERED, LONGEST = 1_000_000, 40
NO_RANK = np.iinfo(np.int32).max
LIMIT = 1024


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next one from U+0100."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Merges:
    """A vocabulary's merge table as sorted arrays."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pre, model = spec["pre_tokenizer"], spec["model"]
        added = spec.get("added_tokens", [])
        plain = not any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added)
        if model["type"] != "BPE" or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or spec["normalizer"] or not plain:
            raise ValueError(f"{path}: only plain byte-level BPE vocabularies are supported")
        vocabulary = model["vocab"]
        self.special = [t["content"] for t in added]
        self.byte_ids = np.array([vocabulary[letter] for _, letter in sorted(byte_letters().items())], dtype=np.int64)
        self.width = max(vocabulary.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.made = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)

    def rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NO_RANK`` for pairs that never merge."""
        key = first * self.width + second
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each non-empty piece."""
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        result = sizes.copy()
        if not pieces:
            return result
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        while len(symbols) > 1:
            ranks = np.full(len(symbols), NO_RANK, dtype=np.int32)
            inside = np.flatnonzero(owner[:-1] == owner[1:])
            ranks[inside] = self.rank(symbols[inside], symbols[inside + 1])
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(ranks, starts)
            lengths = np.diff(np.append(starts, len(owner)))
            live = np.repeat(lowest != NO_RANK, lengths)
            chosen = live & (ranks == np.repeat(lowest, lengths))
            # In a run such as "aaa" the pairs overlap: every second one merges, from the left.
            at = np.flatnonzero(chosen)
            fresh = np.append(True, np.diff(at) > 1)[: len(at)]
            run_start = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))] if len(at) else at
            at = at[(at - run_start) % 2 == 0]
            symbols[at] = self.made[ranks[at]]
            keep = live.copy()
            keep[at + 1] = False
            result -= np.bincount(owner[at], minlength=len(pieces))
            symbols, owner = symbols[keep], owner[keep]
        return result


class TokenCounter:
    """Counts the tokens of texts, remembering the counts of words.

    A word between two single spaces is cut the same way in every text, so its
    count can be looked up. A text's first word, which lacks the space, and
    texts with looser spacing are cut as they stand.
    """

    def __init__(self, merges: Merges) -> None:
        self.merges = merges
        self.cut = regex.compile(PRE_TOKENS).findall
        self.special = re.compile("|".join(map(re.escape, merges.special))) if merges.special else None
        self.words: dict[str, int] = {}

    def _totals(self, cuts: list[list[str]]) -> list[int]:
        """Tokens of several texts, each given as its pre-tokens."""
        counts = self.merges.count([p.encode() for c in cuts for p in c])
        ends = np.cumsum([len(c) for c in cuts], dtype=np.int64)
        sums = np.append(0, np.cumsum(counts))[ends]
        return np.diff(sums, prepend=0).tolist()

    def _learn(self, wanted: set[str]) -> list[str]:
        """Add the words that are not known yet; return those too long to remember."""
        new = [w for w in wanted if w not in self.words]
        loose = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        self.words.update(dict.fromkeys(loose, LOOSE))
        new = [w for w in new if w not in loose]
        if new:
            pieces = self.cut(" " + " ".join(new))
            counts = self.merges.count([p.encode() for p in pieces])
            firsts = np.flatnonzero(np.fromiter((p[0] == " " for p in pieces), bool, len(pieces)))
            self.words.update(zip(new, np.add.reduceat(counts, firsts).tolist(), strict=True))
        return [w for w in new if len(w) > LONGEST]

    def count(self, texts: list[str | None]) -> list[int]:
        totals = [0] * len(texts)
        parts: list[tuple[int, str]] = []
        for i, text in enumerate(texts):
            if text and self.special and (found := len(self.special.findall(text))):
                totals[i] += found
                parts += [(i, p) for p in self.special.split(text) if p]
            elif text:
                parts.append((i, text))
        worded = [p.split(" ") for _, p in parts]
        firsts = [words.pop(0) for words in worded]
        long = self._learn(set().union(*worded))
        known = self.words.__getitem__
        sums = [LOOSE if not f or f[-1].isspace() else sum(map(known, w)) for f, w in zip(firsts, worded, strict=True)]
        rest = self._totals([self.cut(f if n >= 0 else p) for f, n, (_, p) in zip(firsts, sums, parts, strict=True)])
        for (i, _), n, m in zip(parts, sums, rest, strict=True):
            totals[i] += max(n, 0) + m
        for word in long:
            del self.words[word]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        return totals


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """``docs`` plus ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``vocabulary`` is the path of a byte-level BPE file on the machine that
    starts the job. Null and empty texts have no tokens. Special tokens written
    out in a text count as one token each. Existing columns with the names of
    the new ones are replaced.
    """
    load = shared(docs.sparkSession, Merges(vocabulary).__dict__)

    def make():
        merges = Merges.__new__(Merges)
        merges.__dict__.update(load())
        counter = TokenCounter(merges)

        def compute(texts: pa.Array) -> dict:
            counts = counter.count(texts.to_pylist())
            sizes = pc.fill_null(pc.binary_length(texts), 0)
            return {"n_bytes": sizes.cast(pa.int64()), "n_tokens": counts, "over_limit": [n > limit for n in counts]}

        return compute

    return annotate(docs, make, "n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: bytes, tokens and whether it exceeds the context limit.

    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    configure(spark)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, base, "documents").select("doc_id", "text"), path).select(
        F.col("doc_id"), "n_bytes", "n_tokens", "over_limit"
    )
