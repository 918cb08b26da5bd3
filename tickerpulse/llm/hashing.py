"""Hashes of words and character n-grams for whole batches of text at once.

All functions work on one byte array that holds many texts back to back, so
their cost per byte is a few array operations, whatever the vocabulary.
"""

from __future__ import annotations

import numpy as np

#: Odd base of the polynomial word hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes hashed with one set of powers.
STRETCH = 1 << 20

ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def powers(base: int) -> np.ndarray:
    factors = np.full(STRETCH + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def runs(inside: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, cut at the text boundaries ``edges``."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.empty(len(inside), dtype=bool)
    first[0] = True
    np.logical_not(inside[:-1], out=first[1:])
    first[edges[:-1][edges[:-1] < len(inside)]] = True
    starts = np.flatnonzero(first & inside)
    last = np.empty(len(inside), dtype=bool)
    last[-1] = True
    np.logical_not(inside[1:], out=last[:-1])
    last[edges[1:][edges[1:] > 0] - 1] = True
    return starts, np.flatnonzero(last & inside) + 1


class SpanHasher:
    """Hashes stretches of a byte array; equal bytes give equal hashes wherever they stand."""

    def __init__(self) -> None:
        self.up, self.down = powers(BASE), powers(INVERSE)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of ``data[start:end]``; starts and ends ascend and do not overlap."""
        out = np.empty(len(starts), dtype=np.uint64)
        at = 0
        while at < len(starts):
            origin = int(starts[at])
            to = int(np.searchsorted(ends, origin + STRETCH, side="right"))
            if to <= at:
                out[at] = self._long(data[origin : int(ends[at])])
                at += 1
                continue
            piece = data[origin : int(ends[to - 1])].astype(np.uint64)
            piece += np.uint64(1)
            piece *= self.up[: len(piece)]
            sums = np.empty(len(piece) + 1, dtype=np.uint64)
            sums[0] = 0
            np.cumsum(piece, out=sums[1:])
            a, b = starts[at:to] - origin, ends[at:to] - origin
            out[at:to] = (sums[b] - sums[a]) * self.down[a]
            at = to
        return mix(out)

    def _long(self, word: np.ndarray) -> np.uint64:
        """Polynomial of one word that is longer than a stretch."""
        total, factor = 0, 1
        for i in range(0, len(word), STRETCH):
            part = (word[i : i + STRETCH].astype(np.uint64) + np.uint64(1)) * self.up[: len(word) - i][:STRETCH]
            total = (total + factor * int(part.sum(dtype=np.uint64))) % (1 << 64)
            factor = factor * int(self.up[STRETCH]) % (1 << 64)
        return np.uint64(total)


def gram_buckets(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """A bucket below ``2**bits`` for the ``n`` bytes from each position on, where that many are left."""
    if len(data) < n:
        return np.zeros(0, dtype=np.uint32)
    code = data[: len(data) - n + 1].astype(np.uint32)
    for i in range(1, n):
        code *= np.uint32(0x01000193)
        code += data[i : len(data) - n + 1 + i]
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x85EBCA6B)
    return code >> np.uint32(32 - bits)
