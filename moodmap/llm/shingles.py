"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

Words are the maximal runs of characters other than space and the ASCII control
characters 9 to 13, after lower-casing A to Z.  A text's shingles are its runs of
five words; a text with fewer words has one shingle, its whole word sequence; a
text without words (or a null one) has none.

Hashes are polynomial over UTF-8 bytes, modulo 2**64, and do not depend on the
process, the machine or the batch a text arrives in.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WIDTH = 5
CHUNK_BYTES = 1 << 20

_SEED = np.random.RandomState(20_240_501)
_BYTE = _SEED.randint(0, 2**63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of the base and of its inverse, extended as longer chunks arrive."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES * 2)
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE, np.uint64)])
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _INVERSE, np.uint64)])
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def _spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its rows (nulls are empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


class Words(NamedTuple):
    """The words of a run of rows."""

    data: np.ndarray  #: the rows' bytes
    edges: np.ndarray  #: where each row begins in them, and the end of the last
    begins: np.ndarray  #: where each word begins
    hashes: np.ndarray  #: a hash of each word


def word_hashes(texts: pa.Array) -> Iterator[Words]:
    """All words of a string array, for runs of rows of about a megabyte."""
    data, offsets = _spans(texts)
    first, rows = 0, len(texts)
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        start, end = offsets[first], offsets[last]
        chunk, edges = data[start:end], offsets[first: last + 1] - start
        inside = np.zeros(len(chunk) + 1, bool)
        inside[:-1] = ~_SPACE[chunk]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        # a word never runs from one row into the next
        begins[edges[:-1]] = inside[edges[:-1]]
        begins = np.flatnonzero(begins[:-1])
        stops = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        cut = edges[1:-1]
        cut = cut[(cut > 0) & (cut < len(chunk))]
        cut = np.unique(cut[inside[cut] & inside[cut - 1]])
        stops = np.sort(np.r_[stops, cut])
        up, down = _POWERS.upto(len(chunk) + 1)
        total = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(_BYTE[chunk] * up[:-1], out=total[1:])
        words = mix((total[stops] - total[begins]) * down[begins])
        yield Words(chunk, edges, begins, words)
        first = last


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every row, in row order."""
    for run in word_hashes(texts):
        words, edges = run.hashes, np.searchsorted(run.begins, run.edges)
        runs = np.zeros(max(0, len(words) - WIDTH + 1), np.uint64)
        for i in range(WIDTH):
            runs = runs * _WORD_BASE + words[i: i + len(runs)]
        runs = mix(runs)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a >= WIDTH:
                yield np.unique(runs[a: b - WIDTH + 1])
            elif b > a:
                short = int(b - a)
                for word in words[a:b].tolist():
                    short = (short * int(_WORD_BASE) + word) % 2**64
                yield mix(np.array([short], np.uint64))
            else:
                yield runs[:0]
