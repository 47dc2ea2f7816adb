"""Word and n-gram hashes of whole Arrow text columns, without a Python loop per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are polynomial prefix sums modulo 2**64 over
fixed pseudo-random byte values, finished by a mixing step, so equal words get
equal hashes on every executor and in every run. Texts may hold any
characters; null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = SPACE.copy()
PUNCTUATION[list(b".,;:!?\"'()[]{}<>*#$%&|/\\-_+=~`^@")] = True

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1

# Bytes of text handled at once: bounds a worker's memory at about fifty times this.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit numbers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
    if fold:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of an odd base and of its inverse, modulo 2**64."""
    out = []
    for b in (base, pow(base, -1, _MASK + 1)):
        p = np.full(1 << bits, b, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _prefix_hashes(values: np.ndarray, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end) of a sequence of 64-bit values."""
    up, down = _powers(base, max(16, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


@dataclass
class Words:
    """Words of consecutive texts: hash, row of the text, byte span; ``first[r]`` is row r's first word."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(start word, hash) of every run of ``n`` words that lies within one text."""
        at = np.arange(max(0, len(self.hash) - n + 1))
        at = at[self.row[at] == self.row[at + n - 1]]
        return at, _prefix_hashes(self.hash, _WORD_BASE, at, at + n)

    def whole(self, rows: np.ndarray) -> np.ndarray:
        """One hash of all the words of each given row."""
        return _prefix_hashes(self.hash, _WORD_BASE, self.first[rows], self.first[rows + 1])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def hash_words(texts: pa.Array, fold: bool, breaks: np.ndarray = SPACE) -> Words:
    """All words of a text column; ``fold`` ignores the case of A-Z, ``breaks`` marks the bytes between words."""
    data, offsets = text_buffer(texts)
    inside = ~breaks[data]
    opens = np.ones(len(data) + 1, bool)
    opens[1:] = ~np.append(inside, False)[:-1] if len(data) else True
    opens[offsets] = True
    start = np.flatnonzero(inside & opens[:-1])
    closes = np.append(~inside[1:], True) if len(data) else np.zeros(0, bool)
    closes = closes | opens[1:]
    end = np.flatnonzero(inside & closes) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(_prefix_hashes(_VALUES[fold][data], _BYTE_BASE, start, end), row, start, end, first)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``most`` bytes of text, whole texts each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


class Vocabulary:
    """Finds the places of known word hashes in long arrays of hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index in ``words``, index of the known word) of every word that is known."""
        at = np.flatnonzero(self.seen[words >> np.uint64(44)])
        code = np.minimum(np.searchsorted(self.hashes, words[at]), len(self.hashes) - 1)
        known = self.hashes[code] == words[at]
        return at[known], code[known]
