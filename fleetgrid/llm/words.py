"""Hash the words of whole columns of text at once.

A word is a run of bytes other than space and \\t..\\r.  Every word gets a
64-bit Rabin-Karp hash, read off a running sum over the bytes, so a batch of
texts costs a few passes of numpy whatever the number of words.  Hashes of runs
of words are built from the word hashes in the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 5  # 5 modulo 8: its powers take as many values as possible
_STEP = 0xD1342543DE82EF95
_CHUNK = 1 << 19
_tables: dict[str, np.ndarray] = {}

SPACES = bytes([9, 10, 11, 12, 13, 32])
LOWER = bytes(range(256)).lower()
PLAIN = bytes(range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if "base" not in _tables or len(_tables["base"]) < n:
        for name, factor in (("base", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
            row = np.full(max(n, _CHUNK + 1), factor, np.uint64)
            row[0] = 1
            _tables[name] = np.multiply.accumulate(row)
    return _tables["base"], _tables["inverse"]


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, fold: bytes = PLAIN):
    """Where words start and end, and each row's first word (and the total last).

    ``fold`` replaces bytes first: those it turns into white space end words.
    """
    inside = np.isin(np.frombuffer(fold, np.uint8), np.frombuffer(SPACES, np.uint8), invert=True)[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array, fold: bytes = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of a column, and each row's first word.

    Row i has the words first[i]:first[i + 1].
    """
    data, offsets = column_bytes(texts)
    starts, ends, first = find_words(data, offsets, fold)
    weights = mix(np.arange(1, 257, dtype=np.uint64))[np.frombuffer(fold, np.uint8)]
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # some words at a time, so that sums stay in the processor's cache
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _CHUNK, "right")))
        low, high = starts[at], ends[to - 1]
        base, inverse = _powers(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(weights[data[low:high]] * base[:high - low], out=sums[1:])
        begin = starts[at:to] - low
        out[at:to] = mix((sums[ends[at:to] - low] - sums[begin]) * inverse[begin])
        at = to
    return out, first


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words, by first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, length):
        out *= np.uint64(_STEP)
        out += words[i:i + n]
    return mix(out)
