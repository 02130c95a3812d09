"""Vectorised word splitting and hashing of whole text columns.

Texts are lower-cased over A-Z only and split at the bytes of a separator
set. A word is identified by a 64-bit hash, a run of words by a 64-bit hash of
its word hashes, so that nothing is done per word in Python.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Word bytes: everything but white space (blank, tab to carriage return), and
# digits, letters and all bytes of non-ASCII characters.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_SEGMENT = 1 << 17  # bytes hashed together; the power tables then stay in the processor's cache
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """Words of a column of texts. Text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # lower-cased bytes of all texts
    start: np.ndarray  # byte offsets of words in data
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def text(self, i: int, j: int) -> bytes:
        """Words ``i`` to ``j`` (exclusive) as they stand in the text, with what is between them."""
        return self.data[self.start[i]:self.end[j - 1]].tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and ``base ** -i`` modulo 2**64 for i below at least ``n``."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, _SEGMENT + 1)
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            powers = np.full(size, factor, np.uint64)
            powers[0] = 1
            tables.append(np.multiply.accumulate(powers))
        have = (tables[0], tables[1])
        if size <= 1 << 22:
            _powers[base] = have
    return have


def _range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hashes of ``values[start:end]`` for ranges whose starts and ends ascend."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + _SEGMENT, "right")))
        high = end[j - 1]
        up, down = _power_tables(base, high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((values[low:high].astype(np.uint64) + np.uint64(1)) * up[:high - low], out=sums[1:])
        out[i:j] = (sums[end[i:j] - low] - sums[start[i:j] - low]) * down[start[i:j] - low]
        i = j
    return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE) -> Words:
    """Lower-case A-Z, then take the runs of ``word_bytes`` in every text."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64), none.astype(np.uint64))
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # words don't run on from one text into the next
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins[filled] = inside[filled]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    data = _LOWER[data]
    return Words(data, start, end, np.searchsorted(start, offsets), _range_hashes(data, start, end, _BYTE_BASE))


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all runs of ``n`` words that lie in one text."""
    total = len(words.hash)
    if total < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    whole = np.ones(total - n + 1, bool)
    for k in range(1, n):  # a run may not cross the first word of a later text
        crossed = words.first[1:-1] - k
        whole[crossed[(crossed >= 0) & (crossed <= total - n)]] = False
    at = np.flatnonzero(whole)
    return at, _range_hashes(words.hash, at, at + n, _WORD_BASE)


def runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words of each text, and where each text's begin.

    A text of fewer words, but not none, has one run: all its words.
    """
    size = np.diff(words.first)
    at, hashes = windows(words, n)
    counts = np.maximum(size - n + 1, 0)
    short = np.flatnonzero((size > 0) & (size < n))
    if len(short):
        begin = words.first[:-1][short]
        whole = _range_hashes(words.hash, begin, begin + size[short], _WORD_BASE)
        place = np.searchsorted(at, begin)
        hashes = np.insert(hashes, place, whole)
        counts[short] = 1
    return hashes, np.concatenate([[0], np.cumsum(counts)])
