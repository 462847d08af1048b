"""Hashed words and shingles of Arrow string columns, computed with numpy.

A word is a maximal run of bytes other than space and 0x09-0x0D, with A-Z lower-cased. The
hashes depend on the bytes alone, so every worker computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Documents are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[ord("A"):ord("Z") + 1] += np.uint64(32)
    return mix((folded + np.uint64(1)) * _BASE)


_BYTE_VALUES = _byte_values()
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, for at least ``n`` positions."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, r)])) for r in (_BASE, inverse))
    return _powers


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and document offsets of a string array; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of documents holding about ``SLICE_BYTES`` each; a longer document stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def _hash_part(data: np.ndarray, starts_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    solid = ~_SPACE[data]
    goes_on = np.concatenate([[False], solid[:-1], [False]])
    goes_on[:-1] &= solid
    goes_on[starts_doc] = False
    starts = np.flatnonzero(solid & ~goes_on[:-1])
    ends = np.flatnonzero(solid & ~goes_on[1:]) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up[:len(data)])])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes in text order and, for each document, the number of its words.

    A document beyond the slice size is cut at white space, so memory stays bounded.
    """
    lo, hi = int(offsets[0]), int(offsets[-1])
    if lo == hi:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    if len(offsets) > 2 or hi - lo <= 2 * SLICE_BYTES:
        inner = offsets[:-1][offsets[:-1] < offsets[1:]] - lo
        hashes, starts = _hash_part(data[lo:hi], inner)
        edges = np.searchsorted(starts, offsets - lo)
        return hashes, np.diff(edges)
    parts = []
    while lo < hi:
        cut = min(hi, lo + SLICE_BYTES)
        while cut < hi and not _SPACE[data[cut:cut + SLICE_BYTES]].any():
            cut = min(hi, cut + SLICE_BYTES)
        if cut < hi:
            cut += int(np.argmax(_SPACE[data[cut:cut + SLICE_BYTES]]))
        parts.append(_hash_part(data[lo:cut], np.zeros(1, np.int64))[0])
        lo = cut
    hashes = np.concatenate(parts)
    return hashes, np.array([len(hashes)])


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``width`` words.

    A text with fewer words has its whole word sequence as one shingle; a text without
    words, or null, has none.
    """
    data, offsets = buffers(texts)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    for first, last in slices(offsets):
        words, counts = hashed_words(data, offsets[first:last + 1])
        total = max(0, len(words) - width + 1)
        rolled = np.zeros(total, np.uint64)
        for i in range(width):
            rolled += words[i:i + total] * factors[i]
        rolled = mix(rolled)
        at = 0
        for n in counts.tolist():
            if n >= width:
                yield np.unique(rolled[at:at + n - width + 1])
            elif n:
                yield mix((words[at:at + n] * factors[:n]).sum(keepdims=True) + np.uint64(n))
            else:
                yield np.zeros(0, np.uint64)
            at += n
