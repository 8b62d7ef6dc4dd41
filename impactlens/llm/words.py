"""Words of texts as 64-bit hashes, computed for a whole Arrow column at once.

A word is a longest run of characters other than space and the controls tab to carriage
return; A-Z count as a-z.  Hashes of equal words are equal everywhere, so they can stand
for the words in joins and sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32
LOWER += 1
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX_A, MIX_B = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
HALF = np.uint64(32)
SEGMENT = 1 << 18

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to at least ``n``, modulo 2**64."""
    if base not in _powers or len(_powers[base]) <= n:
        steps = np.full(max(n, SEGMENT) + 64, base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a bijection)."""
    h = (h ^ (h >> HALF)) * MIX_A
    h = (h ^ (h >> HALF)) * MIX_B
    return h ^ (h >> HALF)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offset of every row (one more than rows)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's first word (one more than rows).

    Bytes are taken in segments that end between two words, so memory follows the segment
    and the longest word, not the longest text.
    """
    data, offsets = utf8(column)
    at, last = int(offsets[0]), int(offsets[-1])
    hashes, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    while at < last:
        end = min(at + SEGMENT, last)
        while end < last and IS_WORD[data[end - 1]]:
            end += 1
        part = data[at:end]
        inside = IS_WORD[part]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end)] - at
        starts[edges] |= inside[edges]
        ends[edges - 1] |= inside[edges - 1]
        first, stop = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(LOWER[part] * powers(BASE, len(part))[: len(part)], out=sums[1:])
        hashes.append(mix((sums[stop] - sums[first]) * powers(INVERSE, len(part))[first]))
        begins.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words of one text, sorted.

    A text with fewer words has its whole sequence as its only shingle; one without words
    has none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        out = mix(out + np.uint64(size)) + words[k : len(words) - size + 1 + k]
    return np.unique(mix(out))


def permutations(samples: int) -> np.ndarray:
    """Odd multipliers of ``samples`` MinHash permutations of 32-bit values."""
    return np.random.default_rng(7).integers(1 << 16, 1 << 31, samples, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def minhash(items: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """MinHash samples (32 bits each) of a set of 64-bit hashes that isn't empty."""
    items = (items >> HALF).astype(np.uint32)
    out = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(items), 1024):
        np.minimum(out, (items[i : i + 1024, None] * multipliers).min(axis=0), out=out)
    return out
