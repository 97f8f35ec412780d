"""Word hashing over whole Arrow batches.

Texts are hashed with numpy over the batch's UTF-8 buffer, not row by row:
a word's hash is a polynomial of random per-byte values, summed per word, so
equal words give equal 64-bit hashes in every task.  Words are runs of
characters other than blank, tab and the line breaks 0x0A-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20     # text handled at once, so that scratch arrays stay small
_CHUNK = 1 << 18          # positions with a power of the hash base
_BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Values of bytes (exact and A-Z folded), powers of the base and of its inverse."""
    exact = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    exact[[9, 10, 11, 12, 13, 32]] = 0
    folded = exact.copy()
    folded[65:91] = folded[97:123]
    powers = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.full(_CHUNK, base, np.uint64)
        p[0] = 1
        powers.append(np.cumprod(p, dtype=np.uint64))
    return exact, folded, *powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold at most ``most`` bytes, or one longer row."""
    sizes = np.cumsum(np.asarray(pc.binary_length(column).fill_null(0), np.int64))
    start, done = 0, 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(sizes, done + most, "right")))
        yield start, end
        start, done = end, int(sizes[end - 1])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets between them; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and len(offsets) else np.empty(0, np.uint8)
    return raw, offsets - (offsets[0] if len(offsets) else 0)


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start byte, end byte) of every word, and the first word of every text plus the total."""
    word = _tables()[0][raw] != 0
    inner = offsets[(offsets > 0) & (offsets < len(raw))]
    before = np.ones(len(raw), bool)
    before[1:] = ~word[:-1]
    before[inner] = True
    after = np.ones(len(raw), bool)
    after[:-1] = ~word[1:]
    after[inner - 1] = True
    starts = np.flatnonzero(word & before)
    return starts, np.flatnonzero(word & after) + 1, np.searchsorted(starts, offsets)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; ``fold_case`` treats A-Z as a-z."""
    exact, folded, up, down = _tables()
    values = folded if fold_case else exact
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _CHUNK, "right")))
        lo, hi = int(starts[i]), int(ends[j - 1])
        if hi - lo <= _CHUNK:
            own = starts[i:j] - lo
            out[i:j] = np.add.reduceat(values[raw[lo:hi]] * up[:hi - lo], own) * down[own]
        else:  # one word longer than the table of powers
            total = np.uint64(len(raw[lo:hi]))
            for k in range(lo, hi, _CHUNK):
                part = values[raw[k:min(k + _CHUNK, hi)]]
                total = mix(np.array([total + np.sum(part * up[:len(part)], dtype=np.uint64)], np.uint64))[0]
            out[i] = total
        i = j
    return mix(out)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` words, in order; shorter input gives none."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    h = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        h = (h ^ words[i:len(words) - n + 1 + i]) * np.uint64(_BASE)
        h ^= h >> np.uint64(29)
    return h
