"""A run-length index over byte strings, searched by streaming matching statistics.

The Burrows-Wheeler transform of repetitive strings consists of few runs of
equal bytes.  The index holds those runs, with the text position at both ends
of each.  A string streamed through it from right to left learns, for each of
its bytes, a place in the indexed text where the longest match begins: while
the bytes agree the place moves along, and where they part it jumps to the
nearest run of the wanted byte whose text agrees longest with the match so far.
"""

from __future__ import annotations

import numpy as np

_UNIT = 8   # bytes compared as one number


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def join(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings one after another, each closed by 0, and where they start.  Bytes are raised by one, as 0xFF is none of UTF-8."""
    sizes = np.array([len(p) + 1 for p in parts])
    text = np.concatenate([x for p in parts for x in (p + np.uint8(1), np.zeros(1, np.uint8))])
    return text, np.cumsum(sizes) - sizes


class RunIndex:
    """``text`` as ``join`` gives it.  Suffixes are told apart by their first 128 bytes or more."""

    def __init__(self, text: np.ndarray):
        self.text = text
        packed = text.astype(np.uint64)
        for width in (1, 2, 4):
            packed = packed << np.uint64(8 * width) | _ahead(packed, width)
        self.packed, self.ranks = packed, {}
        order = np.argsort(packed)
        key, width = packed, _UNIT
        while True:
            sorted_key = key[order]
            rank = np.empty(len(text), np.int64)
            rank[order] = np.cumsum(np.r_[0, sorted_key[1:] != sorted_key[:-1]])
            self.ranks[width] = rank.astype(np.int32)
            if width == 128:
                break
            key = rank * (len(text) + 1) + _ahead(rank + 1, width)
            order = np.argsort(key)
            width *= 2
        last = text[order - 1]
        self.start = np.flatnonzero(np.r_[True, last[1:] != last[:-1]])
        self.end = np.r_[self.start[1:], len(text)] - 1
        self.byte = last[self.start].astype(np.int64)
        self.at_start, self.at_end = order[self.start], order[self.end]
        runs = len(self.start)
        by_byte = np.argsort(self.byte, kind="stable")
        self.sorted_runs = self.byte[by_byte] * runs + by_byte
        sizes = self.end - self.start + 1
        self.follow = np.empty(runs, np.int64)    # where a run's first suffix goes with its byte in front
        self.follow[by_byte] = np.cumsum(sizes[by_byte]) - sizes[by_byte]

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of suffixes, exact below 128 bytes."""
        a, b, out = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        last = len(self.text) - 1

        def step(same: np.ndarray, width: int) -> None:
            out[same] += width
            a[same] = np.minimum(a[same] + width, last)
            b[same] = np.minimum(b[same] + width, last)

        for width in (128, 64, 32, 16, 8):
            step(self.ranks[width][a] == self.ranks[width][b], width)
        for width in (4, 2, 1):
            shift = np.uint64(64 - 8 * width)
            step(self.packed[a] >> shift == self.packed[b] >> shift, width)
        return out

    def lengths(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, least: int = 0) -> np.ndarray:
        """The matching statistics: for every byte of the strings at ``starts`` of ``text``, the length of the longest match that begins there.

        A string is left as soon as no match of ``least`` bytes can begin in what remains of it; 0 stands there."""
        runs, out = len(self.start), np.zeros(len(text), np.int64)
        starts, sizes = starts[sizes > 0], sizes[sizes > 0]
        row, at, length = np.zeros(len(starts), np.int64), np.full(len(starts), self.at_start[0]), np.zeros(len(starts), np.int64)
        left = sizes.copy()
        while len(left):
            left = left - 1
            byte = text[starts + left].astype(np.int64)
            run = np.searchsorted(self.start, row, "right") - 1
            off = np.flatnonzero(self.byte[run] != byte)
            if len(off):
                after = np.searchsorted(self.sorted_runs, byte[off] * runs + run[off])
                later, earlier = self.sorted_runs[np.minimum(after, runs - 1)], self.sorted_runs[np.maximum(after - 1, 0)]
                has_later, has_earlier = later // runs == byte[off], earlier // runs == byte[off]
                later, earlier = later % runs, earlier % runs
                down = np.where(has_later, self._common(at[off], self.at_start[later]), -1)
                up = np.where(has_earlier, self._common(at[off], self.at_end[earlier]), -1)
                first = up >= down
                run[off] = np.where(first, earlier, later)
                row[off] = np.where(first, self.end[earlier], self.start[later])
                at[off] = np.where(first, self.at_end[earlier], self.at_start[later])
                length[off] = np.minimum(length[off], np.maximum(up, down))   # -1 where the index lacks the byte
            row = self.follow[run] + row - self.start[run]
            at, length = at - 1, length + 1
            out[starts + left] = length
            stay = (left > 0) & (length >= least - left)
            if not stay.all():
                starts, left, row, at, length = (x[stay] for x in (starts, left, row, at, length))
        return out
