"""An FM-index over word sequences, searched for many sequences at once.

The Burrows-Wheeler transform is held in a wavelet tree of packed bits, one
level per bit of a word's number, so a rank query costs one look-up a level.
Every sequence has a weight, the times it stands in the collection; the count
of a match is the weight of all places where it occurs.
"""

from __future__ import annotations

import numpy as np


class FMIndex:
    """``words`` holds all sequences one after another, ``bounds`` where they begin and the total.

    Matches longer than ``depth`` words may be told apart no further."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, weights: np.ndarray, depth: int):
        sizes = np.diff(bounds)
        at = np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)
        text = np.zeros(len(words) + len(sizes), np.int64)          # 0 ends every sequence
        text[at] = np.unique(words, return_inverse=True)[1] + 1
        self.text, self.starts = text, bounds[:-1] + np.arange(len(sizes))
        order, rank, width = np.argsort(text, kind="stable"), text, 1
        while width < depth:
            ahead = np.zeros_like(rank)
            ahead[:-width] = rank[width:] + 1
            ahead[text == 0] = 0
            key = rank * (int(rank.max()) + 2) + ahead
            order = np.argsort(key, kind="stable")
            steps = np.r_[0, np.cumsum(key[order][1:] != key[order][:-1])]
            rank = np.empty_like(rank)
            rank[order] = steps
            width *= 2
        self.weight = np.r_[0, np.cumsum(np.repeat(weights, sizes + 1)[order])]
        self.first = np.searchsorted(text[order], np.arange(int(text.max()) + 2))
        last = text[order - 1]
        self.bits, self.counts, self.zeros = [], [], []
        for level in reversed(range(int(text.max()).bit_length())):
            bit = (last >> level) & 1
            packed = np.packbits(np.r_[bit, np.zeros(-len(bit) % 64 + 64, np.int64)].astype(np.uint8), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.counts.append(np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.zeros.append(len(bit) - int(bit.sum()))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        self.base = self._follow(np.arange(len(self.first)), np.zeros(len(self.first), np.int64))

    def _follow(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        levels = len(self.bits)
        for level in range(levels):
            ones = self.counts[level][at >> 6] + np.bitwise_count(self.bits[level][at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where((words >> (levels - 1 - level)) & 1, self.zeros[level] + ones, at - ones)
        return at

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of matches with one more word in front."""
        both = self._follow(np.r_[words, words], np.r_[low, high]) - np.r_[self.base[words], self.base[words]]
        return self.first[words] + both[:len(words)], self.first[words] + both[len(words):]

    def repeated(self, sizes: np.ndarray, window: int) -> list[tuple[int, int, int]]:
        """(sequence, first word, last word) of stretches of at least ``window`` words that occur more than once.

        Every window that occurs more than once lies within a stretch.  For the
        leftmost open window of a sequence the search first asks for the whole
        rest, then halves the gap between the longest stretch known to repeat and
        the shortest known not to.  A search runs from the right end to the left;
        where a single window fails, all windows over the failing part are done."""
        seq = np.flatnonzero(sizes >= window)
        begin, low_end = np.zeros(len(seq), np.int64), np.full(len(seq), -1)
        high_end = sizes[seq].copy()               # the shortest end known to fail, or the size
        end = high_end - 1
        at = end + 1
        low, high = np.zeros(len(seq), np.int64), np.full(len(seq), len(self.text))
        out = []
        while len(seq):
            at -= 1
            low, high = self.extend(self.text[self.starts[seq] + at], low, high)
            many = self.weight[high] - self.weight[np.minimum(low, high)] > 1
            done = ~many | (at == begin)
            if not done.any():
                continue
            i = np.flatnonzero(done)
            good = many[i]
            low_end[i[good]] = end[i[good]]
            high_end[i[~good]] = end[i[~good]]
            none = ~good & (end[i] == begin[i] + window - 1)  # not even one window: go past the failing word
            begin[i[none]] = at[i[none]] + 1
            high_end[i[none]] = sizes[seq[i[none]]]
            low_end[i[none]] = -1
            found = ~none & (low_end[i] >= 0) & (low_end[i] + 1 == high_end[i])
            for s, a, b in zip(seq[i[found]], begin[i[found]], low_end[i[found]]):
                out.append((int(s), int(a), int(b)))
            begin[i[found]] = low_end[i[found]] - window + 2
            high_end[i[found]] = sizes[seq[i[found]]]
            low_end[i[found]] = -1
            fresh = none | found
            end[i] = np.where(fresh, high_end[i] - 1, np.where(low_end[i] < 0, begin[i] + window - 1, (low_end[i] + high_end[i]) // 2))
            at[i] = end[i] + 1
            low[i], high[i] = 0, len(self.text)
            stay = begin + window <= sizes[seq]
            seq, begin, low_end, high_end, end, at, low, high = (x[stay] for x in (seq, begin, low_end, high_end, end, at, low, high))
        return out
