"""A compressed full-text index over sequences of symbols."""

from __future__ import annotations

import numpy as np

from mailnet.llm.words import ranges, sorted_order


class FMIndex:
    """Burrows-Wheeler transform of some sequences in a wavelet matrix of packed bits.

    Suffixes are sorted by their first ``depth`` symbols or more, which is
    enough to search patterns of up to ``depth`` symbols. ``starts`` tells where
    each sequence begins in ``text``; no match spans two sequences.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, depth: int):
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        alphabet, codes = np.unique(symbols, return_inverse=True)
        self.text = np.zeros(len(symbols) + len(lengths), np.int64)  # 0 ends each sequence
        self.text[ranges(self.starts, lengths)] = codes + 1

        rank, width = self.text, 1
        self.suffixes = sorted_order(rank)
        while width < depth:  # sort by twice as many symbols each time
            key = rank * (int(rank.max()) + 2)
            key[: len(key) - width] += rank[width:] + 1
            self.suffixes = sorted_order(key)
            ordered = key[self.suffixes]
            rank = np.empty_like(key)
            rank[self.suffixes] = np.cumsum(np.concatenate(([False], ordered[1:] != ordered[:-1])))
            width *= 2

        level = self.text[self.suffixes - 1]
        self.bits, self.counts, self.zeros = [], [], []
        for shift in reversed(range(len(alphabet).bit_length())):
            bit = (level >> shift) & 1 == 1
            packed = np.packbits(np.append(bit, np.zeros(64 - len(bit) % 64, bool)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.counts.append(np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64))))
            self.zeros.append(len(bit) - int(bit.sum()))
            level = np.concatenate((level[~bit], level[bit]))
        self.first = np.searchsorted(self.text[self.suffixes], np.arange(len(alphabet) + 2))
        every = np.arange(len(alphabet) + 1)
        self.offset = self.first[:-1] - self._walk(every, np.zeros(len(every), np.int64))

    def _walk(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow positions of the transform through the wavelet matrix, each by its symbol's bits."""
        for level, (bits, counts, zeros) in enumerate(zip(self.bits, self.counts, self.zeros), 1):
            word, inside = at >> 6, (at & 63).astype(np.uint64)
            ones = counts[word] + np.bitwise_count(bits[word] & ((np.uint64(1) << inside) - np.uint64(1)))
            at = np.where((symbols >> (len(self.bits) - level)) & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of patterns with one more symbol in front."""
        return tuple(self.offset[symbols] + self._walk(symbols, at) for at in (low, high))

    def first_places(self, places: np.ndarray, size: int) -> np.ndarray:
        """Where the ``size`` symbols at each of ``places`` occur first.

        All patterns are searched backward together. One that has narrowed to a
        single suffix occurs nowhere else and is settled.
        """
        found = places.copy()
        asked, last = np.arange(len(places)), self.text[places + size - 1]
        low, high = self.first[last], self.first[last + 1]
        for step in range(size - 2, -1, -1):
            open_ = high - low > 1
            asked, low, high = asked[open_], low[open_], high[open_]
            low, high = self.extend(self.text[places[asked] + step], low, high)
        if len(asked):
            edges, which = np.unique(low, return_inverse=True)
            ends = np.zeros(len(edges), np.int64)
            ends[which] = high
            earliest = np.minimum.reduceat(np.append(self.suffixes, len(self.text)), np.stack((edges, ends), 1).ravel())[::2]
            found[asked] = earliest[which]
        return found
