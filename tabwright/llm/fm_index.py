"""A compressed full-text index over sequences of numbers: a wavelet matrix over their Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector of packed words with a running count, which ranks any positions at once."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-len(bits) // 64) * 64 + 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class FMIndex:
    """Finds where patterns of up to ``depth`` symbols occur. Symbols count from 1; 0 only separates."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, reach = text.astype(np.int64), 1
        while reach < depth + 1:
            following = np.zeros_like(rank)
            following[:-reach] = rank[reach:] + 1
            rank = np.unique(rank * (int(rank.max(initial=0)) + 2) + following, return_inverse=True)[1]
            reach *= 2
        self.places = np.argsort(rank, kind="stable")
        symbols = text[self.places - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.levels = []
        for level in range(int(text.max(initial=1)).bit_length() - 1, -1, -1):
            bits = (symbols >> level) & 1
            self.levels.append((level, Bits(bits)))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each position of the transform."""
        start = np.zeros_like(at)
        for level, bits in self.levels:
            one = (symbol >> level) & 1 == 1
            ones, start_ones = bits.ones(at), bits.ones(start)
            at = np.where(one, bits.zeros + ones, at - ones)
            start = np.where(one, bits.zeros + start_ones, start - start_ones)
        return at - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of ``places`` where each row of ``patterns`` occurs, by backward search."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.places), np.int64)
        for symbol in patterns.T[::-1]:
            low = self.first[symbol] + self._rank(symbol, low)
            high = self.first[symbol] + self._rank(symbol, high)
        return low, high
