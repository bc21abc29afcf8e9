"""Wavelet matrix: counts of a symbol before any place of a long sequence."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit vector that knows how many ones stand before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        # One word more than needed, so that the place after the last bit has a word too.
        self.words = np.zeros(len(bits) // 64 + 1, dtype="<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class WaveletMatrix:
    """Rank queries over symbols of ``n_bits`` bits.

    Level by level, from the highest bit down, the symbols are parted into those with a zero and
    those with a one, in their old order. A range of places thus shrinks to the ones of one symbol.
    """

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self.levels = []
        for bit in reversed(range(n_bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, _Bits(ones), len(symbols) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each place."""
        first, last = np.zeros(1, dtype=np.int64), places
        for bit, ones, zeros in self.levels:
            if symbol >> bit & 1:
                first, last = zeros + ones.rank(first), zeros + ones.rank(last)
            else:
                first, last = first - ones.rank(first), last - ones.rank(last)
        return last - first
