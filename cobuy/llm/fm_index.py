"""A full-text index over a sequence of small integers (an FM-index).

The Burrows-Wheeler transform of the sequence is stored as a wavelet matrix,
one row of running bit counts per bit of the alphabet.  Backward search finds
how often phrases occur; every eighth suffix position is kept, and other
occurrences walk to the nearest kept one.  All steps work on many phrases at
once.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    size, step = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(size, np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (size + 1) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.cumsum(np.concatenate([[False], key[1:] != key[:-1]]))
        step *= 2
        if rank[order[-1]] == size - 1 or step >= size:
            return order


class FmIndex:
    """Index of ``text``, whose last symbol is 0 and occurs nowhere else."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        symbols = text[order - 1]
        self.size = len(text)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.bits = max(int(text.max()).bit_length(), 1)
        self.symbols = symbols
        self.zeros, self.ones = [], []
        for bit in reversed(range(self.bits)):
            flags = (symbols >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(flags)]))
            self.zeros.append(self.size - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[flags == 0], symbols[flags == 1]])
        self.sampled = np.where(order % SAMPLE_EVERY == 0, order, -1)

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol in the transform before each row."""
        low, high = np.zeros_like(row), row
        for level in range(self.bits):
            one = (symbol >> (self.bits - 1 - level)) & 1 == 1
            ones, zeros = self.ones[level], self.zeros[level]
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that start with each phrase.

        ``phrases`` has one row per phrase, aligned right; symbols must be
        positive.  Symbols unknown to the index match nothing.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        active = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            active = active[(lengths[active] >= back) & (low[active] < high[active])]
            symbol = phrases[active, -back]
            known = symbol < len(self.first) - 1
            high[active[~known]] = low[active[~known]]
            active, symbol = active[known], symbol[known]
            if len(active):
                low[active], high[active] = (
                    self.first[symbol] + self.rank(symbol, rows) for rows in (low[active], high[active])
                )
        return low, high

    def positions(self, rows: np.ndarray) -> np.ndarray:
        """Text position of the suffix in each row."""
        rows, found, steps = rows.copy(), np.full(len(rows), -1), np.zeros(len(rows), np.int64)
        open_rows = np.arange(len(rows))
        while len(open_rows):
            at = self.sampled[rows[open_rows]]
            found[open_rows[at >= 0]] = at[at >= 0]
            open_rows = open_rows[at < 0]
            symbol = self.symbols[rows[open_rows]]
            rows[open_rows] = self.first[symbol] + self.rank(symbol, rows[open_rows])
            steps[open_rows] += 1
        return found + steps
