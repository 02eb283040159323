"""A compressed full-text index of word sequences, searched backwards.

The sequences are joined, a separator after each, and their suffixes sorted by
as many words as a window has.  The words before the sorted suffixes are kept in
a wavelet matrix of packed bits; counting a word in a prefix of them extends a
match by one word to the left.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class Bits:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        word, bit = ends >> 6, (ends & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((_ONE << bit) - _ONE))


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.first = self._descend(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _descend(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(ends)
            ends = np.where(symbols >> shift & 1, zeros + ones, ends - ones)
        return ends

    def count(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._descend(symbols, ends) - self.first[symbols]


def _ranks(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense ranks of pairs, and the order that sorts them."""
    keys = first * (int(second.max()) + 1) + second
    order = np.argsort(keys)
    found = keys[order]
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(np.append(False, found[1:] != found[:-1]))
    return ranks, order


class FmIndex:
    """Index of sequences of symbols from 1 up, for patterns of at most ``window`` symbols (2 or more).

    ``labels`` has a number per sequence; a window's label is the smallest among
    the sequences that hold it.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, labels: np.ndarray, window: int):
        self.window = window
        self.ends = np.cumsum(lengths + 1) - 1
        self.lengths = lengths
        self.text = np.insert(symbols, np.cumsum(lengths), 0)
        ranks, width = self.text, 1
        while 2 * width < window:
            ranks, width = _ranks(ranks, np.roll(ranks, -width))[0], 2 * width
        shorter = _ranks(ranks, np.roll(ranks, width - window + 1))[0] if window > width + 1 else ranks
        ranks, order = _ranks(ranks, np.roll(ranks, width - window))
        n_symbols = int(self.text.max()) + 1
        self.preceding = WaveletMatrix(self.text[order - 1], n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=n_symbols))])
        # Suffixes that agree in all but the last word of a window lie between two of these edges.
        self.edges = np.append(np.flatnonzero(np.append(True, np.diff(shorter[order]) != 0)), len(order))
        self.group = shorter[order]
        self.windows = ranks[order]
        self.labels = np.minimum.reduceat(np.repeat(labels, lengths + 1)[order], np.flatnonzero(np.append(True, np.diff(self.windows) != 0)))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the suffixes that start with a pattern to those that start with the symbol and the pattern."""
        found = self.preceding.count(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        return self.smaller[symbols] + found[:len(low)], self.smaller[symbols] + found[len(low):]

    def window_labels(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sequence, first symbol and label of every window, found by reading each sequence backwards once."""
        order = np.argsort(-self.lengths, kind="stable")
        active = np.searchsorted(-self.lengths[order], -np.arange(int(self.lengths.max())), side="left")
        low, high = np.zeros(len(order), np.int64), np.full(len(order), len(self.text))
        found = []
        for step, n in enumerate(active):
            rows = order[:n]
            low, high = self.extend(self.text[self.ends[rows] - 1 - step], low[:n], high[:n])
            if step + 1 >= self.window:
                found.append((rows, self.lengths[rows] - 1 - step, self.labels[self.windows[low]]))
                group = self.group[low]
                low, high = self.edges[group], self.edges[group + 1]
        sequences, starts, labels = (np.concatenate(parts) for parts in zip(*found))
        place = np.lexsort((starts, sequences))
        return sequences[place], starts[place], labels[place]
