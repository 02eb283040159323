"""Vectorised word hashing over Arrow string columns.

A word is a maximal run of bytes other than ASCII white space (space and the
control characters 9 to 13).  Hashing works on the UTF-8 bytes of a whole block
of documents at once, so no Python object is made per word.  Every place in a
word has a random factor of its own, so any two different words share a hash
with a probability below 2^-56.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20

_MIX = np.uint64(0xD6E8FEB86659FD93)
_ROLL = np.uint64(0xC2B2AE3D27D4EB4F)


def _random_factors(n: int) -> np.ndarray:
    return np.random.default_rng(20).integers(0, 2**64, n, dtype=np.uint64)


def _byte_values(fold_case: bool) -> np.ndarray:
    """One value per byte, from 1 on; white space counts zero."""
    values = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    values[[32, 9, 10, 11, 12, 13]] = 0
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
# One random factor for each place in a word; longer words extend the table with the same sequence.
_FACTORS = [_random_factors(1 << 12)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    out = values ^ (values >> np.uint64(32))
    out *= _MIX
    out ^= out >> np.uint64(29)
    out *= _MIX
    return out ^ (out >> np.uint64(32))


@dataclass
class Words:
    """The words of a block of documents: document i owns words bounds[i]:bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Split and hash the words of every text; ``fold_case`` lower-cases A-Z first."""
    data, offsets = text_bytes(texts)
    values = _VALUES[fold_case][data]
    in_word = values != 0
    first = in_word.copy()
    first[1:] &= ~in_word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = in_word[edges]
    last = in_word.copy()
    last[:-1] &= ~in_word[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    last[edges] = in_word[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), bounds, starts, ends, data)
    longest = int((ends - starts).max())
    if longest >= len(_FACTORS[0]):
        _FACTORS[0] = _random_factors(2 * longest)
    places = np.arange(starts[0], len(data))
    places -= np.repeat(starts, np.diff(starts, append=len(data)))
    # White space after a word may run past the table; its value is zero.
    factors = _FACTORS[0].take(places, mode="clip")
    factors *= values[starts[0]:]
    hashes = np.add.reduceat(factors, starts - starts[0])
    return Words(mix(hashes), bounds, starts, ends, data)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, length):
        out *= _ROLL
        out += hashes[i:i + n]
    return mix(out)


def text_blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of whole rows with about ``limit`` bytes of text each."""
    texts = batch.column(column)
    sizes = np.cumsum(np.nan_to_num(np.asarray(pc.binary_length(texts).to_numpy(zero_copy_only=False), float)))
    start = 0
    while start < len(texts):
        base = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, base + limit)))
        yield batch.slice(start, stop - start)
        start = stop
