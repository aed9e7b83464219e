"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

Texts are handled as one run of UTF-8 bytes. All word separators used here
are ASCII, so splitting bytes gives the same words as splitting characters.
A word's hash is a polynomial over its bytes, so one multiplication per byte
and one segmented sum hash every word of a batch at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the temporary arrays, not the texts.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_SPACES = [0x20, *range(0x09, 0x0E)]
_UPPER = range(0x41, 0x5B)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers, so that every bit depends on every other."""
    z = values ^ (values >> np.uint64(30))
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    separators: tuple[int, ...]
    fold_case: bool

    @property
    def codes(self) -> np.ndarray:
        """One random-looking code per byte value; zero for separators."""
        return _codes(self.separators, self.fold_case)


@lru_cache
def _codes(separators: tuple[int, ...], fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if fold_case:
        codes[list(_UPPER)] = codes[[c + 32 for c in _UPPER]]
    codes[list(separators)] = 0
    return codes


#: Words are runs without white space, as written.
WRITTEN_WORDS = Alphabet(tuple(_SPACES), fold_case=False)
#: Words are runs without white space, with A-Z read as a-z.
FOLDED_WORDS = Alphabet(tuple(_SPACES), fold_case=True)
#: Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z read as a-z.
PLAIN_WORDS = Alphabet((*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)), fold_case=True)


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    hashes: np.ndarray  #: uint64 per word
    starts: np.ndarray  #: first byte of each word in ``data``
    ends: np.ndarray  #: byte after each word
    bounds: np.ndarray  #: words of text i are ``bounds[i]:bounds[i + 1]``
    data: np.ndarray  #: the texts' bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    def table(base: int) -> np.ndarray:
        powers = np.ones(size, np.uint64)
        done, step = 1, base
        while done < size:
            more = min(done, size - done)
            powers[done:done + more] = powers[:more] * np.uint64(step)
            done, step = done + more, step * step & _MASK
        return powers

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins; nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(column: pa.Array, alphabet: Alphabet) -> Words:
    """Finds and hashes every word of a string column."""
    data, bounds = text_bytes(column)
    codes = alphabet.codes
    inside = (codes != 0)[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    closes = inside
    closes[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        to = max(at + 1, np.searchsorted(ends, origin + BLOCK_BYTES, "right"))
        size = int(ends[to - 1] - origin)
        forward, backward = _powers(max(BLOCK_BYTES, size))
        values = codes[data[origin:origin + size]]
        values *= forward[:size]
        local = starts[at:to] - origin
        hashes[at:to] = np.add.reduceat(values, local) * backward[local]
        at = to
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, bounds), data)


def window_hashes(words: Words, width: int) -> np.ndarray:
    """The hash of the ``width`` words that start at each word of the batch.

    Windows that would run past the batch are hashed with the words there
    are; callers drop windows that leave their text.
    """
    out = np.zeros(len(words.hashes), np.uint64)
    factor = 1
    for i in range(min(width, len(out))):
        factor = factor * _BASE & _MASK
        out[:len(out) - i] += words.hashes[i:] * np.uint64(factor)
    return mix(out)
