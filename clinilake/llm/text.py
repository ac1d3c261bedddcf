"""Words and hashes of whole Arrow batches of text, computed without a Python loop over words.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. Hashes are
64-bit: a polynomial over the bytes (or over the word hashes of a window),
taken from prefix sums modulo 2**64 and then mixed. Long ranges are hashed by
BLAKE2b instead, as no such polynomial tells certain long ranges apart. Equal
content gives equal hashes in every process and on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: UTF-8 bytes that are hashed at a time; a longer text is a slice of its own.
SLICE_BYTES = 256 << 10

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Values from which on a range is hashed by BLAKE2b.
LONG_RANGE = 512
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 64, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 2 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair of bounds."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts])
    for i in np.flatnonzero(ends - starts >= LONG_RANGE):
        hashes[i] = int.from_bytes(hashlib.blake2b(values[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return hashes


class TextSlice:
    """Some texts of a batch: their bytes, words and hashes. A null text is empty."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @classmethod
    def of(cls, texts: pa.Array) -> TextSlice:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
        return cls(data, bounds - bounds[0])

    def only(self, kept: np.ndarray) -> TextSlice:
        """The texts for which ``kept`` is true."""
        lengths = np.diff(self.bounds)
        return TextSlice(self.data[np.repeat(kept, lengths)], np.concatenate([[0], np.cumsum(lengths[kept])]))

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        solid = np.zeros(len(self.data) + 1, bool)
        solid[:-1] = ~SPACE[self.data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        begins[self.bounds[:-1]] |= solid[self.bounds[:-1]]
        starts = np.flatnonzero(begins[:-1])
        after = np.flatnonzero(solid[:-1] & ~solid[1:]) + 1
        if len(after) != len(starts):  # a word that ends where the next text begins with one
            stops = np.zeros(len(self.data) + 1, bool)
            stops[after] = True
            inner = self.bounds[1:-1]
            inner = inner[(inner > 0) & (inner < len(self.data))]
            stops[inner] |= solid[inner - 1]
            after = np.flatnonzero(stops)
        return starts, after

    @property
    def starts(self) -> np.ndarray:
        """Where each word starts in ``data``."""
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        return self._edges[1]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Text i has the words word_bounds[i] up to word_bounds[i + 1]."""
        return np.searchsorted(self.starts, self.bounds)

    @cached_property
    def words(self) -> np.ndarray:
        """A hash for each word."""
        return range_hashes(BYTE_VALUES[self.data], self.starts, self.ends)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.word_bounds))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` consecutive words of one text."""
        n = len(self.words)
        first = np.arange(max(0, n - size + 1))
        first = first[first + size <= self.word_bounds[1:][self.text_of_word[first]]]
        return first, range_hashes(self.words, first, first + size)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, TextSlice]]:
    """Cut a batch into parts of at most ``most`` bytes of text, or of one row."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, "right"))
        part = batch.slice(start, max(1, stop - start))
        yield part, TextSlice.of(part.column(column))
        start += part.num_rows
