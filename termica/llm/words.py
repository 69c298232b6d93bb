"""Word and shingle hashes of whole texts, computed in numpy on Arrow's own buffers.

Words are runs of bytes between separators, with A-Z in lower case. A word's
hash is a polynomial in its bytes modulo 2**64, so the hashes of all words of
many texts come from one running sum, without a Python string for any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Texts are hashed together up to this many bytes; a longer text is hashed on its own.
CHUNK_BYTES = 1 << 20
#: Word counts are kept in this many cells by hash, in slices of 2**16.
COUNT_BITS, SLICE_BITS = 22, 16
U64 = np.uint64
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (splitmix64's finalizer)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: White space and ASCII punctuation, for words without what is attached to them.
NOT_A_LETTER = SPACE.copy()
NOT_A_LETTER[[i for i in range(128) if not chr(i).isalnum()]] = True

_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_VALUES = mix(np.arange(1, 257, dtype=U64))[_LOWER]


class Words(NamedTuple):
    """Words of some texts: those of text ``i`` are ``hashes[ends[i]:ends[i + 1]]``."""

    first: int
    hashes: np.ndarray
    ends: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of Arrow string columns. Null texts are empty."""

    def __init__(self, separators: np.ndarray = SPACE) -> None:
        self.separators = separators
        self._grow(CHUNK_BYTES)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(_ODD, n + 1), _powers(pow(_ODD, -1, 1 << 64), n + 1)

    def __call__(self, texts: pa.Array) -> Iterator[Words]:
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        n = len(texts)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, n + 1, 8 * texts.offset) if n else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        at = 0
        while at < n:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
            yield Words(at, *self._hash(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]))
            at = to

    def _hash(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        if not n:
            return np.zeros(0, U64), np.zeros(len(offsets), np.int64)
        if n >= len(self.up):
            self._grow(n)
        inside = ~self.separators[data]
        # A word begins or ends where white space or another text does.
        cut = np.zeros(n + 1, bool)
        cut[offsets] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | cut[1:n]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | cut[1:n]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(n + 1, U64)
        np.cumsum(_VALUES[data] * self.up[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts]), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of each run of ``k`` words; of the whole sequence if it has fewer; repeats are kept."""
    if not len(words):
        return words
    k = min(k, len(words))
    out = np.full(len(words) - k + 1, k, U64)
    for i in range(k):
        out = out * U64(_ODD) + words[i : len(words) - k + 1 + i]
    return mix(out)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, counts = WordHasher(), np.zeros(1 << COUNT_BITS, np.uint32)
    for batch in batches:
        for words in hasher(batch.column(0)):
            np.add.at(counts, words.hashes >> U64(64 - COUNT_BITS), 1)
    slices = counts.reshape(-1, 1 << SLICE_BITS)
    for i in np.flatnonzero(slices.any(axis=1)):
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([slices[i].tobytes()])], ["slice", "counts"])


def _add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums.setdefault(i, np.zeros(1 << SLICE_BITS))[:] += np.frombuffer(counts.as_buffer(), np.uint32)
    for i, total in sums.items():
        common = np.minimum(np.rint(8 * np.log2(total + 1)), 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([common.tobytes()])], ["slice", "counts"])


def word_commonness(docs: DataFrame, text: str) -> np.ndarray:
    """How common words are over all texts, by the top bits of their hash, on a logarithmic scale (4 MB).

    An entry is 8 * log2(count + 1). Words that share a cell count together, so use
    this to arrange work, not for results.
    """
    schema = "slice int, counts binary"
    parts = docs.select(text).mapInArrow(_count_words, schema).repartition("slice").mapInArrow(_add_slices, schema)
    out = np.zeros((1 << (COUNT_BITS - SLICE_BITS), 1 << SLICE_BITS), np.uint8)
    for i, counts in parts.collect():
        out[i] = np.frombuffer(counts, np.uint8)
    return out.ravel()


def commonness_of(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    return common[hashes >> U64(64 - COUNT_BITS)]
