"""Words and word windows of whole text columns, as numpy arrays.

Works on the UTF-8 bytes of an Arrow string column, so a batch of documents is
cut into words and hashed without a Python object per word.  Two kinds of word
are known: runs of anything but ASCII white space, and runs of letters and
digits (every non-ASCII character counts as a letter).  Hashes depend on the
text alone, never on the process that computed them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed in one go; a longer document is a chunk of its own.
CHUNK_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x2545F4914F6CDD1D
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_values(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit values for ``seed``."""
    return mix((np.arange(n, dtype=np.uint64) + np.uint64(seed * 1_000_003 + 1)) * _GOLDEN) | np.uint64(1)


def _byte_values(word_bytes: np.ndarray, lower: bool) -> np.ndarray:
    values = random_values(256, 1)
    if lower:
        values[65:91] = values[97:123]
    return np.where(word_bytes, values, np.uint64(0))


_ALL = np.arange(256)
SPACED = ~np.isin(_ALL, [32, 9, 10, 11, 12, 13])
ALNUM = (_ALL >= 128) | ((_ALL >= 48) & (_ALL <= 57)) | ((_ALL >= 65) & (_ALL <= 90)) | ((_ALL >= 97) & (_ALL <= 122))

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(size, b, np.uint64))])
            for b in (_BASE, _INVERSE)
        )
    return _powers


@dataclass
class Words:
    """Words of consecutive documents: byte spans, hashes and words per document."""

    first: int  #: row of the first document in its batch
    data: np.ndarray  #: UTF-8 bytes of the documents
    bounds: np.ndarray  #: where each document begins in ``data``, and where the last one ends
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    hashes: np.ndarray  #: 64-bit hash of each word
    cuts: np.ndarray  #: index of each document's first word, and the number of words

    def counts(self) -> np.ndarray:
        return np.diff(self.cuts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of its rows; null is empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def iter_words(column: pa.Array, kind: np.ndarray = SPACED, lower: bool = False) -> Iterator[Words]:
    """The words of every row, in chunks of about ``CHUNK_BYTES`` of text."""
    data, bounds = text_bytes(column)
    values = _byte_values(kind, lower)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        yield _words(row, data[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row], kind, values)
        row = last


def _words(first: int, data: np.ndarray, bounds: np.ndarray, kind: np.ndarray, values: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    edges = bounds[1:-1]  # words never reach over from one document into the next
    touching = edges[inside[edges] & inside[edges + 1]]
    begins[touching] = stops[touching] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    if len(starts):
        powers, inverse = _power_tables(len(data) + 1)
        hashes = mix(np.add.reduceat(values[data] * powers[: len(data)], starts) * inverse[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(first, data, bounds, starts, ends, hashes, np.searchsorted(starts, bounds))


def window_starts(cuts: np.ndarray, size: int) -> np.ndarray:
    """Indices of the words where a window of ``size`` words of one document begins."""
    n = int(cuts[-1])
    if n < size:
        return np.zeros(0, np.int64)
    whole = np.ones(n, bool)
    counts = np.diff(cuts)
    for back in range(1, size):  # the last size - 1 words of a document begin no window
        whole[cuts[1:][counts >= back] - back] = False
    return np.flatnonzero(whole)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size: int, seed: int = 2) -> np.ndarray:
    """64-bit hash of the ``size`` words from each start on."""
    weights = random_values(size, seed)
    total = np.zeros(len(starts), np.uint64)
    if len(starts) * 2 > len(hashes):
        n = len(hashes) - size + 1
        every = hashes[:n] * weights[0]
        for j in range(1, size):
            every += hashes[j : j + n] * weights[j]
        total = every[starts]
    else:
        for j in range(size):
            total += hashes[starts + j] * weights[j]
    return mix(total)
