"""HyperMinHash signatures of word-shingle sets.

A set's hashes are dealt into buckets; a bucket keeps its smallest hash, stored
as the number of leading zeros and a few mantissa bits.  One byte per bucket is
enough to compare sets, because a chance agreement can be corrected for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gamepulse.llm.words import iter_words, mix, random_values, window_hashes, window_starts

#: Buckets that a band compares, and bands.  Sets of similarity 0.75 share no
#: band once in a million pairs.
BAND, BANDS = 6, 72
BUCKETS = BAND * BANDS

_ZERO_BITS, _MANTISSA_BITS = 3, 5

#: Chance that two different hashes leave the same byte: a geometric number of
#: leading zeros must agree, and then the mantissa.
COLLISION = 1 / 3 / (1 << _MANTISSA_BITS)

#: For every empty bucket, the order in which the others lend it their value.
_LENDERS = (mix(random_values(BUCKETS * BUCKETS, 5)) >> np.uint64(48)).astype(np.uint16).reshape(BUCKETS, BUCKETS)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row, words in ASCII lower case.

    A text of fewer than ``size`` words is one shingle; without words it has none.
    """
    for words in iter_words(column, lower=True):
        starts = window_starts(words.cuts, size)
        hashes = window_hashes(words.hashes, starts, size, seed=3)
        cuts = np.searchsorted(starts, words.cuts)
        for i, count in enumerate(words.counts()):
            if count >= size:
                found = np.sort(hashes[cuts[i] : cuts[i + 1]])
                fresh = np.ones(len(found), bool)
                fresh[1:] = found[1:] != found[:-1]
                yield found[fresh]
            elif count:
                yield window_hashes(words.hashes[words.cuts[i] : words.cuts[i + 1]], np.zeros(1, int), int(count), seed=4)
            else:
                yield np.zeros(0, np.uint64)


def digest(shingles: np.ndarray) -> bytes:
    """Identity of a set of shingles."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def registers(shingles: np.ndarray) -> np.ndarray:
    """One byte per bucket; an empty bucket takes the value of one that it picks at random.

    The pick depends on the bucket and on which others are filled, so similar
    sets agree on it and small sets are compared as fairly as large ones.
    """
    high = (shingles >> np.uint64(32)) * np.uint64(BUCKETS)
    bucket = (high >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(bucket), bool)  # hashes are sorted, so a bucket's smallest comes first
    first[1:] = bucket[1:] != bucket[:-1]
    filled = bucket[first]
    rest = mix(shingles[first]) >> np.uint64(12)  # 52 bits: exact as a float
    mantissa, exponent = np.frexp(rest.astype(float) + 0.5)
    zeros = np.clip(52 - exponent, 0, (1 << _ZERO_BITS) - 1)
    byte = (zeros << _MANTISSA_BITS) | ((mantissa - 0.5) * (2 << _MANTISSA_BITS)).astype(np.int64)
    out = np.zeros(BUCKETS, np.uint8)
    out[filled] = byte
    if len(filled) < BUCKETS:
        empty = np.ones(BUCKETS, bool)
        empty[filled] = False
        empty = np.flatnonzero(empty)
        out[empty] = byte[_LENDERS[empty[:, None], filled].argmin(axis=1)]
    return out


_BAND_WEIGHTS = random_values(BAND, 6)
_BAND_SEEDS = random_values(BANDS, 7)


def band_keys(values: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each row of registers."""
    bands = values.reshape(-1, BANDS, BAND).astype(np.uint64)
    return mix((bands + np.uint64(1)) @ _BAND_WEIGHTS + _BAND_SEEDS).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of rows of registers, corrected for chance agreement."""
    return np.clip(((a == b).mean(axis=-1) - COLLISION) / (1 - COLLISION), 0, 1)


def sketches(values: np.ndarray) -> np.ndarray:
    """Two bits of every register, a quarter of the size: the low bits of all, then the next ones."""
    planes = [np.packbits((values >> bit) & 1, axis=-1) for bit in (0, 1)]
    return np.concatenate([np.pad(p, ((0, 0), (0, -p.shape[1] % 8))) for p in planes], axis=1)


def sketches_agree(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, similarity: float, margin: float) -> np.ndarray:
    """Whether rows of sketches may belong to sets of ``similarity``, up to ``margin`` standard errors.

    ``sizes`` is the number of shingles of the smaller set of each pair.
    """
    differ = a.view(np.uint64) ^ b.view(np.uint64)
    half = differ.shape[1] // 2
    agree = 1 - np.bitwise_count(differ[:, :half] | differ[:, half:]).sum(axis=1, dtype=np.int64) / BUCKETS
    expected = similarity + (1 - similarity) / 4  # different hashes leave the same two bits once in four
    return agree >= expected - margin * np.sqrt(expected * (1 - expected) / np.minimum(sizes, BUCKETS))
