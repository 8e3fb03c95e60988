"""CRC-32 of words and word sequences, for whole arrays at once.

The checksum of joined texts follows from the checksums of the parts, so a
sequence of words costs a few table look-ups whatever its length.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Longer words are rare and go through ``zlib`` one by one.
LONG_WORD = 48


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_BYTES = _byte_table()


def _look_up(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][(crc >> 8) & 255] ^ tables[2][(crc >> 16) & 255] ^ tables[3][crc >> 24]


def _zero_tables(powers: int) -> list[np.ndarray]:
    """Tables that carry a checksum over 1, 2, 4, ... zero bytes."""
    crc = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    tables = [_BYTES[crc & 255] ^ (crc >> 8)]
    while len(tables) < powers:
        tables.append(_look_up(tables[-1], tables[-1]))
    return tables


_ZEROS = _zero_tables(32)


def word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes of each word."""
    lengths = ends - starts
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    at = np.flatnonzero(lengths <= LONG_WORD)
    step = 0
    while len(at := at[lengths[at] > step]):
        known = crc[at]
        crc[at] = _BYTES[(known ^ data[starts[at] + step]) & 255] ^ (known >> 8)
        step += 1
    crc = ~crc
    for i in np.flatnonzero(lengths > LONG_WORD):
        crc[i] = zlib.crc32(data[starts[i] : ends[i]])
    return crc


def joined_checksums(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """CRC-32 of each first text followed by the second, from their checksums."""
    for power, tables in enumerate(_ZEROS):
        if not (second_length >> power).any():
            break
        first = np.where((second_length >> power) & 1, _look_up(tables, first), first)
    return first ^ second
