"""Training sequences: tokenising documents and packing the pieces with little padding."""

from __future__ import annotations

import json
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Words whose ids a task remembers, twice over.
KNOWN_WORDS = 300_000

#: Documents packed together; more of them leave less padding but take more memory.
GROUP_ROWS = 16_000

#: Text of the documents packed together, where they are long: one task holds its token ids.
GROUP_BYTES = 64_000_000

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A token reaches over a word's leading space only where more white space follows that space.
_WIDE_GAP = re.compile(r" \s")


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenIds(dict):
    """Token ids of texts under a byte-level BPE vocabulary file, as little-endian ``uint32`` bytes.

    Most words recur, so each word's ids are looked up rather than computed;
    words that are new go through ``tiktoken``, which gives the ids of the
    ``tokenizers`` library for such a vocabulary at several times its speed.
    Texts that spell out a special token go to ``tokenizers`` whole.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._older: dict[str, bytes] = {}
        self._whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        # byte-level vocabularies write bytes that do not print as the characters from 256 on
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        self._special = [t["content"] for t in content["added_tokens"]]
        ranks = {bytes(byte_of[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in self._special}
        self._new = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word) or _as_bytes(self._new.encode_ordinary(word))
        if len(word) <= 64:
            if len(self) >= KNOWN_WORDS:  # words in use come back from the older half
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(t in text for t in self._special):
            return _as_bytes(self._whole.encode(text, add_special_tokens=False).ids)
        if _WIDE_GAP.search(text):
            return _as_bytes(self._new.encode_ordinary(text))
        first, *rest = text.split(" ")
        return b"".join(map(self.__getitem__, chain([first] if first else [], map(" ".__add__, rest))))


_encoders: dict[str, TokenIds] = {}


def _encoder(path: str) -> TokenIds:
    if path not in _encoders:
        _encoders[path] = TokenIds(path)
    return _encoders[path]


PIECES = "piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document as token ids closed by ``end_id``, cut only if longer than ``capacity``.

    ``tokenizer`` is the path of a byte-level BPE file for the ``tokenizers``
    library, present on every executor.  Of a document that is cut, all pieces
    but the first are full.  Returns ``key``, ``piece`` (from 0), ``start`` (the
    document's ids before the piece), ``length`` and ``ids`` (little-endian
    ``uint32``).  A null or empty text is the end id alone; repeated rows are
    tokenised each.
    """
    schema = StructType([docs.schema[key]] + StructType.fromDDL(PIECES).fields)
    close = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for rows in range(0, batch.num_rows, 500):
                part = batch.slice(rows, 500)
                owner, piece, start, length, ids = [], [], [], [], []
                for row, text_ in enumerate(part.column(1).to_pylist()):
                    data = encoder.encode(text_ or "") + close
                    n = len(data) // 4
                    at, end = 0, (n - 1) % capacity + 1
                    for i in range(-(-n // capacity)):
                        owner.append(row)
                        piece.append(i)
                        start.append(at)
                        length.append(end - at)
                        ids.append(data[4 * at : 4 * end])
                        at, end = end, end + capacity
                yield pa.record_batch(
                    [part.column(0).take(pa.array(owner, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=schema.names,
                )

    return docs.select(key, text).mapInArrow(cut, schema)


def sum_of_squares_packing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, so that few bins hold them all.

    Items go in from long to short.  Of the open bins that can take an item, it
    goes where the sum of squared counts of open bins per residual gap becomes
    smallest, which keeps gaps of many sizes at hand; a new bin opens only if
    none can take it.  Equal choices take the tightest fit.
    """
    counts = np.zeros(capacity + 1, np.int64)
    open_bins: dict[int, list[int]] = defaultdict(list)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        gaps = counts[size:]
        fits = np.flatnonzero(gaps)
        if len(fits):
            after = counts[: len(gaps)][fits]  # bins that already have the gap that would be left
            change = 2 * (after - gaps[fits]) + 2
            if fits[0] == 0:
                change[0] = 1 - 2 * gaps[0]  # the bin is full and no longer open
            left = int(fits[change.argmin()])
            gap = size + left
            chosen = open_bins[gap].pop()
            counts[gap] -= 1
        else:
            gap, left, chosen = capacity, capacity - size, opened
            opened += 1
        bins[item], offsets[item] = chosen, capacity - gap
        if left:
            counts[left] += 1
            open_bins[left].append(chosen)
    return bins, offsets


def packing_groups(docs: DataFrame, text: str = "text") -> int:
    """How many groups to pack ``docs`` in, by their number and by the length of their texts."""
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    return max(1, round(rows / GROUP_ROWS), -(-size // GROUP_BYTES))


def pack(pieces: DataFrame, groups: int, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece"), length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of ``capacity`` tokens.

    Pieces are dealt by hash into ``groups`` (see ``packing_groups``) and each group
    is packed on its own, so memory is bounded and a group leaves at most a few
    sequences with padding.  Columns of
    ``pieces`` travel along.  Ties are broken by ``order``.  A piece longer than
    ``capacity`` is an error; an empty table gives an empty result.
    """
    carried = pieces.drop("sequence_id", "offset")
    schema = StructType([*carried.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order]))
        lengths = table.column(length).to_numpy()
        if lengths.max() > capacity:
            raise ValueError(f"a piece of {lengths.max()} tokens exceeds the capacity of {capacity}")
        bins, offsets = sum_of_squares_packing(lengths, capacity)
        first = TaskContext.get().partitionId() << 32
        table = table.append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))
        yield from table.to_batches(max_chunksize=5_000)

    return carried.repartition(groups, *order).mapInArrow(place, schema)
