"""Passages that repeat earlier documents, found by exact word windows.

Most windows of a corpus occur once.  A first pass counts a sample of each
window's content in a count-min sketch, which never counts too little.  The
second pass groups exactly only those windows that the sketch cannot rule out,
so nothing repeated is lost, however full the sketch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gamepulse.llm.words import Words, iter_words, window_hashes, window_starts

#: Counters in each of the sketch's two rows (a power of two).
WIDTH = 1 << 26

#: Counters that are merged together.
BLOCK = 1 << 19

#: Words of the anchor that stands for a window in the sketch.
ANCHOR = 5

#: Words that a task gathers before it passes candidate windows on.
GATHERED = 2_000_000


def window_anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows begin, and the smallest hash of a few consecutive words inside each.

    Neighbouring windows mostly share their anchor, so there are several times
    fewer anchors than windows; equal windows always have equal anchors.
    """
    starts = window_starts(words.cuts, size)
    part = min(ANCHOR, size)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    low = window_hashes(words.hashes, np.arange(len(words.hashes) - part + 1), part, seed=8)
    span, have = size - part + 1, 1
    while have < span:
        step = min(have, span - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    return starts, low[starts]


def _counters(anchors: np.ndarray) -> np.ndarray:
    """The counter of each anchor in either row, numbered through both rows."""
    mask = np.uint64(WIDTH - 1)
    return np.stack([anchors & mask, ((anchors >> np.uint64(32)) & mask) + np.uint64(WIDTH)]).astype(np.int64)


def repeated_counters(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """The merged sketch, as one bit per counter: whether it was counted more than once."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for batch in batches:
            for words in iter_words(batch.column(0)):
                starts, anchors = window_anchors(words, size)
                if len(starts):
                    fresh = np.ones(len(starts), bool)  # once per run of windows of one document
                    fresh[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(starts) > 1)
                    gathered.append(_counters(anchors[fresh]))
                    n += gathered[-1].shape[1]
            if n > GATHERED:
                yield _sparse(np.concatenate(gathered, axis=1))
                gathered, n = [], 0
        if n:
            yield _sparse(np.concatenate(gathered, axis=1))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, once, more in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = seen.setdefault(block, np.zeros(BLOCK, np.uint8))
                counts[np.frombuffer(once, np.uint32)] += 1
                np.minimum(counts, 2, out=counts)
                counts[np.frombuffer(more, np.uint32)] = 2
        for block, counts in seen.items():
            yield pa.record_batch([pa.array([block]), pa.array([np.packbits(counts > 1).tobytes()])], names=["block", "bits"])

    merged = (
        docs.select(text)
        .mapInArrow(partial, "block long, once binary, more binary")
        .repartition(2 * WIDTH // BLOCK // 4, "block")
        .mapInArrow(merge, "block long, bits binary")
    )
    bits = np.zeros(2 * WIDTH // 8, np.uint8)  # 16 MB, whatever the corpus
    for block, part in merged.toLocalIterator():
        bits[block * BLOCK // 8 : (block + 1) * BLOCK // 8] = np.frombuffer(part, np.uint8)
    return bits


def _sparse(counters: np.ndarray) -> pa.RecordBatch:
    """A partition's sketch: per block, the counters it counted once and more than once."""
    touched, n = np.unique(counters.ravel(), return_counts=True)
    blocks, first = np.unique(touched // BLOCK, return_index=True)
    places = np.split((touched % BLOCK).astype(np.uint32), first[1:])
    more = np.split(n > 1, first[1:])
    return pa.record_batch(
        [pa.array(blocks), pa.array([p[~m].tobytes() for p, m in zip(places, more, strict=True)]), pa.array([p[m].tobytes() for p, m in zip(places, more, strict=True)])],
        names=["block", "once", "more"],
    )


def _maybe_repeated(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    hit = np.ones(len(anchors), bool)
    for row in _counters(anchors):
        hit &= (bits[row >> 3] >> (7 - (row & 7)).astype(np.uint8)) & 1 == 1
    return hit


def _earliest(content: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each entry the smallest key among entries of equal content."""
    order = np.argsort(content, kind="stable")
    ranked = content[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    smallest = np.empty_like(keys)
    smallest[order] = np.repeat(np.minimum.reduceat(keys[order], first), np.diff(np.append(first, len(keys))))
    return smallest


WINDOWS = "bucket int, keys binary, starts binary, owners binary, content binary"


def repeated_windows(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``key`` and ``starts``: first words of windows that also start in a document with a smaller key.

    Each task settles its own repetitions first, so that at most one entry per
    task and distinct window travels on, however often a passage occurs.
    """
    spark = docs.sparkSession
    sketch = spark.sparkContext.broadcast(repeated_counters(docs, text, size))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        n = 0
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for words in iter_words(batch.column(1)):
                starts, anchors = window_anchors(words, size)
                maybe = _maybe_repeated(sketch.value, anchors)
                starts, anchors = starts[maybe], anchors[maybe]
                owner = np.searchsorted(words.cuts, starts, "right") - 1
                parts.append((keys[words.first + owner], starts - words.cuts[owner], window_hashes(words.hashes, starts, size, seed=9), anchors))
                n += len(words.starts)
                if n > GATHERED:
                    yield from settle(parts)
                    parts, n = [], 0
        if parts:
            yield from settle(parts)

    def settle(parts) -> Iterator[pa.RecordBatch]:
        keys, starts, content, anchors = (np.concatenate(x) for x in zip(*parts, strict=True))
        if not len(keys):
            return
        later = keys > _earliest(content, keys)
        names, owners = np.unique(keys, return_inverse=True)
        # settled entries go wherever there is room; the others meet in their anchor's bucket
        bucket = np.where(later, owners, (anchors >> np.uint64(20)).astype(np.int64)) % buckets
        order = np.lexsort((starts, owners, later, bucket))
        for entries in np.split(order, np.flatnonzero(np.diff(bucket[order] * 2 + later[order])) + 1):
            used, at = np.unique(owners[entries], return_inverse=True)
            yield pa.record_batch(
                [
                    pa.array([bucket[entries[0]]], pa.int32()),
                    pa.array([names[used].tobytes()]),
                    pa.array([starts[entries].astype(np.uint32).tobytes()]),
                    pa.array([at.astype(np.uint32).tobytes()]),
                    pa.array([b"" if later[entries[0]] else content[entries].tobytes()]),
                ],
                names=["bucket", "keys", "starts", "owners", "content"],
            )

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_entries = []
        for batch in batches:
            for _, names, starts, owners, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                keys = np.frombuffer(names, np.int64)[np.frombuffer(owners, np.uint32)]
                starts = np.frombuffer(starts, np.uint32)
                if content:
                    open_entries.append((keys, starts, np.frombuffer(content, np.uint64)))
                else:
                    yield by_key(keys, starts)
        if open_entries:
            keys, starts, content = (np.concatenate(x) for x in zip(*open_entries, strict=True))
            later = keys > _earliest(content, keys)
            yield by_key(keys[later], starts[later])

    def by_key(keys: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(keys, kind="stable")
        names, first = np.unique(keys[order], return_index=True)
        parts = np.split(starts[order], first[1:]) if len(names) else []
        return pa.record_batch([pa.array(names, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())], names=[key, "starts"])

    found = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long"), text).mapInArrow(gather, WINDOWS)
    return found.repartition(buckets, "bucket").mapInArrow(decide, StructType([StructField(key, LongType()), *StructType.fromDDL("starts binary").fields]))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 13) -> DataFrame:
    """Per document ``key``, ``n_words``, ``n_removed`` and ``kept``, its other words joined by spaces.

    A word goes if a window of ``size`` words around it also starts in a document
    with a smaller ``key`` (a whole number).  Windows are compared as given, so
    removals do not influence one another.  Null and empty texts have no words.
    Rows without a key are returned whole; rows that repeat a key are one
    document and must have the same text.
    """
    starts = repeated_windows(docs, key, text, size).groupBy(key).agg(F.collect_list("starts").alias("_starts"))
    joined = docs.select(key, F.col(text).alias("_text")).join(starts, key, "left")
    schema = StructType([docs.schema[key], *StructType.fromDDL("n_words long, n_removed long, kept string").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                total, removed, kept = [], [], []
                for body, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                    words = (body or "").encode().split()
                    total.append(len(words))
                    if found:
                        edges = np.zeros(len(words) + size + 1, np.int64)
                        at = np.unique(np.frombuffer(b"".join(found), np.uint32))
                        at = at[at < len(words)]
                        edges[at] += 1
                        edges[at + size] -= 1
                        words = [w for w, n in zip(words, np.cumsum(edges).tolist(), strict=False) if not n]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.record_batch([part.column(0), pa.array(total), pa.array(removed), pa.array(kept, pa.string())], names=schema.names)

    return joined.select(key, "_text", "_starts").mapInArrow(cut, schema)
