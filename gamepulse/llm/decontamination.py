"""Benchmark passages in training documents.

All word windows of the benchmark items form one Aho-Corasick automaton.  Each
document is normalised, scanned once, and the matches are mapped back to
positions in the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Text of benchmark items in one automaton; a larger benchmark takes several scans.
BLOCK_CHARS = 8_000_000

#: Lower-cases A-Z; bytes of ASCII characters other than letters and digits separate words.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_automata: dict[str, object] = {}


def normal_words(text: str | None) -> list[bytes]:
    """Words of a text in ASCII lower case, without punctuation."""
    return (text or "").encode().translate(_NORMAL).split()


def _automaton(items: list[tuple[str | None, str]], window: int):
    """The automaton of all windows, with each window's words and items as its value."""
    import ahocorasick

    digest = hashlib.sha256(repr((window, items)).encode()).hexdigest()
    if digest not in _automata:
        owners: dict[str, tuple[int, set]] = {}
        for item, text in items:
            words = normal_words(text)
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                key = b" ".join([b"", *words[i : i + size], b""]).decode()
                owners.setdefault(key, (size, set()))[1].add(item)
        automaton = ahocorasick.Automaton()
        for key, value in owners.items():
            automaton.add_word(key, value)
        automaton.make_automaton()
        _automata.clear()  # a worker serves one benchmark at a time
        _automata[digest] = automaton if owners else None
    return _automata[digest]


def item_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's distinct items in blocks of bounded size."""
    block, chars = [], 0
    rows = benchmark.select(benchmark[item].cast("string"), text).dropna(subset=[text]).distinct().orderBy(item, text)
    for name, body in rows.toLocalIterator():
        if block and chars + len(body) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append((name, body))
        chars += len(body)
    yield block


FOUND = "n_words long, hits array<int>, items array<string>, spans array<struct<start:int,end:int>>"


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item.

    An item of fewer words counts as one window.  Returns per document ``key``,
    ``n_words``, ``hits`` (indices of the words inside a repeated window),
    ``items`` (ids of the items found, sorted as strings) and ``spans`` (start
    and end of each run of hit words in the original text, in characters).

    Null and empty texts have no words and match nothing.  Items without an id
    still mark words but are not listed.  Repeated documents are judged each,
    repeated items count once.
    """
    schema = StructType([docs.schema[key], *StructType.fromDDL(FOUND).fields])
    found = None
    for block in item_blocks(benchmark, item, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        columns = [key, text] if found is None else [key, text, *schema.names[1:]]
        source = docs.select(key, text) if found is None else found
        last = StructType([docs.schema[key], StructField(text, docs.schema[text].dataType), *schema.fields[1:]])
        found = source.select(*columns).mapInArrow(_scan(shared, window, last), last)
    return found.select(*schema.names)


def _scan(items, window: int, schema: StructType):
    from pyspark.sql.pandas.types import to_arrow_schema

    shape = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(items.value, window)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                earlier = zip(part.column(3).to_pylist(), part.column(4).to_pylist(), strict=True) if part.num_columns > 2 else ((),) * part.num_rows
                found = [_matches(automaton, body or "", *old) for body, old in zip(part.column(1).to_pylist(), earlier, strict=True)]
                columns = [pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), list(shape)[2:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], schema=shape)

    return scan


def _matches(automaton, body: str, hits=(), items=()) -> tuple[int, list[int], list[str], list[dict]]:
    words = normal_words(body)
    found = [] if automaton is None else list(automaton.iter(b" ".join([b"", *words, b""]).decode()))
    if not found and not hits:
        return len(words), [], [], []
    hit = np.zeros(len(words), bool)
    hit[list(hits)] = True
    names = set(items)
    # a match ends at the space after its last word
    ends = np.cumsum([len(w.decode()) + 1 for w in words])
    for end, (size, owners) in found:
        last = int(np.searchsorted(ends, end)) + 1
        hit[last - size : last] = True
        names |= owners
    at = np.flatnonzero(hit)
    places = [m.span() for m in _WORD.finditer(body)]
    runs = np.split(at, np.flatnonzero(np.diff(at) > 1) + 1)
    spans = [{"start": places[r[0]][0], "end": places[r[-1]][1]} for r in runs]
    return len(words), at.tolist(), sorted(names - {None}), spans
