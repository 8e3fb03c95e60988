"""Line, passage and near-duplicate removal against brute-force versions."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gamepulse.llm import signatures
from gamepulse.llm.near_duplicates import near_duplicate_groups
from gamepulse.llm.repeated_lines import remove_repeated_lines
from gamepulse.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import documents

SCHEMA = "doc_id long, text string, n_words string, n_lines string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in rows], SCHEMA).repartition(5)


def passages_removed(rows, size=13):
    first = {}
    for i, text in rows:
        w = WORD.findall(text or "")
        for k in range(len(w) - size + 1):
            window = tuple(w[k : k + size])
            first[window] = min(i, first.get(window, i))
    out = {}
    for i, text in rows:
        w = WORD.findall(text or "")
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < i for j in range(size)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_brute_force(spark, seed):
    rows = documents(seed)
    got = {r[0]: tuple(r)[1:] for r in remove_repeated_passages(frame(spark, rows)).collect()}
    assert got == passages_removed(rows)
    assert sum(n for _, n, _ in got.values()) > 300


def shingles(text):
    w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in WORD.findall(text or "")]
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def crowd(n=150):
    """Made-up variants of one text, many of them just similar enough to a few others."""
    rng = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    return [(i, " ".join("x%d" % rng.randrange(40) if rng.random() < 0.03 else w for w in base)) for i in range(n)]


@pytest.mark.parametrize("rows", [documents(1, 90), documents(2, 90), crowd()])
def test_groups_match_brute_force(spark, rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(frame(spark, rows)).collect()}
    assert got == {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}
    assert len({c for _, c, _ in got.values()}) < len(rows)


def test_near_copies_meet_in_bands_full_of_other_texts(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(500)]  # made-up texts, as are all others here

    def relative():
        start, kept = rng.randrange(50), rng.sample(range(11), 7)
        return [w if (i + start) // 50 in kept else f"x{rng.randrange(10**9)}" for i, w in enumerate(base)]

    crowd = [relative() for _ in range(4000)]
    pair = [[*base, "end14"], [*base[:440], *(f"y{i}" for i in range(60)), "end14"]]
    texts = [" ".join(words) for words in pair + crowd]
    signed = np.stack([signatures.registers(s) for s in signatures.shingle_sets(pa.array(texts), 5)])
    bands = signatures.band_keys(signed)
    shared = bands[0] == bands[1]
    beside = (bands[:, shared] == bands[0, shared]).any(axis=1)
    unlike = np.maximum(signatures.similarity(signed, signed[:1]), signatures.similarity(signed, signed[1:2])) < 0.49
    rows = [(i, texts[i]) for i in (0, 1, *np.flatnonzero(beside & unlike).tolist())]
    assert len(rows) > 100
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(frame(spark, rows)).collect()}
    assert groups == {i: 0 if i == 1 else i for i, _ in rows}


def test_a_chain_of_near_copies_is_one_group(spark):
    base = [f"w{i}" for i in range(200)]
    rows = []
    for step in range(12):  # each differs a little from the one before, the ends share little
        base[step * 15] = f"new{step}"
        rows.append((100 - step, " ".join(base)))
    got = near_duplicate_groups(frame(spark, rows)).collect()
    assert {r.component_id for r in got} == {89}


def lines_removed(rows, least=40):
    places = defaultdict(list)
    full = {i: [(k, x) for k, x in enumerate((t or "").split("\n")) if x.strip(" ")] for i, t in rows}
    windows = []
    for i, lines in full.items():
        for k in range(len(lines)):
            for step in (1, -1):
                chars, at = 0, k
                while 0 <= at < len(lines) and chars < least:
                    chars += len(lines[at][1])
                    at += step
                if chars >= least:
                    a, b = sorted((k, at - step))
                    windows.append((i, a, b))
                    places[tuple(x for _, x in lines[a : b + 1])].append((i, a))
    gone = defaultdict(set)
    for i, a, b in windows:
        if min(places[tuple(x for _, x in full[i][a : b + 1])]) < (i, a):
            gone[i] |= {k for k, _ in full[i][a : b + 1]}
    return {
        i: (0 if t is None else len(t.split("\n")), len(gone[i]), t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i]))
        for i, t in rows
    }


@pytest.mark.parametrize("least", [1, 40])
@pytest.mark.parametrize("seed", [1, 2])
def test_lines_match_brute_force(spark, seed, least):
    rows = documents(seed)
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in remove_repeated_lines(frame(spark, rows), min_chars=least).collect()}
    assert got == lines_removed(rows, least)
    assert sum(n for _, n, _ in got.values()) > 20


def test_short_lines_beside_a_match_go_with_it(spark):
    long = "a line that is certainly long enough to count"
    rows = [(1, f"head\n{long}\ntail"), (2, f"own\nhead\n{long}\ntail\nrest"), (3, "head\ntail")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(frame(spark, rows), min_chars=40).collect()}
    assert got == {1: rows[0][1], 2: "own\nrest", 3: "head\ntail"}


def test_a_short_line_alone_counts_as_repeated(spark):
    rows = [(1, "one\nReleased under the MIT License."), (2, "two\n\nReleased under the MIT License.\nthree")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "two\n\nthree"}


@pytest.mark.parametrize("operator", [remove_repeated_lines, remove_repeated_passages, near_duplicate_groups])
def test_empty_tables_and_missing_or_repeated_keys(spark, operator):
    assert operator(frame(spark, [])).count() == 0
    text = "the same long text of more than thirteen words stands here twice and once without any key"
    rows = [(None, text), (5, text), (5, text), (None, None)]
    assert operator(frame(spark, rows)).count() == 4
