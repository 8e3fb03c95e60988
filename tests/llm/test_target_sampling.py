"""Sampling towards a target text collection, against a plain version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from gamepulse.llm import target_sampling
from gamepulse.llm.checksums import joined_checksums, word_checksums
from gamepulse.llm.ordering import ranked
from gamepulse.llm.target_sampling import sample_like
from tests.llm.corpus import documents, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in rows], "doc_id long, text string, score string, rank int").repartition(5)


def features(text):
    w = WORD.findall((text or "").translate(ASCII_LOWER))
    return w, [zlib.crc32(" ".join(w[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def expected(rows, target, percent=5):
    source, wanted = Counter(), Counter()
    for _, text in rows:
        source.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    s, t = source.total(), wanted.total()
    out, long_enough = {}, []
    for i, text in rows:
        words, found = features(text)
        gains = (math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000)))) for b in found)
        weight = sum(gains)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = (len(found), weight, score, None)
        if len(words) >= 20:
            long_enough.append((-score, i))
    for rank, (_, i) in enumerate(sorted(long_enough)[: percent * len(long_enough) // 100], 1):
        out[i] = (*out[i][:3], rank)
    return out


@pytest.mark.parametrize(("seed", "percent"), [(1, 5), (2, 40), (3, 100)])
def test_sample_matches_plain_version(spark, seed, percent):
    rows = documents(seed, 300)
    target = [rows[7][1], rows[11][1], None, "", "One more Target, text 12"]
    got = sample_like(frame(spark, rows), frame(spark, list(enumerate(target))), percent)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(rows, target, percent)


def test_empty_tables_and_missing_or_repeated_keys(spark):
    assert sample_like(frame(spark, []), frame(spark, [])).count() == 0
    text = sentence(random.Random(3), 30)
    rows = [(None, text), (5, text), (5, text), (6, None), (7, text)]
    got = sample_like(frame(spark, rows), frame(spark, []), 50).collect()
    assert len(got) == 5
    assert sorted(r.rank for r in got if r["rank"]) == [1]
    assert next(r for r in got if r.doc_id is None).score is None


def test_a_bracket_that_misses_the_border_is_widened(spark, monkeypatch):
    monkeypatch.setattr(target_sampling, "SKETCH_ACCURACY", 1_000_000_000)  # a bracket of a billionth of the rows
    scores = spark.range(5000).selectExpr("id as doc_id", "cast(id % 40 as long) as score")
    order = [scores["score"].desc(), scores["doc_id"]]
    last = target_sampling._lowest_drawn(scores, order, 130, 5000)
    want = sorted(((-(i % 40), i) for i in range(5000)))[129]
    assert (-last["score"], last["doc_id"]) == want


def test_ranks_are_gapless_with_ties(spark):
    rows = spark.range(0, 20_000, 1, 7).selectExpr("id", "id % 3 as score").repartition(9)
    got = ranked(rows, [rows["score"].desc(), rows["id"]], 20_000).collect()
    want = sorted(range(20_000), key=lambda i: (-(i % 3), i))
    assert [r.id for r in sorted(got, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in got) == list(range(1, 20_001))


def test_checksums_of_words_and_joined_words():
    rng = random.Random(1)
    texts = [rng.randbytes(n) for n in [1, 2, 3, 47, 48, 49, 700, 70_000, *range(1, 40)]]
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    crc = word_checksums(data, starts, ends)
    assert crc.tolist() == [zlib.crc32(t) for t in texts]
    both = joined_checksums(crc[:-1], crc[1:], (ends - starts)[1:])
    assert both.tolist() == [zlib.crc32(a + b) for a, b in zip(texts, texts[1:])]
