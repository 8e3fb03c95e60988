"""Packing, sharding and URL rules."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse.llm import packing, sharding, url_rules
from tests.llm.corpus import documents


@pytest.fixture
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_token_ids_are_those_of_the_tokenizer(tokenizer_file):
    from tokenizers import Tokenizer

    plain, quick = Tokenizer.from_file(tokenizer_file), packing.TokenIds(tokenizer_file)
    odd = ["a  b", "  a", " \n a\n\n b ", "it's  'll\t x", "<|endoftext|> x", "end  ", "\u00a0 \u3000x", "a \u2003 b"]
    for text in odd + [t or "" for _, t in documents(8)]:
        assert np.frombuffer(quick.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_packed_documents_round_trip(spark, tokenizer_file):
    from tokenizers import Tokenizer

    rows = documents(8)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, offset int")
    packed = packing.pack(packing.token_pieces(docs, tokenizer_file, capacity=256), packing.packing_groups(docs), capacity=256).collect()
    plain = Tokenizer.from_file(tokenizer_file)
    ids, used = {}, {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        piece = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(ids.setdefault(r.doc_id, [])) and r.length == len(piece)
        assert r.piece == 0 or r.length == 256
        ids[r.doc_id] += piece
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in rows}
    for places in used.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    total = sum(map(len, ids.values()))
    assert len(used) <= 1.02 * total / 256 + 1
    assert packing.pack(packing.token_pieces(docs.limit(0), tokenizer_file), packing.packing_groups(docs.limit(0))).count() == 0


def test_packing_prefers_the_smallest_sum_of_squares():
    bins, offsets = packing.sum_of_squares_packing(np.array([6, 6, 5, 4, 4]), 10)
    assert bins.tolist() == [0, 1, 2, 0, 1] or bins.tolist() == [0, 1, 2, 1, 0]
    assert offsets.tolist() == [0, 0, 0, 6, 6]


def test_long_texts_are_packed_in_more_groups(spark):
    docs = spark.range(10).select(F.when(F.col("id") > 0, F.repeat(F.lit("ab"), F.lit(10_000_000))).alias("text"))
    assert packing.packing_groups(docs) == 3


def test_hilbert_curve_visits_neighbours():
    side = 8
    cells = np.array(np.meshgrid(*[np.arange(side)] * 3, indexing="ij")).reshape(3, -1)
    index = sharding.hilbert_index(list(cells), 3)
    path = cells[:, np.argsort(index)]
    assert sorted(index) == list(range(side**3))
    assert (np.abs(np.diff(path, axis=1)).sum(axis=0) == 1).all()


def test_shards_are_even_and_narrow(spark):
    rows = [(i, ["de", "en", "fr", None][i % 4], float(i % 97) if i % 50 else None, "x") for i in range(3000)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, lang string, size double, shard string")
    dealt = sharding.hilbert_shards(docs, [F.col("lang"), F.col("size")], 16, ["doc_id", "lang", "size", "shard"]).collect()
    assert sorted(r.doc_id for r in dealt) == sorted([r[0] for r in rows] * 2)
    by_shard = {}
    for r in dealt:
        by_shard.setdefault(r.shard, []).append(r)
    assert set(map(len, by_shard.values())) == {375}
    for part in by_shard.values():
        assert sorted(r.slot for r in part) == list(range(375))
    matching = sum(any(r.lang == "fr" and (r.size or 0) > 90 for r in part) for part in by_shard.values())
    assert matching <= 6
    assert sharding.hilbert_shards(docs.limit(0), [F.col("size")], 4, ["doc_id"]).count() == 0
    assert {r.shard for r in sharding.hilbert_shards(docs.limit(3), [F.col("size")], 7, ["doc_id"]).collect()} == {0, 2, 4}


def test_shards_tell_long_names_apart(spark):
    names = ["collection_of_pages_" + c for c in "abcd"]
    docs = spark.createDataFrame([(i, names[i % 4]) for i in range(400)], "doc_id long, source string")
    dealt = sharding.hilbert_shards(docs, [F.col("source")], 4, ["doc_id", "source"])
    assert dealt.select("shard", "source").distinct().count() == 4


RULES = [
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/a/"),
    url_rules.Rule("block", "example.org", "/b/1"),
    url_rules.Rule("allow", "example.org", "/b/1"),
]


def judged(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = rest[:cut].translate({c: c + 32 for c in range(65, 91)})
        path = rest[cut:].split("?")[0].split("#")[0]
    fit = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fit, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_url_rules_match_brute_force(spark):
    urls = [
        "http://x.ORG/a?b", "http://example.org/a/b", "https://deep.www.example.org/b/12#x", "http://notexample.org/a/", "http://org/",
        "http://org", "example.org/a/", "", None, "http://example.org/a/b", "http://a.com/?u=http://example.org/a/", "x://?q", "http://.org/a\nb/", "http://É.org/A/",
    ]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, RULES).collect()}
    assert got == {i: judged(u) for i, u in enumerate(urls)}
    assert {r.verdict for r in url_rules.judge_urls(pages, [], default="block").collect()} == {"block"}


def test_checksums_are_of_little_endian_ids(spark):
    row = spark.createDataFrame([(bytearray(np.array([1, 500], "<u4").tobytes()),)], "ids binary").select(F.crc32("ids")).first()
    assert row[0] == zlib.crc32(b"\x01\0\0\0\xf4\x01\0\0")
