"""Web archives: round trip, repeated payloads and the merged index."""

import gzip
import hashlib
import random
from glob import glob

from pyspark.sql import functions as F

from gamepulse.llm.archives import capture_index, merge_runs, read_archives, read_records, url_key, write_archives

SCHEMA = "page_id long, url string, html string, size string, digest string"


def pages():
    """Made-up pages: equal long and short payloads, payloads that quote records, nulls and odd URLs."""
    rng = random.Random(2)
    bodies = ["a" * 1000, "b" * 999, "é" * 600, "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40, "", None, "\n"]
    bodies += ["".join(rng.choice("abc \n") for _ in range(rng.randint(900, 3000))) for _ in range(20)]
    urls = ["http://b.example.com/x?q=1", "https://A.example.com/", "http://example.com/a b\r\nc", None, "no scheme", "", "https://例え.example/é"]
    return [(i * 13 % 997, rng.choice(urls), rng.choice(bodies)) for i in range(400)]


def test_pages_come_back_from_their_archives(spark, scratch_dir):
    rows = pages()
    df = spark.createDataFrame([(*r, "clash", None) for r in rows], SCHEMA).repartition(7)
    write_archives(df, f"{scratch_dir}/warc", F.col("page_id") * 60)
    records = read_archives(spark, f"{scratch_dir}/warc", payloads=True)
    got = {int(r.id): r for r in records.collect()}
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(i, last.get(html or "", i))
    assert len(got) == len(rows)
    for i, url, html in rows:
        data, r = (html or "").encode(), got[i]
        original = last[html or ""] if len(data) >= 1000 else i
        assert (r.size, r.digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert r.record_type == ("response" if original == i else "revisit")
        assert r.refers_to == (None if original == i else str(original))
        assert r.payload == (data if original == i else None)
        assert r.url == (url if url is None else url.replace("\r", "%0D").replace("\n", "%0A").replace(" ", "%20"))
    archive = gzip.decompress(open(glob(f"{scratch_dir}/warc/part-*")[0], "rb").read())
    assert [at for at, _, _ in read_records(archive)][0] == 0


def test_index_is_in_global_order(spark, scratch_dir):
    rows = [(i, f"http://h{i % 3}.example.com/{'same' if i % 2 else i}", f"page {i}") for i in range(9000)]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA).repartition(5)
    write_archives(df, f"{scratch_dir}/warc", F.col("page_id"))
    records = read_archives(spark, f"{scratch_dir}/warc").withColumn("url_key", url_key(F.col("url")))
    index = capture_index(records)
    got = [(r.url_key, r.captured, r.id) for r in index.collect()]
    assert got == sorted(got)
    assert {int(i) for *_, i in got} == set(range(9000))
    assert got[0][0] == "com,example,h0)/0"
    assert index.rdd.getNumPartitions() > 1


def test_missing_and_repeated_keys_and_empty_tables(spark, scratch_dir):
    long = "z" * 2000
    rows = [(None, "http://a/", long), (3, "http://a/", long), (3, "http://a/", long), (2, None, long)]
    write_archives(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA), f"{scratch_dir}/some", F.lit(None))
    got = read_archives(spark, f"{scratch_dir}/some").collect()
    assert sorted((r.id or "", r.record_type, r.captured) for r in got) == [
        ("", "response", "1970-01-01T00:00:00Z"), ("2", "revisit", "1970-01-01T00:00:00Z"), *[("3", "response", "1970-01-01T00:00:00Z")] * 2
    ]
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/none", F.lit(None))
    records = read_archives(spark, f"{scratch_dir}/none").withColumn("url_key", url_key(F.col("url")))
    assert capture_index(records).count() == 0


def test_runs_merge_in_order():
    rng = random.Random(5)
    for count in range(9):
        runs = [sorted((rng.randrange(50), i, n) for n in range(rng.randrange(20))) for i in range(count)]
        assert list(merge_runs(runs)) == sorted(e for r in runs for e in r)
