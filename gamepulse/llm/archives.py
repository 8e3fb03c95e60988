"""Web archives of pages and one ordered index over all captures.

Pages are written as WARC records by Spark's own text writer, whose line
separator is the blank lines that end a record.  A payload that several pages
share is stored once; the others refer to it.  Each archive holds its captures
in order of URL and time.  Reading the archives back gives one sorted run for
each, and a tournament over the heads of all runs merges them into the capture
histories of all URLs.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamepulse.llm.ordering import ordering_tasks
from gamepulse.llm.url_rules import host_of
from gamepulse.operators.dates import millis_text
from gamepulse.session import checkpointed

#: Bytes of an archive before compression, about.
ARCHIVE_BYTES = 32 << 20

#: A payload that more than one page in this many has is looked up everywhere; there are fewer such payloads.
COMMON = 1_000

#: Ends a record.
END = "\r\n\r\n"

#: Names a page in record identifiers.
RECORD = "urn:page:"

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """The URL with its host turned round, so that sites and their subdomains sort together; empty for null."""
    host = F.array_join(F.reverse(F.split(host_of(url), r"\.")), ",")
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.coalesce(F.when(url.contains("://"), F.concat(host, F.lit(")"), rest)).otherwise(url), F.lit(""))


def _one_line(url: Column) -> Column:
    for sign in "\r\n\t ":
        url = F.replace(url, F.lit(sign), F.lit(f"%{ord(sign):02X}"))
    return url


def _with_original(captures: DataFrame, total: int, shortest: int) -> DataFrame:
    """``captures`` with ``original``, the largest key that has the same long payload (null if no other has it)."""
    same = captures.filter(F.col("size") >= shortest).groupBy("digest")
    same = checkpointed(same.agg(F.max("key").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    common = F.col("n") * COMMON > total
    few = F.broadcast(same.filter(common).select("digest", F.col("original").alias("common")))  # fewer than COMMON rows
    met = captures.join(few, "digest", "left")
    # copies of a common payload are settled: they travel without it and to all tasks
    copied = F.col("common").isNotNull()
    met = met.withColumn("body", F.when(copied & (F.col("key") != F.col("common")), "").otherwise(F.col("body")))
    met = met.withColumn("meets", F.when(copied, F.concat(F.lit("#"), F.col("key").cast("string"))).otherwise(F.col("digest")))
    rest = same.filter(~common).select(F.col("digest").alias("meets"), "original")
    return met.join(rest, "meets", "left").withColumn("original", F.coalesce("common", "original")).drop("common", "meets")


def write_archives(
    pages: DataFrame, folder: str, captured: Column, key: str = "page_id", url: str = "url", payload: str = "html", shortest: int = 1000
) -> None:
    """Write every page as a WARC record into gzip files of the new ``folder``.

    ``captured`` is the capture time in epoch seconds (null: 0).  Of equal
    payloads of at least ``shortest`` bytes, the page with the largest key holds
    it and the others are revisit records that name that page.  A null payload
    is empty; a null URL is left out of its record.  Rows that repeat a key are
    captures of their own, and so are rows without one.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    captures = pages.select(
        F.col(key).alias("key"),
        _one_line(F.col(url)).alias("url"),
        (F.coalesce(captured, F.lit(0)) * 1000).cast("long").alias("millis"),
        body.alias("body"),
        F.octet_length(body).alias("size"),
        F.sha1(body.cast("binary")).alias("digest"),
    )
    total, size = captures.agg(F.count(F.lit(1)), F.coalesce(F.avg("size"), F.lit(0))).first()
    again = F.coalesce(F.col("key") != F.col("original"), F.lit(False))
    page = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), "size", F.lit(END))
    block = F.concat(page, F.when(again, "").otherwise(F.col("body")))

    def name(identity: Column) -> Column:
        return F.concat(F.lit(f"<{RECORD}"), F.coalesce(identity.cast("string"), F.lit("")), F.lit(">"))

    header = F.concat_ws(  # leaves out what is null
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(again, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("key"))),
        F.concat(F.lit("WARC-Date: "), F.replace(millis_text("millis"), F.lit(" "), F.lit("T")), F.lit("Z")),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), name(F.col("original")))),
        F.when(again, f"WARC-Profile: {SAME_PAYLOAD}"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    )
    ordered = _with_original(captures, total, shortest).sortWithinPartitions(url_key(F.col("url")), "millis", "key")
    records = ordered.withColumn("block", block).select(F.concat(header, F.lit(END), "block").alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", int(ARCHIVE_BYTES / (size + 600))).text(folder)


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record."""
    at = 0
    while at < len(archive):
        start = archive.index(END.encode(), at)
        headers = dict(line.split(": ", 1) for line in archive[at:start].decode().split("\r\n")[1:])
        stop = start + len(END) + int(headers["Content-Length"])
        yield at, headers, archive[start + len(END) : stop]
        at = stop + len(END)


CAPTURES = "archive string, offset long, record_type string, id string, captured string, url string, digest string, refers_to string, size long, payload binary"


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Every record of the archives in ``folder``, with its payload if wanted.

    ``size`` and ``digest`` (SHA-1) are those of the full payload, for revisit
    records too; ``offset`` counts from the start of the unpacked archive.  A
    payload that does not match its digest is an error.
    """
    schema = StructType.fromDDL(CAPTURES)

    def identity(name: str | None) -> str | None:
        return name and (name.removeprefix(f"<{RECORD}").removesuffix(">") or None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(c for c in batch.columns), strict=True):
                rows = []
                for at, headers, block in read_records(gzip.decompress(content.as_buffer())):
                    http, payload = block.split(END.encode(), 1)
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    response = headers["WARC-Type"] == "response"
                    if response and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{path}: the payload at {at} does not match its digest")
                    size = int(http.rsplit(b"Content-Length: ", 1)[1])
                    ids = identity(headers["WARC-Record-ID"]), identity(headers.get("WARC-Refers-To"))
                    rows.append((path.as_py(), at, headers["WARC-Type"], ids[0], headers["WARC-Date"], headers.get("WARC-Target-URI"), digest, ids[1], size, payload if payloads and response else None))
                columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
                types = [pa.string(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

    files = spark.read.format("binaryFile").load(folder)
    records = files.select("path", "content").mapInArrow(read, schema)
    return records if payloads else records.drop("payload")


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """The entries of sorted runs in one order.

    Runs play a tournament.  Every inner node of the tree remembers the loser of
    its match, so after the winner's run moves on, only the matches on its path
    to the top are played again.
    """
    iterators = [iter(r) for r in runs]
    heads = [next(i, None) for i in iterators]
    count = len(heads)
    if not count:
        return

    def before(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] < heads[b])

    winners, losers = [0] * count + list(range(count)), [0] * count
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (count + winner) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_index(records: DataFrame, run: str = "archive", order: tuple[str, ...] = ("url_key", "captured", "id")) -> DataFrame:
    """``records`` in one global order, merged from the sorted runs of each archive.

    Ranges of the order go to tasks of bounded size, so even one URL with very
    many captures is spread.  The columns of ``order`` must not be null.
    """
    records = checkpointed(records)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        runs: dict[str, list[tuple]] = {}
        columns = (table[c].to_pylist() for c in (run, *order))
        for at, (archive, *place) in enumerate(zip(*columns, strict=True)):
            runs.setdefault(archive, []).append((*place, at))
        merged = merge_runs(map(sorted, runs.values()))  # linear, as a run arrives in order unless a task was repeated
        yield from table.take(pa.array([entry[-1] for entry in merged])).combine_chunks().to_batches(max_chunksize=10_000)

    dealt = records.repartitionByRange(ordering_tasks(records, records.count()), *order)
    return dealt.mapInArrow(merge, records.schema)
