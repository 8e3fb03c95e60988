"""Drawing documents that read like a target text collection.

Runs of words are hashed into a fixed number of buckets.  A bucket that is more
common in the target than in the documents adds to a document's weight.  Random
noise on the logarithmic weights turns the highest scores into a sample whose
chances follow the weights (A. Kool et al., "Stochastic beams and where to find
them", 2019).  The lowest score that is drawn is found without sorting all
scores: a quantile sketch brackets it, exact counts outside the bracket confirm
that it lies inside, and only the bracket is sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamepulse.llm.checksums import joined_checksums, word_checksums
from gamepulse.llm.ordering import ranked
from gamepulse.llm.words import ALNUM, Words, iter_words, window_starts
from gamepulse.session import checkpointed

#: Ranks that a quantile may be off by, as a share of all rows, is one over this.
SKETCH_ACCURACY = 10_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.uint32(zlib.crc32(b" "))


def feature_buckets(column: pa.Array, longest: int, buckets: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """The bucket of every run of 1 to ``longest`` words, and the document it belongs to, chunk by chunk.

    Words are runs of letters and digits in ASCII lower case.
    """
    for words in iter_words(column, ALNUM, lower=True):
        single = word_checksums(_LOWER[words.data], words.starts, words.ends)
        lengths = words.ends - words.starts
        spaced = joined_checksums(np.full(len(single), _SPACE), single, lengths)
        owner = np.repeat(np.arange(len(words.cuts) - 1), words.counts())
        runs, owners, found = single, [owner], [single % buckets]
        for size in range(2, longest + 1):
            runs = joined_checksums(runs[:-1], spaced[size - 1 :], lengths[size - 1 :] + 1)
            starts = window_starts(words.cuts, size)
            owners.append(owner[starts])
            found.append(runs[starts] % buckets)
        yield words, np.concatenate(owners), np.concatenate(found).astype(np.int64)


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in feature_buckets(batch.column(0), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counted = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():  # at most one row for each bucket
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is likelier in the target."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains, of each document."""
    schema = StructType([docs.schema[key], *StructType.fromDDL("n_words long, n_features long, weight long").fields])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weight = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for words, owner, found in feature_buckets(batch.column(1), longest, len(gains)):
                rows = slice(words.first, words.first + len(words.cuts) - 1)
                n_words[rows] = words.counts()
                n_features[rows] = np.bincount(owner, minlength=len(words.cuts) - 1)
                weight[rows] = np.bincount(owner, gains[found], len(words.cuts) - 1)  # exact: far below 2**53
            yield pa.record_batch([batch.column(0), *map(pa.array, (n_words, n_features, weight))], names=schema.names)

    return docs.select(key, text).mapInArrow(add_up, schema)


def noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def _lowest_drawn(scored: DataFrame, order: list[Column], wanted: int, total: int) -> tuple:
    """The ``wanted``-th of ``total`` rows by ``score`` from the top."""
    spread = 2 / SKETCH_ACCURACY
    while True:
        shares = [min(max(1 - wanted / total + side * spread, 0.0), 1.0) for side in (-1, 1)]
        low, high = scored.agg(F.percentile_approx("score", shares, SKETCH_ACCURACY)).first()[0]
        above, within = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + within:
            break
        spread *= 4  # from the lowest score to the highest, in the end
    bracket = ranked(scored.filter(F.col("score").between(low, high)), order, within)
    return bracket.filter(F.col("rank") == wanted - above).first()


def sample_like(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    longest: int = 3,
    buckets: int = 10_000,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per document ``key``, ``n_features``, ``weight``, ``score`` and ``rank`` in the sample.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn, those with the highest scores; ``rank`` counts them from 1 and is
    null for all others.  Equal scores go to the smaller key first.  Features of
    ``docs`` and ``target`` are runs of up to ``longest`` words.  Null and empty
    texts weigh 0 and are not drawn, nor are rows without a key, whose score is
    null.  Rows that repeat a key count each.  Other columns are ignored; an
    empty table gives an empty result, and an empty target favours rare words.
    """
    gains = bucket_gains(*(bucket_counts(df, text, longest, buckets) for df in (docs, target)))
    scored = checkpointed(weigh(docs, gains, longest, key, text).withColumn("score", F.col("weight") + noise(F.col(key), seed)))
    eligible = scored.filter((F.col("n_words") >= min_words) & F.col("score").isNotNull())
    total = eligible.count()
    wanted = percent * total // 100
    columns = [key, "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    order = [F.col("score").desc(), F.col(key)]
    last = _lowest_drawn(eligible, order, wanted, total)
    ahead = (F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & (F.col(key) <= last[key]))
    drawn = F.coalesce(ahead & (F.col("n_words") >= min_words), F.lit(False))
    first = ranked(scored.filter(drawn).select(*columns), order, wanted)
    first = first.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))  # a repeated key may stand on the border
    return first.unionByName(scored.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
