"""The operators with production parameters, over the tables of a folder.

Each function takes the session and the folder that holds ``documents``,
``pages``, ``labels`` and ``benchmark``, and covers the whole of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import archives, quality, toxicity
from gamepulse.llm.centroids import cluster_vectors
from gamepulse.llm.decontamination import benchmark_overlap
from gamepulse.llm.near_duplicates import near_duplicate_groups
from gamepulse.llm.packing import pack, packing_groups, token_pieces
from gamepulse.llm.personal_data import KINDS, LABELS, find_personal_data
from gamepulse.llm.repeated_lines import remove_repeated_lines
from gamepulse.llm.repeated_passages import remove_repeated_passages
from gamepulse.llm.sharding import hilbert_shards
from gamepulse.llm.target_sampling import sample_like
from gamepulse.llm.url_rules import Rule, judge_urls
from gamepulse.session import checkpointed, run_folder

#: Probability from which a document counts as toxic.
TOXIC = 0.3

TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many repeat earlier text, and what stays."""
    cleaned = remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_removed", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten words of a benchmark item."""
    found = benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "spans",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside passages of 13 words that earlier documents have."""
    cleaned = remove_repeated_passages(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per kind and places of personal data in each document."""
    found = find_personal_data(table(spark, folder, "documents"))
    order = F.array(*map(F.lit, LABELS))

    def place(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def ranked(span: Column) -> Column:
        rank = F.array_position(order, span["kind"]).alias("rank")
        return F.struct(span["start"].alias("start"), rank, span["end"].alias("end"), span["kind"].alias("kind"))

    everything = F.array_sort(F.transform(F.concat("base", "added"), ranked))
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in KINDS),
        _sha256(F.array_join(F.transform("base", place), ",")).alias("base_sha256"),
        F.array_join(F.transform(everything, place), ",").alias("spans"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of the standard policy for each document."""
    entries = quality.ledger(quality.measure(table(spark, folder, "documents")))
    return entries.select(
        "doc_id",
        *quality.MEASURES,
        "failures",
        (~quality.passes(quality.BASE)).alias("base_failed"),
        quality.passes(quality.STANDARD).alias("kept"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, and the document that stands for it."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every tokenised document in training sequences of 2048 tokens."""
    docs = table(spark, folder, "documents")
    pieces = token_pieces(docs, tokenizer_path())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, packing_groups(docs))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; a quarter of the labels is held out of training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    models = toxicity.train(docs, labels.filter(~held_out))
    scored = toxicity.score_toxicity(docs, models)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of equal row counts, close in language, source and size."""
    body = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32")
    )
    dealt = hilbert_shards(docs, [F.col("lang"), F.col("source"), F.col("size")], 24, ["doc_id", "size", "text_crc32"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding after three rounds over 16 centroids."""
    clusters = cluster_vectors(table(spark, folder, "embeddings"))
    digest = _sha256(F.array_join(F.col("centroid").cast("array<string>"), ","))
    return clusters.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as archived and indexed: its payload, and the page that holds it for repeated ones.

    Pages carry no crawl time; their ids stand in for it, one second apart.
    """
    pages = table(spark, folder, "pages")
    with run_folder(spark, "archives") as written:
        archives.write_archives(pages, written, captured=F.col("page_id"))
        records = archives.read_archives(spark, written).withColumn("url_key", archives.url_key(F.col("url")))
        index = checkpointed(archives.capture_index(records))
    return index.select(
        F.col("id").cast("long").alias("page_id"),
        F.col("size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "url_key",
        "captured",
        "offset",
    )


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like the benchmark texts, and the five in a hundred drawn for it."""
    return sample_like(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
