"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written and read again as the next stage's ``docs``.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import toxicity
from gamepulse.llm.decontamination import benchmark_overlap
from gamepulse.llm.near_duplicates import near_duplicate_groups
from gamepulse.llm.packing import pack, packing_groups, token_pieces
from gamepulse.llm.queries import TOXIC, table, tokenizer_path
from gamepulse.llm.repeated_lines import remove_repeated_lines
from gamepulse.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    models = toxicity.train(docs, table(spark, folder, "labels"))
    columns = [c for c in docs.columns if c != "text"]
    scored = toxicity.score_toxicity(docs, models, keep=(*columns, "text"))
    return scored.filter(F.col("score") < TOXIC).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that earlier documents have; those left with nothing go."""
    cleaned = remove_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & (F.trim("text") == "")
    cleaned = cleaned.filter(~F.coalesce(emptied, F.lit(False)))
    return cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    copies = near_duplicate_groups(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    found = benchmark_overlap(docs, table(spark, folder, "benchmark"))
    return docs.join(found.filter(F.size("hits") > 0).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document with their places in sequences of 2048 tokens."""
    return pack(token_pieces(docs, tokenizer_path()), packing_groups(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        written = work_dir(spark, name)
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
