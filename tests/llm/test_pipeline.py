"""The stages from raw documents to packed sequences, over documents with odd rows."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import documents, sentence
from tests.paths import data_root

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, scratch_dir):
    """Made-up documents beside the labels and benchmark of the small sample."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(5)
    question = sentence(rng, 14)
    rows = documents(3, 40) + [(3000, f"{sentence(rng, 20)}\n{question}\n{sentence(rng, 20)}"), (None, "a row without a key " + sentence(rng, 9)), (3000, sentence(rng, 30))]
    frame = spark.createDataFrame([(i, t, None if (i or 0) % 3 else "en", None, None if t is None else len(t)) for i, t in rows], COLUMNS)
    frame.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(os.path.join(data_root(), "sf0.001", "labels.parquet")).write.parquet(f"{scratch_dir}/labels.parquet")
    sample = spark.read.parquet(os.path.join(data_root(), "sf0.001", "benchmark.parquet"))
    items = spark.createDataFrame([tuple([rng.randint(1, 9) if f.dataType.typeName() in ("long", "integer") else question for f in sample.schema])], sample.schema)
    items.write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_stages_keep_columns_and_lose_only_what_they_reject(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.text for r in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder)
        if name != "packing":
            assert after.columns == docs.columns and after.count() <= docs.count()
        after.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = docs
    assert {r.text for r in kept["toxicity"].collect()} <= texts
    lines = [line for r in kept["line_dedup"].collect() for line in (r.text or "").split("\n") if line.strip()]
    assert len(lines) == len(set(lines))  # nothing that was said before is left
    assert kept["decontamination"].count() < kept["near_duplicates"].count()
    pieces = kept["packing"].collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in kept["decontamination"].collect()}
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.length <= 2048 for r in pieces)
