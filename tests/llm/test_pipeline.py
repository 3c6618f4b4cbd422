"""The corpus pipeline on small made-up documents: what goes, what stays, and odd rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")

#: Extra columns, named like ones that the stages use themselves.
EXTRA = ["lines", "removed lines", "id", "row", "key", "known row", "known lines", "kept id", "print", "score", "label", "length", "piece", "sequence_id"]
SCHEMA = ", ".join(["doc_id long", "text string", *(f"`{c}` string" for c in EXTRA)])


def made_up_text(seed: int, n: int = 60) -> str:
    """Invented sentences, one a line."""
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in ("ba", "ke", "mi", "to") for b in ("la", "ne", "ri") for c in ("s", "n", "", "r")]
    return "\n".join(" ".join(rng.choice(words) for _ in range(12)) + "." for _ in range(n // 12))


ITEM = " ".join(made_up_text(99, 24).split())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Documents with one exact copy, one near-copy, one benchmark passage and odd rows, and the other tables."""
    clean = {i: made_up_text(i) for i in range(12)}
    long = made_up_text(50, 600)
    # Line breaks elsewhere, so that only whole documents are alike, not their lines.
    near = long.replace("\n", " ")
    texts = {**clean, 20: clean[3], 30: long, 31: near, 40: f"{made_up_text(60)}\n{ITEM}", 50: None, 51: "", 52: " \n\n "}
    rows = [(i, t, *["x"] * len(EXTRA)) for i, t in texts.items()]
    rows += [(None, made_up_text(70), *[None] * len(EXTRA)), rows[1]]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1) for i in clean] + [(None, 0), (50, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (None, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@needs_tokenizer
def test_copies_and_leaks_go_and_clean_documents_stay(spark, folder):
    found = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert found >= set(range(12)) | {30, None}
    assert not found & {20, 31, 40}


@needs_tokenizer
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = stage(spark, docs, folder)
    assert left.count() > 0
    assert name == "packing" or left.columns == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0
