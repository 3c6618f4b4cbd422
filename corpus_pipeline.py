"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the rows that its predecessor kept and is stored as Parquet
under ``spark.checkpoint.dir``, so a lost executor costs only the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import decontamination, lines, near_copies, packing, quality
from spendlens.llm.stored import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the table of labels, accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.good_documents(docs, quality.learn_quality(docs, labels))


def drop_known_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand earlier; those with nothing else are dropped."""
    # Numbered, since documents may have columns named like the counts.
    *columns, n_lines, n_removed = map(str, range(len(docs.columns) + 2))
    left = lines.without_known_lines(docs).toDF(*columns, n_lines, n_removed)
    some = (F.col(n_removed) == 0) | (F.col(n_removed) < F.col(n_lines))
    return left.filter(some).select(*columns).toDF(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_copies.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and their places in sequences of 4096; ``TOKENIZER_DIR`` names the tokenizer's folder."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_known_lines),
    ("near-copy dedup", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
