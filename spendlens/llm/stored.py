"""Intermediate tables in the shared folder, so that later steps and retries read them again."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spendlens.runtime import run_folder, write_and_reload

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession):
    """Let Spark delete each query's shuffle files when the query has ended."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def stored(df: DataFrame, what: str) -> DataFrame:
    """``df`` written once to a new folder under ``spark.checkpoint.dir`` and read back."""
    with _shuffles_removed(df.sparkSession):
        return write_and_reload(df, run_folder(df.sparkSession, what))
