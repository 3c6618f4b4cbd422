"""Where jobs keep what they write: outputs, streaming progress and lineage cuts.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``; a job never falls back to a machine-local folder,
because on a cluster other executors could not see it. Each run takes a new
sub-folder, so reruns never overwrite one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/spendlens/{job}/{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and return it read back.

    The written table cuts the lineage: later actions and retries start from
    the stored files instead of recomputing the plan, which also survives the
    loss of the executors that computed it.
    """
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)
