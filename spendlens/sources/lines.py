"""Plain text lines: the raw click log.

The log is read as lines and nothing else: no CSV parsing, no quote handling
and no header skipping, so every line (junk included) reaches the jobs as it
was written. Stored text files are read with ``spark.read.text``; a table
holding the lines in a column is read by that column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str, fmt: str = "text", column: str = "line") -> DataFrame:
    """Text lines as a single string column named ``line``."""
    if fmt == "text":
        return spark.read.text(path).withColumnRenamed("value", "line")
    return spark.read.format(fmt).load(path).select(column).withColumnRenamed(column, "line")
