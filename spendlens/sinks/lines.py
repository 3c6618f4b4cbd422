"""Result rows written as formatted text lines.

Formatting is a column expression (``format_string``), and the lines are
written by the tasks that hold the rows; nothing passes through the driver.
A null value prints as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_line(template: str, *cols: str | Column) -> Column:
    """A printf-style line, e.g. ``format_line("%s - %s", "token", "n")``."""
    return F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in cols])


def write_lines(df: DataFrame, path: str, line: Column) -> None:
    """Write one text line per row of ``df`` to the folder ``path``."""
    df.select(line.cast("string").alias("value")).write.mode("errorifexists").text(path)
