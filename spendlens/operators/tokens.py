"""Tokens of comma-separated text.

A token is a piece of a line cut at each comma, with no quote handling and no
trimming, kept when it is at least ``min_length`` Unicode code points long
(Spark's ``length`` counts code points, so a lone emoji is one). Counting is
an ordinary ``groupBy`` whose partial aggregation runs before the shuffle:
a token that fills a third of the log reaches the reducer as one partial
count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import split_commas

MIN_TOKEN_LENGTH = 2


def tokens(lines: DataFrame, column: str = "line", min_length: int = MIN_TOKEN_LENGTH) -> DataFrame:
    """One row ``token`` per kept piece of every line."""
    pieces = lines.select(F.explode(split_commas(column)).alias("token"))
    return pieces.where(F.length("token") >= min_length)


def positioned_tokens(
    lines: DataFrame, column: str = "line", min_length: int = MIN_TOKEN_LENGTH
) -> DataFrame:
    """One row ``position, token`` per kept piece; position is zero-based."""
    pieces = lines.select(F.posexplode(split_commas(column)).alias("position", "token"))
    return pieces.where(F.length("token") >= min_length)


def token_counts(tokens_df: DataFrame, *keys: str) -> DataFrame:
    """Occurrences ``n`` per distinct token (and any extra key columns)."""
    return tokens_df.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("n"))
