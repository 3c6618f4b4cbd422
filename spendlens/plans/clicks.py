"""The raw click log: token frequencies, clicks per user and per page.

The log is text lines of ``uid,click_time,pid,param``, read with no CSV
parsing: a line is cut at each comma, quotes included, so ``"3,4"`` gives
the pieces ``"3`` and ``4"``. A scripted account writes about a tenth of all
lines and a few pages get most clicks; every count here is a ``groupBy``
whose partial aggregation runs before the shuffle, so those hot keys reach
the reducers as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import click_field, click_uid, nonblank
from spendlens.operators.tokens import MIN_TOKEN_LENGTH, positioned_tokens, token_counts, tokens

TOP_K = 100


def click_token_frequency(click_lines: DataFrame, min_length: int = MIN_TOKEN_LENGTH) -> DataFrame:
    """Occurrences of every comma-separated piece of at least ``min_length`` code points."""
    return token_counts(tokens(click_lines, "line", min_length))


def token_frequency_by_field(click_lines: DataFrame, min_length: int = MIN_TOKEN_LENGTH) -> DataFrame:
    """Token occurrences kept apart by zero-based field position."""
    return token_counts(positioned_tokens(click_lines, "line", min_length), "position").select(
        F.col("position").cast("int").alias("position"), "token", "n"
    )


def top_click_tokens(click_lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent tokens; ties go to the smaller token in code point order.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of
    at most ``k`` rows per task, so no full sort of the token counts happens.
    Spark compares strings by UTF-8 bytes, which is code point order.
    """
    top = click_token_frequency(click_lines).orderBy(F.desc("n"), F.asc("token")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("token")))
    return top.select(rank.cast("int").alias("rank"), "token", "n")


def click_counts_per_user(click_lines: DataFrame) -> DataFrame:
    """Click log lines per uid (text before the first comma); empty uids grouped as null."""
    return (
        click_lines.select(nonblank(click_uid("line")).alias("uid"))
        .groupBy("uid")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def click_counts_per_page(click_lines: DataFrame) -> DataFrame:
    """Clicks and distinct non-empty uids per page id (third piece of a line)."""
    return (
        click_lines.select(
            nonblank(click_field("line", 2)).alias("pid"),
            nonblank(click_field("line", 0)).alias("uid"),
        )
        .groupBy("pid")
        .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("uid").alias("users"))
    )


# Oracle SQL (DuckDB). DuckDB lists are 1-based; length() counts code points.
CLICK_TOKEN_FREQUENCY_SQL = """
SELECT token, COUNT(*) AS n
FROM (SELECT unnest(string_split(line, ',')) AS token FROM click_lines)
WHERE length(token) >= 2 GROUP BY token"""

TOKEN_FREQUENCY_BY_FIELD_SQL = """
SELECT CAST(pos - 1 AS INTEGER) AS position, token, COUNT(*) AS n
FROM (SELECT unnest(string_split(line, ',')) AS token,
             unnest(generate_series(1, len(string_split(line, ',')))) AS pos
      FROM click_lines)
WHERE length(token) >= 2 GROUP BY 1, 2"""

TOP_CLICK_TOKENS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM ({CLICK_TOKEN_FREQUENCY_SQL}) t
ORDER BY n DESC, token LIMIT 100"""

CLICK_COUNTS_PER_USER_SQL = """
SELECT NULLIF(split_part(line, ',', 1), '') AS uid, COUNT(*) AS clicks
FROM click_lines GROUP BY 1"""

CLICK_COUNTS_PER_PAGE_SQL = """
WITH s AS (SELECT string_split(line, ',') AS p FROM click_lines)
SELECT CASE WHEN len(p) >= 3 THEN NULLIF(p[3], '') END AS pid, COUNT(*) AS clicks,
       COUNT(DISTINCT NULLIF(p[1], '')) AS users
FROM s GROUP BY 1"""
