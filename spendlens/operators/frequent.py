"""Frequent values found with bounded memory, then counted exactly.

Step one keeps a sketch of frequent items in every task. Sketches are merged
in two steps, first per group of tasks and then over all, so no task receives
one from every other. A sketch with ``m`` counters misjudges a count by at most 3.5 / m of all
rows; with 16 / share of them every value that holds ``share`` of the rows is
among the candidates, of which there are at most a few times 1 / share.
Step two broadcasts that list and counts the candidates exactly in a second pass, in
the same aggregate that counts all rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TASK_GROUPS = 256


def task_group() -> Column:
    """One of :data:`TASK_GROUPS` numbers, the same for all rows that a task reads."""
    return F.spark_partition_id() % TASK_GROUPS


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of the non-null rows.

    Returns ``column`` and ``count`` (the exact number of rows holding it).
    """
    values = df.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull())
    counters = math.ceil(16 / share)
    groups = values.select("_v", task_group().alias("_tasks")).groupBy("_tasks")
    sketches = groups.agg(F.call_function("approx_top_k_accumulate", F.col("_v"), F.lit(counters)).alias("_sketch"))
    merged = sketches.agg(F.call_function("approx_top_k_combine", F.col("_sketch"), F.lit(counters)).alias("_sketch"))
    found = F.call_function("approx_top_k_estimate", F.col("_sketch"), F.lit(math.ceil(4 / share)))
    top = merged.select(F.inline(found))
    candidates = top.select(F.col("item").alias("_candidate"))
    marked = values.join(
        F.broadcast(candidates), values["_v"] == candidates["_candidate"], "left"
    )
    grouped = marked.groupBy("_candidate").agg(F.count(F.lit(1)).alias("count"))
    # At most 4/share + 1 groups remain, so an unpartitioned window over them is cheap.
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return (
        grouped.withColumn("_total", total)
        .where(F.col("_candidate").isNotNull() & (F.col("count") >= F.col("_total") * share))
        .select(F.col("_candidate").alias(column), "count")
    )
