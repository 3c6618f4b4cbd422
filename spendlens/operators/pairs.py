"""Emitting every pair of rows that share a key, without a per-key hot spot.

A plain join of purchases with loans on uid sends all rows of a uid to one
task and builds their full cross product there; a reseller with a third of
the rows would stall the job. Pairs are produced here in three steps:

1. **Pre-aggregate** each side to ``(key, value, count)``. Identical rows
   collapse map-side, so the shuffle carries distinct values, not rows.
2. **Join the counts.** A user can have many distinct values on both sides. Each
   side of every user is cut into slices of about ``slice_values`` values, and every slice
   meets every slice of the other side. Ordinary users have one slice a side,
   so nothing of theirs is copied; a hot user's work spreads over as many tasks as
   there are pairs of slices. When the value is part of the join key the count
   tables join one to one and need no slices.
3. **Expand** each matched row into ``left_count * right_count`` copies,
   cut into chunks of at most ``chunk_rows`` that are shuffled apart before
   they are generated, so no task emits more than one chunk of a hot pair.

Nothing is dropped or sampled: the output holds exactly the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.runtime import run_folder, write_and_reload

# Distinct values of one user and side that are joined in one task.
DEFAULT_SLICE_VALUES = 10_000
DEFAULT_CHUNK_ROWS = 1 << 16


def value_counts(df: DataFrame, *cols: str) -> DataFrame:
    """Rows of ``df`` collapsed to distinct ``cols`` with their multiplicity ``n``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def sliced_count_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    slice_values: int = DEFAULT_SLICE_VALUES,
) -> DataFrame:
    """Join two count tables on ``key``, slice by slice.

    ``left`` has columns ``key, left_value, n``; ``right`` has ``key,
    right_value, n``. The result has ``key, left_value, right_value, pairs``.
    """
    spark = left.sparkSession
    # Each count table is read twice, so it is stored once instead of recomputed from the raw exports.
    left, right = (write_and_reload(df, run_folder(spark, "value_counts")) for df in (left, right))
    slices = lambda df, name: df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / slice_values).alias(name))
    both = slices(left, "_left_slices").join(slices(right, "_right_slices"), key)

    def sliced(df: DataFrame, value: str, own: str, other: str) -> DataFrame:
        placed = df.join(both, key).withColumn(own, F.pmod(F.xxhash64(value), F.col(f"{own}s")))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}s") - 1)))

    sliced_left = sliced(left, left_value, "_left_slice", "_right_slice").withColumnRenamed("n", "_ln")
    sliced_right = sliced(right, right_value, "_right_slice", "_left_slice").withColumnRenamed("n", "_rn")
    joined = sliced_left.join(sliced_right, [key, "_left_slice", "_right_slice"])
    return joined.select(key, left_value, right_value, (F.col("_ln") * F.col("_rn")).alias("pairs"))


def repeat_rows(
    df: DataFrame, times: str, chunk_rows: int = DEFAULT_CHUNK_ROWS, partitions: int | None = None
) -> DataFrame:
    """Each row of ``df`` repeated ``times`` times, without the ``times`` column.

    Rows are first cut into chunks of at most ``chunk_rows`` copies and the
    chunks are hash-partitioned apart, so one row with a huge count is
    generated by many tasks. The partition count is explicit (default: the
    session's ``spark.sql.shuffle.partitions``) because adaptive execution
    would otherwise merge the partitions by their input size, which is a few
    count rows, and put the whole expansion back into one task.
    """
    keep = [c for c in df.columns if c != times]
    n = F.col(times)
    chunked = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / F.lit(chunk_rows))))
    )
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunked.repartition(partitions, *[F.col(c) for c in keep], F.col("_chunk"))
    size: Column = F.least(F.lit(chunk_rows).cast("bigint"), n - F.col("_chunk") * chunk_rows)
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size))).select(
        *keep
    )
