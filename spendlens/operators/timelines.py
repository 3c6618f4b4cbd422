"""What has happened to a user up to each moment, without sorting a user's whole history in one task.

Rows have a ``uid`` and an ``event_time``. Each user's history is cut into days. Values are
carried from day to day over one row per day, and followed from second to second
inside each day. A busy user's days are spread over the tasks, and the
longest list that any task sorts is one day's rows or one user's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _earlier_days() -> WindowSpec:
    return Window.partitionBy("uid").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)


def _same_day() -> WindowSpec:
    return Window.partitionBy("uid", "_day").orderBy("event_time")


def latest_so_far(rows: DataFrame, column: str, name: str, strictly_before: bool = False) -> DataFrame:
    """``rows`` and, as ``name``, the user's latest non-null ``column`` up to each row's time.

    ``strictly_before`` leaves the row itself out; of rows with equal times one still precedes the other.
    """
    rows = rows.withColumn("_day", F.to_date("event_time"))
    last = F.max(F.when(F.col(column).isNotNull(), F.struct("event_time", F.col(column).alias("value"))))["value"]
    days = rows.groupBy("uid", "_day").agg(last.alias("_last"))
    days = days.select("uid", "_day", F.last("_last", ignorenulls=True).over(_earlier_days()).alias("_earlier"))
    frame = (
        _same_day().rowsBetween(Window.unboundedPreceding, -1)
        if strictly_before
        else _same_day().rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    today = F.last(column, ignorenulls=True).over(frame)
    return rows.join(days, ["uid", "_day"]).withColumn(name, F.coalesce(today, "_earlier")).drop("_day", "_earlier")


def highest_before(rows: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` and, as ``name``, the user's highest ``column`` before each row; of rows with equal times one still precedes the other."""
    rows = rows.withColumn("_day", F.to_date("event_time"))
    days = rows.groupBy("uid", "_day").agg(F.max(column).alias("_highest"))
    days = days.select("uid", "_day", F.max("_highest").over(_earlier_days()).alias("_earlier"))
    today = F.max(column).over(_same_day().rowsBetween(Window.unboundedPreceding, -1))
    return rows.join(days, ["uid", "_day"]).withColumn(name, F.greatest(today, "_earlier")).drop("_day", "_earlier")


def totals_so_far(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with each of ``columns`` (never null) replaced by its sum up to and including that time."""
    rows = rows.withColumn("_day", F.to_date("event_time"))
    days = rows.groupBy("uid", "_day").agg(*(F.sum(c).alias(c) for c in columns))
    earlier = [F.coalesce(F.sum(c).over(_earlier_days()), F.lit(0)).alias(f"_earlier_{c}") for c in columns]
    joined = rows.join(days.select("uid", "_day", *earlier), ["uid", "_day"])
    frame = _same_day().rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {c: F.sum(c).over(frame) + F.col(f"_earlier_{c}") for c in columns}
    return joined.withColumns(sums).select(*(c for c in rows.columns if c != "_day"))
