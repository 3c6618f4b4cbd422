"""Visits and purchase matches kept current as clicks arrive, whatever their order.

Both jobs remember every click they have counted in Spark's checkpointed state, so a redelivered
message changes nothing, however late it comes.

A micro-batch of new clicks becomes parts of visits, which are added to a table; nothing stored is
read again for it. Parts no further apart than the pause belong to one visit, so a late click
joins the parts around it when visits are read. Every :data:`SNAPSHOT_EVERY` batches all parts so far are
joined and stored as one snapshot, so a read meets one snapshot and the parts after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions import click_field, event_time, money, nonblank
from spendlens.plans.journeys import PAUSE_MINUTES, click_moments, joined_visits
from spendlens.sources.messages import decoded_messages
from spendlens.streaming.changelog import (
    SNAPSHOT_EVERY,
    batch_folder,
    latest_snapshot,
    read_if_written,
    start_batches,
    store_snapshot,
)

VISIT_PARTS = "uid string, event_time timestamp_ntz, page string, until timestamp_ntz, clicks bigint"
WINDOW_HOURS = 24


def start_visit_parts(
    records: DataFrame,
    table: str,
    checkpoint: str,
    pause_minutes: int = PAUSE_MINUTES,
    trigger: dict | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
):
    """Add the visit parts of each micro-batch's new clicks to ``table``; messages equal in key and value are one click."""
    clicks = decoded_messages(records).select("key", "value").dropDuplicates()

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = joined_visits(click_moments(batch), pause_minutes)
        parts.write.mode("overwrite").parquet(batch_folder(table, batch_id))
        if (batch_id + 1) % snapshot_every == 0:
            store_snapshot(batch.sparkSession, table, batch_id, lambda: visit_parts(batch.sparkSession, table, pause_minutes))

    return start_batches(clicks, handle, checkpoint, trigger)


def visit_parts(spark: SparkSession, table: str, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """All parts stored so far, joined to whole visits: a row for each visit and page."""
    parts = read_if_written(spark, table)
    if parts is None:
        return spark.createDataFrame([], VISIT_PARTS)
    covered = latest_snapshot(spark, table)
    if covered is not None:
        earlier = spark.read.parquet(batch_folder(f"{table.rstrip('/')}-snapshots", covered))
        parts = parts.where(F.col("batch_id") > covered).drop("batch_id").unionByName(earlier)
    return joined_visits(parts.select("uid", "event_time", "page", "until", "clicks"), pause_minutes)


def period_days(window_hours: int) -> int:
    """Days in a period of clicks that purchases are joined with: two windows, or one day for shorter windows.

    The window before a purchase touches two periods for every other purchase only, so fewer copies of
    purchases are sent and remembered; longer periods would have a busy user's purchases meet more clicks in vain.
    """
    return max(1, window_hours // 12)


def click_purchase_matches(records: DataFrame, purchases: DataFrame, window_hours: int = WINDOW_HOURS) -> DataFrame:
    """Every purchase with each page its buyer clicked in the ``window_hours`` before it; tables or streams.

    Messages equal in user, click time and page are one click; repeated purchase rows each match.
    Users and periods are joined first: a purchase meets the clicks of the one or two periods that its
    window touches, so a busy user's clicks lie in many small groups.
    """
    clicks = decoded_messages(records).select(
        nonblank("key").alias("clicker"),
        event_time(click_field("value", 0)).alias("click_time"),
        nonblank(click_field("value", 1)).alias("page"),
    )
    clicks = clicks.dropna().dropDuplicates()
    window = F.make_dt_interval(hours=F.lit(window_hours))
    bought = purchases.select(nonblank("uid").alias("uid"), event_time("buy_time").alias("buy_time"), money("price").alias("price"))
    bought = bought.where("uid is not null and buy_time is not null")
    length = F.lit(period_days(window_hours))

    def period(time: Column) -> Column:
        day = F.unix_date(F.to_date(time))
        return day - F.pmod(day, length)

    bought = bought.withColumn("period", F.explode(F.sequence(period(F.col("buy_time") - window), period(F.col("buy_time")), length)))
    within = (F.col("click_time") <= F.col("buy_time")) & (F.col("click_time") >= F.col("buy_time") - window)
    same = (F.col("uid") == F.col("clicker")) & (F.col("period") == period(F.col("click_time")))
    return bought.join(clicks, same & within).select("uid", "buy_time", "price", "click_time", "page")


def start_matches(matches: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Add the matches that each micro-batch of either stream completes to ``table``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(table, batch_id))

    return start_batches(matches, handle, checkpoint, trigger)


# Oracle SQL (DuckDB) for the final matches over the stored tables.
_TIME = "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN TRY_CAST({c} AS TIMESTAMP) END"
CLICK_PURCHASE_MATCHES_SQL = f"""
WITH m AS (SELECT decode(key) AS uid, string_split(decode(value), ',') AS v FROM click_messages),
 s AS (SELECT uid, v[1] AS t, v[2] AS page FROM m),
 c AS (SELECT DISTINCT uid, {_TIME.format(c='t')} AS click_time, page FROM s WHERE uid <> '' AND page <> ''),
 p AS (SELECT uid, {_TIME.format(c='buy_time')} AS buy_time, TRY_CAST(trim(price) AS DECIMAL(18,6)) AS price FROM purchase_records WHERE uid <> '')
SELECT p.uid, p.buy_time, p.price, c.click_time, c.page
FROM p JOIN c ON p.uid = c.uid AND c.click_time BETWEEN p.buy_time - INTERVAL {WINDOW_HOURS} HOUR AND p.buy_time"""
