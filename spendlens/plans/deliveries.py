"""How the click messages reach the broker: delivery lag and redeliveries.

A click message carries the click time in its value (``click_time,pid``)
and the broker's receive time in ``timestamp``; the difference is the
delivery lag, which tells how late a consumer must wait before a day's
clicks are complete. A redelivery is a record that repeats the key and
value of another record, as the retry topic and producer retries create;
counting them per key sizes the duplicate traffic a consumer must tolerate.

Both are single aggregates: days and topics are few and hot, which the
partial aggregation before the shuffle absorbs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import event_time, field_at, split_commas
from spendlens.sources.messages import utf8_text

HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def _epoch_seconds_utc(ntz: Column) -> Column:
    """Seconds since 1970-01-01 of a wall-clock time taken as UTC, whatever the session zone."""
    return (
        F.unix_date(F.to_date(ntz)).cast("bigint") * DAY_SECONDS
        + F.hour(ntz) * HOUR_SECONDS
        + F.minute(ntz) * 60
        + F.second(ntz)
    )


def message_delivery_lag(click_messages: DataFrame) -> DataFrame:
    """Per topic and UTC day of broker time: records, readable click times, lag statistics.

    The lag is the broker time minus the click time in the value (taken as
    UTC), in seconds, for records whose value starts with a readable
    'YYYY-MM-DD HH:MM:SS'. ``late_hour`` and ``late_day`` count lags above one
    hour and one day.
    """
    click_time = event_time(field_at(split_commas(utf8_text("value")), 0))
    broker_seconds = F.unix_micros("timestamp") / F.lit(1_000_000)
    lag = broker_seconds - _epoch_seconds_utc(click_time)
    rows = click_messages.select(
        "topic",
        F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / DAY_SECONDS).cast("int")).alias("day"),
        lag.alias("lag"),
    )
    return rows.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("lag").alias("timed_records"),
        F.avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
        F.count(F.when(F.col("lag") > HOUR_SECONDS, F.lit(1))).alias("late_hour"),
        F.count(F.when(F.col("lag") > DAY_SECONDS, F.lit(1))).alias("late_day"),
    )


def redelivered_messages(click_messages: DataFrame) -> DataFrame:
    """Per decoded key (null key as one group): records, distinct values, and redeliveries.

    ``redeliveries`` is the number of records beyond the first for each
    (key, value) pair, over all topics, so it never exceeds ``records - 1``.
    Pairs are counted first (partial counts before the shuffle), then summed
    per key.
    """
    pairs = (
        click_messages.select(utf8_text("key").alias("key"), utf8_text("value").alias("value"))
        .groupBy("key", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy("key").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum(F.col("n") - 1).cast("bigint").alias("redeliveries"),
    )


# Oracle SQL (DuckDB) over the stored click_messages table.
MESSAGE_DELIVERY_LAG_SQL = """
WITH m AS (
  SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         epoch_us("timestamp") / 1000000.0 AS broker_s,
         split_part(decode(value), ',', 1) AS ct
  FROM click_messages),
 t AS (
  SELECT topic, day,
         broker_s - CASE WHEN regexp_full_match(ct, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                         THEN epoch(TRY_CAST(ct AS TIMESTAMP)) END AS lag
  FROM m)
SELECT topic, day, COUNT(*) AS records, COUNT(lag) AS timed_records, AVG(lag) AS mean_lag_seconds,
       MAX(lag) AS max_lag_seconds, COUNT(CASE WHEN lag > 3600 THEN 1 END) AS late_hour,
       COUNT(CASE WHEN lag > 86400 THEN 1 END) AS late_day
FROM t GROUP BY topic, day"""

REDELIVERED_MESSAGES_SQL = """
WITH p AS (SELECT decode(key) AS key, decode(value) AS value, COUNT(*) AS n
           FROM click_messages GROUP BY 1, 2)
SELECT key, SUM(n) AS records, COUNT(*) AS distinct_values, SUM(n - 1) AS redeliveries
FROM p GROUP BY key"""
