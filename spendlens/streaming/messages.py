"""Click messages: publishing, consuming, archiving and running counts.

The consumer side reads broker records as a stream from the earliest one
(:class:`spendlens.sources.MessageSource`), decodes key and value from UTF-8
(invalid bytes become U+FFFD) and either

- appends decoded records to a table (``consume`` and ``archive``), or
- keeps a running aggregate in a change log (key counts, hourly counts,
  token counts, clicks per user).

Progress is the checkpoint's: a restart continues from the last committed
batch. The archive uses Spark's file sink, whose metadata log commits each
batch once, so the table holds every record exactly once. The consumer
writes each batch to a folder named after its batch id, replacing it on a
replay, which gives the same guarantee while writing both the records and
their printed lines from a single read of the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import split_commas
from spendlens.operators.tokens import MIN_TOKEN_LENGTH
from spendlens.sinks.lines import format_line
from spendlens.sources.messages import decoded_messages, utf8_text
from spendlens.streaming.changelog import DRAIN, batch_folder, start_batches

CLICK_TOPIC = "user-clicks"


def click_messages(click_lines: DataFrame) -> DataFrame:
    """One message per click log line: key is piece 0, value pieces 1 and 2 joined by a comma.

    Lines are cut at each comma with no quote handling or trimming; a
    missing piece counts as empty, and pieces after the third are dropped.
    """
    parts = click_lines.select(split_commas("line").alias("p"))

    def piece(i: int) -> Column:
        return F.coalesce(F.get("p", i), F.lit(""))

    return parts.select(
        piece(0).alias("key"),
        F.concat(piece(1), F.lit(","), piece(2)).alias("value"),
    )


def sent_message_line() -> Column:
    """The logged form of a published message: ``key:KEY------value:VALUE``."""
    return format_line("key:%s------value:%s", "key", "value")


def message_log_line() -> Column:
    """The printed form of a consumed record: ``topic---key---KEY--value---VALUE``."""
    return format_line("%s---key---%s--value---%s", "topic", "key", "value")


def start_consumer(
    records: DataFrame, topic: str, out: str, checkpoint: str, trigger: dict | None = None
):
    """Decode records of ``topic`` into ``out/records`` and their printed lines into ``out/lines``."""
    decoded = decoded_messages(records, topic).select("topic", "key", "value")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one read of the batch; the cache is released even on failure.
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(batch_folder(f"{out}/records", batch_id))
            batch.select(message_log_line().alias("value")).write.mode("overwrite").text(
                batch_folder(f"{out}/lines", batch_id)
            )
        finally:
            batch.unpersist()

    return start_batches(decoded, handle, checkpoint, trigger)


def start_archive(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Append every record, decoded, to the Parquet table ``out`` exactly once."""
    decoded = decoded_messages(records).select(
        "topic", "partition", "offset", "timestamp", "key", "value"
    )
    return (
        decoded.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def running_key_counts(records: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """Streaming: records, first and last broker time per decoded key."""
    return (
        records.where(F.col("topic") == F.lit(topic))
        .select(utf8_text("key").alias("key"), "timestamp")
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def utc_hour(ts: str) -> Column:
    """Start of the UTC hour holding an instant, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / F.lit(3600)) * F.lit(3600))


def running_hourly_key_counts(records: DataFrame) -> DataFrame:
    """Streaming: records per topic, broker hour and raw key.

    Distinct counts are not kept by streaming aggregation, so the state holds
    one row per (topic, hour, key); the hourly view sums the records and
    counts the non-null keys.
    """
    return records.groupBy(
        "topic", utc_hour("timestamp").alias("hour"), F.col("key").alias("raw_key")
    ).agg(F.count(F.lit(1)).alias("records"))


def hourly_view(changes: DataFrame) -> DataFrame:
    """Per (topic, hour): records, and distinct non-null keys (compared as bytes)."""
    return changes.groupBy("topic", "hour").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count("raw_key").alias("keys"),
    )


def message_tokens(
    records: DataFrame, topic: str = CLICK_TOPIC, min_length: int = MIN_TOKEN_LENGTH
) -> DataFrame:
    """Tokens of messages: the decoded key and the comma pieces of the decoded value."""
    msgs = records.where(F.col("topic") == F.lit(topic)).select(
        utf8_text("key").alias("key"), utf8_text("value").alias("value")
    )
    empty = F.array().cast("array<string>")
    pieces = F.concat(
        F.when(F.col("key").isNotNull(), F.array("key")).otherwise(empty),
        F.coalesce(split_commas("value"), empty),
    )
    return msgs.select(F.explode(pieces).alias("token")).where(F.length("token") >= min_length)


def running_message_tokens(records: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """Streaming: occurrences per token of the message feed."""
    return message_tokens(records, topic).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def running_clicks_per_key(records: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """Streaming: records with a value, per decoded key (tombstones ignored)."""
    return (
        records.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
        .select(utf8_text("key").alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


# Oracle SQL (DuckDB) for the final results over the stored click_messages
# table, and for the messages derived from the click log.
_DECODE = "decode({c})"

CONSUME_CLICK_MESSAGES_SQL = f"""
SELECT topic, {_DECODE.format(c='key')} AS key, {_DECODE.format(c='value')} AS value
FROM click_messages WHERE topic = '{CLICK_TOPIC}'"""

ARCHIVE_CLICK_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", "timestamp", {_DECODE.format(c='key')} AS key,
       {_DECODE.format(c='value')} AS value
FROM click_messages"""

MESSAGE_KEY_COUNTS_SQL = f"""
SELECT {_DECODE.format(c='key')} AS key, COUNT(*) AS records,
       MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen
FROM click_messages WHERE topic = '{CLICK_TOPIC}' GROUP BY 1"""

HOURLY_MESSAGE_COUNTS_SQL = """
SELECT topic, date_trunc('hour', "timestamp") AS hour, COUNT(*) AS records, COUNT(DISTINCT key) AS keys
FROM click_messages GROUP BY 1, 2"""

MESSAGE_TOKEN_FREQUENCY_SQL = f"""
WITH m AS (SELECT {_DECODE.format(c='key')} AS k, {_DECODE.format(c='value')} AS v
           FROM click_messages WHERE topic = '{CLICK_TOPIC}'),
 t AS (SELECT k AS token FROM m WHERE k IS NOT NULL
       UNION ALL SELECT unnest(string_split(v, ',')) FROM m WHERE v IS NOT NULL)
SELECT token, COUNT(*) AS n FROM t WHERE length(token) >= 2 GROUP BY token"""

STREAMING_CLICK_COUNTS_PER_USER_SQL = f"""
SELECT {_DECODE.format(c='key')} AS key, COUNT(*) AS clicks
FROM click_messages WHERE topic = '{CLICK_TOPIC}' AND value IS NOT NULL GROUP BY 1"""

_PIECES = "string_split(line, ',')"
PUBLISH_CLICK_MESSAGES_SQL = f"""
SELECT COALESCE({_PIECES}[1], '') AS key,
       COALESCE(CASE WHEN len({_PIECES}) >= 2 THEN {_PIECES}[2] END, '') || ',' ||
       COALESCE(CASE WHEN len({_PIECES}) >= 3 THEN {_PIECES}[3] END, '') AS value
FROM click_lines"""

CLICK_ROUND_TRIP_SQL = f"""
SELECT 'test' AS topic, key, value FROM ({PUBLISH_CLICK_MESSAGES_SQL}) m"""
