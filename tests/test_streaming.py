"""Streams equal batch answers, however the input is split, and restarts count nothing twice."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from spendlens.plans import clicks, lending
from spendlens.sinks import MessageSink
from spendlens.sources import DataFolder, MessageSource
from spendlens.streaming import messages as msg
from spendlens.streaming import totals as running
from spendlens.streaming.changelog import DRAIN, current_view, latest_snapshot, run_to_end
from tests.helpers import duck_bag, duckdb_over, spark_bag


def split_table(spark, source: DataFolder, name: str, parts: int, folder: str) -> list[str]:
    """Write ``name`` as ``parts`` files into a staging folder; return the file paths."""
    staging = os.path.join(folder, "staging", name)
    source.table(name).repartition(parts).write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def publish(paths: list[str], folder: str, name: str) -> None:
    """Make files visible to a stream by linking them into the watched folder."""
    for i, p in enumerate(paths):
        os.link(p, os.path.join(folder, f"{name}-{i:03d}-{os.path.basename(p)}"))


@pytest.fixture()
def work(spark):
    return tempfile.mkdtemp(prefix="spendlens-stream-")


def test_balances_stream_equals_batch_across_restarts(spark, small, work):
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    purchase_files = split_table(spark, small, "purchase_records", 4, work)
    loan_files = split_table(spark, small, "loan_records", 3, work)
    where = running.RunningTable(os.path.join(work, "balances"))
    folder = DataFolder(spark, inbox)

    def run_once():
        updates = running.running_balances(
            folder.stream("purchase_records", running.PURCHASE_SCHEMA, max_files_per_trigger=1),
            folder.stream("loan_records", running.LOAN_SCHEMA, max_files_per_trigger=1),
        )
        running.drain(updates, where)

    # Loans first, then purchases, with a restart on the same checkpoint between.
    publish(loan_files, inbox, "loan_records")
    publish(purchase_files[:2], inbox, "purchase_records")
    run_once()
    publish(purchase_files[2:], inbox, "purchase_records")
    run_once()
    run_once()

    want = spark_bag(lending.spend_exceeds_loan(small.loans(), small.purchases()))
    assert spark_bag(running.spend_exceeds_loan_view(spark, where)) == want
    want_loan = spark_bag(
        lending.borrower_summary(small.loans(), small.purchases()).where("loan_total > spend_total")
    )
    assert spark_bag(running.loan_exceeds_spend_view(spark, where)) == want_loan


def test_token_stream_equals_batch(spark, small, work):
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    files = split_table(spark, small, "click_lines", 3, work)
    where = running.RunningTable(os.path.join(work, "tokens"))
    folder = DataFolder(spark, inbox)
    publish(files[:1], inbox, "click_lines")
    running.drain(running.running_token_counts(folder.stream("click_lines", running.LINE_SCHEMA)), where)
    publish(files[1:], inbox, "click_lines")
    running.drain(running.running_token_counts(folder.stream("click_lines", running.LINE_SCHEMA)), where)
    assert spark_bag(running.token_counts_view(spark, where)) == spark_bag(
        clicks.click_token_frequency(small.click_lines())
    )


def test_big_borrowers_leave_when_total_falls(spark, work):
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    folder = DataFolder(spark, inbox)
    where = running.RunningTable(os.path.join(work, "loans"))
    schema = "uid string, loan_time string, loan_amount string, plannum string"
    # Made-up loans: user 1 rises above 200, then a negative amount brings it back to 200.
    spark.createDataFrame([("1", "2023-08-01 00:00:00", "250", "1")], schema).write.parquet(
        os.path.join(work, "a")
    )
    spark.createDataFrame([("1", "2023-08-02 00:00:00", "-50", "1")], schema).write.parquet(
        os.path.join(work, "b")
    )
    for tag in ("a", "b"):
        files = [f for f in os.listdir(os.path.join(work, tag)) if f.endswith(".parquet")]
        publish([os.path.join(work, tag, f) for f in files], inbox, f"loan_records-{tag}")
        running.drain(running.running_loan_totals(folder.stream("loan_records", running.LOAN_SCHEMA)), where)
        view = running.big_borrowers_view(spark, where).collect()
        assert [r["uid"] for r in view] == (["1"] if tag == "a" else [])


def test_archive_and_consumer_write_each_record_once(spark, data_root, small, work):
    root = os.path.join(data_root, "sf0.01")
    source = small.message_source()
    out = os.path.join(work, "archive")
    ck = os.path.join(work, "archive-ck")
    run_to_end(msg.start_archive(source.read_stream(spark, max_per_batch=1), out, ck))
    run_to_end(msg.start_archive(source.read_stream(spark), out, ck))
    archived = spark.read.parquet(out)
    assert archived.count() == small.click_messages().count()
    assert spark_bag(archived) == duck_bag(duckdb_over(root), msg.ARCHIVE_CLICK_MESSAGES_SQL)

    cons = os.path.join(work, "consumer")
    for _ in range(2):
        run_to_end(msg.start_consumer(source.read_stream(spark), msg.CLICK_TOPIC, cons, cons + "-ck"))
    got = spark.read.parquet(os.path.join(cons, "records")).drop("batch_id")
    assert spark_bag(got) == duck_bag(duckdb_over(root), msg.CONSUME_CLICK_MESSAGES_SQL)
    lines = spark.read.text(os.path.join(cons, "lines")).collect()
    assert len(lines) == got.count()
    assert lines[0]["value"].startswith("user-clicks---key---")


def test_message_counts_equal_batch(spark, data_root, small, work):
    root = os.path.join(data_root, "sf0.01")
    con = duckdb_over(root)
    source = small.message_source()
    cases = [
        (msg.running_key_counts, ["key"], msg.MESSAGE_KEY_COUNTS_SQL, None),
        (msg.running_message_tokens, ["token"], msg.MESSAGE_TOKEN_FREQUENCY_SQL, None),
        (msg.running_clicks_per_key, ["key"], msg.STREAMING_CLICK_COUNTS_PER_USER_SQL, None),
        (msg.running_hourly_key_counts, ["topic", "hour", "raw_key"], msg.HOURLY_MESSAGE_COUNTS_SQL, msg.hourly_view),
    ]
    for i, (updates_of, keys, sql, view) in enumerate(cases):
        where = running.RunningTable(os.path.join(work, f"m{i}"))
        for limit in (2, None):
            running.drain(updates_of(source.read_stream(spark, max_per_batch=limit)), where)
        got = current_view(spark, where.table, keys)
        got = view(got) if view else got
        assert spark_bag(got) == duck_bag(con, sql)


def test_round_trip_through_file_topic(spark, small, work):
    sink = MessageSink.files(os.path.join(work, "topics"))
    sent = msg.click_messages(small.click_lines())
    sink.publish(sent, "test")
    records = MessageSource.files(sink.topic_path("test")).read_stream(spark)
    run_to_end(msg.start_archive(records, os.path.join(work, "back"), os.path.join(work, "back-ck"), DRAIN))
    back = spark.read.parquet(os.path.join(work, "back")).select("key", "value")
    assert spark_bag(back) == spark_bag(sent)


def test_kafka_options_follow_the_publisher_settings():
    src = MessageSource.kafka("broker:9092", "user-clicks", **{"kafka.group.id": "testGroup"})
    opts = src.kafka_options()
    assert opts["subscribe"] == "user-clicks" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.group.id"] == "testGroup"
    from spendlens.sinks.messages import KAFKA_PRODUCER_OPTIONS

    assert KAFKA_PRODUCER_OPTIONS["kafka.acks"] == "all" and KAFKA_PRODUCER_OPTIONS["kafka.retries"] == "0"


def test_consumer_stopped_mid_stream_resumes_exactly_once(spark, small, work):
    # Split the stored records into several files so the consumer needs several batches.
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    files = split_table(spark, small, "click_messages", 6, work)
    publish(files, inbox, "click_messages")
    source = DataFolder(spark, inbox).message_source()
    out = os.path.join(work, "consumer")
    first = msg.start_consumer(
        source.read_stream(spark, max_per_batch=1), msg.CLICK_TOPIC, out, out + "-ck", {"processingTime": "1 second"}
    )
    deadline = time.time() + 60
    while time.time() < deadline and len(first.recentProgress) < 2:
        time.sleep(0.2)
    first.stop()
    run_to_end(msg.start_consumer(source.read_stream(spark, max_per_batch=2), msg.CLICK_TOPIC, out, out + "-ck"))
    got = spark.read.parquet(os.path.join(out, "records")).drop("batch_id")
    want = small.click_messages().where("topic = 'user-clicks'")
    assert got.count() == want.count()
    assert spark_bag(got) == spark_bag(
        msg.decoded_messages(want, msg.CLICK_TOPIC).select("topic", "key", "value")
    )


def test_stream_publish_to_file_topic(spark, small, work):
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    publish(split_table(spark, small, "click_lines", 3, work), inbox, "click_lines")
    lines = DataFolder(spark, inbox).stream("click_lines", running.LINE_SCHEMA, 1)
    sink = MessageSink.files(os.path.join(work, "topics"))
    run_to_end(sink.publish_stream(msg.click_messages(lines), "test", os.path.join(work, "pub-ck"), DRAIN))
    records = MessageSource.files(sink.topic_path("test")).read(spark)
    assert records.select("partition", "offset").distinct().count() == records.count()
    back = msg.decoded_messages(records).select("key", "value")
    assert spark_bag(back) == spark_bag(msg.click_messages(small.click_lines()))


def test_failed_batch_is_replayed_exactly_once(spark, small, work):
    from pyspark.sql import types as T

    marker = os.path.join(work, "failed-once")

    # A fault made up for the test: the first micro-batch fails once, then the job is restarted.
    @F.udf(T.StringType())
    def fail_first_time(uid):
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise RuntimeError("injected batch failure")
        return uid

    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    publish(split_table(spark, small, "loan_records", 3, work), inbox, "loan_records")
    where = running.RunningTable(os.path.join(work, "loans"))

    def updates():
        loans = DataFolder(spark, inbox).stream("loan_records", running.LOAN_SCHEMA, 1)
        return running.running_loan_totals(loans.withColumn("uid", fail_first_time("uid")))

    failed = running.keep_running(updates(), where, DRAIN)
    with pytest.raises(Exception):
        run_to_end(failed)
    assert os.path.exists(marker)
    running.drain(updates(), where)
    assert spark_bag(running.loan_totals_view(spark, where)) == spark_bag(lending.loan_totals(small.loans()))


def test_views_read_a_snapshot_and_later_batches(spark, small, work):
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    files = split_table(spark, small, "loan_records", 5, work)
    where = running.RunningTable(os.path.join(work, "loans"))
    for part in (files[:3], files[3:]):
        publish(part, inbox, "loan_records")
        loans = DataFolder(spark, inbox).stream("loan_records", running.LOAN_SCHEMA, 1)
        running.drain(running.running_loan_totals(loans), where, ["uid"], snapshot_every=2)
    covered = latest_snapshot(spark, where.table)
    assert covered is not None and covered % 2 == 1
    view = running.loan_totals_view(spark, where)
    assert spark_bag(view) == spark_bag(lending.loan_totals(small.loans()))
    # A made-up user in a batch that the snapshot covers stays unseen: views no longer read that batch.
    extra = spark.createDataFrame([("made up", 1)], "uid string, n int").select("uid", F.col("n").cast("decimal(28,6)").alias("loan_total"))
    extra.write.mode("append").parquet(os.path.join(where.table, "batch_id=0"))
    again = current_view(spark, where.table, ["uid"], running.LOAN_SCHEMA_OUT)
    assert spark_bag(again.select("uid", "loan_total")) == spark_bag(lending.loan_totals(small.loans()))
