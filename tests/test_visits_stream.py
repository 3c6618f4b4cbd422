"""Visits and purchase matches from streams that arrive out of order, in parts and more than once. All rows are made up."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta

import pytest

from spendlens import jobs
from spendlens.plans import journeys
from spendlens.sources import MESSAGE_COLUMNS, PURCHASE_COLUMNS, DataFolder, MessageSource, decoded_messages
from spendlens.streaming import visits
from spendlens.streaming.changelog import latest_snapshot, run_to_end
from tests.helpers import spark_bag

MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
START = datetime(2023, 8, 1, 22)


@pytest.fixture()
def inbox():
    return tempfile.mkdtemp(prefix="spendlens-visits-")


def deliver(spark, inbox: str, name: str, rows: list, schema: str) -> None:
    """Make some rows visible to a stream that watches the folder, as one file."""
    staging = tempfile.mkdtemp(prefix="spendlens-staging-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging)
    (file,) = (f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.link(os.path.join(staging, file), os.path.join(inbox, f"{name}-{file}"))


def messages(clicks: list[tuple[str, int, str]], offset: int) -> list[tuple]:
    at = lambda minutes: (START + timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")
    return [(u.encode(), f"{at(m)},{p}".encode(), "user-clicks", 0, offset + i, START, 0) for i, (u, m, p) in enumerate(clicks)]


def test_late_click_joins_two_visits(spark, inbox):
    state = tempfile.mkdtemp(prefix="spendlens-state-")
    run = lambda: sorted(tuple(r) for r in jobs.stream_click_visits(spark, inbox, state_dir=state).collect())
    at = lambda minutes: START + timedelta(minutes=minutes)
    deliver(spark, inbox, "click_messages", messages([("1", 100, "a"), ("1", 150, "b"), ("2", 100, "")], 0), MESSAGE_SCHEMA)
    assert run() == [("1", at(100), at(100), 1, 1), ("1", at(150), at(150), 1, 1), ("2", at(100), at(100), 1, 0)]
    # The first click comes again, and one between both visits arrives late.
    deliver(spark, inbox, "click_messages", messages([("1", 100, "a"), ("1", 125, "a")], 3), MESSAGE_SCHEMA)
    assert run() == [("1", at(100), at(150), 3, 2), ("2", at(100), at(100), 1, 0)]
    assert run() == [("1", at(100), at(150), 3, 2), ("2", at(100), at(100), 1, 0)]


def test_visits_equal_those_of_all_clicks_together(spark, inbox):
    rng = random.Random(9)
    clicks = [(rng.choice("112345"), rng.randrange(0, 3000), rng.choice("abcd")) for _ in range(240)]
    for k in range(0, 240, 40):
        deliver(spark, inbox, "click_messages", messages(clicks[k : k + 40] + clicks[:k:7], 1000 * k), MESSAGE_SCHEMA)
    source = MessageSource.files(f"{inbox}/click_messages-*.parquet")
    table = tempfile.mkdtemp(prefix="spendlens-parts-") + "/parts"
    run_to_end(visits.start_visit_parts(source.read_stream(spark, max_per_batch=1), table, f"{table}-checkpoint", snapshot_every=2))
    assert latest_snapshot(spark, table) == 5
    found = journeys.visit_summary(visits.visit_parts(spark, table))
    stored = spark.read.parquet(f"{inbox}/click_messages-*.parquet").select(*MESSAGE_COLUMNS)
    assert spark_bag(found) == spark_bag(journeys.click_visits(decoded_messages(stored)))


def test_matches_are_added_once_whichever_side_comes_first(spark, inbox):
    state = tempfile.mkdtemp(prefix="spendlens-state-")
    schema = ", ".join(f"{c} string" for c in PURCHASE_COLUMNS)
    bought = lambda uid, minutes: (uid, str(START + timedelta(minutes=minutes)), "5", "1", "7", "0")
    run = lambda: sorted((r.uid, r.buy_time, r.click_time, r.page) for r in jobs.stream_click_purchase_matches(spark, inbox, state_dir=state).collect())
    at = lambda minutes: START + timedelta(minutes=minutes)
    deliver(spark, inbox, "click_messages", messages([("1", 0, "a"), ("1", 11, "b"), ("2", 0, "a")], 0), MESSAGE_SCHEMA)
    # A day and ten minutes later: only the second click is within 24 hours.
    deliver(spark, inbox, "purchase_records", [bought("1", 1450), bought("", 5), ("uid",) * 6], schema)
    first = [("1", at(1450), at(11), "b")]
    assert run() == first
    deliver(spark, inbox, "click_messages", messages([("1", 11, "b"), ("1", 1450, "c"), ("1", 1451, "d")], 3), MESSAGE_SCHEMA)
    deliver(spark, inbox, "purchase_records", [bought("2", 0), bought("2", 0)], schema)
    both = sorted([*first, ("1", at(1450), at(1450), "c"), ("2", at(0), at(0), "a"), ("2", at(0), at(0), "a")])
    assert run() == both and run() == both


def test_stored_tables_as_streams(spark, odd):
    t = DataFolder(spark, odd.root)
    streamed = jobs.stream_click_purchase_matches(spark, odd.root)
    assert spark_bag(streamed) == spark_bag(visits.click_purchase_matches(t.click_messages(), t.purchases()))


@pytest.mark.parametrize("hours", [1, 24, 60])
def test_matches_equal_comparing_all_pairs(spark, inbox, hours):
    rng = random.Random(hours)
    at = lambda minutes: START + timedelta(minutes=minutes)
    clicks = [(rng.choice("12"), 60 * rng.randrange(200), rng.choice("ab")) for _ in range(80)]
    bought = [(rng.choice("12"), 60 * rng.randrange(200)) for _ in range(40)]
    rows = [(u, str(at(m)), "5", "1", "7", "0") for u, m in bought] + [(None, str(at(0)), "5", "1", "7", "0"), ("1", None, "5", "1", "7", "0")]
    purchases = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PURCHASE_COLUMNS))
    found = visits.click_purchase_matches(spark.createDataFrame(messages(clicks, 0), MESSAGE_SCHEMA), purchases, hours).collect()
    expected = [(u, at(m), at(c), page) for u, m in bought for v, c, page in set(clicks) if u == v and 0 <= m - c <= 60 * hours]
    assert sorted((r.uid, r.buy_time, r.click_time, r.page) for r in found) == sorted(expected)


def test_every_other_purchase_is_remembered_once(spark, inbox):
    schema = ", ".join(f"{c} string" for c in PURCHASE_COLUMNS)
    deliver(spark, inbox, "click_messages", messages([("1", 0, "a")], 0), MESSAGE_SCHEMA)
    deliver(spark, inbox, "purchase_records", [("1", str(START + timedelta(days=d)), "5", "1", "7", "0") for d in range(8)], schema)
    t = DataFolder(spark, inbox)
    matches = visits.click_purchase_matches(t.message_source().read_stream(spark), t.stream("purchase_records", schema))
    table = tempfile.mkdtemp(prefix="spendlens-matches-") + "/matches"
    query = visits.start_matches(matches, table, f"{table}-checkpoint")
    run_to_end(query)
    (join,) = (o for o in query.lastProgress["stateOperators"] if o["operatorName"] == "symmetricHashJoin")
    # One click, and eight purchases of which four have a window that touches two periods.
    assert join["numRowsTotal"] == 1 + 12
