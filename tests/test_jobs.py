"""Jobs perform their output steps: text lines, quarantine folders and typed tables."""

from __future__ import annotations

import os

import pytest

from spendlens import jobs
from spendlens.plans import loading
from tests.helpers import spark_bag


@pytest.fixture(scope="module")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def run_folder_of(df) -> str:
    """The run folder a job wrote its result into (parent of the result table)."""
    first = df.inputFiles()[0].replace("file://", "").replace("file:", "")
    return os.path.dirname(os.path.dirname(first))


def read_lines(spark, folder):
    return sorted(r["value"] for r in spark.read.text(folder).collect())


def test_spend_exceeds_loan_writes_one_line_per_row(spark, tiny_dir):
    result = jobs.spend_exceeds_loan(spark, tiny_dir)
    rows = result.collect()
    lines = read_lines(spark, os.path.join(run_folder_of(result), "lines"))
    assert lines == sorted(f"{r['uid']}---{r['spend_total']}---{r['loan_total']}" for r in rows)


def test_token_job_writes_token_lines(spark, tiny_dir):
    result = jobs.click_token_frequency(spark, tiny_dir)
    lines = read_lines(spark, os.path.join(run_folder_of(result), "lines"))
    assert len(lines) == result.count()
    assert all(" - " in line for line in lines)


def test_zero_sum_job_lines(spark, tiny_dir):
    result = jobs.zero_sum_matches(spark, tiny_dir)
    lines = read_lines(spark, os.path.join(run_folder_of(result), "lines"))
    assert len(lines) == result.count()
    assert all(line.endswith("-------0.000000") for line in lines)


def test_loading_jobs_quarantine_unreadable_rows(spark, tiny_dir, tiny):
    typed = jobs.load_purchase_records(spark, tiny_dir)
    folder = run_folder_of(typed)
    quarantined = spark.read.parquet(os.path.join(folder, "quarantine"))
    assert spark_bag(quarantined) == spark_bag(loading.unreadable_purchase_rows(tiny.purchases()))
    assert typed.count() == tiny.purchases().count()
    assert dict(typed.dtypes)["buy_time"] == "timestamp_ntz"

    loans = jobs.load_loan_records(spark, tiny_dir)
    q = spark.read.parquet(os.path.join(run_folder_of(loans), "quarantine"))
    assert spark_bag(q) == spark_bag(loading.unreadable_loan_rows(tiny.loans()))


def test_profile_and_click_loading_write_tables(spark, tiny_dir, tiny):
    profiles = jobs.load_user_profiles(spark, tiny_dir)
    assert profiles.count() == tiny.profiles().count()
    assert dict(profiles.dtypes) == {"uid": "string", "age": "int", "sex": "string",
                                     "active_date": "date", "credit_limit": "decimal(18,6)"}
    lines = jobs.load_click_lines(spark, tiny_dir)
    assert dict(lines.dtypes)["click_time"] == "timestamp_ntz"


def test_consumer_job_prints_each_record(spark, tiny_dir, tiny):
    result = jobs.consume_click_messages(spark, tiny_dir)
    n = tiny.click_messages().where("topic = 'user-clicks'").count()
    assert result.count() == n


def test_publish_job_logs_and_returns_messages(spark, tiny_dir, tiny):
    sent = jobs.publish_click_messages(spark, tiny_dir, log_lines=True)
    assert sent.count() == tiny.click_lines().count()


def test_streaming_jobs_resume_from_their_state(spark, tiny_dir, tiny):
    import tempfile

    from spendlens.plans import lending

    state = tempfile.mkdtemp(prefix="spendlens-state-")
    first = spark_bag(jobs.streaming_loan_totals(spark, tiny_dir, state_dir=state))
    again = spark_bag(jobs.streaming_loan_totals(spark, tiny_dir, state_dir=state))
    assert first == again == spark_bag(lending.loan_totals(tiny.loans()))

    archive = tempfile.mkdtemp(prefix="spendlens-archive-")
    jobs.archive_click_messages(spark, tiny_dir, state_dir=archive)
    assert jobs.archive_click_messages(spark, tiny_dir, state_dir=archive).count() == tiny.click_messages().count()


def test_preview_prints_the_first_rows_in_order(spark, capsys):
    jobs.preview(spark.createDataFrame([(str(u), "x" * 30) for u in range(39, 9, -1)], "uid string, note string"), "uid")
    shown = [line.split("|")[1].strip() for line in capsys.readouterr().out.splitlines() if line.startswith("|")]
    assert shown == ["uid", *map(str, range(10, 30))]
