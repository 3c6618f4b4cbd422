"""CSV exports and a text click log give the same answers as Parquet tables; parameters reach the jobs."""

from __future__ import annotations

import os
import tempfile

import pytest

from spendlens import jobs
from spendlens.__main__ import parameters
from spendlens.plans import lending
from spendlens.sources import DataFolder
from tests.helpers import spark_bag


@pytest.fixture(scope="module")
def exports(spark, tiny):
    root = tempfile.mkdtemp(prefix="spendlens-csv-")
    for name in ("user_profiles", "purchase_records", "loan_records"):
        tiny.table(name).write.csv(f"{root}/{name}.csv", header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    tiny.click_lines().write.text(f"{root}/click_lines.txt")
    return DataFolder(spark, root, fmt="csv")


@pytest.mark.parametrize(
    "job", [jobs.page_purchase_credit, jobs.spend_exceeds_loan, jobs.click_token_frequency, jobs.streaming_loan_totals, jobs.streaming_token_frequency]
)
def test_same_answers_as_from_parquet(spark, exports, tiny, job):
    assert spark_bag(job(spark, exports)) == spark_bag(job(spark, tiny)) != []


def test_parameters_reach_the_query(spark, tiny):
    given = parameters(jobs.big_borrowers, ["min_loan=350.5"])
    found = spark_bag(jobs.big_borrowers(spark, tiny, **given))
    assert found == spark_bag(lending.loan_totals(tiny.loans()).where("uid is not null and loan_total > 350.5"))
    assert parameters(jobs.user_loan_rows, ["uid=007"]) == {"uid": "007"}
    assert parameters(jobs.spend_loan_threshold_sweep, ["thresholds=1,2"]) == {"thresholds": (1, 2)}
    with pytest.raises(SystemExit):
        parameters(jobs.spend_totals, ["k=1"])
