"""Hand-worked answers on the made-up fixture in ``fixture.py``."""

from __future__ import annotations
from decimal import Decimal

import pytest

from spendlens.plans import clicks, lending
from spendlens.streaming.messages import click_messages
from tests import fixture


@pytest.fixture(scope="module")
def t(spark):
    return {
        "profiles": fixture.profiles(spark),
        "purchases": fixture.purchases(spark),
        "loans": fixture.loans(spark),
        "lines": fixture.click_lines(spark),
    }


def uids(df):
    return sorted(r["uid"] for r in df.collect())


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_spend_totals(t):
    got = as_map(lending.spend_totals(t["purchases"]), "uid", "spend_total")
    want = {"1": 350, "2": 100, "3": 900, "4": 300, "5": 40, "6": 70, "9": 30, "10": None,
            "11": 30, "12": 700, "13": 500, None: 15}
    assert got == {k: (None if v is None else Decimal(v).quantize(Decimal("0.000001"))) for k, v in want.items()}


def test_spend_totals_filled(t):
    got = as_map(lending.spend_totals_filled(t["purchases"]), "uid", "spend_total")
    assert got["10"] == 0
    assert got["00"] == 15
    assert None not in got


def test_loan_totals_never_depend_on_order(t):
    got = as_map(lending.loan_totals(t["loans"]), "uid", "loan_total")
    assert got == {"1": 250, "2": 500, "3": 200, "4": 300, "8": 400, "9": 0, "10": 250,
                   "11": -5, "12": 210, "13": 250}
    reversed_rows = t["loans"].orderBy("loan_amount", ascending=False).coalesce(1)
    assert as_map(lending.loan_totals(reversed_rows), "uid", "loan_total") == got


def test_loan_amount_counts(t):
    got = as_map(lending.loan_amount_counts(t["loans"]), "uid", "loan_count")
    assert got == {"1": 2, "2": 1, "3": 3, "4": 1, "8": 1, "9": 2, "10": 1, "11": 1, "12": 1, "13": 3}


def test_big_borrowers_exclude_exactly_200(t):
    assert uids(lending.big_borrowers(t["loans"])) == sorted(["1", "2", "4", "8", "10", "12", "13"])


def test_borrower_questions(t):
    loans, purchases = t["loans"], t["purchases"]
    assert uids(lending.borrower_summary(loans, purchases)) == sorted(["1", "2", "4", "10", "12", "13"])
    assert uids(lending.spend_exceeds_loan(loans, purchases)) == sorted(["1", "12", "13"])
    assert uids(lending.loan_exceeds_spend(loans, purchases)) == ["2"]
    assert uids(lending.loan_exceeds_spend_filled(loans, purchases)) == sorted(["10", "2"])


def test_segments_partition_the_summary(t):
    seg = as_map(lending.borrower_balance_segments(t["loans"], t["purchases"]), "uid", "segment")
    assert seg == {"1": "spend_over_loan", "2": "loan_over_spend", "4": "equal", "10": "no_spend",
                   "12": "spend_over_loan", "13": "spend_over_loan"}


def test_user_loan_rows(t):
    assert lending.user_loan_rows(t["loans"], "8").first()["n"] == 2
    assert lending.user_loan_rows(t["loans"], "08").first()["n"] == 0


def test_token_frequency(t):
    got = as_map(clicks.click_token_frequency(t["lines"]), "token", "n")
    assert got == {"aa": 2, "AA": 1, "10": 3, "42": 1, "22": 3, "33": 1, "b c": 1}


def test_click_messages(t):
    got = [(r["key"], r["value"]) for r in click_messages(t["lines"]).collect()]
    assert sorted(got) == sorted([("1", "aa,10"), ("1", "AA,10"), ("22", "aa,3"), ("22", ",10"), ("33", "b c,")])


def test_sent_message_log_format(t):
    from spendlens.streaming.messages import sent_message_line

    lines = sorted(r[0] for r in click_messages(t["lines"]).select(sent_message_line()).collect())
    assert lines[0] == "key:1------value:AA,10"
    assert "key:22------value:,10" in lines
