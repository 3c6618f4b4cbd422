"""Hand-worked answers to questions about the order of events. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from spendlens.plans import journeys
from spendlens.sources import LOAN_COLUMNS, PROFILE_COLUMNS, PURCHASE_COLUMNS


@pytest.fixture(scope="module")
def table(spark):
    def build(columns, rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))

    return build


def bought(uid, time, price):
    return (uid, time, price, "1", "7", "0")


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def test_click_to_purchase_days_may_be_negative_or_missing(table):
    users = table(PROFILE_COLUMNS, [(u, None, None, None, None) for u in ("1", "2", "3")])
    clicks = table(["line"], [("1,2023-08-05 23:59:59,p,",), ("1,2023-08-04 10:00:00,p",), ("1,soon,p",), ("2,2023-08-09 00:00:00",)])
    purchases = table(PURCHASE_COLUMNS, [bought("1", "2023-08-06 00:00:01", "x"), bought("2", "2023-08-08 23:00:00", "1")])
    found = {r.uid: r.days for r in journeys.user_click_to_purchase_days(users, clicks, purchases).collect()}
    assert found == {"1": 2, "2": -1, "3": None}


def test_borrowing_overtakes_at_its_first_moment(table):
    loans = [("1", "2023-08-03 00:00:00", "150", "1"), ("1", "2023-08-01 00:00:00", "100", "1"), ("2", "2023-08-01 00:00:00", "200", "1")]
    purchases = [bought("1", "2023-08-03 00:00:00", "249"), bought("1", "2023-08-04 00:00:00", "900")]
    found = journeys.borrowing_overtakes_spending(table(PURCHASE_COLUMNS, purchases), table(LOAN_COLUMNS, loans)).collect()
    assert [tuple(r) for r in found] == [("1", at("2023-08-03 00:00:00"), Decimal(250), Decimal(249))]


def test_scores_count_strictly_lower_buyers(table):
    rows = [bought(str(i), f"2023-08-{i + 1:02d} 00:00:00", "5" if i < 9 else "bad") for i in range(10)]
    found = {int(r.uid): r for r in journeys.buyer_rfm_scores(table(PURCHASE_COLUMNS, rows)).collect()}
    assert [found[i].recency_score for i in range(10)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert {r.frequency_score for r in found.values()} == {1}
    # One buyer without a readable price ranks below the nine others: 5 * 1 / 10 is still the first fifth.
    assert {r.spend_score for r in found.values()} == {1}


def test_last_instalment_takes_the_rest(table):
    loans = [
        ("1", "2023-11-30 10:00:00", "100", " 3 "), ("1", "2023-12-01 00:00:00", "-0.05", "3"),
        ("1", "2023-11-30 10:00:00", "100", "4"), ("", "2023-11-30 10:00:00", "1", "1"), (None, None, None, None),
    ]
    loans = table(LOAN_COLUMNS, loans)
    found = {r.month: (r.instalments, r.due_total) for r in journeys.loan_repayment_calendar(loans).collect()}
    assert found == {
        "2023-12": (1, Decimal("33.33")), "2024-01": (2, Decimal("33.32")), "2024-02": (2, Decimal("33.33")), "2024-03": (1, Decimal("-0.03")),
    }
    assert journeys.unscheduled_loans(loans).count() == 3


def test_purchases_go_to_the_page_clicked_last(table):
    clicks = ["1,2023-08-01 10:00:00,a", "1,2023-08-01 10:00:00,b", "1,2023-08-05 09:00:00,", "1,2023-08-09 00:00:00,c", "2,2023-08-02 00:00:00,a"]
    purchases = [bought("1", "2023-08-07 00:00:00", "5"), bought("1", "2023-08-01 10:00:00", "n/a"), bought("2", "2023-08-01 00:00:00", "")]
    found = journeys.page_purchase_credit(table(["line"], [(c,) for c in clicks]), table(PURCHASE_COLUMNS, purchases)).collect()
    assert {tuple(r) for r in found} == {("b", 2, 1, Decimal(5)), (None, 1, 1, None)}


def test_visits_cross_midnight_and_ignore_redeliveries(table):
    clicks = [
        ("1", "2023-08-01 23:50:00,a"), ("1", "2023-08-02 00:20:00,b"), ("1", "2023-08-02 00:20:00,b"), ("1", "2023-08-02 00:50:01,a"),
        ("1", "2023-08-02 00:20:00,c"), ("", "2023-08-02 00:20:00,c"), ("2", "later,c"), (None, None),
    ]
    found = journeys.click_visits(table(["key", "value"], clicks)).collect()
    assert {tuple(r) for r in found} == {
        ("1", at("2023-08-01 23:50:00"), at("2023-08-02 00:20:00"), 3, 3), ("1", at("2023-08-02 00:50:01"), at("2023-08-02 00:50:01"), 1, 1),
    }


def test_empty_tables_give_empty_answers(table):
    loans, purchases, lines = table(LOAN_COLUMNS, []), table(PURCHASE_COLUMNS, []), table(["line"], [])
    assert journeys.borrowing_overtakes_spending(purchases, loans).count() == 0
    assert journeys.buyer_rfm_scores(purchases).count() == 0
    assert journeys.page_purchase_credit(lines, purchases).count() == 0
    assert journeys.click_visits(table(["key", "value"], [])).count() == 0


def test_peak_debt_is_the_first_highest_day(table):
    loans = [
        ("1", "2023-08-31 10:00:00", "300", "3"), ("1", "2023-09-30 00:00:00", "100", "1"), ("1", "2023-10-30 12:00:00", "100", "1"),
        ("2", "2023-08-01 00:00:00", "0.01", " 3 "), ("3", "2023-08-01 00:00:00", "-5", "1"), ("3", "2023-08-01 00:00:00", "5", "2"),
    ]
    found = {r.uid: (r.peak_debt, str(r.peak_date), r.open_loans) for r in journeys.user_peak_debt(table(LOAN_COLUMNS, loans)).collect()}
    # User 1 repays 100 on the last of September, the day of the second loan, so the debt never passes 300.
    assert found == {"1": (Decimal(300), "2023-08-31", 1), "2": (Decimal("0.01"), "2023-08-01", 1)}


def test_first_loans_of_users_still_waiting(table):
    users = table(PROFILE_COLUMNS, [(str(u), None, None, None, None) for u in range(1, 7)])
    purchases = [bought(str(u), "2023-08-01 10:00:00", "1") for u in (1, 2, 3)] + [bought("4", "2023-08-09 00:00:00", "1"), bought("5", "2023-08-05 00:00:00", "1")]
    loans = [
        ("1", "2023-08-01 09:00:00", "5", "1"), ("2", "2023-08-03 00:00:00", "5", "1"), ("3", "2023-08-02 00:00:00", "0", "1"),
        ("5", "2023-08-04 00:00:00", "5", "1"), ("9", "2023-08-11 00:00:00", "5", "1"),
    ]
    found = journeys.time_to_first_loan(users, table(PURCHASE_COLUMNS, purchases), table(LOAN_COLUMNS, loans)).orderBy("days").collect()
    # User 1 borrows on the first day, user 2 after two days, when users 3 and 4 are still without a loan; user 5 borrowed before buying.
    assert [tuple(r)[:3] for r in found] == [(0, 4, 1), (2, 3, 1)]
    assert [round(r.share_without_loan, 9) for r in found] == [0.75, 0.5]
