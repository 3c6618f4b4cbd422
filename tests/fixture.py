"""A small hand-made fixture covering thresholds, ties, blanks, bad numbers and fan-out.

Every row here is made up for the tests. Each user exercises one case:

- 1: no single loan over 200 but the total is; spends more than that.
- 2: borrows more than spends.
- 3: loans total exactly 200 (66.70 + 66.65 + 66.65), never "over 200".
- 4: spend equals loan.
- 5: never discounted, never borrowed; a short row and a blank price.
- 6: one discounted and one full-price purchase, no loan.
- 7: registered, no purchases and no loans.
- 8: borrower with no purchases; one blank amount.
- 9: two purchases and two zero loans (four pairs); one unreadable discount.
- 10: every price blank.
- 11: a discount of 5 cancels a loan of -5.
- 12: buys and borrows but is not registered.
- 13: an unreadable amount between two readable ones.
- blank: a purchase with no user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources import LOAN_COLUMNS, PROFILE_COLUMNS, PURCHASE_COLUMNS

USERS = ["1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "11", "13"]

# uid, price, discount (None where a short row lacks the field)
PURCHASES = [
    ("1", "200.00", "0"),
    ("1", "150.00", "5.00"),
    ("2", "100.00", "0"),
    ("3", "900.00", "0"),
    ("4", "300.00", "0"),
    ("5", "40.00", None),
    ("5", "", "0"),
    ("6", "60.00", "2.50"),
    ("6", "10.00", "0"),
    ("9", "10.00", "0"),
    ("9", "20.00", "n/a"),
    ("10", "", "0"),
    ("11", "30.00", "5.00"),
    ("12", "700.00", "0"),
    ("13", "500.00", "0"),
    ("", "15.00", "0"),
]

# uid, loan_amount
LOANS = [
    ("1", "120.00"),
    ("1", "130.00"),
    ("2", "500.00"),
    ("3", "66.70"),
    ("3", "66.65"),
    ("3", "66.65"),
    ("4", "300.00"),
    ("8", "400.00"),
    ("8", ""),
    ("9", "0"),
    ("9", "0"),
    ("10", "250.00"),
    ("11", "-5.00"),
    ("12", "210.00"),
    ("13", "150.00"),
    ("13", "bad"),
    ("13", "100.00"),
]

CLICK_LINES = ["1,aa,10,7", "1,AA,10,42", "22,aa,3,22", "22,,10,", "33,b c,,"]


def _strings(spark: SparkSession, rows, columns) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame(rows, schema)


def profiles(spark: SparkSession) -> DataFrame:
    return _strings(spark, [(u, None, None, None, None) for u in USERS], PROFILE_COLUMNS)


def purchases(spark: SparkSession) -> DataFrame:
    rows = [(u, "2023-08-01 10:00:00", p, "1", "7", d) for u, p, d in PURCHASES]
    return _strings(spark, rows, PURCHASE_COLUMNS)


def loans(spark: SparkSession) -> DataFrame:
    rows = [(u, "2023-08-02 10:00:00", a, "3") for u, a in LOANS]
    return _strings(spark, rows, LOAN_COLUMNS)


def click_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(x,) for x in CLICK_LINES], "line string")
