"""Spending by every combination of dimensions, on rows that repeat. All rows are made up for the tests."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal
from itertools import product

import pytest

from spendlens.plans import breakdowns
from spendlens.sources import PURCHASE_COLUMNS


@pytest.fixture(scope="module")
def tables(spark):
    bought = [
        ("a", "2023-08-01", "5", "7"),
        ("a", "2023-08-01", "5", "7"),
        ("a", "2023-08-02", "x", "unknown"),
        ("a", "2023-08-02", None, ""),
        ("a", "2023-09-02", "1", None),
        ("b", "2023-08-01", "2", "7"),
        ("b", "2023-08-03", "-2", "8"),
        ("c", "2023-09-01", "2", "8"),
        ("c", "2023-10-01", "2", "8"),
        ("", "2023-10-01", "2", "8"),
        (None, "2023-10-01", "2", "8"),
    ]
    rows = [(uid, f"{day} 10:00:00", price, "1", category, "0") for uid, day, price, category in bought]
    purchases = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PURCHASE_COLUMNS))
    # User a has several profiles, two of them equal; c has none.
    people = [("a", "1", "20"), ("a", "1", "25"), ("a", "2", "25"), ("a", None, "33"), ("b", "3", "200"), (None, "1", "20")]
    return purchases, spark.createDataFrame(people, "uid string, sex string, age string")


def test_each_buyer_counts_once_in_every_combination(tables):
    purchases, profiles = tables
    groups = {"a": [("1", "20"), ("1", "20"), ("2", "20"), ("unknown", "30")]}
    found = defaultdict(lambda: [0, set(), None])
    for r in purchases.where("uid <> ''").collect():
        for sex, age in groups.get(r.uid, [("unknown", "unknown")]):
            for keep in product([True, False], repeat=4):
                group = found[tuple(v if k else None for k, v in zip(keep, (r.buy_time[:7], r.cate_id or "unknown", sex, age)))]
                group[0] += 1
                group[1].add(r.uid)
                if r.price not in (None, "x"):
                    group[2] = (group[2] or Decimal(0)) + Decimal(r.price)
    for least in (1, 2):
        rows = breakdowns.spend_breakdown_cube(purchases, profiles, least).collect()
        expected = {k: (n, len(buyers), spent) for k, (n, buyers, spent) in found.items() if len(buyers) >= least}
        assert {tuple(r)[:4]: tuple(r)[4:] for r in rows} == expected and len(rows) == len(expected)
