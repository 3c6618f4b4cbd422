"""Hand-worked links of unregistered ids and sets of categories. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from spendlens.plans import baskets, identities
from spendlens.sources import LOAN_COLUMNS, PROFILE_COLUMNS, PURCHASE_COLUMNS


@pytest.fixture(scope="module")
def table(spark):
    def build(columns, rows):
        rows = [(*r, *[None] * (len(columns) - len(r))) for r in rows]
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))

    return build


def test_links_only_where_one_user_fits(table):
    users = table(PROFILE_COLUMNS, [("12345",), ("777",), ("0777",), ("5001",), ("5002",), ("9",), ("é8",)])
    bought = table(PURCHASE_COLUMNS, [("12345",), (" 0012345 ",), ("00777",), ("5003",), ("13245",), ("13245",), ("",), (None,), ("31",)])
    lent = table(LOAN_COLUMNS, [("13245",), ("1234",), ("123456",), ("12x45",), ("8",), ("é89",), ("21354",)])
    found = {r.uid: tuple(r)[1:] for r in identities.link_unregistered_uids(users, bought, lent).collect()}
    assert found == {
        " 0012345 ": (1, 1, "12345", "format"),
        "00777": (1, 2, None, None),
        "5003": (1, 2, None, None),
        "13245": (3, 1, "12345", "edit"),
        "1234": (1, 1, "12345", "edit"),
        "123456": (1, 1, "12345", "edit"),
        "12x45": (1, 1, "12345", "edit"),
        "8": (1, 2, None, None),
        "é89": (1, 1, "é8", "edit"),
        "31": (1, 0, None, None),
        "21354": (1, 0, None, None),
    }


def _edits(text: str, letters: str) -> set[str]:
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    changed = {a + c + b[1:] for a, b in cuts for c in ["", *letters] if b} | {a + c + b for a, b in cuts for c in letters}
    return (changed | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}) - {text}


def test_one_edit_equals_trying_all_edits(table):
    ids = ["".join(p) for n in range(1, 5) for p in product("01", repeat=n)]
    both = table(["uid"], [(i,) for i in ids])
    found = [tuple(r) for r in identities.one_edit_apart(both, both).where("uid <> near").collect()]
    assert sorted(found) == sorted((a, b) for a in ids for b in _edits(a, "01") if b in ids)


def test_category_sets_and_their_lift(table):
    carts = {"a": ["3", " 03", "17", "25"], "b": ["3", "17", "25"], "c": ["3", "17", "x"], "d": ["3", None], "e": ["25"], "": ["3", "17"]}
    rows = table(PURCHASE_COLUMNS, [(uid, None, None, None, c) for uid, cart in carts.items() for c in cart])
    found = {r.categories: (r["size"], r.buyers, round(r.lift, 9)) for r in baskets.categories_bought_together(rows, "0.4", 2).collect()}
    assert found == {
        "3,17": (2, 3, 1.25),
        "3,25": (2, 2, round(0.4 / 0.48, 9)),
        "17,25": (2, 2, round(0.4 / 0.36, 9)),
        "3,17,25": (3, 2, round(0.4 / 0.288, 9)),
    }
    assert baskets.categories_bought_together(rows).count() == 0
    assert baskets.categories_bought_together(rows.limit(0)).count() == 0


@pytest.mark.parametrize("block_buyers", [1, 12, 1000])
def test_sets_of_all_buyers_are_found_in_blocks(spark, block_buyers):
    rng = random.Random(4)
    carts = [sorted(rng.sample([1, 2, 3, 5, 8, 2**40], rng.randint(1, 5))) for _ in range(60)]
    counts = Counter(s for cart in carts for size in range(1, 6) for s in combinations(cart, size))
    rows = spark.createDataFrame([(cart,) for cart in carts], "items array<bigint>").select(F.xxhash64("items").alias("buyer"), "items")
    found = [(tuple(r["items"]), r.freq) for r in baskets.frequent_sets(rows, len(carts), 9, block_buyers).collect()]
    assert sorted(found) == sorted((s, n) for s, n in counts.items() if n >= 9)
