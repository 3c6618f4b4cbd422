"""Credit of pages by removal: a hand-worked case and single pages taken out of made-up journeys."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from spendlens.plans.page_paths import page_removal_credit, removal_effects
from spendlens.sources import PURCHASE_COLUMNS

DAY = "2023-08-01"


def _credit(spark, clicks, purchases):
    lines = spark.createDataFrame([(c,) for c in clicks], "line string")
    rows = [(uid, time, None, None, None, None) for uid, time in purchases]
    bought = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PURCHASE_COLUMNS))
    found = page_removal_credit(lines, bought).collect()
    return {r.page: (r.journeys, round(r.removal_effect, 9), round(r.credit, 9)) for r in found}


def test_hand_worked_credit(spark):
    clicks = [
        # User 1 clicks both pages in the second of the purchase, one of them twice, and then buys again without a click.
        f"1,{DAY} 10:00:00,b", f"1,{DAY} 10:00:00,a", f"1,{DAY} 10:00:00,a,other", f"2,{DAY} 23:59:59,a", f"3,{DAY} 09:00:00,b",
        f",{DAY} 09:00:00,c", "3,later,c", f"3,{DAY} 09:30:00,", f"3,{DAY} 09:30:00", None,
    ]
    purchases = [("1", f"{DAY} 10:00:00"), ("1", f"{DAY} 11:00:00"), ("3", "2023-08-09 00:00:00"), ("4", f"{DAY} 00:00:00"), (None, f"{DAY} 00:00:00")]
    # Journeys: a, b, purchase; a; b, purchase. Without b nobody buys; without a one of two purchases is left.
    assert _credit(spark, clicks, purchases) == {"a": (2, 0.5, round(2 / 3, 9)), "b": (2, 1.0, round(4 / 3, 9))}


def test_no_purchase_gives_no_rows(spark):
    assert _credit(spark, [f"1,{DAY} 10:00:00,a"], []) == {}
    assert _credit(spark, [], [("1", f"{DAY} 10:00:00")]) == {}


def _chance(moves: Counter, without: str | None = None) -> float:
    """The walk's chance of a purchase, followed step by step."""
    pages = {page for _, page in moves if page}
    visits = {p: sum(n for (_, page), n in moves.items() if page == p) for p in pages}
    starts = sum(n for (origin, _), n in moves.items() if origin is None)
    at, bought = {None: 1.0}, 0.0
    for _ in range(500):
        after = dict.fromkeys(pages, 0.0)
        for (origin, page), n in moves.items():
            share = at.get(origin, 0.0) * n / (starts if origin is None else visits[origin])
            if page is None:
                bought += share
            elif page != without:
                after[page] += share
        at = after
    return bought


def test_effects_equal_taking_pages_out():
    random, moves = Random(7), Counter()
    for _ in range(60):
        path = [None, *random.choices("abcde", [5, 3, 2, 1, 1], k=random.randint(1, 6)), *([None] if random.random() < 0.4 else [])]
        moves.update(zip(path, path[1:], strict=False))
    effects = removal_effects([(a, b, n) for (a, b), n in moves.items()])
    assert set(effects) == set("abcde")
    for page, effect in effects.items():
        assert effect == pytest.approx(1 - _chance(moves, page) / _chance(moves))
