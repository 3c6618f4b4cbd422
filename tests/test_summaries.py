"""Quantiles of periods against sorted prices, on stored tables and on made-up rows."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens.functions import event_time, money
from spendlens.plans import summaries
from spendlens.sources import PURCHASE_COLUMNS


def prices_by_day(purchases) -> dict[date, list[Decimal]]:
    rows = purchases.select(F.to_date(event_time("buy_time")).alias("day"), money("price").alias("price")).dropna().collect()
    found: dict[date, list[Decimal]] = {}
    for r in rows:
        found.setdefault(r.day, []).append(r.price)
    return found


@pytest.mark.parametrize("days", [30, 7, 1])
def test_ranks_are_within_one_percent(spark, small, days):
    known = prices_by_day(small.purchases())
    found = summaries.period_price_quantiles(summaries.daily_price_summaries(small.purchases()), days).collect()
    assert {(r.last_day, r.p) for r in found} == {(day, p) for day in known for p in (0.5, 0.9, 0.99)}
    for r in found:
        period = sorted(p for k in range(days) for p in known.get(r.last_day - timedelta(days=k), []))
        first, last = bisect_left(period, r.price) + 1, bisect_right(period, r.price)
        assert r.n == len(period) and first <= last
        allowed = max(1.0, 0.01 * r.n)
        assert first - allowed <= r.p * r.n <= last + allowed


def test_only_readable_prices_count(spark):
    row = lambda time, price: ("1", time, price, "1", "7", "0")
    rows = [row("2023-08-01 10:00:00", "-2.5"), row("2023-08-01 10:00:00", "n/a"), row("2023-08-03", "1"), row("2023-08-02 00:00:00", "0.0000005"), row(None, "1")]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PURCHASE_COLUMNS))
    found = summaries.period_price_quantiles(summaries.daily_price_summaries(table), 1, (0.5,)).orderBy("last_day").collect()
    assert [tuple(r) for r in found] == [(date(2023, 8, 1), 0.5, 1, Decimal("-2.5")), (date(2023, 8, 2), 0.5, 1, Decimal("0.000001"))]
    assert summaries.period_price_quantiles(summaries.daily_price_summaries(table.limit(0))).count() == 0
