"""Approximate answers within their stated bounds, and forecast quality on held-out users."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendlens.functions import click_uid, nonblank
from spendlens.operators.tokens import tokens
from spendlens.plans import approx, forecast, lending
from spendlens.sources import DataFolder, utf8_text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    return DataFolder(spark, os.path.join(data_root, request.param))


def test_distinct_users_within_five_percent(tables):
    got = {r["table_name"]: r["approx_uids"] for r in approx.approx_distinct_users(
        tables.raw_purchases(), tables.raw_loans(), tables.click_lines(), tables.click_messages()).collect()}
    exact = {
        "purchase_records": tables.raw_purchases().select(nonblank("uid").alias("u")),
        "loan_records": tables.raw_loans().select(nonblank("uid").alias("u")),
        "click_lines": tables.click_lines().select(nonblank(click_uid("line")).alias("u")),
        "click_messages": tables.click_messages().select(nonblank(utf8_text("key")).alias("u")),
    }
    for name, df in exact.items():
        n = df.where(F.col("u").isNotNull()).distinct().count()
        assert abs(got[name] - n) <= 0.05 * n, name


def test_heavy_click_users_bounds(tables):
    uids = [r[0] for r in tables.click_lines().select(nonblank(click_uid("line"))).collect() if r[0] is not None]
    exact, total, s = Counter(uids), len(uids), approx.HEAVY_USER_SHARE
    got = {r["uid"]: r["est_clicks"] for r in approx.approx_heavy_click_users(tables.click_lines()).collect()}
    assert {u for u, c in exact.items() if c >= s * total} <= set(got)
    for u, est in got.items():
        assert exact[u] >= s * total / 2
        assert abs(est - exact[u]) <= 0.1 * s * total


def test_top_tokens_bounds(tables):
    toks = [r[0] for r in tokens(tables.click_lines()).collect()]
    exact, total, s = Counter(toks), len(toks), approx.TOKEN_SUPPORT
    got = {r["token"]: r["est_n"] for r in approx.approx_top_click_tokens(tables.click_lines()).collect()}
    assert {t for t, c in exact.items() if c >= s * total} <= set(got)
    for t, est in got.items():
        assert exact[t] >= s * total / 2
        assert abs(est - exact[t]) <= 0.1 * s * total


def test_spend_quantiles_rank_bounds(tables):
    values = sorted(
        r["spend_total"] for r in lending.spend_totals(tables.purchases()).collect()
        if r["uid"] is not None and r["spend_total"] is not None
    )
    n = len(values)
    for r in approx.approx_spend_total_quantiles(tables.purchases()).collect():
        v = r["spend_total"]
        assert v in values
        lo = sum(1 for x in values if x < v) + 1
        hi = sum(1 for x in values if x <= v)
        assert lo - 0.01 * n - 1 <= r["p"] * n <= hi + 0.01 * n + 1


def test_forecast_beats_mean_on_held_out_users(spark, data_root):
    t = DataFolder(spark, os.path.join(data_root, "sf0.1"))
    features = forecast.user_features(t.profiles(), t.purchases(), t.loans(), t.click_lines()).cache()
    model_rmse, mean_rmse = forecast.holdout_rmse(features, t.labels())
    assert model_rmse <= 0.95 * mean_rmse


def test_forecast_covers_every_unlabelled_user(spark, odd):
    features = forecast.user_features(odd.profiles(), odd.purchases(), odd.loans(), odd.click_lines())
    out = forecast.next_month_loan_forecast(features, odd.labels())
    expected = odd.profiles().join(odd.labels().select("uid"), "uid", "left_anti").count()
    rows = out.collect()
    assert len(rows) == expected == len({r["uid"] for r in rows})
    assert all(r["predicted_loan_sum"] >= 0 and r["predicted_loan_sum"] < float("inf") for r in rows)
