"""Properties: answers do not depend on row order or partitioning, and agree with brute force."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlens.operators.tokens import tokens
from spendlens.plans import clicks, lending
from tests.helpers import spark_bag

# Made-up amount texts: readable, padded, exponent, zero, negative, blank and unreadable ones.
AMOUNTS = ["200", "66.70", "66.65", " 5.00", "-5", "0", "-0.00", "1e2", "", "n/a", "NaN", "1,000.00", "bad", "0.0000005", None]
UIDS = ["1", "01", "2", " 3", "", None]


def read_amount(text):
    if text is None:
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    value = value.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 12 else None


def brute_spend_exceeds_loan(purchases, loans, min_loan=200):
    def totals(rows):
        out: dict = {}
        for uid, text in rows:
            if uid in (None, ""):
                continue
            entry = out.setdefault(uid, [0, None])
            entry[0] += 1
            v = read_amount(text)
            if v is not None:
                entry[1] = v if entry[1] is None else entry[1] + v
        return out

    spend, loan = totals(purchases), totals(loans)
    return sorted(
        uid for uid, (_, lt) in loan.items()
        if lt is not None and lt > min_loan and uid in spend
        and spend[uid][1] is not None and spend[uid][1] > lt
    )


rows = st.lists(st.tuples(st.sampled_from(UIDS), st.sampled_from(AMOUNTS)), max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(purchase_rows=rows, loan_rows=st.lists(st.tuples(st.sampled_from(UIDS), st.sampled_from(AMOUNTS + ["150", "250"])), max_size=25))
def test_spend_exceeds_loan_matches_brute_force(spark, purchase_rows, loan_rows):
    purchases = spark.createDataFrame(
        [(u, "2023-08-01 00:00:00", a, "1", "1", "0") for u, a in purchase_rows],
        "uid string, buy_time string, price string, qty string, cate_id string, discount string",
    )
    loans = spark.createDataFrame(
        [(u, "2023-08-01 00:00:00", a, "1") for u, a in loan_rows],
        "uid string, loan_time string, loan_amount string, plannum string",
    )
    got = sorted(r["uid"] for r in lending.spend_exceeds_loan(loans, purchases).collect())
    assert got == brute_spend_exceeds_loan(purchase_rows, loan_rows)


def test_results_do_not_depend_on_order_or_partitioning(spark, small):
    base = spark_bag(lending.borrower_summary(small.loans(), small.purchases()))
    shuffled_loans = small.loans().orderBy(F.rand(3)).repartition(7)
    shuffled_purchases = small.purchases().orderBy(F.rand(5)).repartition(3)
    assert spark_bag(lending.borrower_summary(shuffled_loans, shuffled_purchases)) == base


def test_segments_partition_the_borrowers(small):
    summary = lending.borrower_summary(small.loans(), small.purchases())
    segments = lending.borrower_balance_segments(small.loans(), small.purchases())
    counts = {r["segment"]: r["count"] for r in segments.groupBy("segment").count().collect()}
    assert sum(counts.values()) == summary.count()
    assert counts.get("spend_over_loan", 0) == lending.spend_exceeds_loan(small.loans(), small.purchases()).count()
    assert counts.get("loan_over_spend", 0) == lending.loan_exceeds_spend(small.loans(), small.purchases()).count()


def test_token_counts_add_up(small):
    total = clicks.click_token_frequency(small.click_lines()).agg(F.sum("n")).first()[0]
    assert total == tokens(small.click_lines()).count()
    by_field = clicks.token_frequency_by_field(small.click_lines()).groupBy("token").agg(F.sum("n").alias("n"))
    assert spark_bag(by_field) == spark_bag(clicks.click_token_frequency(small.click_lines()))


def test_click_counts_sum_to_lines(small):
    lines = small.click_lines().count()
    assert clicks.click_counts_per_user(small.click_lines()).agg(F.sum("clicks")).first()[0] == lines
    assert clicks.click_counts_per_page(small.click_lines()).agg(F.sum("clicks")).first()[0] == lines


def test_threshold_sweep_never_rises(small):
    rows = sorted(lending.spend_loan_threshold_sweep(small.loans(), small.purchases()).collect(), key=lambda r: r["min_loan"])
    for a, b in zip(rows, rows[1:]):
        assert a["borrowers"] >= b["borrowers"] and a["spend_over"] >= b["spend_over"] and a["loan_over"] >= b["loan_over"]


def test_time_zone_of_the_session_does_not_matter(spark, small, data_root):
    import os

    from spendlens.plans import deliveries
    from spendlens.streaming import messages as msg
    from tests.helpers import duck_bag, duckdb_over

    con = duckdb_over(os.path.join(data_root, "sf0.01"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hourly = msg.hourly_view(msg.running_hourly_key_counts(small.click_messages()))
        assert spark_bag(hourly) == duck_bag(con, msg.HOURLY_MESSAGE_COUNTS_SQL)
        lag = deliveries.message_delivery_lag(small.click_messages())
        assert spark_bag(lag) == duck_bag(con, deliveries.MESSAGE_DELIVERY_LAG_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
