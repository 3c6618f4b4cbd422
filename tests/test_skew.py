"""A user holding a third of all rows: answers stay exact and the work spreads over tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendlens.plans import clicks, lending


def skewed_tables(spark, hot_purchases=3000, hot_loans=400, others=200):
    # Made-up rows: user 'hot' owns a third or more of purchases and loans.
    purchases = spark.range(hot_purchases + 2 * hot_purchases).select(
        F.when(F.col("id") < hot_purchases, F.lit("hot")).otherwise((F.col("id") % others).cast("string")).alias("uid"),
        F.lit("2023-08-01 10:00:00").alias("buy_time"),
        (F.col("id") % 97).cast("string").alias("price"),
        F.lit("1").alias("qty"),
        F.lit("3").alias("cate_id"),
        (F.col("id") % 5).cast("string").alias("discount"),
    )
    loans = spark.range(hot_loans * 3).select(
        F.when(F.col("id") < hot_loans, F.lit("hot")).otherwise((F.col("id") % others).cast("string")).alias("uid"),
        F.lit("2023-08-02 10:00:00").alias("loan_time"),
        (-(F.col("id") % 7)).cast("string").alias("loan_amount"),
        F.lit("3").alias("plannum"),
    )
    users = spark.range(others).select(F.col("id").cast("string").alias("uid")).union(
        spark.createDataFrame([("hot",)], "uid string")
    ).select("uid", *[F.lit(None).cast("string").alias(c) for c in ("age", "sex", "active_date", "credit_limit")])
    return users, purchases, loans


def test_totals_and_tokens_unaffected_by_skew(spark):
    users, purchases, loans = skewed_tables(spark)
    totals = {r["uid"]: r["spend_total"] for r in lending.spend_totals(purchases).collect()}
    assert totals["hot"] == sum(i % 97 for i in range(3000))
    lines = purchases.select(F.concat_ws(",", "uid", "buy_time", "price", "qty").alias("line"))
    counts = {r["token"]: r["n"] for r in clicks.click_token_frequency(lines).collect()}
    assert counts["hot"] == 3000
