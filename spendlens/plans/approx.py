"""Approximate answers with bounded memory, for dashboards over very large tables.

- Distinct users: HyperLogLog sketches, merged first per group of tasks and
  then over all; about 1% relative error.
- Quantiles of per-user spending: Greenwald-Khanna summaries
  (``percentile_approx``); the answer is always one of the values, with rank
  error at most ``1/accuracy`` of the count.
- Heavy click users and frequent tokens: a bounded frequent-items pass, then
  an exact count of the few candidates
  (:func:`spendlens.operators.frequent.frequent_values`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import click_uid, nonblank
from spendlens.operators.frequent import frequent_values, task_group
from spendlens.operators.tokens import tokens
from spendlens.plans.lending import spend_totals
from spendlens.sources.messages import utf8_text

# Sketches keep 2**14 counters: about 1% relative error.
SKETCH_BITS = 14
HEAVY_USER_SHARE = 0.01
TOKEN_SUPPORT = 0.001
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_distinct_users(
    purchases: DataFrame,
    loans: DataFrame,
    click_lines: DataFrame,
    click_messages: DataFrame,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Estimated distinct non-empty uids of each activity table, rows taken as given."""
    uids = {
        "purchase_records": purchases.select(nonblank("uid").alias("uid")),
        "loan_records": loans.select(nonblank("uid").alias("uid")),
        "click_lines": click_lines.select(nonblank(click_uid("line")).alias("uid")),
        "click_messages": click_messages.select(nonblank(utf8_text("key")).alias("uid")),
    }
    tagged = [df.select(F.lit(name).alias("table_name"), "uid") for name, df in uids.items()]
    union = reduce(lambda a, b: a.unionByName(b), tagged)
    groups = union.select("*", task_group().alias("tasks")).groupBy("table_name", "tasks")
    sketches = groups.agg(F.hll_sketch_agg("uid", sketch_bits).alias("sketch"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy("table_name").agg(estimate.cast("double").alias("approx_uids"))


def approx_heavy_click_users(click_lines: DataFrame, share: float = HEAVY_USER_SHARE) -> DataFrame:
    """uids writing at least ``share`` of the click lines that have a uid, with their counts."""
    uids = click_lines.select(nonblank(click_uid("line")).alias("uid"))
    return frequent_values(uids, "uid", share).select(
        "uid", F.col("count").alias("est_clicks")
    )


def approx_top_click_tokens(click_lines: DataFrame, support: float = TOKEN_SUPPORT) -> DataFrame:
    """Tokens making up at least ``support`` of all kept click log pieces, with their counts."""
    return frequent_values(tokens(click_lines), "token", support).select(
        "token", F.col("count").alias("est_n")
    )


def approx_spend_total_quantiles(
    purchases: DataFrame, probabilities=QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of per-user spend totals (users with a readable price)."""
    totals = spend_totals(purchases).where(
        F.col("uid").isNotNull() & F.col("spend_total").isNotNull()
    )
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    near = totals.agg(F.percentile_approx("spend_total", probs, accuracy)).first()[0] or [None] * len(probabilities)
    # The estimate is computed in doubles; the nearest total is a value that occurs.
    nearest = lambda v: F.min_by("spend_total", F.struct(F.abs(F.col("spend_total") - F.lit(v)), "spend_total"))
    rows = [F.struct(F.lit(float(p)).alias("p"), nearest(v).alias("spend_total")) for p, v in zip(probabilities, near, strict=True)]
    return totals.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
