"""Answers for any period from one small stored summary per day.

A day's purchase prices are kept as a KLL quantile sketch and their exact number. Sketches of
several days merge into one with the same error bound, so a new period costs a read of its
days' summaries and none of the purchases. A late purchase only needs its own day's summary made again.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import MONEY, event_time, money
from spendlens.operators.frequent import task_group
from spendlens.plans.approx import QUANTILES

PERIOD_DAYS = 30
#: Values that a sketch keeps on each of its levels: ranks are within about 0.15% of the number of values.
SKETCH_SIZE = 2048


def daily_price_summaries(purchases: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """``(day, n, prices)``: the number of readable prices of each day and their sketch, some 50 kB at most.

    Sketches hold prices in millionths, as whole numbers, and are first made in each group of tasks and then merged.
    """
    rows = purchases.select(F.to_date(event_time("buy_time")).alias("day"), (money("price") * 1_000_000).cast("long").alias("price")).dropna()
    parts = rows.select("*", task_group().alias("tasks")).groupBy("day", "tasks")
    parts = parts.agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint("price", sketch_size).alias("prices"))
    return parts.groupBy("day").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("prices", sketch_size).alias("prices"))


def period_price_quantiles(
    summaries: DataFrame, days: int = PERIOD_DAYS, probabilities: tuple[float, ...] = QUANTILES, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """For the period of ``days`` days ending on each day that has a summary: the exact number of prices and the quantiles.

    A quantile is always one of the period's prices.
    """
    last = summaries.select(F.col("day").alias("last_day"))
    covered = summaries.withColumn("last_day", F.explode(F.sequence("day", F.date_add("day", days - 1)))).join(last, "last_day", "left_semi")
    periods = covered.groupBy("last_day").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("prices", sketch_size).alias("prices"))
    price = lambda p: (F.kll_sketch_get_quantile_bigint("prices", F.lit(p)).cast("decimal(18,0)") * F.lit(Decimal("0.000001"))).cast(MONEY)
    found = F.array(*(F.struct(F.lit(p).alias("p"), "n", price(p).alias("price")) for p in probabilities))
    return periods.select("last_day", F.inline(found))
