"""Spending broken down by every combination of its dimensions, without groups small enough to tell on people."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import MONEY_TOTAL, event_time, money, nonblank, whole_number
from spendlens.plans.activity import _M, _T
from spendlens.plans.lending import PURCHASES_SQL

PURCHASE_DIMENSIONS = ("month", "cate_id")
PROFILE_DIMENSIONS = ("sex", "age_group")
DIMENSIONS = PURCHASE_DIMENSIONS + PROFILE_DIMENSIONS
MIN_BUYERS = 10
UNKNOWN = "unknown"


def _profile_groups(profiles: DataFrame) -> DataFrame:
    age = F.when(F.trim("age").rlike(r"^\d+\z"), whole_number("age"))
    sex = F.when(F.trim("sex").isin("1", "2"), F.trim("sex"))
    decade = F.when(age.between(18, 99), (F.floor(age / 10) * 10).cast("string"))
    return profiles.select("uid", sex.alias("sex"), decade.alias("age_group"))


def _sets(names: tuple[str, ...]) -> list[tuple[str, ...]]:
    return [s for size in range(len(names) + 1) for s in combinations(names, size)]


def _mark(chosen: tuple[str, ...], of: tuple[str, ...]) -> str:
    """Name of the column that marks one row for each uid and its values of those dimensions in ``of`` that are chosen."""
    return "_".join(["first", *(d if d in chosen else f"any_{d}" for d in of)])


def _mark_firsts(rows: DataFrame, of: tuple[str, ...], sets: list[tuple[str, ...]]) -> DataFrame:
    for chosen in sets:
        same = Window.partitionBy("uid", *chosen).orderBy(*([d for d in of if d not in chosen] or ["uid"]))
        rows = rows.withColumn(_mark(chosen, of), F.row_number().over(same) == 1)
    return rows


def spend_breakdown_cube(purchases: DataFrame, profiles: DataFrame, min_buyers: int = MIN_BUYERS) -> DataFrame:
    """Purchases, buyers and spending for every combination of month, category, sex and age group.

    Null dimensions are summed over; missing values are ``unknown``. Combinations with fewer than
    ``min_buyers`` buyers are left out. Purchases are first summed per buyer, month and category. One of
    a buyer's rows is marked in each month, in each category and of all, so buyers are counted by adding
    up marks, and only totals without uids are summed over further dimensions.
    """
    rows = purchases.select(
        nonblank("uid").alias("uid"), event_time("buy_time").alias("time"), nonblank("cate_id").alias("cate_id"), money("price").alias("price")
    ).where("uid is not null and time is not null")
    sums = [F.sum("purchases").alias("purchases"), F.sum("spend_total").cast(MONEY_TOTAL).alias("spend_total")]
    bought = rows.na.fill(UNKNOWN, ["cate_id"]).groupBy("uid", F.date_format("time", "yyyy-MM").alias("month"), "cate_id").agg(
        F.count("*").alias("purchases"), F.sum("price").alias("spend_total")
    )
    # Each uid has one row for a month and category; its profile may be repeated.
    bought = _mark_firsts(bought, PURCHASE_DIMENSIONS, _sets(PURCHASE_DIMENSIONS)[:-1])
    bought = bought.withColumn(_mark(PURCHASE_DIMENSIONS, PURCHASE_DIMENSIONS), F.lit(True))
    people = _mark_firsts(_profile_groups(profiles), PROFILE_DIMENSIONS, _sets(PROFILE_DIMENSIONS))
    bought = bought.join(people, "uid", "left").na.fill(UNKNOWN, list(PROFILE_DIMENSIONS)).na.fill(True)

    sets = list(enumerate(_sets(DIMENSIONS)))
    buyers = [
        F.count_if(F.col(_mark(chosen, PURCHASE_DIMENSIONS)) & F.col(_mark(chosen, PROFILE_DIMENSIONS))).alias(f"buyers_{i}") for i, chosen in sets
    ]
    totals = bought.groupBy(*DIMENSIONS).agg(*sums, *buyers)

    def kept(chosen: tuple[str, ...], number: int) -> Column:
        fields = [(F.col(d) if d in chosen else F.lit(None).cast("string")).alias(d) for d in DIMENSIONS]
        return F.struct(F.lit(number).alias("set"), *fields, F.col(f"buyers_{number}").alias("buyers"))

    # The number tells which dimensions are summed over.
    groups = totals.select("purchases", "spend_total", F.explode(F.array(*(kept(chosen, i) for i, chosen in sets))).alias("of"))
    groups = groups.select("purchases", "spend_total", "of.*").groupBy("set", *DIMENSIONS).agg(*sums, F.sum("buyers").alias("buyers"))
    return groups.where(F.col("buyers") >= min_buyers).select(*DIMENSIONS, "purchases", "buyers", "spend_total")


# Oracle SQL (DuckDB).
SPEND_BREAKDOWN_CUBE_SQL = f"""
WITH u AS (SELECT uid, CASE WHEN trim(sex) IN ('1', '2') THEN trim(sex) END AS sex,
                  CASE WHEN regexp_full_match(trim(age), '\\d+') AND TRY_CAST(trim(age) AS INTEGER) BETWEEN 18 AND 99
                       THEN CAST(TRY_CAST(trim(age) AS INTEGER) // 10 * 10 AS VARCHAR) END AS age_group FROM user_profiles),
 p AS (SELECT uid, strftime({_T.format(c='buy_time')}, '%Y-%m') AS month, COALESCE(NULLIF(cate_id, ''), '{UNKNOWN}') AS cate_id,
              {_M.format(c='price')} AS m FROM ({PURCHASES_SQL}) x WHERE uid <> '' AND {_T.format(c='buy_time')} IS NOT NULL),
 r AS (SELECT p.uid, month, cate_id, COALESCE(sex, '{UNKNOWN}') AS sex, COALESCE(age_group, '{UNKNOWN}') AS age_group, m
       FROM p LEFT JOIN u ON u.uid = p.uid)
SELECT month, cate_id, sex, age_group, COUNT(*) AS purchases, COUNT(DISTINCT uid) AS buyers, SUM(m) AS spend_total
FROM r GROUP BY CUBE (month, cate_id, sex, age_group) HAVING COUNT(DISTINCT uid) >= {MIN_BUYERS}"""
