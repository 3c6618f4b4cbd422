"""What the same buyers buy: sets of product categories for cross-selling."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_CEILING, Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import nonblank
from spendlens.plans.lending import PURCHASES_SQL
from spendlens.runtime import run_folder, write_and_reload

MIN_SHARE = "0.04"
MIN_BUYERS = 5


# Buyers whose categories are compared at once, in one task.
BLOCK_BUYERS = 20_000


def _held(baskets: pa.Table, categories: np.ndarray) -> np.ndarray:
    """Who bought each of the ascending ``categories``: a row a category, a column a buyer."""
    items = baskets["items"].combine_chunks()
    values, buyer = items.flatten().to_numpy(), np.repeat(np.arange(len(items)), items.value_lengths().to_numpy())
    known = np.isin(values, categories)
    held = np.zeros((len(categories), len(items)), dtype=bool)
    held[np.searchsorted(categories, values[known]), buyer[known]] = True
    return held


def _common_sets(categories: np.ndarray, held: np.ndarray, least: int, chosen: tuple[int, ...] = ()) -> Iterator[tuple[int, ...]]:
    """Every set that at least ``least`` buyers bought in full, grown by one greater category at a time among its buyers."""
    often = np.count_nonzero(held, axis=1) >= least
    categories, held = categories[often], held[often]
    for i, category in enumerate(categories.tolist()):
        yield (*chosen, category)
        yield from _common_sets(categories[i + 1 :], held[i + 1 :, held[i]], least, (*chosen, category))


def frequent_sets(baskets: DataFrame, n: int, least: int, block_buyers: int = BLOCK_BUYERS) -> DataFrame:
    """Sets of categories, ascending, that at least ``least`` of the ``n`` buyers bought in full, with their number.

    A set with the wanted share of all buyers has it in some block of buyers too. So the sets with that share
    in any block are found first, and then counted in all blocks.
    """
    blocks = max(1, -(-n // block_buyers))
    baskets = baskets.select(F.pmod("buyer", F.lit(blocks)).alias("block"), "items")

    def common(block: pa.Table) -> pa.Table:
        share = -(-least * block.num_rows // n)
        categories, buyers = np.unique(block["items"].combine_chunks().flatten().to_numpy(), return_counts=True)
        often = categories[buyers >= share]
        return pa.table({"items": pa.array(list(_common_sets(often, _held(block, often), share)), pa.list_(pa.int64()))})

    def counted(block: pa.Table, sets: pa.Table) -> pa.Table:
        categories = np.unique(sets["items"].combine_chunks().flatten().to_numpy())
        of = dict(zip(categories.tolist(), _held(block, categories), strict=True))
        buyers = [np.count_nonzero(reduce(np.logical_and, [of[c] for c in items])) for items in sets["items"].to_pylist()]
        return pa.table({"items": sets["items"], "freq": pa.array(buyers, pa.int64())})

    found = baskets.groupBy("block").applyInArrow(common, "items array<bigint>").distinct()
    everywhere = found.crossJoin(baskets.sparkSession.range(blocks).withColumnRenamed("id", "block"))
    counts = baskets.groupBy("block").cogroup(everywhere.groupBy("block")).applyInArrow(counted, "items array<bigint>, freq bigint")
    return counts.groupBy("items").agg(F.sum("freq").alias("freq")).where(F.col("freq") >= least)


def categories_bought_together(purchases: DataFrame, min_share: str = MIN_SHARE, min_buyers: int = MIN_BUYERS) -> DataFrame:
    """Sets of two or more categories that at least ``min_share`` of all buyers, and ``min_buyers`` of them, bought in full.

    ``lift`` is how many times more buyers bought the whole set than if they chose each category
    independently.
    """
    spark = purchases.sparkSession
    number = F.when(F.trim("cate_id").rlike(r"^\d+\z"), F.trim("cate_id").try_cast("bigint"))
    rows = purchases.select(nonblank("uid").alias("uid"), number.alias("category")).where("uid is not null and category is not null")
    baskets = rows.groupBy("uid").agg(F.collect_set("category").alias("items")).select(F.xxhash64("uid").alias("buyer"), "items")
    baskets = write_and_reload(baskets, run_folder(spark, "baskets"))
    n = baskets.count()
    least = max(min_buyers, int((Decimal(min_share) * n).to_integral_value(ROUND_CEILING)))
    sets = write_and_reload(frequent_sets(baskets, n, least), run_folder(spark, "category-sets"))

    alone = sets.where("size(items) = 1").select(F.col("items")[0].alias("category"), (F.col("freq") / n).alias("share"))
    members = sets.where("size(items) > 1").select("items", "freq", F.explode("items").alias("category")).join(alone, "category")
    lifts = members.groupBy("items", "freq").agg(F.product("share").alias("expected"))
    return lifts.select(
        F.array_join("items", ",").alias("categories"),
        F.size("items").alias("size"),
        F.col("freq").alias("buyers"),
        (F.col("freq") / n / F.col("expected")).alias("lift"),
    )


# Oracle SQL (DuckDB): sets with their buyers, grown by one greater category at a time.
CATEGORIES_BOUGHT_TOGETHER_SQL = rf"""
WITH RECURSIVE p AS (SELECT DISTINCT uid, CAST(trim(cate_id) AS BIGINT) AS c FROM ({PURCHASES_SQL}) x
                     WHERE uid <> '' AND regexp_full_match(trim(cate_id), '\d+')),
 n AS (SELECT COUNT(DISTINCT uid) AS n FROM p),
 a AS (SELECT c, list(uid) AS users, len(list(uid)) / (SELECT n FROM n) AS share FROM p GROUP BY c),
 s AS (SELECT [c] AS items, c AS last, users, share AS expected FROM a
       UNION ALL
       SELECT list_append(s.items, a.c), a.c, list_intersect(s.users, a.users), s.expected * a.share FROM s JOIN a ON a.c > s.last
       WHERE len(list_intersect(s.users, a.users)) >= greatest({MIN_BUYERS}, {MIN_SHARE} * (SELECT n FROM n)))
SELECT array_to_string(items, ',') AS categories, CAST(len(items) AS INTEGER) AS size, CAST(len(users) AS BIGINT) AS buyers,
       len(users) / (SELECT n FROM n) / expected AS lift
FROM s WHERE len(items) > 1"""
