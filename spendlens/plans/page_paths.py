"""How much each page on the way to a purchase contributes to it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import click_field, click_uid, event_time, nonblank
from spendlens.operators.timelines import latest_so_far
from spendlens.runtime import run_folder, write_and_reload

#: Pages whose moves the driver solves at once: a matrix of 200 MB.
MAX_PAGES = 5_000


def _moments(click_lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """``(uid, event_time, pages, bought)``: the different pages a user clicked in a second, in order, and whether they then bought."""
    clicks = click_lines.select(
        nonblank(click_uid("line")).alias("uid"),
        event_time(click_field("line", 1)).alias("event_time"),
        nonblank(click_field("line", 2)).alias("page"),
    ).where("page is not null")
    bought = purchases.select(nonblank("uid").alias("uid"), event_time("buy_time").alias("event_time"), F.lit(True).alias("bought"))
    rows = clicks.unionByName(bought, allowMissingColumns=True).where("uid is not null and event_time is not null")
    return rows.groupBy("uid", "event_time").agg(
        F.array_sort(F.collect_set("page")).alias("pages"), F.coalesce(F.bool_or("bought"), F.lit(False)).alias("bought")
    )


def _steps(moments: DataFrame) -> DataFrame:
    """``moments`` with the page the user came from (null at the start of a journey) and the time of their last purchase before."""
    state = F.struct(F.when(~F.col("bought"), F.try_element_at("pages", F.lit(-1))).alias("page"))
    rows = latest_so_far(moments.withColumn("state", state), "state", "before", strictly_before=True)
    rows = rows.withColumn("bought_at", F.when(F.col("bought"), F.col("event_time")))
    rows = latest_so_far(rows, "bought_at", "journey", strictly_before=True)
    return rows.select("uid", "journey", F.col("before.page").alias("origin"), "pages", "bought")


def _moves(steps: DataFrame) -> DataFrame:
    """``(origin, page, n)``: how often users moved between two pages; a null origin is a start, a null page a purchase."""
    end = F.when(F.col("bought"), F.array(F.lit(None).cast("string"))).otherwise(F.array().cast("array<string>"))
    path = steps.select(F.concat(F.array("origin"), "pages", end).alias("path"))
    pairs = F.expr("transform(sequence(1, size(path) - 1), i -> struct(path[i - 1] AS origin, path[i] AS page))")
    # A purchase right after another, or before any click, has no journey.
    return path.select(F.inline(pairs)).where("origin is not null or page is not null").groupBy("origin", "page").agg(F.count("*").alias("n"))


def removal_effects(moves: list[tuple[str | None, str | None, int]]) -> dict[str, float]:
    """For each page, the share of all purchases that a random walk over ``moves`` would lose without it.

    A walk that buys after seeing a page is lost without it. Its chance is that of ever
    reaching the page, times the chance of buying from there on.
    """
    names = sorted({page for _, page, _ in moves if page is not None})
    number = {page: i for i, page in enumerate(names)}
    visits, starts, buys, between = np.zeros(len(names)), 0, np.zeros(len(names)), np.zeros((len(names), len(names)))
    for origin, page, n in moves:
        if page is None:
            buys[number[origin]] += n
            continue
        visits[number[page]] += n
        if origin is None:
            starts += n
        else:
            between[number[origin], number[page]] += n
    if not buys.any():
        return {}
    # Expected visits to each page from each page; a walk that leaves a page for nothing has no move.
    expected = np.linalg.inv(np.eye(len(names)) - between / visits[:, None])
    reached = visits / starts / np.diag(expected)
    lost = reached * (expected @ (buys / visits)) / (buys.sum() / starts)
    return dict(zip(names, lost.tolist(), strict=True))


def page_removal_credit(click_lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Journeys that led over each page, the share of purchases lost without it, and the purchases it is credited with.

    A journey is a user's clicks since their previous purchase, up to the next one or to nothing. Journeys are
    followed as moves between pages, which are counted in Spark; only the counts, at most one for
    each pair of pages, reach the driver. Raises ``ValueError`` for more than :data:`MAX_PAGES` pages.
    """
    spark = click_lines.sparkSession
    folder = run_folder(spark, "page-paths")
    moments = write_and_reload(_moments(click_lines, purchases), f"{folder}/moments")
    steps = write_and_reload(_steps(moments), f"{folder}/steps")
    seen = steps.select("uid", "journey", F.explode("pages").alias("page")).distinct()
    journeys = write_and_reload(seen.groupBy("page").agg(F.count("*").alias("journeys")), f"{folder}/pages")
    if journeys.count() > MAX_PAGES:
        raise ValueError(f"more than {MAX_PAGES} different pages; group them first")
    moves = [tuple(row) for row in _moves(steps).collect()]
    effects = removal_effects(moves)
    buying, total = sum(n for _, page, n in moves if page is None), sum(effects.values())
    rows = [(page, effect, buying * effect / total) for page, effect in effects.items()]
    credit = spark.createDataFrame(rows, "page string, removal_effect double, credit double")
    return journeys.join(credit, "page").select("page", "journeys", "removal_effect", "credit")
