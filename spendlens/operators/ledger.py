"""Per-user summaries computed in a single shuffle.

Questions such as "borrowed over 200 and spent more than that" need two
per-user totals side by side. Aggregating purchases and loans separately and
joining the results costs two aggregate shuffles plus the join. Here every
source is projected onto one common row shape (a *ledger*: uid, the source
tag and the few values a summary needs), the projections are unioned, and a
single ``groupBy`` computes every total at once. Each input partition
pre-aggregates before the shuffle, so a user who owns a large share of the
rows (a reseller, a scripted account) sends one partial row per task, not
all of its rows.

Aggregates a caller does not select are pruned by the optimizer, and so are
the ledger columns that only feed them, so one summary definition serves
every job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions import (
    MONEY,
    calendar_date,
    click_field,
    click_uid,
    event_time,
    is_blank,
    is_discounted,
    money,
    nonblank,
    whole_number,
)

# Source tags of ledger rows.
PROFILE, PURCHASE, LOAN, CLICK = "profile", "purchase", "loan", "click"

_LEDGER_SCHEMA = [
    ("uid", T.StringType()),
    ("source", T.StringType()),
    ("price", MONEY),
    ("price_blank_as_zero", MONEY),
    ("discounted", T.BooleanType()),
    ("amount", MONEY),
    ("amount_text", T.BooleanType()),
    ("event_time", T.TimestampNTZType()),
    ("plannum", T.IntegerType()),
    ("age", T.IntegerType()),
    ("sex", T.StringType()),
    ("credit_limit", MONEY),
    ("active_date", T.DateType()),
]


def _ledger(uid: Column, source: str, **values: Column) -> list[Column]:
    cols = [uid.alias("uid"), F.lit(source).alias("source")]
    for name, dtype in _LEDGER_SCHEMA[2:]:
        cols.append(values.get(name, F.lit(None)).cast(dtype).alias(name))
    return cols


def profile_ledger(profiles: DataFrame) -> DataFrame:
    """One ledger row per registered user (uid as exact text), with the typed profile fields."""
    return profiles.select(
        *_ledger(
            F.col("uid"),
            PROFILE,
            age=whole_number("age"),
            sex=nonblank("sex"),
            credit_limit=money("credit_limit"),
            active_date=calendar_date("active_date"),
        )
    )


def purchase_ledger(purchases: DataFrame) -> DataFrame:
    """One ledger row per purchase line; blank uids become null."""
    price = money("price")
    return purchases.select(
        *_ledger(
            nonblank("uid"),
            PURCHASE,
            price=price,
            price_blank_as_zero=F.when(is_blank("price"), F.lit(0)).otherwise(price),
            discounted=is_discounted("discount"),
            event_time=event_time("buy_time"),
        )
    )


def loan_ledger(loans: DataFrame) -> DataFrame:
    """One ledger row per loan; blank uids become null."""
    return loans.select(
        *_ledger(
            nonblank("uid"),
            LOAN,
            amount=money("loan_amount"),
            amount_text=~is_blank("loan_amount"),
            event_time=event_time("loan_time"),
            plannum=whole_number("plannum"),
        )
    )


def click_ledger(lines: DataFrame) -> DataFrame:
    """One ledger row per click log line, keyed by the text before its first comma."""
    return lines.select(*_ledger(nonblank(click_uid("line")), CLICK, event_time=event_time(click_field("line", 1))))


def ledger(*parts: DataFrame) -> DataFrame:
    """Union ledger projections (all share one schema)."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def _is(source: str) -> Column:
    return F.col("source") == F.lit(source)


def _count_of(source: str) -> Column:
    return F.count(F.when(_is(source), F.lit(1)))


def summary_columns(*names: str) -> list[Column]:
    """Per-group aggregates over ledger rows, by name (all of them when none is given)."""
    aggregates = {
        "registered": _count_of(PROFILE) > 0,
        "purchases": _count_of(PURCHASE),
        "spend_total": F.sum("price"),
        "spend_total_blank_as_zero": F.sum("price_blank_as_zero"),
        "discounted": F.count(F.when(F.col("discounted"), F.lit(1))),
        "loans": _count_of(LOAN),
        "loan_total": F.sum("amount"),
        "loan_count": F.count(F.when(F.col("amount_text"), F.lit(1))),
        "clicks": _count_of(CLICK),
        "first_click": F.min(F.when(_is(CLICK), F.col("event_time"))),
        "first_purchase": F.min(F.when(_is(PURCHASE), F.col("event_time"))),
        "last_purchase": F.max(F.when(_is(PURCHASE), F.col("event_time"))),
        "first_loan": F.min(F.when(_is(LOAN), F.col("event_time"))),
        "last_loan": F.max(F.when(_is(LOAN), F.col("event_time"))),
        "mean_plannum": F.avg("plannum"),
        "age": F.max("age"),
        "sex": F.max("sex"),
        "credit_limit": F.max("credit_limit"),
        "active_date": F.max("active_date"),
    }
    return [aggregates[n].alias(n) for n in (names or aggregates)]


def summarize(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Group ledger rows by ``keys`` (default: uid) and compute every summary column."""
    return rows.groupBy(*(keys or ("uid",))).agg(*summary_columns())


def user_totals(purchases: DataFrame, loans: DataFrame) -> DataFrame:
    """Purchase and loan totals of every uid that bought or borrowed (null uid included)."""
    return summarize(ledger(purchase_ledger(purchases), loan_ledger(loans)))
