"""Typed tables from the text exports, with unreadable amounts set aside.

Loading keeps every row (except stray header rows of the purchase and loan
exports): a field that cannot be read becomes null in the typed table. Money
fields that held text but could not be read are also listed, with the row's
uid and the raw text, so they can be fixed at the source instead of silently
counting as missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import (
    calendar_date,
    event_time,
    money,
    nonblank,
    split_commas,
    whole_number,
)
from spendlens.plans.lending import LOANS_SQL, PURCHASES_SQL

# The header text of the click log, dropped when it appears as a line.
CLICK_LOG_HEADER = "uid,click_time,pid,param"


def typed_profiles(profiles: DataFrame) -> DataFrame:
    """User profiles with age, sex, opening date and credit limit typed."""
    return profiles.select(
        "uid",
        whole_number("age").alias("age"),
        nonblank("sex").alias("sex"),
        calendar_date("active_date").alias("active_date"),
        money("credit_limit").alias("credit_limit"),
    )


def typed_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase lines typed; unreadable values become null, no row is dropped."""
    return purchases.select(
        nonblank("uid").alias("uid"),
        event_time("buy_time").alias("buy_time"),
        money("price").alias("price"),
        whole_number("qty").alias("qty"),
        whole_number("cate_id").alias("cate_id"),
        money("discount").alias("discount"),
    )


def typed_loans(loans: DataFrame) -> DataFrame:
    """Loans typed; unreadable values become null, no row is dropped."""
    return loans.select(
        nonblank("uid").alias("uid"),
        event_time("loan_time").alias("loan_time"),
        money("loan_amount").alias("loan_amount"),
        whole_number("plannum").alias("plannum"),
    )


def unreadable(column: str):
    """True when the field holds text (after trimming) that is not a readable amount."""
    text = F.trim(F.col(column))
    return F.coalesce((text != F.lit("")) & money(column).isNull(), F.lit(False))


def unreadable_purchase_rows(purchases: DataFrame) -> DataFrame:
    """Purchase rows, as exported, whose price or discount holds unreadable text."""
    return purchases.where(unreadable("price") | unreadable("discount"))


def unreadable_loan_rows(loans: DataFrame) -> DataFrame:
    """Loan rows, as exported, whose amount holds unreadable text."""
    return loans.where(unreadable("loan_amount"))


def quarantine_unreadable_amounts(purchases: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per money field (price, discount, loan_amount) holding unreadable text.

    Each export is scanned once: its money fields become (field, text) pairs,
    and the pairs whose text is unreadable are kept.
    """
    checks = [
        (purchases, "purchase_records", ("price", "discount")),
        (loans, "loan_records", ("loan_amount",)),
    ]
    parts = []
    for df, source, fields in checks:
        pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")) for f in fields])
        exploded = df.select(F.lit(source).alias("source"), "uid", F.inline(pairs))
        parts.append(
            exploded.where(unreadable("raw_value")).select("source", "field", "uid", "raw_value")
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def typed_click_lines(click_lines: DataFrame) -> DataFrame:
    """The click log as (uid, click_time, pid, param); blank and header lines dropped."""
    line = F.col("line")
    kept = click_lines.where(~line.rlike(r"^\s*$") & (line != F.lit(CLICK_LOG_HEADER)))
    parts = kept.select(split_commas("line").alias("p"))
    return parts.select(
        nonblank(F.get("p", 0)).alias("uid"),
        event_time(F.get("p", 1)).alias("click_time"),
        nonblank(F.get("p", 2)).alias("pid"),
        nonblank(F.get("p", 3)).alias("param"),
    )


# Oracle SQL (DuckDB).
_M = "TRY_CAST(trim({c}) AS DECIMAL(18,6))"
_T = "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN TRY_CAST({c} AS TIMESTAMP) END"
_I = "TRY_CAST(trim({c}) AS INTEGER)"
_BAD = f"(trim({{c}}) <> '' AND {_M} IS NULL)"

LOAD_USER_PROFILES_SQL = f"""
SELECT uid, CASE WHEN regexp_full_match(trim(age), '[+-]?\\d+') THEN {_I.format(c='age')} END AS age,
       NULLIF(sex, '') AS sex,
       CASE WHEN regexp_full_match(active_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(active_date AS DATE)
            WHEN regexp_full_match(active_date, '\\d{{4}}/\\d{{2}}/\\d{{2}}') THEN TRY_CAST(replace(active_date, '/', '-') AS DATE)
       END AS active_date,
       {_M.format(c='credit_limit')} AS credit_limit
FROM user_profiles"""

LOAD_PURCHASE_RECORDS_SQL = f"""
WITH p AS ({PURCHASES_SQL})
SELECT NULLIF(uid, '') AS uid, {_T.format(c='buy_time')} AS buy_time, {_M.format(c='price')} AS price,
       CASE WHEN regexp_full_match(trim(qty), '[+-]?\\d+') THEN {_I.format(c='qty')} END AS qty,
       CASE WHEN regexp_full_match(trim(cate_id), '[+-]?\\d+') THEN {_I.format(c='cate_id')} END AS cate_id,
       {_M.format(c='discount')} AS discount
FROM p"""

LOAD_LOAN_RECORDS_SQL = f"""
WITH l AS ({LOANS_SQL})
SELECT NULLIF(uid, '') AS uid, {_T.format(c='loan_time')} AS loan_time,
       {_M.format(c='loan_amount')} AS loan_amount,
       CASE WHEN regexp_full_match(trim(plannum), '[+-]?\\d+') THEN {_I.format(c='plannum')} END AS plannum
FROM l"""

QUARANTINE_UNREADABLE_AMOUNTS_SQL = f"""
WITH p AS ({PURCHASES_SQL}), l AS ({LOANS_SQL})
SELECT 'purchase_records' AS source, 'price' AS field, uid, price AS raw_value FROM p WHERE {_BAD.format(c='price')}
UNION ALL SELECT 'purchase_records', 'discount', uid, discount FROM p WHERE {_BAD.format(c='discount')}
UNION ALL SELECT 'loan_records', 'loan_amount', uid, loan_amount FROM l WHERE {_BAD.format(c='loan_amount')}"""

LOAD_CLICK_LINES_SQL = f"""
WITH k AS (SELECT string_split(line, ',') AS p FROM click_lines
           WHERE NOT regexp_full_match(line, '\\s*') AND line <> '{CLICK_LOG_HEADER}')
SELECT NULLIF(p[1], '') AS uid,
       CASE WHEN len(p) >= 2 THEN {_T.format(c='p[2]')} END AS click_time,
       CASE WHEN len(p) >= 3 THEN NULLIF(p[3], '') END AS pid,
       CASE WHEN len(p) >= 4 THEN NULLIF(p[4], '') END AS param
FROM k"""
