"""Spending against borrowing, per user.

The shop's two lending questions start here: who borrowed more than a
threshold in total, and how does what they spent compare with what they
borrowed. Totals are exact decimal sums of the readable amounts, so the
answer never depends on row order (a double sum of 66.70 + 66.65 + 66.65
can land above or on 200 depending on the order).

Every function takes the purchase and loan exports as DataFrames (with stray
header rows already removed) and returns a lazy DataFrame.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import MONEY, is_blank, money, nonblank
from spendlens.operators.ledger import loan_ledger, ledger, purchase_ledger, summarize

MIN_LOAN = 200
DEFAULT_THRESHOLDS = (0, 100, 200, 500, 1000)


def spend_totals(purchases: DataFrame) -> DataFrame:
    """Sum of readable prices per uid; blank uids form one null group."""
    return (
        purchases.select(nonblank("uid").alias("uid"), money("price").alias("price"))
        .groupBy("uid")
        .agg(F.sum("price").alias("spend_total"))
    )


def spend_totals_filled(purchases: DataFrame) -> DataFrame:
    """Spend totals with blanks filled: a blank uid becomes '00', a blank price 0."""
    price = F.when(is_blank("price"), F.lit(0).cast(MONEY)).otherwise(money("price"))
    return (
        purchases.select(
            F.coalesce(nonblank("uid"), F.lit("00")).alias("uid"), price.alias("price")
        )
        .groupBy("uid")
        .agg(F.sum("price").alias("spend_total"))
    )


def loan_totals(loans: DataFrame) -> DataFrame:
    """Sum of readable loan amounts per uid; blank uids form one null group."""
    return (
        loans.select(nonblank("uid").alias("uid"), money("loan_amount").alias("amount"))
        .groupBy("uid")
        .agg(F.sum("amount").alias("loan_total"))
    )


def loan_amount_counts(loans: DataFrame) -> DataFrame:
    """Loan rows per uid whose amount holds any text, readable or not."""
    return (
        loans.select(nonblank("uid").alias("uid"), (~is_blank("loan_amount")).alias("has_text"))
        .groupBy("uid")
        .agg(F.count(F.when(F.col("has_text"), F.lit(1))).alias("loan_count"))
    )


def big_borrowers(loans: DataFrame, min_loan: float | int | Decimal = MIN_LOAN) -> DataFrame:
    """Users whose loan total is strictly above ``min_loan``, with that total."""
    return loan_totals(loans).where(
        F.col("uid").isNotNull() & (F.col("loan_total") > F.lit(min_loan))
    )


def _borrowers_with_purchases(
    purchases: DataFrame, loans: DataFrame, min_loan, spend_column: str = "spend_total"
) -> DataFrame:
    totals = summarize(ledger(purchase_ledger(purchases), loan_ledger(loans)))
    return totals.where(
        F.col("uid").isNotNull()
        & (F.col("purchases") > 0)
        & (F.col("loan_total") > F.lit(min_loan))
    ).select("uid", "loan_total", F.col(spend_column).alias("spend_total"))


def borrower_summary(
    loans: DataFrame, purchases: DataFrame, min_loan: float | int | Decimal = MIN_LOAN
) -> DataFrame:
    """Both totals of each user who borrowed over ``min_loan`` and bought anything."""
    return _borrowers_with_purchases(purchases, loans, min_loan)


def spend_exceeds_loan(
    loans: DataFrame, purchases: DataFrame, min_loan: float | int | Decimal = MIN_LOAN
) -> DataFrame:
    """Borrowers over ``min_loan`` whose spending is strictly above their borrowing."""
    return (
        borrower_summary(loans, purchases, min_loan)
        .where(F.col("spend_total") > F.col("loan_total"))
        .select("uid", "spend_total", "loan_total")
    )


def loan_exceeds_spend(
    loans: DataFrame, purchases: DataFrame, min_loan: float | int | Decimal = MIN_LOAN
) -> DataFrame:
    """Borrowers over ``min_loan`` whose borrowing is strictly above their spending."""
    return (
        borrower_summary(loans, purchases, min_loan)
        .where(F.col("loan_total") > F.col("spend_total"))
        .select("uid")
    )


def loan_exceeds_spend_filled(
    loans: DataFrame, purchases: DataFrame, min_loan: float | int | Decimal = MIN_LOAN
) -> DataFrame:
    """As :func:`loan_exceeds_spend`, counting blank prices as 0."""
    return _borrowers_with_purchases(
        purchases, loans, min_loan, spend_column="spend_total_blank_as_zero"
    ).where(F.col("loan_total") > F.col("spend_total"))


def borrower_balance_segments(
    loans: DataFrame, purchases: DataFrame, min_loan: float | int | Decimal = MIN_LOAN
) -> DataFrame:
    """Each borrower of :func:`borrower_summary`, labelled by how spend compares with loans."""
    spend, loan = F.col("spend_total"), F.col("loan_total")
    segment = (
        F.when(spend.isNull(), F.lit("no_spend"))
        .when(spend > loan, F.lit("spend_over_loan"))
        .when(loan > spend, F.lit("loan_over_spend"))
        .otherwise(F.lit("equal"))
    )
    return borrower_summary(loans, purchases, min_loan).withColumn("segment", segment)


def spend_loan_threshold_sweep(
    loans: DataFrame, purchases: DataFrame, thresholds=DEFAULT_THRESHOLDS
) -> DataFrame:
    """Borrowers above each threshold, and how many spend more or less than they borrow.

    Per-user totals are computed once; all thresholds are then counted in one
    global aggregate (one pass, one partial row per task), and the single
    result row is turned into one row per threshold.
    """
    totals = summarize(ledger(purchase_ledger(purchases), loan_ledger(loans))).where(
        F.col("uid").isNotNull() & (F.col("purchases") > 0)
    )
    spend, loan = F.col("spend_total"), F.col("loan_total")
    aggs = []
    for i, t in enumerate(thresholds):
        above = loan > F.lit(t)
        aggs += [
            F.count(F.when(above, F.lit(1))).alias(f"b{i}"),
            F.count(F.when(above & (spend > loan), F.lit(1))).alias(f"s{i}"),
            F.count(F.when(above & (loan > spend), F.lit(1))).alias(f"l{i}"),
        ]
    counts = totals.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(t).cast(MONEY).alias("min_loan"),
                F.col(f"b{i}").alias("borrowers"),
                F.col(f"s{i}").alias("spend_over"),
                F.col(f"l{i}").alias("loan_over"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return counts.select(F.inline(rows))


def spend_minus_loan_all_users(purchases: DataFrame, loans: DataFrame) -> DataFrame:
    """Spending, borrowing and their difference for every uid that bought or borrowed."""
    totals = summarize(ledger(purchase_ledger(purchases), loan_ledger(loans)))
    return totals.where(F.col("uid").isNotNull()).select(
        "uid",
        "spend_total",
        "loan_total",
        (F.col("spend_total") - F.col("loan_total")).alias("gap"),
    )


def user_loan_rows(loans: DataFrame, uid: str) -> DataFrame:
    """Number of loan rows whose uid is exactly ``uid`` (one row, possibly 0)."""
    return loans.where(F.col("uid") == F.lit(uid)).agg(F.count(F.lit(1)).alias("n"))


def loan_rows_for_user(loans: DataFrame, uid: str) -> DataFrame:
    """Every loan row whose uid is exactly ``uid``, unchanged."""
    return loans.where(F.col("uid") == F.lit(uid)).select(
        "uid", "loan_time", "loan_amount", "plannum"
    )


# Oracle SQL (DuckDB) for the jobs above, over views named after the stored
# tables. Each is an independent formulation: separate aggregates joined
# afterwards, where the Spark jobs aggregate one union.
_MONEY_SQL = "TRY_CAST(trim({c}) AS DECIMAL(18,6))"
PURCHASES_SQL = """
SELECT * FROM purchase_records
WHERE NOT (uid IS NOT DISTINCT FROM 'uid' AND buy_time IS NOT DISTINCT FROM 'buy_time'
  AND price IS NOT DISTINCT FROM 'price' AND qty IS NOT DISTINCT FROM 'qty'
  AND cate_id IS NOT DISTINCT FROM 'cate_id' AND discount IS NOT DISTINCT FROM 'discount')"""
LOANS_SQL = """
SELECT * FROM loan_records
WHERE NOT (uid IS NOT DISTINCT FROM 'uid' AND loan_time IS NOT DISTINCT FROM 'loan_time'
  AND loan_amount IS NOT DISTINCT FROM 'loan_amount' AND plannum IS NOT DISTINCT FROM 'plannum')"""

SPEND_TOTALS_SQL = f"""
WITH p AS ({PURCHASES_SQL})
SELECT NULLIF(uid, '') AS uid, SUM({_MONEY_SQL.format(c='price')}) AS spend_total
FROM p GROUP BY 1"""

SPEND_TOTALS_FILLED_SQL = f"""
WITH p AS ({PURCHASES_SQL})
SELECT COALESCE(NULLIF(uid, ''), '00') AS uid,
       SUM(CASE WHEN price IS NULL OR price = '' THEN 0 ELSE {_MONEY_SQL.format(c='price')} END)
         AS spend_total
FROM p GROUP BY 1"""

LOAN_TOTALS_SQL = f"""
WITH l AS ({LOANS_SQL})
SELECT NULLIF(uid, '') AS uid, SUM({_MONEY_SQL.format(c='loan_amount')}) AS loan_total
FROM l GROUP BY 1"""

LOAN_AMOUNT_COUNTS_SQL = f"""
WITH l AS ({LOANS_SQL})
SELECT NULLIF(uid, '') AS uid,
       COUNT(CASE WHEN loan_amount IS NOT NULL AND loan_amount <> '' THEN 1 END) AS loan_count
FROM l GROUP BY 1"""

BIG_BORROWERS_SQL = f"""
SELECT uid, loan_total FROM ({LOAN_TOTALS_SQL})
WHERE uid IS NOT NULL AND loan_total > 200"""

_BORROWERS_SQL = f"""
WITH lt AS ({LOAN_TOTALS_SQL}), st AS ({SPEND_TOTALS_SQL})
SELECT lt.uid, lt.loan_total, st.spend_total
FROM lt JOIN st ON lt.uid = st.uid
WHERE lt.loan_total > 200"""

BORROWER_SUMMARY_SQL = _BORROWERS_SQL

SPEND_EXCEEDS_LOAN_SQL = f"""
SELECT uid, spend_total, loan_total FROM ({_BORROWERS_SQL}) b
WHERE spend_total > loan_total"""

LOAN_EXCEEDS_SPEND_SQL = f"""
SELECT uid FROM ({_BORROWERS_SQL}) b
WHERE loan_total > spend_total"""

LOAN_EXCEEDS_SPEND_FILLED_SQL = f"""
WITH lt AS ({LOAN_TOTALS_SQL}),
     st AS (
       WITH p AS ({PURCHASES_SQL})
       SELECT NULLIF(uid, '') AS uid,
              SUM(CASE WHEN price IS NULL OR price = '' THEN 0
                       ELSE {_MONEY_SQL.format(c='price')} END) AS spend_total
       FROM p GROUP BY 1)
SELECT lt.uid, lt.loan_total, st.spend_total
FROM lt JOIN st ON lt.uid = st.uid
WHERE lt.loan_total > 200 AND lt.loan_total > st.spend_total"""

LOAN_EXCEEDS_SPEND_WITH_TOTALS_SQL = f"""
SELECT uid, loan_total, spend_total FROM ({_BORROWERS_SQL}) b
WHERE loan_total > spend_total"""

BORROWER_BALANCE_SEGMENTS_SQL = f"""
SELECT uid, loan_total, spend_total,
       CASE WHEN spend_total IS NULL THEN 'no_spend'
            WHEN spend_total > loan_total THEN 'spend_over_loan'
            WHEN loan_total > spend_total THEN 'loan_over_spend'
            ELSE 'equal' END AS segment
FROM ({_BORROWERS_SQL}) b"""

SPEND_LOAN_THRESHOLD_SWEEP_SQL = f"""
WITH lt AS ({LOAN_TOTALS_SQL}), st AS ({SPEND_TOTALS_SQL}),
     b AS (SELECT lt.uid, lt.loan_total, st.spend_total FROM lt JOIN st ON lt.uid = st.uid),
     t AS (SELECT CAST(x AS DECIMAL(18,6)) AS min_loan FROM (VALUES (0), (100), (200), (500), (1000)) v(x))
SELECT t.min_loan,
       COUNT(b.uid) AS borrowers,
       COUNT(CASE WHEN b.spend_total > b.loan_total THEN 1 END) AS spend_over,
       COUNT(CASE WHEN b.loan_total > b.spend_total THEN 1 END) AS loan_over
FROM t LEFT JOIN b ON b.loan_total > t.min_loan
GROUP BY t.min_loan"""

SPEND_MINUS_LOAN_ALL_USERS_SQL = f"""
WITH lt AS ({LOAN_TOTALS_SQL}), st AS ({SPEND_TOTALS_SQL})
SELECT COALESCE(st.uid, lt.uid) AS uid, st.spend_total, lt.loan_total,
       st.spend_total - lt.loan_total AS gap
FROM st FULL OUTER JOIN lt ON st.uid = lt.uid
WHERE COALESCE(st.uid, lt.uid) IS NOT NULL"""

USER_LOAN_ROWS_SQL = f"""
WITH l AS ({LOANS_SQL})
SELECT COUNT(*) AS n FROM l WHERE uid = '{{uid}}'"""

LOAN_ROWS_FOR_USER_SQL = f"""
WITH l AS ({LOANS_SQL})
SELECT uid, loan_time, loan_amount, plannum FROM l WHERE uid = '{{uid}}'"""
