"""Purchase, loan and click log totals kept current as export files arrive.

Each job reads its table as a stream of appended files, applies exactly the
column logic of the batch query (the same ledger and token operators), and
keeps a running ``groupBy`` in Spark's state store. Changed groups go to a
change log after every micro-batch (:mod:`spendlens.streaming.changelog`),
so the final answer after all input equals the batch answer, however the
input was split into files and however often the job was restarted.

Filters on a total (such as "over 200") are applied when the current view
is read, not inside the stream: a user whose total later drops back to 200
must leave the answer, and the view always holds the latest total.

Stream-stream questions (spending against borrowing) union the two streams
into one ledger and aggregate once, so neither stream has to wait for the
other and no stream-stream join state is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.operators.ledger import ledger, loan_ledger, purchase_ledger, summary_columns
from spendlens.operators.tokens import MIN_TOKEN_LENGTH, tokens
from spendlens.plans.lending import MIN_LOAN
from spendlens.sources.exports import LOAN_COLUMNS, PURCHASE_COLUMNS, drop_header_rows
from spendlens.streaming.changelog import DRAIN, SNAPSHOT_EVERY, current_view, run_to_end, start_changelog

PURCHASE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PURCHASE_COLUMNS])
LOAN_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOAN_COLUMNS])
LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType())])


@dataclass(frozen=True)
class RunningTable:
    """A running aggregate's change log and checkpoint under one folder."""

    root: str

    @property
    def table(self) -> str:
        """The change log folder."""
        return f"{self.root.rstrip('/')}/changes"

    @property
    def checkpoint(self) -> str:
        """The streaming checkpoint folder."""
        return f"{self.root.rstrip('/')}/checkpoint"


def running_spend_totals(purchases: DataFrame) -> DataFrame:
    """Streaming: spend total per uid (null uid for blank ones)."""
    rows = purchase_ledger(drop_header_rows(purchases))
    return rows.groupBy("uid").agg(*summary_columns("spend_total"))


def running_loan_totals(loans: DataFrame) -> DataFrame:
    """Streaming: loan total per uid (null uid for blank ones)."""
    rows = loan_ledger(drop_header_rows(loans))
    return rows.groupBy("uid").agg(*summary_columns("loan_total"))


def running_balances(purchases: DataFrame, loans: DataFrame) -> DataFrame:
    """Streaming: purchase rows, spend and loan totals per uid from both streams."""
    rows = ledger(
        purchase_ledger(drop_header_rows(purchases)), loan_ledger(drop_header_rows(loans))
    )
    return rows.groupBy("uid").agg(*summary_columns("purchases", "spend_total", "loan_total"))


def running_token_counts(click_lines: DataFrame, min_length: int = MIN_TOKEN_LENGTH) -> DataFrame:
    """Streaming: occurrences per token of the click log."""
    return tokens(click_lines, "line", min_length).groupBy("token").agg(
        F.count(F.lit(1)).alias("n")
    )


def keep_running(
    updates: DataFrame,
    where: RunningTable,
    trigger: dict | None = None,
    keys: list[str] | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
):
    """Start keeping ``updates`` in ``where``, with snapshots if their ``keys`` are given; returns the query."""
    return start_changelog(updates, where.table, where.checkpoint, trigger, keys=keys, snapshot_every=snapshot_every)


def drain(
    updates: DataFrame, where: RunningTable, keys: list[str] | None = None, snapshot_every: int = SNAPSHOT_EVERY
) -> None:
    """Process all input available now into ``where``, then stop."""
    run_to_end(keep_running(updates, where, DRAIN, keys, snapshot_every))


# Current views of the running tables --------------------------------------------------

SPEND_SCHEMA = "uid string, spend_total decimal(28,6)"
LOAN_SCHEMA_OUT = "uid string, loan_total decimal(28,6)"
TOKEN_SCHEMA = "token string, n bigint"
BALANCE_SCHEMA = "uid string, purchases bigint, spend_total decimal(28,6), loan_total decimal(28,6)"


def spend_totals_view(spark: SparkSession, where: RunningTable) -> DataFrame:
    """Current spend total per uid."""
    return current_view(spark, where.table, ["uid"], SPEND_SCHEMA).select("uid", "spend_total")


def loan_totals_view(spark: SparkSession, where: RunningTable) -> DataFrame:
    """Current loan total per uid."""
    return current_view(spark, where.table, ["uid"], LOAN_SCHEMA_OUT).select("uid", "loan_total")


def big_borrowers_view(spark: SparkSession, where: RunningTable, min_loan=MIN_LOAN) -> DataFrame:
    """Users whose current loan total is above ``min_loan``."""
    return loan_totals_view(spark, where).where(
        F.col("uid").isNotNull() & (F.col("loan_total") > F.lit(min_loan))
    )


def token_counts_view(spark: SparkSession, where: RunningTable) -> DataFrame:
    """Current count per click log token."""
    return current_view(spark, where.table, ["token"], TOKEN_SCHEMA).select("token", "n")


def _borrowers_view(spark: SparkSession, where: RunningTable, min_loan) -> DataFrame:
    return current_view(spark, where.table, ["uid"], BALANCE_SCHEMA).where(
        F.col("uid").isNotNull()
        & (F.col("purchases") > 0)
        & (F.col("loan_total") > F.lit(min_loan))
    )


def spend_exceeds_loan_view(spark: SparkSession, where: RunningTable, min_loan=MIN_LOAN) -> DataFrame:
    """Borrowers over ``min_loan`` currently spending more than they borrowed."""
    return (
        _borrowers_view(spark, where, min_loan)
        .where(F.col("spend_total") > F.col("loan_total"))
        .select("uid", "spend_total", "loan_total")
    )


def loan_exceeds_spend_view(spark: SparkSession, where: RunningTable, min_loan=MIN_LOAN) -> DataFrame:
    """Borrowers over ``min_loan`` currently borrowing more than they spent."""
    return (
        _borrowers_view(spark, where, min_loan)
        .where(F.col("loan_total") > F.col("spend_total"))
        .select("uid", "loan_total", "spend_total")
    )

