"""Column expressions shared by every job.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it runs inside whole-stage code generation and never calls
back into Python.
"""

from spendlens.functions.values import (
    MONEY,
    MONEY_TOTAL,
    calendar_date,
    click_field,
    click_uid,
    event_time,
    field_at,
    is_blank,
    is_discounted,
    is_nonzero_amount,
    money,
    money_or_zero,
    nonblank,
    split_commas,
    whole_number,
)

__all__ = [
    "MONEY",
    "MONEY_TOTAL",
    "calendar_date",
    "click_field",
    "click_uid",
    "event_time",
    "field_at",
    "is_blank",
    "is_discounted",
    "is_nonzero_amount",
    "money",
    "money_or_zero",
    "nonblank",
    "split_commas",
    "whole_number",
]
