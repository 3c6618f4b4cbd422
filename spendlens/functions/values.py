"""Reading the text fields of the exports as typed values.

The exports keep every field as text, exactly as it stood in the file. These
helpers give one shared meaning to "a readable amount", "a blank uid" and
"an event time", so every job agrees on them.

Money: the text is trimmed and cast to ``DECIMAL(18,6)`` with ``try_cast``.
Spark's cast accepts exponent form (``1e3``), rounds half-up to six places,
and yields null for non-numeric text (``n/a``, ``NaN``, ``Infinity``,
``1,000.00``) and for magnitudes of ``1e12`` and above, which overflow the
type. ``try_cast`` keeps this null-producing behaviour under ANSI mode, where
a plain cast would fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Type of a single amount, and of a sum of amounts (Spark widens sums by 10 digits).
MONEY = T.DecimalType(18, 6)
MONEY_TOTAL = T.DecimalType(28, 6)

# Event times are written 'YYYY-MM-DD HH:MM:SS'; anything else is unreadable.
_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Profile dates are written 'YYYY-MM-DD' or 'YYYY/MM/DD'.
_DASH_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_SLASH_DATE = r"^\d{4}/\d{2}/\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str, dtype: T.DecimalType = MONEY) -> Column:
    """Amount text as ``dtype`` (``DECIMAL(18,6)``), or null when blank or unreadable.

    The type fixes both the rounding (its scale) and the readable range (its
    precision): with the default, magnitudes of 1e12 and above overflow to null.
    """
    return F.trim(_col(c)).try_cast(dtype)


def money_or_zero(c: Column | str, dtype: T.DecimalType = MONEY) -> Column:
    """Amount text as ``dtype``, with 0 for blank or unreadable text."""
    return F.coalesce(money(c, dtype), F.lit(0).cast(dtype))


def is_blank(c: Column | str) -> Column:
    """True for null or empty text. Never null itself."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def nonblank(c: Column | str) -> Column:
    """The text unchanged, or null when it is empty."""
    return F.nullif(_col(c), F.lit(""))


def is_discounted(discount: Column | str) -> Column:
    """A purchase line is discounted when its discount reads as a non-zero amount."""
    return F.coalesce(money(discount) != F.lit(0), F.lit(False))


def is_nonzero_amount(amount: Column | str) -> Column:
    """A loan row is a borrowing when its amount reads as non-zero (negative included)."""
    return F.coalesce(money(amount) != F.lit(0), F.lit(False))


def event_time(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text as ``TIMESTAMP_NTZ``; any other form gives null.

    The pattern check makes the accepted form exact (the plain cast would also
    take dates alone or ISO 'T' separators); ``try_cast`` then rejects
    impossible dates such as February 30th.
    """
    c = _col(c)
    return F.when(c.rlike(_TIME_PATTERN), c.try_cast(T.TimestampNTZType()))


def calendar_date(c: Column | str) -> Column:
    """'YYYY-MM-DD' or 'YYYY/MM/DD' text as ``DATE``; any other form gives null."""
    c = _col(c)
    return (
        F.when(c.rlike(_DASH_DATE), c.try_cast(T.DateType()))
        .when(c.rlike(_SLASH_DATE), F.translate(c, "/", "-").try_cast(T.DateType()))
    )


def whole_number(c: Column | str) -> Column:
    """Trimmed text as ``INT`` when it is a whole number, else null."""
    return F.trim(_col(c)).try_cast(T.IntegerType())


def split_commas(c: Column | str) -> Column:
    """Cut text at every comma: no quote handling, no trimming, empty pieces kept."""
    return F.split(_col(c), ",", -1)


def field_at(parts: Column, i: int) -> Column:
    """Zero-based piece ``i`` of a split line, or null when the line is shorter."""
    return F.get(parts, i)


def click_uid(line: Column | str) -> Column:
    """A click line's uid: its text before the first comma, or the whole line."""
    return F.substring_index(_col(line), ",", 1)


def click_field(line: Column | str, i: int) -> Column:
    """Zero-based comma-separated piece ``i`` of a click line, or null if missing."""
    return field_at(split_commas(line), i)
