"""Readers for the shop's exports: user profiles, purchases, loans and labels.

The exports were comma-separated files read with a header, so every field is
text. They may be stored as Parquet (the default) or as CSV;
either way columns are selected by name, never by position, and no type is
inferred. Column pruning and filters reach the Parquet scan unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names of each export, in file order.
PROFILE_COLUMNS = ("uid", "age", "sex", "active_date", "credit_limit")
PURCHASE_COLUMNS = ("uid", "buy_time", "price", "qty", "cate_id", "discount")
LOAN_COLUMNS = ("uid", "loan_time", "loan_amount", "plannum")
LABEL_COLUMNS = ("uid", "loan_sum")


# Headed CSV, every field as text and exactly as written.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_export(
    spark: SparkSession, path: str, columns: tuple[str, ...], fmt: str = "parquet"
) -> DataFrame:
    """Read one export and keep ``columns`` by name.

    ``fmt="csv"`` reads a headed CSV with every column as text (no schema
    inference, so no extra pass over the data); other formats are read with
    Spark's reader of that name.
    """
    if fmt == "csv":
        df = spark.read.options(**CSV_OPTIONS).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    return df.select(*columns)


def read_positional_csv(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Read a headerless CSV export, naming its first ``len(columns)`` fields.

    Fields are text; a short line gives nulls for its missing fields and
    fields beyond ``columns`` are ignored. Quoted fields keep their commas.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in columns])
    return spark.read.schema(schema).csv(
        path, header=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def header_row_mask(columns: tuple[str, ...] | list[str]) -> Column:
    """True for a stray header row: every field holds its own column name."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(c)) for c in columns])


def drop_header_rows(df: DataFrame, columnar: bool = True) -> DataFrame:
    """Remove stray header rows, whose every field equals its column name.

    A header row must hold the first column's own name in that column, so
    rows are split on that one column: every other row passes unchanged, and
    only rows whose first field is the column name are checked field by
    field. Each branch keeps its own column pruning, so a query that needs two
    columns still scans two columns for the bulk of the data; the check branch
    pushes an equality filter to the Parquet scan, whose row-group statistics
    skip nearly all of the file. Equality is null-safe, so no ordinary row is
    lost. Streams, and row formats such as CSV (``columnar=False``) where a
    second branch would mean a second full read, use the single combined filter.
    """
    if df.isStreaming or not columnar:
        return df.where(~header_row_mask(df.columns))
    first = df.columns[0]
    ordinary = df.where(~F.col(first).eqNullSafe(F.lit(first)))
    suspect = df.where(F.col(first) == F.lit(first)).where(~header_row_mask(df.columns))
    return ordinary.unionByName(suspect)
