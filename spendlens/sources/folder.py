"""A folder of input tables.

Two layouts are understood. ``layout="file"`` (the default): a table is
``<name>.parquet`` and whatever was appended as ``<name>-<anything>.parquet``, each a file
or a folder as Spark writes it; batch jobs and streams read the same ones. ``layout="folder"``: one folder per
table (``<name>/`` holding any number of part files, as Spark writes them),
and streams watch that table's folder, so a trigger lists only its own
table's files. Large tables belong in the folder layout.

With ``fmt="csv"`` the exports are headed CSV files and the click log is plain text
lines (``click_lines.txt``, ``.log`` or ``.csv``); click messages stay Parquet, as they hold bytes.

:class:`DataFolder` is the single place that knows the file layout. Every
reader returns a lazy DataFrame; nothing is scanned until a job runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources.exports import (
    CSV_OPTIONS,
    LABEL_COLUMNS,
    LOAN_COLUMNS,
    PROFILE_COLUMNS,
    PURCHASE_COLUMNS,
    drop_header_rows,
    read_export,
)
from spendlens.sources.lines import read_lines
from spendlens.sources.messages import MESSAGE_COLUMNS, MessageSource

# Names of the tables this library reads, as stored.
TABLE_NAMES = (
    "user_profiles",
    "purchase_records",
    "loan_records",
    "click_lines",
    "click_messages",
    "loan_month_totals",
)


@dataclass(frozen=True)
class DataFolder:
    """Input tables stored as ``<root>/<name>.<fmt>`` files or ``<root>/<name>/`` folders."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    layout: str = "file"

    def format_of(self, name: str) -> str:
        """The format that table ``name`` is stored in."""
        return {"click_lines": "text", "click_messages": "parquet"}.get(name, "csv") if self.fmt == "csv" else self.fmt

    def path(self, name: str) -> str:
        """Where table ``name`` is stored."""
        if self.layout == "folder":
            return f"{self.root.rstrip('/')}/{name}"
        fmt = self.format_of(name)
        return f"{self.root.rstrip('/')}/{name}{{,-*}}.{'{txt,log,csv}' if fmt == 'text' else fmt}"

    def table(self, name: str) -> DataFrame:
        """A stored table exactly as it is, all columns."""
        fmt = self.format_of(name)
        if fmt == "text":
            return read_lines(self.spark, self.path(name))
        return self.spark.read.format(fmt).options(**(CSV_OPTIONS if fmt == "csv" else {})).load(self.path(name))

    # Raw exports, with stray header rows still in them.
    def raw_profiles(self) -> DataFrame:
        """The user export as stored."""
        return read_export(self.spark, self.path("user_profiles"), PROFILE_COLUMNS, self.fmt)

    def raw_purchases(self) -> DataFrame:
        """The purchase export as stored, stray header rows included."""
        return read_export(self.spark, self.path("purchase_records"), PURCHASE_COLUMNS, self.fmt)

    def raw_loans(self) -> DataFrame:
        """The loan export as stored, stray header rows included."""
        return read_export(self.spark, self.path("loan_records"), LOAN_COLUMNS, self.fmt)

    # Exports as the jobs use them: stray header rows removed.
    def profiles(self) -> DataFrame:
        """User profiles (one row per uid)."""
        return self.raw_profiles()

    def purchases(self) -> DataFrame:
        """Purchase lines without stray header rows."""
        return drop_header_rows(self.raw_purchases(), self.columnar)

    def loans(self) -> DataFrame:
        """Loans without stray header rows."""
        return drop_header_rows(self.raw_loans(), self.columnar)

    @property
    def columnar(self) -> bool:
        """Whether the format prunes columns and skips row groups (Parquet, ORC)."""
        return self.fmt in ("parquet", "orc")

    def labels(self) -> DataFrame:
        """Next-month borrowing labels: uid and loan_sum."""
        return read_export(self.spark, self.path("loan_month_totals"), LABEL_COLUMNS, self.fmt)

    def click_lines(self) -> DataFrame:
        """The raw click log as one text column ``line``."""
        return self.table("click_lines").select("line")

    def click_messages(self) -> DataFrame:
        """Broker records as stored: key and value bytes plus their coordinates."""
        return self.table("click_messages").select(*MESSAGE_COLUMNS)

    def stream(self, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
        """Files of table ``name`` as an unbounded stream, oldest first.

        Appending ``<name>-<anything>.<fmt>`` (file layout) or a file in
        ``<name>/`` (folder layout) feeds the running jobs.
        """
        fmt = self.format_of(name)
        reader = self.spark.readStream.format(fmt)
        if fmt == "csv":
            # Fields are read in the schema's order; a header that names others is an error.
            reader = reader.options(**CSV_OPTIONS, enforceSchema=False)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if fmt == "text":
            return reader.load(self.path(name)).withColumnRenamed("value", "line")
        return reader.schema(schema).load(self.path(name))

    def message_source(self) -> MessageSource:
        """The stored click messages as a file-backed message source."""
        return MessageSource.files(self.path("click_messages"), fmt=self.format_of("click_messages"))
