"""Readers for the shop's exports, click log and click messages."""

from spendlens.sources.exports import (
    LABEL_COLUMNS,
    LOAN_COLUMNS,
    PROFILE_COLUMNS,
    PURCHASE_COLUMNS,
    drop_header_rows,
    header_row_mask,
    read_export,
    read_positional_csv,
)
from spendlens.sources.folder import TABLE_NAMES, DataFolder
from spendlens.sources.lines import read_lines
from spendlens.sources.messages import (
    MESSAGE_COLUMNS,
    MESSAGE_SCHEMA,
    MessageSource,
    decoded_messages,
    utf8_text,
)

__all__ = [
    "LABEL_COLUMNS",
    "LOAN_COLUMNS",
    "MESSAGE_COLUMNS",
    "MESSAGE_SCHEMA",
    "PROFILE_COLUMNS",
    "PURCHASE_COLUMNS",
    "TABLE_NAMES",
    "DataFolder",
    "MessageSource",
    "decoded_messages",
    "drop_header_rows",
    "header_row_mask",
    "read_export",
    "read_lines",
    "read_positional_csv",
    "utf8_text",
]
