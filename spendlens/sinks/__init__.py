"""Writers: formatted text lines, typed tables, and message topics."""

from spendlens.sinks.lines import format_line, write_lines
from spendlens.sinks.messages import MessageSink, message_rows
from spendlens.sinks.tables import write_table

__all__ = ["MessageSink", "format_line", "message_rows", "write_lines", "write_table"]
