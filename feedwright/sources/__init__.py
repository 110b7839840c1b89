"""Sources and sinks: feed readers, staging, versioned target tables, CSV export."""

from feedwright.sources.feeds import FEEDS, Feeds, read_line_table, read_lines, stage, valid_documents
from feedwright.sources.store import TableStore, default_store_root, export_csv

__all__ = ["FEEDS", "Feeds", "TableStore", "default_store_root", "export_csv", "read_line_table",
           "read_lines", "stage", "valid_documents"]
