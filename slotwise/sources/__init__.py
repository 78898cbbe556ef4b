"""Readers and writers: raw log files, the queue catalog, result tables."""

from slotwise.sources.lines import (
    LINES_SCHEMA,
    file_names_in_range,
    lines_in_months,
    months_in_range,
    read_lines_table,
    read_log_files,
)
from slotwise.sources.catalog import catalog_columns, read_catalog_csv, read_catalog_table

__all__ = [
    "LINES_SCHEMA",
    "catalog_columns",
    "file_names_in_range",
    "lines_in_months",
    "months_in_range",
    "read_catalog_csv",
    "read_catalog_table",
    "read_lines_table",
    "read_log_files",
]
