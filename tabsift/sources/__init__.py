"""Readers for subscriber data: header CSV files and tables of raw CSV lines."""

from tabsift.sources.csv_text import (
    field_count,
    parse_csv_lines,
    read_csv,
    string_schema,
    write_csv,
)
from tabsift.sources.tables import read_table

__all__ = ["field_count", "parse_csv_lines", "read_csv", "read_table", "string_schema", "write_csv"]
