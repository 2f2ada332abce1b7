"""Readers and writers: Parquet tables, CSV files with a header, raw text lines, text sinks."""

from tabwright.sources.csv import read_csv, write_csv
from tabwright.sources.tables import read_table, read_table_in_order
from tabwright.sources.text import read_lines, render_csv_line, write_lines

__all__ = [
    "read_csv",
    "write_csv",
    "read_table",
    "read_table_in_order",
    "read_lines",
    "render_csv_line",
    "write_lines",
]
