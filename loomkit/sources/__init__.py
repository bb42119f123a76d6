"""Readers for line tables, whole files and Parquet tables."""

from loomkit.sources.lines import (
    LINE_COLUMNS,
    key_value,
    pick_fields,
    read_delimited,
    read_line_table,
    read_table,
    read_text_files,
    read_whole_files,
)

__all__ = [
    "LINE_COLUMNS",
    "key_value",
    "pick_fields",
    "read_delimited",
    "read_line_table",
    "read_table",
    "read_text_files",
    "read_whole_files",
]
