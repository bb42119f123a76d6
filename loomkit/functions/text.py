"""Column expressions for ragged delimited text.

Every function returns a JVM-side ``Column``; nothing here runs Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomkit.functions.columns import as_col

# Separators used by the jobs: one tab for logs and orders, one space or one
# tab for text tokens.
TAB = "\t"
SPACE_OR_TAB = "[ \t]"


def _separator_regex(sep: str) -> str:
    """A regex for a literal separator; a bracketed class is taken as given."""
    if len(sep) > 1 and sep.startswith("[") and sep.endswith("]"):
        return sep
    return re.escape(sep)


def split_fields(line, sep: str = TAB) -> Column:
    """Split text at every separator and drop trailing empty fields.

    An empty string gives one empty field; a string of separators only gives
    no field; leading and doubled separators give empty fields that are kept.
    Trailing separators are cut with ``rtrim`` (no regex), and a one-character
    separator splits on Java's fast path.
    """
    line = as_col(line)
    pattern = _separator_regex(sep)
    trim_chars = sep[1:-1] if pattern == sep and sep.startswith("[") else sep
    stripped = F.rtrim(line, F.lit(trim_chars))
    return (
        F.when(line.isNull(), F.lit(None).cast("array<string>"))
        .when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def split_first(line, sep: str) -> tuple[Column, Column]:
    """Split at the first separator: (head, rest).  No separator gives (text, '')."""
    line = as_col(line)
    parts = F.split(line, _separator_regex(sep), 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def field_from_end(fields, k: int) -> Column:
    """The k-th field counted from the end (k = 1 is the last); NULL if absent."""
    fields = as_col(fields)
    return F.get(fields, F.size(fields) - k)


def base_name(path) -> Column:
    """The text after the last slash of a path, exactly as written."""
    return F.substring_index(as_col(path), "/", -1)


def is_digits(text, max_len: int = 18) -> Column:
    """True when the text is 1 to ``max_len`` ASCII digits and nothing else."""
    return as_col(text).rlike(f"\\A[0-9]{{1,{max_len}}}\\z")


def is_plain_decimal(text) -> Column:
    """True for an optional minus, digits, and an optional point followed by digits."""
    return as_col(text).rlike("\\A-?[0-9]+(\\.[0-9]+)?\\z")
