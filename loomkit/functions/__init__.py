"""JVM-side column expressions used by the operators."""

from loomkit.functions.columns import as_col
from loomkit.functions.text import (
    SPACE_OR_TAB,
    TAB,
    base_name,
    field_from_end,
    is_digits,
    is_plain_decimal,
    split_fields,
    split_first,
)

__all__ = [
    "SPACE_OR_TAB",
    "TAB",
    "as_col",
    "base_name",
    "field_from_end",
    "is_digits",
    "is_plain_decimal",
    "split_fields",
    "split_first",
]
