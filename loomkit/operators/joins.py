"""Lookup joins with a checked broadcast.

A dimension is broadcast only after its exact size has been measured and
found under the limit; beyond it the join falls back to a shuffle join that
adaptive execution can still split when a key is hot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw payload bytes; the hashed broadcast relation takes about twice that on the driver and every executor.
DEFAULT_MAX_BROADCAST_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class SizeEstimate:
    rows: int
    bytes: int


def measure(df: DataFrame) -> SizeEstimate:
    """Exact row count and payload bytes of a DataFrame, in one aggregation pass.

    Strings and binaries count their bytes, other values a fixed width; the
    per-row overhead of a broadcast hash table is added on top.
    """
    widths = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            widths.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(field.dataType, T.BinaryType):
            widths.append(F.coalesce(F.length(c), F.lit(0)))
        else:
            widths.append(F.lit(8))
    row_bytes = sum(widths[1:], widths[0]) if widths else F.lit(0)
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes.cast("bigint")).alias("b")).collect()[0]
    rows = int(r["n"] or 0)
    return SizeEstimate(rows=rows, bytes=int(r["b"] or 0) + 32 * rows)


def lookup_join(fact: DataFrame, dim: DataFrame, on, how: str = "left", broadcast: str = "auto",
                max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
                max_broadcast_rows: int | None = None) -> DataFrame:
    """Join facts to a dimension; the fact side is never shuffled when the dimension is small.

    ``broadcast``: ``'auto'`` measures the dimension and broadcasts it only
    under ``max_broadcast_bytes`` (and ``max_broadcast_rows`` when given);
    ``'never'`` plans a shuffle join; ``'bounded'`` broadcasts without
    measuring, for a dimension whose size the caller has proven small.  A
    shuffle join may still become a broadcast at run time when adaptive
    execution measures the shuffled dimension under its threshold.
    """
    if broadcast == "bounded":
        return fact.join(F.broadcast(dim), on, how)
    if broadcast == "auto":
        size = measure(dim)
        fits = size.bytes <= max_broadcast_bytes and (max_broadcast_rows is None or size.rows <= max_broadcast_rows)
        if fits:
            return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
