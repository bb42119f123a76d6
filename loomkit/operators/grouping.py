"""Per-group maxima and last-row-wins deduplication.

Both are aggregations first, so a hot group is combined on the map side
before any shuffle, instead of being sorted whole inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.operators.joins import lookup_join


def rows_at_group_max(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals the greatest ``value`` of its group (ties all kept).

    The maxima come from a partial/final hash aggregate; the join back to the
    rows is an equi-join on the group key and the value, which adaptive
    execution splits when one group is hot.
    """
    maxima = df.groupBy(*group).agg(F.max(value).alias("_max"))
    cond = [df[g] == maxima[g] for g in group] + [df[value] == maxima["_max"]]
    return lookup_join(df, maxima, cond, how="left_semi", broadcast="never")


def last_per_key(df: DataFrame, key: list[str], order_by: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the payload of the row that is last in ``order_by`` order."""
    last = F.max_by(F.struct(*payload), F.struct(*order_by))
    return df.groupBy(*key).agg(last.alias("_last")).select(*key, *[F.col(f"_last.{p}").alias(p) for p in payload])


def keep_where(df: DataFrame, cond, cols: list) -> DataFrame:
    """Rows where ``cond`` holds, projected to ``cols``; columns that nobody reads later are never parsed."""
    return df.where(cond).select(*cols)
