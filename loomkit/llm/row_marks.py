"""Choosing rows of a stored table by their place, without moving any row.

A place is a file and the number of a row in it.  The chosen rows of a file are a
bitmap, one bit a row, and the table is filtered while it is scanned.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.operators import stage
from loomkit.operators.joins import DEFAULT_MAX_BROADCAST_BYTES, measure

FILE, ROW = "_file", "_row"


def with_places(rows: DataFrame) -> DataFrame:
    """``rows`` with the file and the number of each row in it (``_file, _row``).

    Rows must be as Parquet files hold them; filters and selections don't matter.
    A frame without files is written to the checkpoint folder first.  Where a join
    or ``explode`` made several rows of one, they share its place: stage those before.
    """
    place = [F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW)]
    try:
        return rows.select("*", *place)
    except AnalysisException:  # not a table of files
        return stage(rows, "placed_rows").select("*", *place)


def join_by_file(placed: DataFrame, table: DataFrame, keys: list[str],
                 max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Inner join of ``placed`` with ``table`` on ``_file`` and ``keys``, without moving the rows of ``placed``.

    ``table`` is broadcast.  Where it is larger than a broadcast may be, the files
    are read in groups, each with its own part of it, so that every file is still
    read once.
    """
    table = stage(table, "by_file")
    groups = max(1, math.ceil(measure(table).bytes / max_broadcast_bytes))
    if groups == 1:
        return placed.join(F.broadcast(table), [FILE, *keys])
    group = F.pmod(F.xxhash64(FILE), F.lit(groups))
    parts = [placed.where(group == i).join(F.broadcast(table.where(group == i)), [FILE, *keys]) for i in range(groups)]
    return reduce(DataFrame.union, parts)


def rows_at(placed: DataFrame, places: DataFrame, max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """The rows of ``placed`` (from ``with_places``) whose ``_file, _row`` are in ``places``, without these two columns.

    What is broadcast is one bit a row: 128 MiB cover a thousand million rows.
    """
    number = F.col(ROW) + 1
    bucket, bit = F.bitmap_bucket_number(number), F.bitmap_bit_position(number)
    marks = places.groupBy(FILE, bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    found = join_by_file(placed.withColumn("_bucket", bucket), marks, ["_bucket"], max_broadcast_bytes)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).drop(FILE, ROW, "_bucket", "_bits")
