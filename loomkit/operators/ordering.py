"""Global order with gap-free positions, and ranked top-k reports.

``with_seq_no`` numbers the rows of a global sort 1..n without pulling the data
into one partition: the sort is range-partitioned, every row carries its
partition index and its place inside the partition, and a per-partition offset
(one row per partition, so its size is bounded by the partition count) is
broadcast back.  The sorted rows are staged once in the shared checkpoint
folder so that both passes see the same partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import scratch_path

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def stage(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and read it back.

    Cuts lineage, so that a lost executor or a second action never recomputes
    (and never re-samples) what came before.  ``options`` are those of Parquet files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)


def with_seq_no(df: DataFrame, order_by: list, name: str = "seq_no") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the global order ``order_by``."""
    cols = df.columns
    ordered = stage(df.orderBy(*order_by).withColumn("_rid", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select((F.col("_offset") + local + 1).alias(name), *cols)


def with_running_sums(df: DataFrame, order_by: list, values: dict[str, object]) -> DataFrame:
    """Add running sums over the global order ``order_by``: ``{name: value column}``.

    Each sum includes the current row.  The sorted rows are staged with their
    range partition and place; each partition's rows are summed in order
    inside one task (range partitions are balanced, so a hot key is spread
    over many of them), and per-partition totals (one row per partition) are
    broadcast back as offsets.  With ``F.lit(1)`` as the value this is a
    gap-free position, and a running count of markers numbers groups of
    consecutive rows, such as the lives of a node or the sessions of a member.
    """
    cols = df.columns
    exprs = [(F.col(c) if isinstance(c, str) else c).cast("bigint") for c in values.values()]
    tmp = [f"_v{i}" for i in range(len(exprs))]
    with_vals = df.select(*cols, *[e.alias(t) for e, t in zip(exprs, tmp)])
    ordered = stage(with_vals.orderBy(*order_by).withColumn("_rid", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("_part", F.shiftright(F.col("_rid"), _LOCAL_BITS))
    in_part = Window.partitionBy("_part").orderBy("_rid").rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.select(*cols, "_part", *[F.sum(t).over(in_part).alias(f"{t}_l") for t in tmp])
    totals = ordered.groupBy("_part").agg(*[F.sum(t).alias(f"{t}_t") for t in tmp])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"{t}_t").over(before), F.lit(0)).alias(f"{t}_o") for t in tmp])
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.select(*cols, *[(F.col(f"{t}_o") + F.col(f"{t}_l")).alias(name) for t, name in zip(tmp, values)])


def top_n_ranked(df: DataFrame, order_by: list, n: int, name: str = "rank_no") -> DataFrame:
    """The first ``n`` rows of a global order, with their 1-based place.

    Spark plans ``orderBy().limit()`` as a distributed top-k, so only ``n`` rows
    per partition travel; numbering the final ``n`` rows is done on those alone.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
