"""Pairs of members that share a group, with hot groups split across tasks.

A group of *d* members yields *d(d-1)/2* pairs.  A plain self-join on the
group key builds all of a hot group's pairs inside one task; here every group
is cut into ``ceil(d / chunk)`` slices by a hash of the member, one side of the
self-join is spread over the slices and the other side is copied once per
slice, so a hot group's pairs are built by many tasks.  Small groups get one
slice and cost the same as the plain self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.operators.ordering import stage

DEFAULT_CHUNK = 2048
PAIRS_PER_TASK = 4_000_000


def pairs_within_group(df: DataFrame, group: str, member: str, chunk: int = DEFAULT_CHUNK,
                       is_set: bool = False, without: DataFrame | None = None,
                       pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Every unordered pair ``(a, b)`` of distinct members of a group, ``a < b``.

    ``df`` holds ``(group, member)`` rows and is treated as a set; pass
    ``is_set=True`` when it has no repeated rows, to skip deduplication.
    Returns ``a, b, <group>``: one row per pair and shared group.

    With ``without``, a table of ordered pairs ``a, b`` that the caller leaves out,
    every pair comes both ways, and one to leave out has a further row with a NULL
    group.  Grouping by ``a, part, b`` then needs no further shuffle.  The number of tasks follows the number of pairs, and a
    member with more than ``pairs_per_task`` of them has several parts.
    """
    edges = df.select(F.col(group).alias("_g"), F.col(member).alias("_m"))
    if not is_set:
        edges = edges.distinct()
    if without is not None:
        return _pairs_by_member(edges, without, chunk, pairs_per_task).withColumnRenamed("_g", group)
    degree = edges.groupBy("_g").agg(F.count(F.lit(1)).alias("_d"))
    slices = F.greatest(F.lit(1), F.ceil(F.col("_d") / F.lit(chunk)).cast("int"))
    tagged = edges.join(degree, "_g").withColumn("_s", slices)
    spread = tagged.select("_g", F.col("_m").alias("a"), F.pmod(F.xxhash64("_m"), F.col("_s")).cast("int").alias("_k"))
    copied = tagged.select("_g", F.col("_m").alias("b"), F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_k"))
    pairs = spread.join(copied, ["_g", "_k"]).where(F.col("a") < F.col("b"))
    return pairs.select("a", "b", F.col("_g").alias(group))


def _pairs_by_member(edges: DataFrame, without: DataFrame, chunk: int, pairs_per_task: int) -> DataFrame:
    """All ordered pairs ``a, part, b, _g``, and those of ``without`` with no ``_g``; one ``a, part`` is in one task.

    Members travel as lists, so a pair costs one list entry in the shuffle.
    """
    degree = edges.groupBy("_g").agg(F.count(F.lit(1)).alias("_d"))
    tagged = stage(edges.join(degree, "_g").withColumn("_s", F.ceil(F.col("_d") / F.lit(chunk)).cast("int")), "group_members")
    work = tagged.groupBy("_m").agg(F.sum("_d").alias("_w")).agg(F.sum("_w").alias("total"), F.max("_w").alias("most")).first()
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, (work["total"] or 0) // pairs_per_task + 1)
    parts = (work["most"] or 0) // pairs_per_task + 1

    def part(member: str):
        return F.pmod(F.xxhash64(member), F.lit(parts)).alias("part")

    piece = F.pmod(F.hash("_m"), F.col("_s"))
    lists = tagged.groupBy("_g", "_s", piece.alias("_p"), part("_m")).agg(F.collect_list("_m").alias("_members"))
    copied = lists.select("_g", "part", "_members", F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_k"))
    met = tagged.select("_g", F.col("_m").alias("a"), piece.alias("_k")).join(copied, ["_g", "_k"])
    marks = without.select("a", part("b"), F.array("b"), F.lit(None).cast(edges.schema["_g"].dataType))
    sent = met.select("a", "part", "_members", "_g").union(marks).repartition(tasks, "a", "part")
    return sent.select("a", "part", F.explode("_members").alias("b"), "_g").where("a <> b")
