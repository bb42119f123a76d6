"""Micro-batch publishers for ``foreachBatch``.

Every micro-batch writes into fresh ``batch-<id>-<tag>`` folders that Spark's
committer marks with ``_SUCCESS`` (or appends to a table through the
committer), and builds only from what was committed *before* its batch id.
A batch replayed after a failure therefore writes the same rows again, and
readers take one committed folder per batch id, so they never see half a
batch nor count one twice.  Nothing is deleted or overwritten.

``FoldedLog`` keeps per-batch deltas plus periodic compactions, folded on read
(running sums, a merged cell log).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.sinks import batch_generation, committed_batches


class FoldedLog:
    """Publish a table as a committed base plus per-batch deltas, folded on read.

    Each micro-batch writes only its own rows (``prepare(batch)``) as a delta
    folder, so the work per batch follows the batch, not the table.  Every
    ``compact_every`` batches the deltas are folded into the base
    (``fold(rows)`` turns any union of base and delta rows into the table,
    for example by summing per key), which bounds what a reader folds.  A
    batch replayed after a failure writes the same delta again; readers take
    one folder per batch id, so nothing is counted twice.  ``side_outputs``
    maps a folder name to rows of the batch written as that batch's segment
    (for example, rejected lines).
    """

    def __init__(self, out_dir: str, prepare: Callable[[DataFrame], DataFrame], fold: Callable[[DataFrame], DataFrame],
                 base: str | None = None, compact_every: int = 10,
                 side_outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
        self.out_dir = out_dir.rstrip("/")
        self.prepare = prepare
        self.fold = fold
        self.base = base
        self.compact_every = max(1, compact_every)
        self.side_outputs = side_outputs or {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            for name, rows in self.side_outputs.items():
                rows(batch).write.parquet(batch_generation(f"{self.out_dir}/{name}", batch_id))
            self.prepare(batch).write.parquet(batch_generation(f"{self.out_dir}/deltas", batch_id))
        finally:
            batch.unpersist()
        if (batch_id + 1) % self.compact_every == 0:
            folded = read_folded(spark, self.out_dir, self.fold, self.base, upto=batch_id)
            folded.write.parquet(batch_generation(f"{self.out_dir}/compacted", batch_id))


def read_folded(spark, out_dir: str, fold: Callable[[DataFrame], DataFrame], base: str | None = None,
                upto: int | None = None) -> DataFrame:
    """The table of a ``FoldedLog``: the newest compaction (or ``base``) folded with later deltas."""
    out_dir = out_dir.rstrip("/")
    compactions = [(b, f) for b, f in committed_batches(spark, f"{out_dir}/compacted") if upto is None or b <= upto]
    start, root = (compactions[-1] if compactions else (-1, base))
    deltas = [f for b, f in committed_batches(spark, f"{out_dir}/deltas") if b > start and (upto is None or b <= upto)]
    parts = ([spark.read.parquet(root)] if root else []) + [spark.read.parquet(f) for f in deltas]
    if not parts:
        raise FileNotFoundError(f"nothing committed under {out_dir}")
    if not deltas:
        return parts[0]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return fold(rows)


def sum_by(key: list[str], measures: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A fold that sums ``measures`` per ``key``."""
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(*[F.sum(m).alias(m) for m in measures])
    return fold


def read_segments(spark, out_dir: str, before: int | None = None, schema=None) -> DataFrame | None:
    """All committed per-batch segments under ``out_dir`` (ids below ``before``), one folder per batch id.

    With ``schema`` given, segments without rows (and their partition folders) read as empty.
    """
    folders = [f for b, f in committed_batches(spark, out_dir) if before is None or b < before]
    if not folders:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*folders)
