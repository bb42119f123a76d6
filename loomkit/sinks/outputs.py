"""Output folders and text writers.

A job's output folder holds *generations*: every run writes a fresh
``gen-<millis>-<id>`` sub-folder, and Spark's committer marks it complete with
``_SUCCESS``.  Readers take the newest complete generation, so a rerun replaces
what readers see without deleting anything and a half-written run is never
read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GEN_PREFIX = "gen-"


def new_generation(out_dir: str) -> str:
    """A fresh generation folder under ``out_dir`` (not created yet)."""
    return f"{out_dir.rstrip('/')}/{GEN_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the ``_SUCCESS`` marker for a folder filled outside Spark's committer."""
    fs, _, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_SUCCESS"), True).close()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def latest_generation(spark: SparkSession, out_dir: str) -> str:
    """The newest complete generation of an output folder."""
    for name in reversed(list_dir(spark, out_dir)):
        if name.startswith(GEN_PREFIX):
            candidate = f"{out_dir.rstrip('/')}/{name}"
            if path_exists(spark, f"{candidate}/_SUCCESS"):
                return candidate
    raise FileNotFoundError(f"no complete generation under {out_dir}")


def write_report(report: DataFrame, out_dir: str) -> DataFrame:
    """Write a report as the newest generation of ``out_dir`` and read it back."""
    gen = new_generation(out_dir)
    report.write.parquet(gen)
    return report.sparkSession.read.parquet(gen)


def delimited_line(cols: list, sep: str = "\t", null: str = "null") -> Column:
    """One text line from columns: values joined by ``sep``, NULL printed as ``null``.

    Arrays are joined with commas, so a list prints as ``a,b,c``.
    """
    parts = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(c.cast("string"), F.lit(null)))
    return F.concat_ws(sep, *parts)


def write_delimited(df: DataFrame, path: str, cols: list, sep: str = "\t", null: str = "null",
                    line_sep: str = "\n", partition_by: list | None = None) -> None:
    """Write headerless, unquoted delimited lines that a later job can read back."""
    keep = list(partition_by or [])
    out = df.select(delimited_line(cols, sep, null).alias("value"), *keep)
    writer = out.write.mode("errorifexists").option("lineSep", line_sep)
    if keep:
        writer = writer.partitionBy(*keep)
    writer.text(path)


def join_list(arr, sep: str = ",") -> Column:
    """An array of strings as one delimited string."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.array_join(arr, sep)


BATCH_PREFIX = "batch-"


def batch_generation(out_dir: str, batch_id: int) -> str:
    """A fresh folder for one micro-batch's output; a replayed batch gets another folder."""
    return f"{out_dir.rstrip('/')}/{BATCH_PREFIX}{batch_id:015d}-{uuid.uuid4().hex[:8]}"


def committed_batches(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    """``(batch_id, folder)`` of every committed batch output, one folder per batch id, ascending."""
    found: dict[int, str] = {}
    for name in list_dir(spark, out_dir):
        if not name.startswith(BATCH_PREFIX):
            continue
        folder = f"{out_dir.rstrip('/')}/{name}"
        batch_id = int(name[len(BATCH_PREFIX):].split("-", 1)[0])
        if batch_id not in found and path_exists(spark, f"{folder}/_SUCCESS"):
            found[batch_id] = folder
    return sorted(found.items())


def latest_batch(spark: SparkSession, out_dir: str, before: int | None = None) -> str | None:
    """The folder of the newest committed batch (with an id below ``before`` when given)."""
    done = [(b, f) for b, f in committed_batches(spark, out_dir) if before is None or b < before]
    return done[-1][1] if done else None
