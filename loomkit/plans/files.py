"""Whole-file jobs: manifest, byte slices and packing small files into containers.

Input rows are whole files, ``file_path, content``; bytes are never decoded.
"""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions import base_name
from loomkit.operators import stage, with_seq_no
from loomkit.session import apply_recommended_conf, scratch_path
from loomkit.sinks import mark_complete, new_generation
from loomkit.sources import read_table


def manifest(files: DataFrame) -> DataFrame:
    """Per file: path, base name, byte count and lowercase hex MD5."""
    return files.select(
        "file_path",
        base_name("file_path").alias("file_name"),
        F.length("content").cast("bigint").alias("length"),
        F.md5("content").alias("md5"),
    )


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files whose exact bytes occur more than once: ``file_path, md5, length, copies``.

    Copies are counted per ``(md5, length)`` by an aggregate and joined back,
    so a content shared by very many files (all empty files, say) is never
    gathered into one row or one task.
    """
    m = manifest(files).select("file_path", "md5", "length")
    counts = m.groupBy("md5", "length").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return m.join(counts, ["md5", "length"]).select("file_path", "md5", "length", "copies")


def slices(files: DataFrame, offset: int, length: int) -> DataFrame:
    """The bytes at positions ``offset .. offset + length - 1`` of every file (0-based).

    A slice stops at the end of its file and is empty for files of at most
    ``offset`` bytes; it is never padded.
    """
    return files.select("file_path", F.substring("content", offset + 1, length).alias("slice"))


def _local_or_uri(path: str) -> str:
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    return path


def _slice_writer(out_dir: str):
    def run(batches):
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(out_dir) if "://" in out_dir else (pafs.LocalFileSystem(), out_dir)
        for pdf in batches:
            for rel, data in zip(pdf["file_path"], pdf["slice"]):
                target = f"{root.rstrip('/')}/{rel}"
                parent = target.rsplit("/", 1)[0]
                filesystem.create_dir(parent, recursive=True)
                tmp = f"{parent}/.{os.path.basename(target)}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(bytes(data))
                filesystem.move(tmp, target)
            yield pd.DataFrame({"file_path": pdf["file_path"], "written": True})

    return run


def write_slices(sliced: DataFrame, out_dir: str) -> str:
    """Write each slice as its own file, at the source's relative path under a new generation.

    Each task writes its files through Arrow's file system layer (a temporary
    name, then a rename), so a retried task rewrites the same bytes.
    """
    gen = _local_or_uri(new_generation(out_dir))
    done = sliced.select("file_path", "slice").mapInPandas(_slice_writer(gen), "file_path string, written boolean")
    stage(done, "slices_written")
    mark_complete(sliced.sparkSession, gen)
    return gen


def pack(files: DataFrame, out_dir: str) -> str:
    """Pack files into one container: a folder of ``(file_name, content)`` records in name order.

    Its parts hold consecutive ranges of names, each sorted, so reading them in
    their order gives the global one; Spark chooses how many there are.
    """
    records = files.select(base_name("file_path").alias("file_name"), "content", F.md5("content").alias("_md5"))
    gen = new_generation(out_dir)
    ordered = records.repartitionByRange("file_name", "_md5").sortWithinPartitions("file_name", "_md5")
    ordered.select("file_name", "content").write.parquet(gen)
    return gen


def unpack(spark: SparkSession, container: str) -> DataFrame:
    """Read packed records back: ``file_name, content``."""
    return spark.read.parquet(container).select("file_name", "content")


def packed_listing(records: DataFrame) -> DataFrame:
    """Per record: its place by name then MD5, name, byte count and MD5."""
    listed = records.select("file_name", F.length("content").cast("bigint").alias("length"), F.md5("content").alias("md5"))
    numbered = with_seq_no(listed, [F.asc("file_name"), F.asc("md5")])
    return numbered.select("seq_no", "file_name", "length", "md5")


# ---------------------------------------------------------------------------
# Queries over a folder of tables.

def _files(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    return read_table(spark, folder, "small_files").select("file_path", "content")


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: path, base name, byte count and MD5."""
    return manifest(_files(spark, folder))


def duplicate_small_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose exact bytes occur more than once, with the copy count."""
    return duplicate_files(_files(spark, folder))


def slice_files(spark: SparkSession, folder: str, offset: int = 1000, length: int = 3000,
                out_dir: str | None = None) -> DataFrame:
    """The same byte window of every file, written one file per source."""
    sliced = stage(slices(_files(spark, folder), offset, length), "slices")
    write_slices(sliced, out_dir or scratch_path(spark, "slices"))
    return sliced.select(
        "file_path", F.length("slice").cast("bigint").alias("slice_length"), F.md5("slice").alias("md5")
    )


def small_files_pack_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Small files packed into name-ordered containers, read back with place, size and MD5."""
    container = pack(_files(spark, folder), out_dir or scratch_path(spark, "packed"))
    return packed_listing(unpack(spark, container))


# ---------------------------------------------------------------------------
# The same results in SQL, as an independent check.

FILE_MANIFEST_SQL = """
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name, CAST(octet_length(content) AS BIGINT) AS length,
       md5(content) AS md5
FROM small_files"""

SLICE_FILES_SQL = """
SELECT file_path, CAST(octet_length(s) AS BIGINT) AS slice_length, md5(s) AS md5
FROM (SELECT file_path, unhex(substr(hex(content), 2001, 6000)) AS s FROM small_files)"""

SMALL_FILES_PACK_SQL = """
SELECT row_number() OVER (ORDER BY file_name, md5) AS seq_no, file_name, length, md5 FROM (
  SELECT regexp_extract(file_path, '[^/]*$') AS file_name, CAST(octet_length(content) AS BIGINT) AS length,
         md5(content) AS md5 FROM small_files)"""

DUPLICATE_SMALL_FILES_SQL = """
SELECT file_path, md5, length, copies FROM (
  SELECT file_path, md5(content) AS md5, CAST(octet_length(content) AS BIGINT) AS length,
         count(*) OVER (PARTITION BY md5(content), octet_length(content)) AS copies FROM small_files)
WHERE copies >= 2"""
