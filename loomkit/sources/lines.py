"""Line and whole-file sources.

A *line table* has one row per line of a headerless text file:
``file_path STRING, line_no BIGINT, line STRING``.  It is read either from a
Parquet copy of the lines or straight from text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions import base_name, split_fields, split_first
from loomkit.operators.joins import lookup_join
from loomkit.operators.ordering import stage

LINE_COLUMNS = ("file_path", "line_no", "line")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A line table stored as Parquet, with the three line columns only."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def _decoded(uri):
    """A file's path from its URI form, in which Spark reports it."""
    return F.url_decode(F.regexp_replace(uri, "\\+", "%2B"))


def _decoded_file_path(root: str, uri="_metadata.file_path"):
    """The file's path relative to ``root``, decoded from the URI form."""
    decoded = _decoded(uri)
    prefix = root.rstrip("/") + "/"
    rel = F.when(F.instr(decoded, prefix) > 0, F.substring_index(decoded, prefix, -1)).otherwise(decoded)
    return rel


def read_text_files(spark: SparkSession, path: str, line_numbers: bool = True) -> DataFrame:
    """Read every text file under ``path`` into a line table.

    Lines end at LF, CRLF or CR.  ``file_path`` is relative to ``path``.  A line's
    number is its place in its block of the file plus the lines of the blocks
    before, so nothing is sorted and a single huge file is numbered by many tasks.
    The lines are staged for that, and paths are decoded once per block; pass ``line_numbers=False`` to skip it and get
    ``line_no`` as NULL.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_uri"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    if not line_numbers:
        return raw.select(_decoded_file_path(path, "_uri").alias("file_path"), F.lit(None).cast("bigint").alias("line_no"), "line")
    held = stage(raw, "text_lines")
    blocks = held.groupBy("_uri", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_uri").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1
    shifts = stage(blocks.select("_uri", "_block", _decoded_file_path(path, "_uri").alias("file_path"), before.alias("_shift")), "text_blocks")
    numbered = lookup_join(held, shifts, ["_uri", "_block"], how="inner")
    return numbered.select("file_path", (F.col("_pos") + F.col("_shift")).alias("line_no"), "line")


def pick_fields(lines: DataFrame, fields: dict[str, tuple[int, str]], sep: str = "\t",
                permissive: bool = False, keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Typed columns picked by position from ragged delimited lines.

    ``fields`` maps a column name to ``(position, type)``: positions count from
    1 at the start or from -1 at the end of the line's fields (trailing empty
    fields dropped), so lines of different lengths parse alike.  A missing
    field is NULL.  A value that does not cast fails the job, as a mapper
    would; with ``permissive=True`` it becomes NULL instead.
    """
    f = lines.select(*keep, split_fields("line", sep).alias("_f"))
    cols = []
    for name, (pos, dtype) in fields.items():
        if pos == 0:
            raise ValueError("positions start at 1 or -1")
        raw = F.get("_f", pos - 1) if pos > 0 else F.get("_f", F.size("_f") + pos)
        cols.append((raw.try_cast(dtype) if permissive else raw.cast(dtype)).alias(name))
    return f.select(*keep, *cols)


def read_delimited(spark: SparkSession, path: str, fields: dict[str, tuple[int, str]], sep: str = "\t",
                   permissive: bool = False) -> DataFrame:
    """Headerless delimited text files as typed columns (see ``pick_fields``)."""
    return pick_fields(read_text_files(spark, path), fields, sep, permissive)


def key_value(lines: DataFrame, sep: str = "\t", keep: tuple[str, ...] = ()) -> DataFrame:
    """``key, value`` split at the first separator; a line without it is all key, with ``''``."""
    key, value = split_first("line", sep)
    return lines.select(*keep, key.alias("key"), value.alias("value"))


def _empty_files(found: DataFrame) -> DataFrame:
    """The files that Spark listed for ``found`` but gives no row for: ``path, length, content``.

    The names come from Spark's own listing in one call, and the others are taken off by a join.
    """
    plain = F.regexp_replace(_decoded("uri"), "^file:///", "file:/")
    listed = found.sparkSession.createDataFrame([(uri,) for uri in found.inputFiles()], "uri string").select(plain.alias("path"))
    empty = listed.join(found.select("path"), "path", "left_anti")
    return empty.select("path", F.lit(0).cast("bigint").alias("length"), F.lit(b"").alias("content"))


def read_whole_files(spark: SparkSession, path: str, keep_empty: bool = True) -> DataFrame:
    """One row per file with all its bytes; a file is never split.

    Columns: ``file_path`` (relative to ``path``), ``file_name`` (base name),
    ``length`` and ``content``.  Spark's ``binaryFile`` source skips
    zero-length files; with ``keep_empty`` they are added back from its listing
    of the folder, so only file names pass through the driver.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    df = found.select("path", F.col("length").cast("bigint").alias("length"), "content")
    if keep_empty:
        df = df.unionByName(_empty_files(found))
    root = path.rstrip("/") + "/"
    # binaryFile's path column is the plain path (unlike _metadata.file_path, it is not URL-encoded).
    raw = F.col("path")
    rel = F.when(F.instr(raw, root) > 0, F.substring_index(raw, root, -1)).otherwise(raw)
    return df.select(rel.alias("file_path"), base_name(rel).alias("file_name"), "length", "content")
