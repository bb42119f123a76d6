"""Versioned wide-column table kept as a cell log.

The log has one row per mutation: ``row_key, family, qualifier, ts, seq, op,
value``.  ``op`` is ``put`` or ``delete``; a delete is a row tombstone that
hides every put of its row with ``ts`` at or before its own.  A cell is
``(row_key, family, qualifier)``; its versions are its puts, one per ``ts``,
the greatest ``seq`` winning when puts share a cell and ``ts``.  Rows sharing
a ``seq`` are replayed copies of one mutation.

Operators return new DataFrames; jobs write them to a new location and never
over their input, since plain Parquet has no transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.operators import lookup_join
from loomkit.session import apply_recommended_conf, scratch_path
from loomkit.sinks import new_generation
from loomkit.sources import read_table

CELL = ["row_key", "family", "qualifier"]
LOG_COLUMNS = ["seq", "row_key", "family", "qualifier", "ts", "op", "value"]
PUT, DELETE = "put", "delete"


def _puts(log: DataFrame) -> DataFrame:
    return log.where(F.col("op") == PUT)


def _deletes(log: DataFrame) -> DataFrame:
    return log.where(F.col("op") == DELETE)


def snapshot(log: DataFrame, with_seq: bool = False) -> DataFrame:
    """The newest visible version of every cell: ``row_key, family, qualifier, ts, value`` (and its ``seq``).

    The newest version of a cell is visible exactly when its ``ts`` is after
    the row's latest tombstone, and then no older version matters; so one
    aggregation per cell (partial on the map side, whatever the row's size)
    and one per row of tombstones are joined, instead of joining every
    version against every tombstone.
    """
    newest = _puts(log).groupBy(*CELL).agg(
        F.max_by(F.struct("ts", "value", "seq"), F.struct("ts", "seq")).alias("_v")
    )
    tombstones = _deletes(log).groupBy("row_key").agg(F.max("ts").alias("_hidden_to"))
    joined = newest.join(tombstones, "row_key", "left")
    visible = joined.where(F.col("_hidden_to").isNull() | (F.col("_v.ts") > F.col("_hidden_to")))
    return visible.select(*CELL, "_v.ts", "_v.value", *(["_v.seq"] if with_seq else []))


def snapshot_as_of(log: DataFrame, as_of: int) -> DataFrame:
    """The snapshot counting only mutations with ``ts <= as_of`` (pushed to the scan)."""
    return snapshot(log.where(F.col("ts") <= F.lit(as_of)))


def changes(log: DataFrame, since: int, until: int) -> DataFrame:
    """Cells whose value differs between the snapshots as of two times.

    Returns ``row_key, family, qualifier, change, old_value, new_value`` with
    ``change`` one of ``added``, ``removed`` and ``changed``.  Both snapshots meet
    in one grouping, in which missing names are equal to each other.
    """
    value = F.struct("value")
    old = snapshot_as_of(log, since).select(*CELL, value.alias("old"), F.lit(None).cast("struct<value:string>").alias("new"))
    new = snapshot_as_of(log, until).select(*CELL, F.lit(None).cast("struct<value:string>").alias("old"), value.alias("new"))
    both = old.union(new).groupBy(*CELL).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old.value").eqNullSafe(F.col("new.value")), "changed"))
    found = both.select(*CELL, change.alias("change"), F.col("old.value").alias("old_value"),
                        F.col("new.value").alias("new_value"))
    return found.where(F.col("change").isNotNull())


def row_view(snap: DataFrame) -> DataFrame:
    """One row per row key: ``cell_map`` of ``'family:qualifier'`` to value.

    ``snap`` is a snapshot with ``seq``.  A missing family or qualifier prints as
    empty text (``':name'``).  Of cells that print alike the newest stands, then
    the one written last.
    """
    key = F.concat(F.coalesce("family", F.lit("")), F.lit(":"), F.coalesce("qualifier", F.lit("")))
    newest = F.max_by(F.struct("value"), F.struct("ts", "seq")).alias("cell")
    named = snap.groupBy("row_key", key.alias("name")).agg(newest)
    entry = F.struct(F.col("name").alias("k"), F.col("cell.value").alias("v"))
    return named.groupBy("row_key").agg(F.map_from_entries(F.collect_list(entry)).alias("cell_map"))


def get_rows(log: DataFrame, keys: DataFrame) -> DataFrame:
    """The snapshot cells of the requested row keys; unknown keys give nothing."""
    wanted = keys.select("row_key").distinct()
    return snapshot(lookup_join(log, wanted, "row_key", how="left_semi"))


def upsert(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge puts into the log: one row per ``seq``, superseded puts dropped.

    A put survives unless another put of the same cell and ``ts`` has a greater
    ``seq``.  The per-``(cell, ts)`` first row is a ``row_number() = 1`` filter,
    which Spark limits on the map side before the shuffle.
    """
    return resolve(log.select(*LOG_COLUMNS).unionByName(updates.select(*LOG_COLUMNS)))


def resolve(rows: DataFrame) -> DataFrame:
    """A cell log from any union of mutations: one row per ``seq``, superseded puts dropped."""
    w = Window.partitionBy(*CELL, "ts").orderBy(F.desc("seq"))
    puts = _puts(rows).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return puts.select(*LOG_COLUMNS).unionByName(_deletes(rows).dropDuplicates(["seq"]).select(*LOG_COLUMNS))


def delete_markers(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Tombstone rows for distinct ``(row_key, ts)`` requests, with fresh ``seq`` above the log's."""
    top = log.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("m"))
    distinct = requests.select("row_key", "ts").distinct()
    return distinct.select(
        (top.scalar() + F.monotonically_increasing_id() + 1).alias("seq"),
        "row_key",
        F.lit(None).cast("string").alias("family"),
        F.lit(None).cast("string").alias("qualifier"),
        "ts",
        F.lit(DELETE).alias("op"),
        F.lit(None).cast("string").alias("value"),
    )


def retain_versions(log: DataFrame, max_versions: int = 10) -> DataFrame:
    """Keep each cell's ``max_versions`` newest versions and every tombstone.

    ``dense_rank() <= n`` over the cell is limited on the map side before the
    shuffle, so a cell with a huge history sends only its newest versions; the
    winner per ``ts`` is then chosen inside the same partitioning.
    """
    by_ts = Window.partitionBy(*CELL).orderBy(F.desc("ts"))
    newest = _puts(log).withColumn("_r", F.dense_rank().over(by_ts)).where(F.col("_r") <= max_versions)
    by_seq = Window.partitionBy(*CELL, "ts").orderBy(F.desc("seq"))
    kept = newest.withColumn("_w", F.row_number().over(by_seq)).where(F.col("_w") == 1)
    return kept.select(*LOG_COLUMNS).unionByName(_deletes(log).dropDuplicates(["seq"]).select(*LOG_COLUMNS))


def version_counts(log: DataFrame) -> DataFrame:
    """Per cell: its versions (distinct ``ts`` of puts), how many a tombstone hides, and the newest ``ts``."""
    versions = _puts(log).select(*CELL, "ts").distinct()
    tombstones = _deletes(log).groupBy("row_key").agg(F.max("ts").alias("_hidden_to"))
    hidden = F.col("_hidden_to").isNotNull() & (F.col("ts") <= F.col("_hidden_to"))
    return versions.join(tombstones, "row_key", "left").groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(hidden, 1)).alias("hidden_versions"),
        F.max("ts").alias("newest_ts"),
    )


def write_log(log: DataFrame, out_dir: str) -> str:
    gen = new_generation(out_dir)
    log.select(*LOG_COLUMNS).write.parquet(gen)
    return gen


# ---------------------------------------------------------------------------
# Queries over a folder of tables.

SCAN_AS_OF_MS = 1772668800000  # 2026-03-05 00:00 UTC
CHANGES_SINCE_MS = 1772582400000  # 2026-03-04 00:00 UTC
CHANGES_UNTIL_MS = 1772841600000  # 2026-03-07 00:00 UTC


def _log(spark: SparkSession, folder: str, name: str = "cell_log") -> DataFrame:
    apply_recommended_conf(spark)
    return read_table(spark, folder, name)


def cells_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The current snapshot: the newest visible value of every cell."""
    return snapshot(_log(spark, folder))


def cells_scan_as_of(spark: SparkSession, folder: str, as_of: int = SCAN_AS_OF_MS) -> DataFrame:
    """The snapshot counting only mutations at or before ``as_of``."""
    return snapshot_as_of(_log(spark, folder), as_of)


def cell_changes_job(spark: SparkSession, folder: str, since: int = CHANGES_SINCE_MS,
                     until: int = CHANGES_UNTIL_MS) -> DataFrame:
    """What a copy of the table as of ``since`` must change to match it as of ``until``."""
    return changes(_log(spark, folder), since, until)


def cells_row_view(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot as one row per row key with a map of column to value."""
    return row_view(snapshot(_log(spark, folder), with_seq=True))


def cells_get(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot cells of the row keys named by the update batch."""
    return get_rows(_log(spark, folder), _log(spark, folder, "cell_updates"))


def cell_upsert_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The update batch merged into the cell log, written to a new location and read back."""
    gen = write_log(upsert(_log(spark, folder), _log(spark, folder, "cell_updates")), out_dir or scratch_path(spark, "cell_log"))
    return spark.read.parquet(gen).select(*LOG_COLUMNS)


def cells_delete_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The snapshot after adding the row-delete requests to a new copy of the log."""
    log = _log(spark, folder).select(*LOG_COLUMNS)
    markers = delete_markers(log, _log(spark, folder, "row_deletes"))
    gen = write_log(log.unionByName(markers), out_dir or scratch_path(spark, "cell_log"))
    return snapshot(spark.read.parquet(gen))


def cell_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell: versions, versions hidden by a tombstone and the newest ts."""
    return version_counts(_log(spark, folder))


def cells_retain_versions(spark: SparkSession, folder: str, max_versions: int = 10, out_dir: str | None = None) -> DataFrame:
    """The log trimmed to each cell's newest versions plus all tombstones, written anew."""
    gen = write_log(retain_versions(_log(spark, folder), max_versions), out_dir or scratch_path(spark, "cell_log"))
    return spark.read.parquet(gen).select(*LOG_COLUMNS)


# ---------------------------------------------------------------------------
# The same results in SQL, from the definitions, as an independent check.

def _scan_sql(source: str) -> str:
    return f"""
WITH m AS (SELECT DISTINCT * FROM ({source})),
v AS (SELECT * FROM m p WHERE op = 'put' AND NOT EXISTS (
        SELECT 1 FROM m d WHERE d.op = 'delete' AND d.row_key = p.row_key AND d.ts >= p.ts)
      QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY seq DESC) = 1)
SELECT row_key, family, qualifier, ts, value FROM v
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1"""


CELLS_SCAN_SQL = _scan_sql("SELECT * FROM cell_log")

CELLS_SCAN_AS_OF_SQL = _scan_sql(f"SELECT * FROM cell_log WHERE ts <= {SCAN_AS_OF_MS}")

CELL_CHANGES_SQL = f"""
WITH o AS ({_scan_sql(f"SELECT * FROM cell_log WHERE ts <= {CHANGES_SINCE_MS}")}),
n AS ({_scan_sql(f"SELECT * FROM cell_log WHERE ts <= {CHANGES_UNTIL_MS}")})
SELECT coalesce(o.row_key, n.row_key) AS row_key, coalesce(o.family, n.family) AS family,
       coalesce(o.qualifier, n.qualifier) AS qualifier,
       CASE WHEN o.row_key IS NULL THEN 'added' WHEN n.row_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.value AS old_value, n.value AS new_value
FROM o FULL JOIN n ON o.row_key = n.row_key AND o.family IS NOT DISTINCT FROM n.family
  AND o.qualifier IS NOT DISTINCT FROM n.qualifier
WHERE o.row_key IS NULL OR n.row_key IS NULL OR o.value IS DISTINCT FROM n.value"""

CELLS_ROW_VIEW_SQL = f"""
SELECT row_key, map_from_entries(list({{'k': coalesce(family, '') || ':' || coalesce(qualifier, ''), 'v': value}})) AS cell_map
FROM ({CELLS_SCAN_SQL}) GROUP BY row_key"""

CELLS_GET_SQL = f"""
SELECT * FROM ({CELLS_SCAN_SQL}) WHERE row_key IN (SELECT row_key FROM cell_updates)"""

CELL_UPSERT_SQL = """
WITH a AS (SELECT DISTINCT seq, row_key, family, qualifier, ts, op, value FROM (
  SELECT * FROM cell_log UNION ALL SELECT * FROM cell_updates))
SELECT * FROM a WHERE op = 'delete' OR NOT EXISTS (
  SELECT 1 FROM a b WHERE b.op = 'put' AND b.row_key = a.row_key AND b.family IS NOT DISTINCT FROM a.family
    AND b.qualifier IS NOT DISTINCT FROM a.qualifier AND b.ts = a.ts AND b.seq > a.seq)"""

CELLS_DELETE_SQL = _scan_sql("""
SELECT row_key, family, qualifier, ts, seq, op, value FROM cell_log
UNION ALL SELECT DISTINCT row_key, NULL, NULL, ts, -1, 'delete', NULL FROM row_deletes""")

CELLS_RETAIN_VERSIONS_SQL = """
WITH a AS (SELECT DISTINCT seq, row_key, family, qualifier, ts, op, value FROM cell_log),
v AS (SELECT * FROM a WHERE op = 'put'
      QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY seq DESC) = 1)
SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) <= 10
UNION ALL SELECT * FROM a WHERE op = 'delete'"""

CELL_VERSION_COUNTS_SQL = """
WITH v AS (SELECT DISTINCT row_key, family, qualifier, ts FROM cell_log WHERE op = 'put'),
d AS (SELECT row_key, max(ts) AS hidden_to FROM cell_log WHERE op = 'delete' GROUP BY row_key)
SELECT v.row_key, v.family, v.qualifier, count(*) AS versions,
       count(*) FILTER (WHERE d.hidden_to IS NOT NULL AND v.ts <= d.hidden_to) AS hidden_versions, max(v.ts) AS newest_ts
FROM v LEFT JOIN d USING (row_key) GROUP BY v.row_key, v.family, v.qualifier"""
