"""Hierarchical name tree from its mutation log.

The log holds successful mutations ``path, ts, seq, op, data`` with ``op`` in
``create``, ``set``, ``delete``; rows sharing a ``seq`` are replayed copies.
Mutations apply per path in ``(ts, seq)`` order.  The jobs answer what change
notifications would have reported: value changes, child-list changes, the
lives of nodes and the tree at the end of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.operators import with_running_sums
from loomkit.session import apply_recommended_conf
from loomkit.sources import read_table

CREATE, SET, DELETE = "create", "set", "delete"
# Width of the time slices that bound the child-list interval join.
SLICE_SECONDS = 3600


def mutations(log: DataFrame) -> DataFrame:
    """One row per mutation (replayed copies dropped), ``ts`` as a timestamp."""
    return log.select("path", F.col("ts").cast("timestamp").alias("ts"), "seq", "op", "data").dropDuplicates(["seq"])


def parent_of(path) -> Column:
    path = F.col(path) if isinstance(path, str) else path
    head = F.regexp_extract(path, "^(.*)/[^/]*$", 1)
    return F.when(head == "", F.lit("/")).otherwise(head)


def ordered(muts: DataFrame, per_key: bool = False) -> DataFrame:
    """Mutations with ``_pos`` (place in ``(path, ts, seq)`` order) and ``_life``
    (running count of creates, which numbers each node's lives).

    By default one global ordered scan, so a path with a huge history is
    spread over many tasks like any other range of the order.  ``per_key=True``
    numbers within each path by a window instead: cheaper when every path's
    history is known to be small, as when a stream recomputes a few paths.
    """
    one_if_create = F.when(F.col("op") == CREATE, 1).otherwise(0)
    if per_key:
        w = Window.partitionBy("path").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
        return muts.withColumn("_pos", F.count(F.lit(1)).over(w)).withColumn("_life", F.sum(one_if_create).over(w))
    return with_running_sums(muts, [F.asc("path"), F.asc("ts"), F.asc("seq")], {"_pos": F.lit(1), "_life": one_if_create})


def value_changes(muts: DataFrame, placed: DataFrame | None = None) -> DataFrame:
    """One row per set or delete: ``seq, path, ts, op, old_data, new_data``.

    ``old_data`` comes from the mutation just before in the same path, found
    by an equi-join on ``(path, place - 1)``; the place is unique, so the join
    spreads a hot path evenly.
    """
    placed = ordered(muts) if placed is None else placed
    prev = placed.select("path", (F.col("_pos") + 1).alias("_pos"), F.col("data").alias("old_data"))
    changes = placed.where(F.col("op").isin(SET, DELETE)).join(prev, ["path", "_pos"], "left")
    return changes.select(
        "seq", "path", "ts", "op", "old_data",
        F.when(F.col("op") == SET, F.col("data")).alias("new_data"),
    )


def first_per_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per key, the row with the smallest ``(ts, seq)`` (a partial aggregate)."""
    first = F.min(F.struct("ts", "seq", *[c for c in cols if c not in ("ts", "seq")]))
    return df.groupBy(key).agg(first.alias("_f")).select(key, *[F.col(f"_f.{c}").alias(c) for c in cols])


def lives(muts: DataFrame, placed: DataFrame | None = None) -> DataFrame:
    """Every life of every node, with what the snapshot and child lists need.

    Columns: ``path, created_seq, created_ts, deleted_ts, deleted_seq, sets,
    data, modified_ts``.  A life runs from a create to the next delete of the
    same path; ``data`` and ``modified_ts`` are those of its last create or set.
    Lives are groups of the global ordered scan, aggregated with map-side
    partial aggregation, so one long life costs no more than many short ones.
    """
    numbered = ordered(muts) if placed is None else placed
    is_create, is_delete = F.col("op") == CREATE, F.col("op") == DELETE
    live_row = F.when(~is_delete, F.struct("ts", "seq", "data"))
    agg = numbered.groupBy("path", "_life").agg(
        F.min(F.when(is_create, F.struct("ts", "seq"))).alias("_c"),
        F.min(F.when(is_delete, F.struct("ts", "seq"))).alias("_d"),
        F.count(F.when(F.col("op") == SET, 1)).alias("sets"),
        F.max(live_row).alias("_last"),
    )
    return agg.where(F.col("_c").isNotNull()).select(
        "path",
        F.col("_c.seq").alias("created_seq"), F.col("_c.ts").alias("created_ts"),
        F.col("_d.ts").alias("deleted_ts"), F.col("_d.seq").alias("deleted_seq"),
        "sets", F.col("_last.data").alias("data"), F.col("_last.ts").alias("modified_ts"),
    )


def snapshot(life: DataFrame) -> DataFrame:
    """Live nodes after the whole log: lives without a delete."""
    return life.where(F.col("deleted_ts").isNull()).select(
        "path", "data", "created_ts", "modified_ts", F.col("sets").alias("version")
    )


def _slice(ts) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(SLICE_SECONDS * 1_000_000)).cast("bigint")


def child_list_changes(muts: DataFrame, life: DataFrame) -> DataFrame:
    """After every create or delete, the parent's sorted live children.

    A child is live right after an event when its life began at or before the
    event and ends after it, in ``(ts, seq)`` order.  Events and lives meet in
    an equi-join on ``(parent, time slice)``: each life is copied to the slices
    it spans, so a parent with many events is split by time across tasks
    instead of pairing every event with every life of the parent.
    """
    events = muts.where(F.col("op").isin(CREATE, DELETE)).select(
        "seq", parent_of("path").alias("parent"), "ts", "op"
    ).withColumn("_s", _slice("ts"))
    log_end = muts.agg(F.max("ts").alias("m"))
    end_ts = F.coalesce(F.col("deleted_ts"), log_end.scalar())
    spans = life.select(
        parent_of("path").alias("parent"),
        F.substring_index("path", "/", -1).alias("name"),
        "created_ts", "created_seq", "deleted_ts", "deleted_seq",
        F.explode(F.sequence(_slice("created_ts"), _slice(end_ts))).alias("_s"),
    )
    e, s = events.alias("e"), spans.alias("s")
    began = (F.col("s.created_ts") < F.col("e.ts")) | (
        (F.col("s.created_ts") == F.col("e.ts")) & (F.col("s.created_seq") <= F.col("e.seq"))
    )
    not_ended = F.col("s.deleted_ts").isNull() | (F.col("e.ts") < F.col("s.deleted_ts")) | (
        (F.col("e.ts") == F.col("s.deleted_ts")) & (F.col("e.seq") < F.col("s.deleted_seq"))
    )
    cond = (F.col("e.parent") == F.col("s.parent")) & (F.col("e._s") == F.col("s._s")) & began & not_ended
    joined = e.join(s, cond, "left")
    return joined.groupBy("e.seq", "e.parent", "e.ts", "e.op").agg(
        F.sort_array(F.collect_list("s.name")).alias("children")
    ).select("seq", "parent", "ts", "op", "children")


# ---------------------------------------------------------------------------
# Queries over a folder of tables.

def _muts(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    return mutations(read_table(spark, folder, "node_log"))


def node_value_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every set or delete of a node with its old and new data."""
    return value_changes(_muts(spark, folder))


def first_node_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per node, its first change or removal."""
    return first_per_key(value_changes(_muts(spark, folder)), "path", ["seq", "ts", "op", "old_data", "new_data"])


def node_child_list_changes(spark: SparkSession, folder: str) -> DataFrame:
    """After every create or delete, the parent's sorted live children."""
    muts = _muts(spark, folder)
    return child_list_changes(muts, lives(muts))


def first_children_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per parent, its first child-list change."""
    muts = _muts(spark, folder)
    return first_per_key(child_list_changes(muts, lives(muts)), "parent", ["seq", "ts", "op", "children"])


def node_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every live node after the whole log, with its data and version."""
    return snapshot(lives(_muts(spark, folder)))


def node_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Every life of every node, with its end and number of changes."""
    return lives(_muts(spark, folder)).select("created_seq", "path", "created_ts", "deleted_ts", "sets")


# ---------------------------------------------------------------------------
# The same results in SQL, by brute force over the log, as an independent check.

_MUTS = "(SELECT DISTINCT * FROM node_log)"

NODE_VALUE_WATCH_SQL = f"""
SELECT seq, path, ts, op, old_data, new_data FROM (
  SELECT *, lag(data) OVER (PARTITION BY path ORDER BY ts, seq) AS old_data,
         CASE WHEN op = 'set' THEN data END AS new_data FROM {_MUTS})
WHERE op IN ('set', 'delete')"""

FIRST_NODE_CHANGE_SQL = f"""
SELECT path, seq, ts, op, old_data, new_data FROM ({NODE_VALUE_WATCH_SQL})
QUALIFY row_number() OVER (PARTITION BY path ORDER BY ts, seq) = 1"""

_PARENT = "CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/' ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END"

NODE_CHILDREN_WATCH_SQL = f"""
WITH k AS (SELECT seq, path, ts, op, {_PARENT} AS parent, regexp_extract(path, '[^/]*$') AS name
           FROM {_MUTS} WHERE op IN ('create', 'delete')),
last_state AS (
  SELECT e.seq, c.name, c.op FROM k e JOIN k c ON c.parent = e.parent
    AND (c.ts < e.ts OR (c.ts = e.ts AND c.seq <= e.seq))
  QUALIFY row_number() OVER (PARTITION BY e.seq, c.path ORDER BY c.ts DESC, c.seq DESC) = 1)
SELECT e.seq, e.parent, e.ts, e.op,
       coalesce(list(l.name ORDER BY l.name) FILTER (WHERE l.op = 'create'), []::VARCHAR[]) AS children
FROM k e LEFT JOIN last_state l ON l.seq = e.seq
GROUP BY e.seq, e.parent, e.ts, e.op"""

FIRST_CHILDREN_CHANGE_SQL = f"""
SELECT parent, seq, ts, op, children FROM ({NODE_CHILDREN_WATCH_SQL})
QUALIFY row_number() OVER (PARTITION BY parent ORDER BY ts, seq) = 1"""

_LIVES_SQL = f"""
WITH m AS (SELECT *, sum(CASE WHEN op = 'create' THEN 1 ELSE 0 END)
                      OVER (PARTITION BY path ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS life FROM {_MUTS})
SELECT path,
       arg_min(seq, ts) FILTER (WHERE op = 'create') AS created_seq,
       min(ts) FILTER (WHERE op = 'create') AS created_ts,
       min(ts) FILTER (WHERE op = 'delete') AS deleted_ts,
       count(*) FILTER (WHERE op = 'set') AS sets,
       arg_max(data, (epoch_us(ts), seq)) FILTER (WHERE op <> 'delete') AS data,
       max(ts) FILTER (WHERE op <> 'delete') AS modified_ts
FROM m WHERE life > 0 GROUP BY path, life"""

NODE_LIFETIMES_SQL = f"SELECT created_seq, path, created_ts, deleted_ts, sets FROM ({_LIVES_SQL})"

NODE_SNAPSHOT_SQL = f"""
SELECT path, data, created_ts, modified_ts, sets AS version FROM ({_LIVES_SQL}) WHERE deleted_ts IS NULL"""
