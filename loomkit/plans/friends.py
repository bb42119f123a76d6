"""Directed friend lists: edges, reverse lists, common friends and suggestions.

Lines read ``user:friend1,friend2,...``.  A line splits at its first ``:``; a
line without one is a user with no list.  Edges form a set: repeated entries
and a user's second line add nothing.  Ids compare as exact text in byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions import split_first
from loomkit.operators import (
    connected_components,
    lookup_join,
    pairs_within_group,
    stage,
    top_n_ranked,
    with_seq_no,
)
from loomkit.session import apply_recommended_conf, scratch_path
from loomkit.sinks import join_list, new_generation, write_delimited
from loomkit.sources import read_line_table


def friend_edges(lines: DataFrame) -> DataFrame:
    """Distinct directed edges ``src, dst``; self-edges are kept."""
    user, rest = split_first("line", ":")
    listed = lines.select(user.alias("src"), F.explode(F.split(rest, ",", -1)).alias("dst"))
    return listed.where(F.col("dst") != "").distinct()


def reverse_adjacency(edges: DataFrame) -> DataFrame:
    """Per listed user, the sorted users whose lists name them."""
    return edges.groupBy("dst").agg(F.sort_array(F.collect_list("src")).alias("sources"))


def shared_friend_pairs(edges: DataFrame, without: DataFrame | None = None) -> DataFrame:
    """One row ``a, b, dst`` per pair ``a < b`` of users that both list ``dst``; see ``pairs_within_group`` for ``without``."""
    return pairs_within_group(edges, group="dst", member="src", is_set=True, without=without)


def common_friends(edges: DataFrame) -> DataFrame:
    """Per pair ``a < b`` sharing a friend, the sorted shared friends."""
    return shared_friend_pairs(edges).groupBy("a", "b").agg(F.sort_array(F.collect_list("dst")).alias("common"))


def common_friend_counts(edges: DataFrame, without: DataFrame | None = None) -> DataFrame:
    """Per pair ``a < b``, how many friends both list (partial counts, no lists built).

    With ``without``, a table of ordered pairs ``a, b``, every pair that is not in it is counted both ways.
    """
    pairs = shared_friend_pairs(edges, without)
    if without is None:
        return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_common"))
    counts = pairs.groupBy("a", "part", "b").agg(F.count("dst").alias("n_common"), F.count(F.lit(1)).alias("rows"))
    return counts.where("n_common = rows").select("a", "b", "n_common")


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Pairs ``a < b`` that list each other."""
    forward = edges.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    backward = edges.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return forward.join(backward, ["a", "b"], "left_semi")


def suggestions(edges: DataFrame, per_user: int = 5) -> DataFrame:
    """Per user, up to ``per_user`` users not yet listed, by shared friends then id."""
    # Numbers in the order of the ids stand for them while pairs are counted and ranked.
    named = stage(with_seq_no(users(edges), [F.asc("uid")], "no"), "numbered_users")
    numbered = edges.join(named.toDF("src_no", "src"), "src").join(named.toDF("dst_no", "dst"), "dst")
    numbered = stage(numbered.select(F.col("src_no").alias("src"), F.col("dst_no").alias("dst")), "numbered_edges")
    fresh = common_friend_counts(numbered, without=numbered.toDF("a", "b")).toDF("uid", "suggestion", "n_common")
    w = Window.partitionBy("uid").orderBy(F.desc("n_common"), F.asc("suggestion"))
    ranked = fresh.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= per_user)
    found = ranked.toDF("uid_no", "suggestion_no", "n_common", "rank_no").join(named.toDF("uid_no", "uid"), "uid_no")
    found = found.join(named.toDF("suggestion_no", "suggestion"), "suggestion_no")
    return found.select("uid", F.col("rank_no").cast("int"), "suggestion", "n_common")


def most_listed(edges: DataFrame, n: int = 20) -> DataFrame:
    listers = edges.groupBy(F.col("dst").alias("uid")).agg(F.count(F.lit(1)).alias("listers"))
    top = top_n_ranked(listers, [F.desc("listers"), F.asc("uid")], n)
    return top.select(F.col("rank_no").cast("int"), "uid", "listers")


def users(edges: DataFrame) -> DataFrame:
    """Every ``uid`` that lists somebody or is listed."""
    return edges.select(F.explode(F.array("src", "dst")).alias("uid")).distinct()


def friend_groups(edges: DataFrame) -> DataFrame:
    """Circles of users joined by friendships that both sides confirm: ``uid, group_id, group_size``.

    ``group_id`` is the smallest user of the group; a user without such a
    friend is a group of one.
    """
    joined = stage(connected_components(mutual_pairs(edges)), "friend_groups")
    named = users(edges).join(joined.withColumnRenamed("node", "uid"), "uid", "left")
    named = named.select("uid", F.coalesce("root", "uid").alias("group_id"))
    sizes = joined.groupBy(F.col("root").alias("group_id")).agg(F.count(F.lit(1)).alias("group_size"))
    found = lookup_join(named, sizes, "group_id")
    return found.select("uid", "group_id", F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"))


def _passed_on(edges: DataFrame, state: DataFrame) -> DataFrame:
    """What every listed user receives from those who list it: ``dst, received``.

    Both sides are shuffled: a broadcast in every round would add up on the driver.
    """
    shares = state.where("listed is not null").select(F.col("uid").alias("src"), (F.col("influence") / F.col("listed")).alias("share"))
    return edges.join(shares.hint("merge"), "src").groupBy("dst").agg(F.sum("share").alias("received"))


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """The PageRank of every user over distinct edges ``src -> dst``: ``uid, influence``, adding up to 1.

    A user passes its score on to those it lists in equal parts; users who
    list nobody pass theirs to all.  Rounds go on until no score moves by more
    than ``tolerance`` of itself, which leaves an error of a few times that.
    Every round is staged, so a lost executor costs one round at most.
    """
    edges = stage(edges, "edges")
    listed = edges.groupBy(F.col("src").alias("uid")).agg(F.count(F.lit(1)).alias("listed"))
    state = stage(users(edges).join(listed, "uid", "left"), "users")
    n = state.count()
    if not n:
        return state.select("uid", F.lit(0.0).alias("influence"))
    state = state.withColumn("influence", F.lit(1.0 / n))
    moved = 1.0
    while moved > tolerance:
        idle = state.where("listed is null").agg(F.sum("influence")).first()[0] or 0.0
        passed = _passed_on(edges, state).hint("merge")
        score = (1 - damping) / n + damping * (F.coalesce("received", F.lit(0.0)) + idle / n)
        state = stage(state.join(passed, F.col("uid") == F.col("dst"), "left").select(
            "uid", "listed", score.alias("influence"), F.abs(score / F.col("influence") - 1).alias("moved")), "influence")
        moved = state.agg(F.max("moved")).first()[0]
        state = state.drop("moved")
    return state.select("uid", "influence")


def write_common_friends(common: DataFrame, out_dir: str) -> str:
    """Lines ``a-b<TAB>f1,f2,...``."""
    gen = new_generation(out_dir)
    write_delimited(common, gen, [F.concat_ws("-", "a", "b"), join_list("common")])
    return gen


# ---------------------------------------------------------------------------
# Queries over a folder of tables.

def _edges(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    return friend_edges(read_line_table(spark, f"{folder.rstrip('/')}/friend_lines.parquet"))


def common_friends_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per pair of users, the friends both list; writes a-b lines with the shared friends."""
    common = stage(common_friends(_edges(spark, folder)), "common_friends")
    write_common_friends(common, out_dir or scratch_path(spark, "common_friends"))
    return common


def friend_edges_table(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct directed friend edges of the friend lists."""
    return _edges(spark, folder)


def reverse_adjacency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed user, the users whose lists name them."""
    return reverse_adjacency(_edges(spark, folder))


def common_friend_counts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of users, how many friends both list."""
    return common_friend_counts(_edges(spark, folder))


def mutual_friend_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of users who list each other."""
    return mutual_pairs(_edges(spark, folder))


def friend_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, up to five users not yet listed, ranked by shared friends."""
    return suggestions(_edges(spark, folder))


def friend_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's circle of friends, joined by chains of mutual listings."""
    return friend_groups(_edges(spark, folder))


def friend_influence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How influential every user is: being listed by influential users counts for more."""
    return influence(_edges(spark, folder))


def most_listed_users(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty users listed by the most others."""
    return most_listed(_edges(spark, folder))


# ---------------------------------------------------------------------------
# The same results in SQL over the raw line table, as an independent check.

FRIEND_EDGES_SQL = """
SELECT DISTINCT src, dst FROM (
  SELECT src, unnest(string_split(rest, ',')) AS dst FROM (
    SELECT CASE WHEN instr(line, ':') > 0 THEN substr(line, 1, instr(line, ':') - 1) ELSE line END AS src,
           CASE WHEN instr(line, ':') > 0 THEN substr(line, instr(line, ':') + 1) ELSE '' END AS rest
    FROM friend_lines))
WHERE dst <> ''"""

REVERSE_ADJACENCY_SQL = f"SELECT dst, list(src ORDER BY src) AS sources FROM ({FRIEND_EDGES_SQL}) GROUP BY dst"

_PAIRS = f"""
SELECT e1.src AS a, e2.src AS b, e1.dst AS dst
FROM ({FRIEND_EDGES_SQL}) e1 JOIN ({FRIEND_EDGES_SQL}) e2 ON e1.dst = e2.dst AND e1.src < e2.src"""

COMMON_FRIENDS_SQL = f"SELECT a, b, list(dst ORDER BY dst) AS common FROM ({_PAIRS}) GROUP BY a, b"

COMMON_FRIEND_COUNTS_SQL = f"SELECT a, b, count(*) AS n_common FROM ({_PAIRS}) GROUP BY a, b"

MUTUAL_FRIEND_PAIRS_SQL = f"""
SELECT e1.src AS a, e1.dst AS b FROM ({FRIEND_EDGES_SQL}) e1 JOIN ({FRIEND_EDGES_SQL}) e2
ON e1.src = e2.dst AND e1.dst = e2.src WHERE e1.src < e1.dst"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH c AS ({COMMON_FRIEND_COUNTS_SQL}),
both_ways AS (SELECT a AS uid, b AS suggestion, n_common FROM c UNION ALL SELECT b, a, n_common FROM c),
fresh AS (SELECT * FROM both_ways w WHERE NOT EXISTS (
  SELECT 1 FROM ({FRIEND_EDGES_SQL}) e WHERE e.src = w.uid AND e.dst = w.suggestion))
SELECT uid, CAST(rank_no AS INTEGER) AS rank_no, suggestion, n_common FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY n_common DESC, suggestion) AS rank_no FROM fresh)
WHERE rank_no <= 5"""

MOST_LISTED_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY listers DESC, uid) AS INTEGER) AS rank_no, uid, listers FROM (
  SELECT dst AS uid, count(*) AS listers FROM ({FRIEND_EDGES_SQL}) GROUP BY dst)
ORDER BY listers DESC, uid LIMIT 20"""
