"""Operators on small hand-made inputs, with the odd cases each one must handle."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from loomkit.operators import (
    keep_where,
    last_per_key,
    lookup_join,
    measure,
    pairs_within_group,
    rows_at_group_max,
    top_n_ranked,
    with_running_sums,
    with_seq_no,
)


def test_with_seq_no_is_gap_free_and_follows_the_order(spark):
    rows = [(i % 7, f"k{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(5)
    got = with_seq_no(df, [F.desc("v"), F.asc("k")]).orderBy("seq_no").collect()
    assert [r["seq_no"] for r in got] == list(range(1, 201))
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r["v"], r["k"]) for r in got] == want


def test_running_sums_cross_partitions_with_a_hot_key(spark):
    # One key holds most rows, so the global order spreads it over several range partitions.
    rows = [("hot", i, i % 3 == 0) for i in range(300)] + [(f"k{j}", 0, True) for j in range(20)]
    df = spark.createDataFrame(rows, "k string, t int, m boolean").repartition(7)
    got = with_running_sums(df, [F.asc("k"), F.asc("t")], {"pos": F.lit(1), "marks": F.when(F.col("m"), 1).otherwise(0)})
    got = got.orderBy("pos").collect()
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    assert [r["pos"] for r in got] == list(range(1, len(rows) + 1))
    assert [(r["k"], r["t"]) for r in got] == [(k, t) for k, t, _ in ordered]
    running, want = 0, []
    for _, _, m in ordered:
        running += int(m)
        want.append(running)
    assert [r["marks"] for r in got] == want


def test_size_for_input_scales_shuffle_partitions(spark):
    from loomkit.session import size_for_input

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert size_for_input(spark, 100 * 1024 ** 4) == 400 * 1024
        assert size_for_input(spark, 1) == 2 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_top_n_ranked_breaks_ties_by_the_given_order(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "k string, v int")
    got = top_n_ranked(df, [F.desc("v"), F.asc("k")], 3).orderBy("rank_no").collect()
    assert [(r["rank_no"], r["k"]) for r in got] == [(1, "c"), (2, "a"), (3, "b")]


def test_rows_at_group_max_keeps_all_ties(spark):
    df = spark.createDataFrame([("o1", 5.0, 1), ("o1", 5.0, 2), ("o1", 4.0, 3), ("o2", -1.0, 4)],
                               "g string, v double, id int")
    got = sorted(r["id"] for r in rows_at_group_max(df, ["g"], "v").collect())
    assert got == [1, 2, 4]


def test_last_per_key_uses_the_order_not_the_arrival(spark):
    df = spark.createDataFrame([("07", "b/f", 1, "old"), ("07", "a/f", 9, "older"), ("07", "b/f", 3, "new"),
                                ("08", "a/f", 1, "spare")], "id string, fp string, ln int, name string")
    got = {r["id"]: r["name"] for r in last_per_key(df, ["id"], ["fp", "ln"], ["name"]).collect()}
    assert got == {"07": "new", "08": "spare"}


def test_lookup_join_keeps_unmatched_facts_and_exact_text_keys(spark):
    facts = spark.createDataFrame([("07", 1), ("7", 2), ("07", 3)], "k string, n int")
    dim = spark.createDataFrame([("07", "x")], "k string, name string")
    for mode in ("auto", "never", "bounded"):
        got = sorted((r["n"], r["name"]) for r in lookup_join(facts, dim, "k", broadcast=mode).collect())
        assert got == [(1, "x"), (2, None), (3, "x")], mode


def test_auto_join_broadcasts_only_a_measured_small_side(spark):
    facts = spark.createDataFrame([("a", 1)], "k string, n int")
    dim = spark.createDataFrame([("a", "x" * 100)], "k string, name string")
    assert measure(dim).rows == 1 and measure(dim).bytes >= 101
    small = lookup_join(facts, dim, "k", max_broadcast_bytes=10_000)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    big = lookup_join(facts, dim, "k", max_broadcast_bytes=10)
    assert "BroadcastHashJoin" not in big._jdf.queryExecution().sparkPlan().toString()


def test_pairs_within_group_matches_brute_force_with_hot_groups(spark):
    # A hot group far larger than the slice size, a repeated edge and a group of one.
    rows = [("hot", f"m{i:03d}") for i in range(60)] + [("g1", "x"), ("g1", "y"), ("g1", "x"), ("solo", "z")]
    df = spark.createDataFrame(rows, "g string, m string")
    got = sorted(tuple(r) for r in pairs_within_group(df, "g", "m", chunk=7).collect())
    members = {}
    for g, m in set(rows):
        members.setdefault(g, set()).add(m)
    want = sorted((a, b, g) for g, ms in members.items() for a in ms for b in ms if a < b)
    assert got == want


def test_pairs_both_ways_mark_known_ones_and_are_counted_without_another_shuffle(spark):
    # Small limits, so that groups have several lists and members several parts.
    rows = [(0, m) for m in range(40)] + [(g, m) for g in range(1, 9) for m in range(g, 40, g)] + [(99, 5)]
    known = [(a, (a * 7) % 40) for a in range(40)]
    df, left_out = spark.createDataFrame(rows, "g int, m int"), spark.createDataFrame(known, "a int, b int")
    pairs = pairs_within_group(df, "g", "m", chunk=7, is_set=True, without=left_out, pairs_per_task=50)
    counts = pairs.groupBy("a", "part", "b").agg(F.count("g").alias("n"), F.count(F.lit(1)).alias("rows"))
    want = Counter((a, b) for g, a in rows for h, b in rows if g == h and a != b and (a, b) not in known)
    assert {(r.a, r.b): r.n for r in counts.where("n = rows").collect()} == want
    assert pairs.select("part").distinct().count() > 1
    plan = counts._jdf.queryExecution().executedPlan().toString()
    last_shuffle = plan.index("Exchange")
    assert "REPARTITION_BY_NUM" in plan[last_shuffle:].splitlines()[0]
    assert "explode(_members" in plan[:last_shuffle]


def test_keep_where_drops_rows_and_projects(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "n int, s string")
    got = sorted(tuple(r) for r in keep_where(df, F.col("n") >= 2, ["s", (F.col("n") * 10).alias("m")]).collect())
    assert got == [("b", 20), ("c", 30)]
