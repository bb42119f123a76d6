"""Job semantics on small hand-made inputs, including the odd rows each job must handle."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from loomkit.plans import cells, friends, membership, nodes, orders, text, traffic, urls
from tests.conftest import lines_df


def test_traffic_parses_seven_and_eight_fields_and_rejects_bad_lines(spark):
    # Made-up log lines: with host, without host (two empty fields), trailing tabs, bad measures.
    rows = [
        "1 \t13612345678\t10.0.0.1\thost.example\t100\t20\t200",
        "2\t13612345678\t10.0.0.2\t\t\t5\t7\t404",
        "3\t13912345678\t10.0.0.3\thost\t1\t2\t200\t\t",
        "",
        "4\t138",
        "5\t\t10.0.0.4\thost\t1\t2\t200",
        "6\t13712345678\t10.0.0.5\thost\t1e3\t2\t200",
        "7\t13712345678\t10.0.0.5\thost\t1\tN/A\t200",
        "8\t1369\t10.0.0.6\thost\t3\t4\t200",
    ]
    lines = lines_df(spark, rows)
    reasons = {r["line_no"]: r["reason"] for r in traffic.invalid_traffic(lines).collect()}
    assert reasons == {4: "blank", 5: "too_few_fields", 6: "no_phone", 7: "bad_up", 8: "bad_down"}
    totals = {r["phone"]: (r["bucket"], r["up"], r["down"], r["total"])
              for r in traffic.phone_totals(traffic.parse_traffic(lines)).collect()}
    assert totals == {"13612345678": (1, 105, 27, 132), "13912345678": (4, 1, 2, 3), "1369": (1, 3, 4, 7)}


def test_prefix_bucket_for_short_and_null_keys(spark):
    df = spark.createDataFrame([("13",), (None,), ("1369",), ("135",)], "k string")
    assert [r["b"] for r in df.select(traffic.prefix_bucket("k").alias("b")).collect()] == [0, 0, 1, 0]


def test_heaviest_phone_keeps_ties(spark):
    totals = spark.createDataFrame([("13600000001", 1, 10), ("13600000002", 1, 10), ("13600000003", 1, 3)],
                                   "phone string, bucket int, total bigint")
    assert sorted(r["phone"] for r in traffic.heaviest_per_bucket(totals).collect()) == ["13600000001", "13600000002"]


def test_sum_overflow_raises(spark):
    big = 10 ** 18 - 1  # the largest 18-digit measure; ten of them pass 2^63
    lines = lines_df(spark, [f"{i}\t13600000000\tip\th\t{big}\t0\t200" for i in range(10)])
    try:
        traffic.phone_totals(traffic.parse_traffic(lines)).collect()
    except Exception as e:
        assert "overflow" in str(e).lower() or "ARITHMETIC" in str(e)
    else:
        raise AssertionError("expected an overflow error")


def test_map_join_repeated_and_unmatched_keys(spark):
    facts = lines_df(spark, ["o1\t07\t1.5", "o2\t7\t2", "o3\t07\tx"], "orders/order.txt")
    dim = lines_df(spark, [("p/pd.txt", "07\told"), ("p/pd.txt", ""), ("p/pd.txt", "07\tnew "), ("p/pd.txt", "08\tspare"),
                           ("p/pd.txt", "09")])
    got = sorted((r["order_id"], r["product_name"], r["amount"])
                 for r in orders.enrich(orders.order_facts(facts), orders.product_dimension(dim)).collect())
    assert got == [("o1", "new ", "1.5"), ("o2", None, "2"), ("o3", "new ", "x")]
    mixed = facts.unionByName(dim)
    f2, d2 = orders.split_mixed_folder(mixed)
    assert sorted(tuple(r) for r in orders.enrich(f2, d2, broadcast="never").collect()) == \
        sorted(tuple(r) for r in orders.enrich(orders.order_facts(facts), orders.product_dimension(dim)).collect())


def test_order_max_lines_ties_and_invalid(spark):
    lines = lines_df(spark, ["9\tp\t5.0", "9\tq\t5", "9\tr\t4", "10\tp\t1", "10\tp", "10\tp\t12,5", "10\tp\t1"])
    got = sorted((r["line_no"], r["amount"]) for r in orders.max_lines(orders.valid_orders(lines)).collect())
    assert got == [(1, 5.0), (2, 5.0), (4, 1.0), (7, 1.0)]
    reasons = {r["line_no"]: r["reason"] for r in orders.invalid_orders(lines).collect()}
    assert reasons == {5: "too_few_fields", 6: "bad_amount"}


def test_tokens_index_and_hyphens(spark):
    lines = lines_df(spark, [("c/d2", "e-mail"), ("c/d1", "e-mail e"), ("c/d1", ""), ("c/d1", " \t")])
    tdc = text.term_doc_counts(lines)
    index = {r["term"]: [tuple(p) for p in r["postings"]] for r in text.inverted_index(tdc).collect()}
    assert index == {"e-mail": [("d1", 1), ("d2", 1)], "e": [("d1", 1)], "": [("d1", 1)]}


def test_common_friends_asymmetric_and_repeated(spark):
    lines = lines_df(spark, ["p:x,x,y", "q:y,x", "r:z", "s", "t:"])
    edges = friends.friend_edges(lines)
    assert edges.count() == 5
    got = [(r["a"], r["b"], list(r["common"])) for r in friends.common_friends(edges).collect()]
    assert got == [("p", "q", ["x", "y"])]


def test_string_members_compare_as_text(spark):
    lines = lines_df(spark, ["9:f", "10:f"])
    got = [(r["a"], r["b"]) for r in friends.common_friends(friends.friend_edges(lines)).collect()]
    assert got == [("10", "9")]


def test_suggestions_skip_listed_users(spark):
    lines = lines_df(spark, ["a:x,y,b", "b:x,y", "c:x"])
    got = {(r["uid"], r["suggestion"], r["n_common"]) for r in friends.suggestions(friends.friend_edges(lines)).collect()}
    assert got == {("b", "a", 2), ("a", "c", 1), ("c", "a", 1), ("b", "c", 1), ("c", "b", 1)}


def test_url_routes_partition_the_input(spark):
    lines = lines_df(spark, ["http://a/xupt/1", "http://a/XUPT", "http://a/xup-t", "", "http://a/xupt/1"])
    routed = urls.route_lines(lines)
    assert [r["route"] for r in routed.orderBy("line_no").collect()] == ["xupt", "other", "other", "other", "xupt"]
    counts = {r["route"]: (r["lines"], r["distinct_lines"]) for r in urls.route_counts(routed).collect()}
    assert counts == {"xupt": (2, 1), "other": (3, 3)}


CELL_SCHEMA = "row_key string, family string, qualifier string, ts bigint, seq bigint, op string, value string"


def test_cells_put_delete_put_and_retention(spark):
    rows = [("r", "f", "q", 1, 1, "put", "a"), ("r", None, None, 2, 2, "delete", None), ("r", "f", "q", 3, 3, "put", "c"),
            ("r", "f", "old", 1, 4, "put", "hidden"), ("r", "f", "q", 3, 5, "put", "c2"), ("r", "f", "q", 3, 5, "put", "c2")]
    log = spark.createDataFrame(rows, CELL_SCHEMA)
    snap = [tuple(r) for r in cells.snapshot(log).collect()]
    assert snap == [("r", "f", "q", 3, "c2")]
    many = spark.createDataFrame([("k", "f", "q", t, t, "put", str(t)) for t in range(12)], CELL_SCHEMA)
    kept = cells.retain_versions(many, 10)
    assert sorted(r["ts"] for r in kept.collect()) == list(range(2, 12))
    assert [tuple(r) for r in cells.snapshot(kept).collect()] == [tuple(r) for r in cells.snapshot(many).collect()]


def test_cells_delete_requests_and_upsert(spark):
    log = spark.createDataFrame([("r", "f", "q", 5, 1, "put", "v")], CELL_SCHEMA)
    reqs = spark.createDataFrame([("r", 5), ("r", 5), ("nobody", 9)], "row_key string, ts bigint")
    assert cells.snapshot(log.unionByName(cells.delete_markers(log, reqs))).count() == 0
    upd = spark.createDataFrame([("r", "f", "q", 5, 9, "put", "w"), ("r", "f", "q", 5, 9, "put", "w")], CELL_SCHEMA)
    merged = cells.upsert(log, upd)
    assert [(r["seq"], r["value"]) for r in merged.collect()] == [(9, "w")]


def test_node_watches(spark):
    t0 = datetime(2026, 3, 2)
    rows = [("/s", t0, 1, "create", ""), ("/s/a", t0 + timedelta(seconds=1), 2, "create", "1"),
            ("/s/a", t0 + timedelta(seconds=2), 3, "set", "2"), ("/s/b", t0 + timedelta(seconds=3), 4, "create", "x"),
            ("/s/a", t0 + timedelta(seconds=4), 5, "delete", None), ("/s/a", t0 + timedelta(seconds=4), 5, "delete", None)]
    muts = nodes.mutations(spark.createDataFrame(rows, "path string, ts timestamp, seq bigint, op string, data string"))
    changes = [(r["seq"], r["old_data"], r["new_data"]) for r in nodes.value_changes(muts).orderBy("seq").collect()]
    assert changes == [(3, "1", "2"), (5, "2", None)]
    lists = {r["seq"]: list(r["children"]) for r in nodes.child_list_changes(muts, nodes.lives(muts)).collect()}
    assert lists == {1: ["s"], 2: ["a"], 4: ["a", "b"], 5: ["b"]}
    snap = {r["path"]: r["version"] for r in nodes.snapshot(nodes.lives(muts)).collect()}
    assert snap == {"/s": 0, "/s/b": 0}


def test_sessions_gap_equal_to_timeout_keeps_the_session(spark):
    t0 = datetime(2026, 3, 2)
    beats = spark.createDataFrame(
        [("m", None, t0), ("m", "h:1", t0 + timedelta(seconds=6)), ("m", "h:2", t0 + timedelta(seconds=13)),
         ("m", "h:2", t0 + timedelta(seconds=13))], "member string, info string, ts timestamp")
    got = [(r["start_ts"], r["end_ts"], r["info"], r["beats"]) for r in membership.sessions(beats).orderBy("start_ts").collect()]
    assert got == [(t0, t0 + timedelta(seconds=12), "h:1", 2),
                   (t0 + timedelta(seconds=13), t0 + timedelta(seconds=19), "h:2", 1)]
    live = membership.live_counts(membership.sessions(beats), start=t0, minutes=2).orderBy("minute_ts").collect()
    assert [r["live"] for r in live] == [1, 0]


def test_batch_plans_have_no_python_udf(spark):
    lines = lines_df(spark, ["1\t13600000000\tip\th\t1\t2\t200"])
    for df in (traffic.phone_totals(traffic.parse_traffic(lines)), text.word_count(lines),
               friends.common_friends(friends.friend_edges(lines))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_retention_limits_each_cell_before_the_shuffle(spark):
    log = spark.createDataFrame([("k", "f", "q", t, t, "put", "v") for t in range(3)], CELL_SCHEMA)
    plan = cells.retain_versions(log, 10)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_traffic_report_writes_one_sorted_folder_per_bucket(spark, tmp_dir):
    import glob
    import os

    # Made-up log lines for phones of several prefixes.
    phones = ["13900000002", "13600000009", "13600000001", "13800000005", "99", "13700000003", "13600000004"]
    lines = lines_df(spark, [f"{i}\t{p}\tip\th\t{i}\t1\t200" for i, p in enumerate(phones, start=1)])
    gen = traffic.write_traffic_report(lines, f"{tmp_dir}/report")
    buckets = sorted(os.path.basename(d) for d in glob.glob(f"{gen}/totals/bucket=*"))
    assert buckets == ["bucket=0", "bucket=1", "bucket=2", "bucket=3", "bucket=4"]
    for folder in glob.glob(f"{gen}/totals/bucket=*"):
        in_order = []
        for part in sorted(glob.glob(f"{folder}/part-*")):
            with open(part) as f:
                in_order += [line.split("\t")[0] for line in f.read().splitlines()]
        assert in_order == sorted(in_order)
    back = {r["phone"]: r["bucket"] for r in traffic.read_traffic_totals(spark, gen).collect()}
    assert back == {p: traffic_bucket for p, traffic_bucket in zip(phones, [4, 1, 1, 3, 0, 2, 1])}


def test_report_without_a_valid_line_is_empty(spark, tmp_dir):
    lines_df(spark, ["", "1\t13600000001", "x"]).write.parquet(f"{tmp_dir}/traffic_lines.parquet")
    for job in (traffic.traffic_report_job, traffic.traffic_ascending_job, traffic.traffic_descending_job):
        assert job(spark, tmp_dir).count() == 0


def test_cells_that_print_alike_show_the_newest(spark):
    snap = spark.createDataFrame(
        [("k", None, "q", 1, 9, "old"), ("k", "", "q", 2, 1, "new"), ("k", "a:b", "c", 3, 5, "x"), ("k", "a", "b:c", 3, 4, "y")],
        "row_key string, family string, qualifier string, ts bigint, seq bigint, value string")
    assert cells.row_view(snap).first()["cell_map"] == {":q": "new", "a:b:c": "x"}


def test_a_rerun_replaces_what_readers_see(spark, tmp_dir):
    from loomkit.sinks import latest_generation

    out = f"{tmp_dir}/counts"
    for run, words in (("first", ["a b", "a"]), ("second", ["c"])):
        lines_df(spark, words).write.parquet(f"{tmp_dir}/{run}/corpus_lines.parquet")
        text.word_count_job(spark, f"{tmp_dir}/{run}", out)
    assert [tuple(r) for r in text.read_word_count(spark, latest_generation(spark, out)).collect()] == [("c", 1)]
