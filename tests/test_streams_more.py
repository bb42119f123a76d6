"""More stream jobs: file-sink appends, side outputs and late mutations, each equal to its batch form."""

from __future__ import annotations

from datetime import datetime, timedelta

from loomkit.plans import nodes, orders, traffic, urls
from loomkit.streaming import (
    LINE_SCHEMA,
    NODE_SCHEMA,
    TRAFFIC_FOLD,
    appended_table,
    changes,
    current_table,
    file_stream,
    current_child_lists,
    current_value_changes,
    node_children_watch_stream,
    node_value_watch_stream,
    order_enrichment_stream,
    read_segments,
    traffic_totals_stream,
    url_routing_stream,
)
from tests.conftest import lines_df


def _waves(spark, frames, schema, start, tmp_dir):
    landing, out_dir, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    for frame in frames:
        frame.coalesce(1).write.mode("append").parquet(landing)
        q = start(file_stream(spark, landing, schema), out_dir, ckpt)
        q.awaitTermination(300)
        q.stop()
        assert q.exception() is None
    return out_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_url_routing_and_enrichment_append_each_line_once(spark, tmp_dir):
    url_lines = lines_df(spark, ["http://a/xupt", "http://b", "", "http://a/xupt"])
    out = _waves(spark, [url_lines.where("line_no <= 2"), url_lines.where("line_no > 2")], LINE_SCHEMA,
                 url_routing_stream, f"{tmp_dir}/u")
    got = appended_table(spark, out).select("file_path", "line_no", "route", "line")
    assert _rows(got) == _rows(urls.route_lines(url_lines))

    facts = lines_df(spark, ["o1\t07\t1", "o2\t7\t2", "o3\t08\tx"], "orders/order.txt")
    dim = orders.product_dimension(lines_df(spark, ["07\tname", "08\tother"], "p/pd.txt"))

    def start(stream, out_dir, ckpt):
        return order_enrichment_stream(stream, dim, out_dir, ckpt)

    out = _waves(spark, [facts.where("line_no = 1"), facts.where("line_no > 1")], LINE_SCHEMA, start, f"{tmp_dir}/o")
    cols = ["file_path", "line_no", "order_id", "product_id", "product_name", "amount"]
    assert _rows(appended_table(spark, out).select(*cols)) == _rows(orders.enrich(orders.order_facts(facts), dim))


def test_traffic_totals_stream_sets_invalid_lines_aside(spark, tmp_dir):
    rows = ["1\t13600000001\tip\th\t1\t2\t200", "", "2\t13600000001\tip\t\t\t3\t4\t500", "3\t139\tip\th\tx\t1\t200"]
    lines = lines_df(spark, rows)
    out = _waves(spark, [lines.where("line_no <= 2"), lines.where("line_no > 2")], LINE_SCHEMA,
                 traffic_totals_stream, tmp_dir)
    want = traffic.phone_totals(traffic.parse_traffic(lines)).select("phone", "bucket", "up", "down", "total")
    assert _rows(current_table(spark, out, TRAFFIC_FOLD).select("phone", "bucket", "up", "down", "total")) == _rows(want)
    invalid = read_segments(spark, f"{out}/invalid")
    assert sorted(r["line_no"] for r in invalid.collect()) == [2, 4]


def test_node_watches_take_late_mutations_into_account(spark, tmp_dir):
    t0 = datetime(2026, 3, 2)
    schema = NODE_SCHEMA
    rows = [("/p", t0, 1, "create", ""), ("/p/a", t0 + timedelta(seconds=1), 2, "create", "1"),
            ("/p/a", t0 + timedelta(seconds=3), 4, "set", "3"), ("/p/b", t0 + timedelta(seconds=4), 5, "create", "x")]
    late = [("/p/a", t0 + timedelta(seconds=2), 3, "set", "2"), ("/p/b", t0 + timedelta(seconds=4), 5, "create", "x")]
    first, second = spark.createDataFrame(rows, schema), spark.createDataFrame(late, schema)
    everything = nodes.mutations(first.unionByName(second))
    out = _waves(spark, [first, second], schema, node_value_watch_stream, f"{tmp_dir}/v")
    got = current_value_changes(spark, out)
    assert _rows(got) == _rows(nodes.value_changes(everything))
    assert {(r["seq"], r["old_data"]) for r in got.collect()} == {(3, "1"), (4, "2")}
    out = _waves(spark, [first, second], schema, node_children_watch_stream, f"{tmp_dir}/c")
    got = current_child_lists(spark, out)
    assert _rows(got) == _rows(nodes.child_list_changes(everything, nodes.lives(everything)))


def test_node_values_keep_missing_texts_and_large_numbers(spark, tmp_dir):
    t0, big = datetime(2026, 3, 2), 2**60 + 1
    rows = [("/p", t0, big, "create", None), ("/p", t0, big + 1, "set", ""), ("/p", t0, big + 2, "set", None),
            (None, t0, 1, "create", "x"), (None, t0, 2, "delete", None), ("", t0, 3, "set", "NaN"), ("", t0, 3, "set", "NaN")]
    late = [("/p", t0, big + 1, "set", ""), ("/p", t0, big + 3, "delete", None), ("", t0, 4, "delete", "left")]
    first, second = spark.createDataFrame(rows, NODE_SCHEMA), spark.createDataFrame(late, NODE_SCHEMA)
    got = current_value_changes(spark, _waves(spark, [first, second], NODE_SCHEMA, node_value_watch_stream, tmp_dir))
    assert {(r["seq"], r["path"], r["op"], r["old_data"], r["new_data"]) for r in got.collect()} == {
        (big + 1, "/p", "set", None, ""), (big + 2, "/p", "set", "", None), (big + 3, "/p", "delete", None, None),
        (2, None, "delete", "x", None), (3, "", "set", None, "NaN"), (4, "", "delete", "NaN", None)}


def test_rows_of_a_node_reach_python_as_one_column(spark):
    # Spark makes a pandas series per node and column, which costs more than the work on the rows.
    found = changes.value_changes(spark.createDataFrame([], NODE_SCHEMA))
    operator = found._jdf.queryExecution().analyzed()
    while "FlatMapGroupsInPandasWithState" not in operator.nodeName():
        operator = operator.children().head()
    given = operator.children().head().output()
    assert {given.apply(i).name() for i in range(given.size())} == {"path", "row"}
