"""Streams over late and replayed rows: after all waves, with a restart between them, they end at the SQL result."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from loomkit.plans import daily, membership, nodes
from loomkit.streaming import (
    DAILY_SALES_FOLD,
    HOURLY_TRAFFIC_FOLD,
    HEARTBEAT_SCHEMA,
    ITEM_SCHEMA,
    NODE_SCHEMA,
    REQUEST_SCHEMA,
    current_child_lists,
    current_sessions,
    current_table,
    current_value_changes,
    file_stream,
    hourly_traffic_stream,
    late_orders_stream,
    membership_stream,
    node_children_watch_stream,
    node_value_watch_stream,
)
from tests.oracle import assert_same, duck

JOBS = {
    "traffic_requests": (hourly_traffic_stream, REQUEST_SCHEMA, HOURLY_TRAFFIC_FOLD, daily.HOURLY_TRAFFIC_SQL),
    "order_items": (late_orders_stream, ITEM_SCHEMA, DAILY_SALES_FOLD, daily.DAILY_SALES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_replayed_rows_count_once(spark, data_dir, tmp_dir, name, folder):
    start, schema, fold, sql = JOBS[name]
    source = os.path.join(data_dir, folder)
    rows = spark.read.parquet(f"{source}/{name}.parquet")
    place = F.pmod(F.xxhash64(rows.columns[0]), F.lit(3))
    for wave in (place < 2, place > 0, place == 1):  # a third arrives three times over
        rows.where(wave).write.mode("append").parquet(f"{tmp_dir}/in")
        start(file_stream(spark, f"{tmp_dir}/in", schema), f"{tmp_dir}/out", f"{tmp_dir}/log", compact_every=2).awaitTermination()
    assert assert_same(current_table(spark, f"{tmp_dir}/out", fold), duck(source), sql) > 0


CHANGED = {
    "sessions": ("heartbeats", "member, info, cast(ts as timestamp) ts", HEARTBEAT_SCHEMA, membership_stream, current_sessions,
                 membership.SESSIONS_SQL),
    "values": ("node_log", "path, cast(ts as timestamp) ts, seq, op, data", NODE_SCHEMA, node_value_watch_stream,
               current_value_changes, nodes.NODE_VALUE_WATCH_SQL),
    "children": ("node_log", "path, cast(ts as timestamp) ts, seq, op, data", NODE_SCHEMA, node_children_watch_stream,
                 current_child_lists, nodes.NODE_CHILDREN_WATCH_SQL),
}


@pytest.mark.parametrize("name", sorted(CHANGED))
def test_late_rows_correct_earlier_results(spark, data_dir, tmp_dir, name):
    table, columns, schema, start, current, sql = CHANGED[name]
    rows = spark.read.parquet(f"{data_dir}/odd/{table}.parquet").selectExpr(*columns.split(", "))
    place = F.pmod(F.xxhash64(*rows.columns), F.lit(3))
    for wave in (place < 2, place > 0):  # a third arrives late, another twice
        rows.where(wave).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        start(file_stream(spark, f"{tmp_dir}/in", schema), f"{tmp_dir}/out", f"{tmp_dir}/log").awaitTermination()
    assert assert_same(current(spark, f"{tmp_dir}/out"), duck(f"{data_dir}/odd"), sql) > 0


def test_a_batch_needs_no_earlier_rows(spark, tmp_dir):
    """The second run sees neither the first one's input nor its output, only Spark's state."""
    t0 = datetime(2026, 3, 2)
    for run, seconds in enumerate([(0, 10, 60), (5,)]):
        beats = [("m", "h", t0 + timedelta(seconds=s)) for s in seconds]
        spark.createDataFrame(beats, HEARTBEAT_SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/in/run={run}")
        stream = file_stream(spark, f"{tmp_dir}/in/*", HEARTBEAT_SCHEMA)
        query = membership_stream(stream, f"{tmp_dir}/out{run}", f"{tmp_dir}/log")
        query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == 1
    found = spark.read.parquet(f"{tmp_dir}/out1/part-*").select("start_us", "beats", "gone").collect()
    at = int(t0.replace(tzinfo=timezone.utc).timestamp()) * 1_000_000
    assert sorted(tuple(r) for r in found) == [(at, 3, False), (at + 10_000_000, None, True)]
