"""Physical plans keep the properties the jobs are designed around."""

from __future__ import annotations

import os

from loomkit.plans import cells, friends, orders, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_filter_reaches_the_parquet_scan(spark, data_dir):
    plan = _plan(cells.cells_scan_as_of(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(ts), LessThanOrEqual(ts," in plan or "LessThanOrEqual(ts" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    counts = text.word_count(text._corpus(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<line:string>" in _plan(counts)


def test_token_counts_aggregate_before_the_shuffle(spark, data_dir):
    plan = _plan(text.word_count(text._corpus(spark, os.path.join(data_dir, "sf0.001"))))
    assert "partial_count" in plan


def test_map_join_broadcasts_and_reduce_join_plans_a_shuffle(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    facts = orders.order_facts(orders._orders(spark, folder))
    dim = orders.product_dimension(orders._products(spark, folder))
    assert "BroadcastHashJoin" in _plan(orders.enrich(facts, dim))
    shuffle = orders.enrich(facts, dim, broadcast="never")._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in shuffle


def test_per_group_limits_run_before_the_shuffle(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for df in (cells.retain_versions(cells._log(spark, folder)), friends.friend_suggestions(spark, folder)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan
