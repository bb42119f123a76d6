"""Laws that hold between jobs, checked on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loomkit.plans import orders, text, traffic


def test_term_doc_counts_sum_to_word_counts(spark, data_dir):
    lines = text._corpus(spark, os.path.join(data_dir, "odd"))
    summed = text.term_doc_counts(lines).groupBy(F.col("term").alias("word")).agg(F.sum("tf").alias("n"))
    assert sorted(tuple(r) for r in summed.collect()) == sorted(tuple(r) for r in text.word_count(lines).collect())


def test_joins_keep_every_fact_once_and_agree(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    facts = orders.order_facts(orders._orders(spark, folder))
    dim = orders.product_dimension(orders._products(spark, folder))
    broadcast = orders.enrich(facts, dim)
    shuffled = orders.enrich(facts, dim, broadcast="never")
    assert broadcast.count() == facts.count() == broadcast.select("file_path", "line_no").distinct().count()
    assert sorted(tuple(r) for r in broadcast.collect()) == sorted(tuple(r) for r in shuffled.collect())


def test_valid_and_invalid_traffic_lines_partition_the_input(spark, data_dir):
    lines = traffic._lines(spark, os.path.join(data_dir, "odd"))
    valid = traffic.parse_traffic(lines).select("file_path", "line_no")
    invalid = traffic.invalid_traffic(lines).select("file_path", "line_no")
    assert valid.count() + invalid.count() == lines.count()
    assert valid.join(invalid, ["file_path", "line_no"]).count() == 0
