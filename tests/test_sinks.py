"""Output generations and delimited text."""

from __future__ import annotations

import os

from loomkit.sinks import committed_batches, latest_generation, new_generation, write_delimited


def test_latest_generation_skips_incomplete_runs(spark, tmp_dir):
    out = f"{tmp_dir}/out"
    first = new_generation(out)
    spark.createDataFrame([(1,)], "n int").write.parquet(first)
    broken = new_generation(out)
    os.makedirs(broken)  # a run that died before its commit: no _SUCCESS
    assert latest_generation(spark, out) == first
    second = new_generation(out)
    spark.createDataFrame([(2,)], "n int").write.parquet(second)
    assert latest_generation(spark, out) == second


def test_committed_batches_take_one_folder_per_batch(spark, tmp_dir):
    out = f"{tmp_dir}/b"
    for name, done in (("batch-000000000000001-aaaa", True), ("batch-000000000000001-bbbb", True),
                       ("batch-000000000000002-cccc", False)):
        os.makedirs(f"{out}/{name}")
        if done:
            open(f"{out}/{name}/_SUCCESS", "w").close()
    assert [b for b, _ in committed_batches(spark, out)] == [1]


def test_delimited_lines_print_null_and_join_lists(spark, tmp_dir):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("o1", None, "1.5", ["a", "b"])], "o string, name string, amount string, l array<string>")
    write_delimited(df, f"{tmp_dir}/t", ["o", "name", "amount", F.array_join("l", ",")])
    got = [r["value"] for r in spark.read.text(f"{tmp_dir}/t").collect()]
    assert got == ["o1\tnull\t1.5\ta,b"]
