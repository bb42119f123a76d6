"""Exact vector search against all products, and archives against their pages."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from loomkit.llm import nearest_vectors
from loomkit.llm.nearest_vectors import top_inner_products, whole_vectors
from loomkit.llm.warc import index_archives, read_records, write_archives


def test_top_products_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "CELL_ROWS", 40)
    monkeypatch.setattr(nearest_vectors, "PART_ROWS", 30)
    rng = random.Random(6)
    centers = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in centers[i % 8]]) for i in range(300)]
    rows += [(1000 + i, rows[10][1]) for i in range(60)]  # copies of one vector
    odd = [(2000, None), (2001, [1.0, None]), (2002, [math.inf] * 6), (2003, [math.nan] * 6), (None, [9.0] * 6),
           (2004, [0.5]), rows[0]]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id bigint, embedding array<double>, rank int")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in [*rows, (2004, [0.5])]}
    got = top_inner_products(whole_vectors(vectors), F.col("vec_id") % 20 == 0, 5).collect()
    want = set()
    for q in (i for i in whole if i % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:5], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_fewer_vectors_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in top_inner_products(whole_vectors(vectors), F.col("vec_id") == 0).collect()] == [
        (0, 1, 1, 1024 * 2048)]
    assert top_inner_products(whole_vectors(vectors.limit(0)), F.lit(True)).count() == 0


@pytest.mark.parametrize("limit", [1 << 27, 9_000])  # bytes that a broadcast may take
def test_archives_give_back_every_page(spark, tmp_dir, limit):
    page = "<p>é\r\n\r\nWARC/1.0\r\n" * 20
    rows = [(5, "http://a/", page), (3, "http://b/\r\nX: y", page), (9, None, page), (None, "http://c/", page), (3, "http://b/", page),
            (4, "http://d/", "short"), (2, "http://e/", "short"), (7, "http://f/", None), (8, "http://g/", "x" * 5_000_000)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id bigint, url string, html string, payload string")
    write_archives(pages, f"{tmp_dir}/archives", max_broadcast_bytes=limit)
    index = index_archives(spark, f"{tmp_dir}/archives").cache()
    found = read_records(index).collect()
    key = lambda r: (str(r[0]), str(r[3]), str(r[1]))
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        copy = html == page and page_id != 3
        want.append((page_id, "revisit" if copy else "response", 3 if copy else None, hashlib.sha256(data).hexdigest(),
                     len(data), None if copy else data))
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes,
            None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=key) == sorted(want, key=key)
    some = read_records(index.where("page_id in (4, 8)")).collect()
    assert sorted(r.payload_bytes for r in some) == [5, 5_000_000]


def test_no_pages(spark, tmp_dir):
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{tmp_dir}/archives")
    assert read_records(index_archives(spark, f"{tmp_dir}/archives")).count() == 0
