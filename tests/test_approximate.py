"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import os

import pytest

from loomkit.plans import text, traffic
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_phones_within_two_percent(spark, folder):
    exact = dict(duck(folder).execute(
        f"SELECT bucket, count(DISTINCT phone) FROM ({traffic.PARSED_TRAFFIC_SQL}) t, "
        f"LATERAL (SELECT {traffic._BUCKET_SQL} AS bucket) GROUP BY bucket").fetchall())
    got = {r["bucket"]: r["approx_phones"] for r in traffic.approx_distinct_phones_per_bucket(spark, folder).collect()}
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= (2 if n < 100 else 0.02 * n), (b, got[b], n)


def test_total_quantiles_rank_tolerance(spark, folder):
    totals = duck(folder).execute(f"SELECT bucket, list(total ORDER BY total) FROM ({traffic.PHONE_TOTALS_SQL}) GROUP BY bucket").fetchall()
    got = {r["bucket"]: r for r in traffic.approx_total_quantiles_per_bucket(spark, folder).collect()}
    for bucket, values in totals:
        n = len(values)
        row = got[bucket]
        assert row["n_phones"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (bucket, col)


def test_top_words_bounds(spark, folder):
    rows = duck(folder).execute(text.WORD_COUNT_SQL).fetchall()
    exact = dict(rows)
    n = sum(exact.values())
    got = {r["word"]: r["approx_n"] for r in text.approx_top_words(spark, folder).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got, w
    for w, a in got.items():
        assert exact[w] >= 0.0005 * n
        assert abs(a - exact[w]) <= 0.0005 * n
