"""Fingerprints and links against a brute-force version."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from loomkit.operators import connected_components
from loomkit.llm.near_duplicates import close_pairs, fingerprint, keep_one_per_group, near_duplicate_groups
from loomkit.llm.row_marks import rows_at, with_places

SCHEMA = "doc_id bigint, text string, fingerprint string"


def flip(value: int, count: int, rng: random.Random) -> int:
    for i in rng.sample(range(64), count):
        value ^= 1 << i
    return value


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


@pytest.fixture(scope="module")
def codes() -> list[int]:
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    return sorted({c for s in seeds for c in [s, *(flip(s, rng.randint(1, 5), rng) for _ in range(6))]})


def test_close_pairs_finds_every_pair_within_three_bits(spark, codes):
    want = {(signed(a), signed(b)) for a in codes for b in codes
            if signed(a) < signed(b) and (a ^ b).bit_count() <= 3}
    got = close_pairs(spark.createDataFrame([(signed(c),) for c in codes], "bits bigint")).collect()
    assert len(want) > 100 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 150)}}


def test_fingerprint_counts_repeated_shingles_and_ignores_case():
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("One two THREE") == fingerprint("one\ttwo three")
    assert fingerprint("a b") != fingerprint("a")


def test_groups_and_survivors_match_brute_force(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=200)) for _ in range(6)]
    rows = [(i, t, "x") for i, t in enumerate(base)]
    rows += [(10 + i, t + " tail", "x") for i, t in enumerate(base)] + [(20, base[0], None), (20, base[0], None)]
    rows += [(30, None, "x"), (31, "", "x"), (None, base[1], "x"), (2, base[2], "x")]
    marks = [(r[0], fingerprint(r[1])) for r in rows]

    def reach(code: int) -> int:
        seen, todo = {code}, [code]
        while todo:
            c = todo.pop()
            new = {m for _, m in marks if (m ^ c).bit_count() <= 3} - seen
            seen |= new
            todo += new
        return min(i for i, m in marks if m in seen and i is not None)

    docs = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in near_duplicate_groups(docs).collect()]
    want = [(i, f"{m:016x}", reach(m)) for i, m in marks]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for *_, c in want})


def test_different_texts_without_an_id_or_under_one_id_all_stay(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=200)) for _ in range(9)]
    ids = [None, None, None, None, 7, 7, 7, 8, 9]
    rows = [(i, t, "x") for i, t in zip(ids, texts)]
    copies = [(None, texts[0], "x"), (None, texts[1] + " tail", "x"), (7, texts[4], "x"), (None, texts[5], "x"),
              (9, texts[7], "x")]
    kept = keep_one_per_group(spark.createDataFrame(rows + copies, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.text.removesuffix(" tail")) for r in kept) == sorted((str(i), t) for i, t, _ in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(docs).count() == keep_one_per_group(docs).count() == 0


def test_texts_stay_where_they_are_whatever_the_broadcast_limit(spark, tmp_dir):
    rng = random.Random(3)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=60)) for _ in range(200)]
    docs = spark.createDataFrame([(i, texts[i % 200], "x") for i in range(500)], SCHEMA).repartition(7)
    docs.write.parquet(f"{tmp_dir}/docs")
    stored = spark.read.parquet(f"{tmp_dir}/docs")
    for limit in (1 << 27, 10_000):
        kept = keep_one_per_group(stored.where("doc_id <> 3"), max_broadcast_bytes=limit)
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.doc_id, r.text) for r in kept.collect()) == [
            (i, texts[i % 200]) for i in sorted({*range(200), 203} - {3})]


def test_marked_rows_of_long_files(spark, tmp_dir):
    spark.range(70_000).coalesce(1).write.parquet(f"{tmp_dir}/ids")
    placed = with_places(spark.read.parquet(f"{tmp_dir}/ids"))
    chosen = F.col("id").isin(0, 7, 8, 32_767, 32_768, 65_535, 65_536, 69_999)
    found = rows_at(placed, placed.where(chosen).select("_file", "_row"))
    assert sorted(r.id for r in found.collect()) == [0, 7, 8, 32_767, 32_768, 65_535, 65_536, 69_999]
