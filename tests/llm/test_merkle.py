"""The dataset manifest against a plain hash tree."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from loomkit.llm.merkle import folded, manifest, record_digest, siblings_digest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and every leaf's siblings before and after it on each level."""
    paths, spans = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 3, len(leaves))) for i in range(0, len(leaves), 3)]
        for run in runs:
            for node in run:
                sides = "".join(leaves[i] for i in run if i < node), "".join(leaves[i] for i in run if i > node)
                for leaf in spans[node]:
                    paths[leaf].append(sides)
        spans = [[leaf for i in run for leaf in spans[i]] for run in runs]
        leaves = [digest("".join(leaves[i] for i in run)) for run in runs]
    return leaves[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted([(r[0] is not None, r[0] or 0, record(r)) for r in rows if r[1] == s]) for s in sources]
    inner = [tree([leaf for *_, leaf in g]) for g in groups]
    root, outer = tree([subroot for subroot, _ in inner])
    found = []
    for group, (subroot, paths), above in zip(groups, inner, outer):
        for (known, doc_id, leaf), path in zip(group, paths):
            proof = digest("".join(a + b for a, b in path + above))
            found.append((doc_id if known else None, leaf, subroot, root, proof))
    return found


def key(row) -> tuple:
    return tuple((v is not None, v or 0) for v in row)


@pytest.mark.parametrize("counts", [[1], [4, 9, 10], [730, 28, 1], [5] * 11, [2200]])
def test_manifest_equals_a_plain_tree(spark, counts):
    rng = random.Random(sum(counts))
    names = [None, "", "a", "Z", "é", *map(str, range(10))]
    rows = [(rng.randint(0, 10**12), name, rng.choice([None, "en"]), i, rng.choice(["", "ü\n", None, f"text {i}"]))
            for n, name in zip(counts, names) for i in range(n)]
    rows += [(None, *r[1:]) for r in rows[:2] if len(rows) > 2] + rows[5:7]  # no id, and repeated rows
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("text", "path_text")
    leaves = docs.select("source", "doc_id", record_digest("doc_id", "source", "lang", "n_chars", "path_text").alias("leaf"))
    found = manifest(leaves).select("doc_id", "leaf", "subroot", "root", siblings_digest(), folded("leaf")).collect()
    assert sorted([tuple(r)[:5] for r in found], key=key) == sorted(expected(rows), key=key)
    assert {r[5] for r in found} == {r.root for r in found}


def test_an_empty_table_has_no_proofs(spark):
    assert manifest(spark.createDataFrame([], "source string, doc_id bigint, leaf string")).count() == 0


def test_a_changed_leaf_fails(spark):
    rows = [(f"s{i % 3}", i, digest(str(i)), digest(str(i if i % 5 else -i - 1))) for i in range(40)]
    proved = manifest(spark.createDataFrame(rows, "source string, doc_id bigint, leaf string, received string"))
    found = proved.select("doc_id", (folded("received") == F.col("root")).alias("same")).collect()
    assert {r.doc_id for r in found if not r.same} == set(range(0, 40, 5))
