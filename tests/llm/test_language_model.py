"""Counts against a direct computation, and likelihoods that don't depend on blocks."""

from __future__ import annotations

import math
import random
import resource
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loomkit.llm import language_model
from loomkit.llm.language_model import pack_codes, score_documents, train, unpack_codes, words_of
from loomkit.llm.recurrent import END, LANES, RecurrentModel


def test_a_long_text_is_scored_whole():
    model = RecurrentModel(np.ones(10))
    rng = np.random.default_rng(1)
    texts = [np.append(rng.integers(1, 10, n), END) for n in (0, 5, 31, 32, 33, 200)]
    together = model.log_likelihoods(texts)
    for text, found in zip(texts, together):
        state, last, total = np.zeros((1, model.weights["gates"].shape[0]), dtype=np.float32), END, 0.0
        for entry in text:
            state = model._next(state, np.array([last]))[0]
            total += model._log_chances(state, np.array([entry]))[0]
            last = entry
        assert abs(total - found) < 1e-3 * max(1, abs(total))


def test_slopes_follow_the_loss():
    """A small step along the gradient of each kind of weight changes the loss as the gradient says."""
    model = RecurrentModel(np.ones(300))
    entries = np.random.default_rng(2).zipf(1.3, (7, LANES)) % 300
    before, after, start = entries[:-1], entries[1:], np.zeros((LANES, model.weights["gates"].shape[0]), dtype=np.float32)

    def loss() -> float:
        state, total = start, 0.0
        for old, new in zip(before, after):
            state = model._next(state * (old != END)[:, None], old)[0]
            total -= model._log_chances(state, new).sum()
        return total / LANES

    slopes, _ = model._slopes(before, after, start)
    for name, slope in slopes.items():
        weights, size = model.weights[name], np.sqrt((slope.astype(float) ** 2).sum())
        losses = []
        for sign in (1, -1):
            model.weights[name] = (weights + sign * 0.02 * slope / size).astype(np.float32)
            losses.append(loss())
        model.weights[name] = weights
        assert abs((losses[0] - losses[1]) / 0.04 / size - 1) < 0.02, name


def test_learning_reuses_its_memory():
    """Fresh pages for the arrays of every window would take a good part of the time."""
    model, entries = RecurrentModel(np.ones(1000)), np.random.default_rng(4).integers(0, 1000, 20 * 32 * LANES)
    model.fit(entries)
    fresh = resource.getrusage(resource.RUSAGE_THREAD).ru_minflt
    model.fit(entries)
    assert resource.getrusage(resource.RUSAGE_THREAD).ru_minflt - fresh < 20 * 200


def test_counts_and_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 3000)
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    rows = [(i, " ".join(words[i * 20 : i * 20 + 20]).title() + "\x0bnew word", "x") for i in range(200)]
    rows += [(None, "w1 w2", None), (500, None, "x"), (501, "", "x"), (2**53 + 1, "w1 " * 3000, "x"), (3, "w1", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    held_out = F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False))
    found = score_documents(docs, held_out, train(docs.where(~held_out))).collect()
    counts = Counter(w for i, t, _ in rows if i is None or i % 7 != 2 for w in words_of(t))
    total = counts.total()
    want = Counter()
    for i, text, _ in rows:
        tokens = words_of(text)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        want[i, i is not None and i % 7 == 2, len(tokens), sum(counts[w] > 0 for w in tokens), total, round(base, 4)] += 1
    assert Counter((*r[:5], round(r.base_score, 4)) for r in found) == want
    assert all(r.score < 0 for r in found)
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_all_text_is_learnt_from_in_shards(spark, monkeypatch):
    """Made-up texts: a pair of words stands only far behind in long texts."""
    monkeypatch.setattr(language_model, "SHARD_WORDS", 8000)
    text = ("x" * 200 + " ") * 10_001 + "tail next " * 3000
    docs = spark.createDataFrame([(i, text) for i in range(4)], "doc_id bigint, text string").repartition(4)
    model = train(docs)
    assert {b"tail", b"next", b"x" * 200} < set(model.entries)
    entries = np.array([model.entries[w] for w in words_of("tail next " * 50)])
    by_count = 100 * math.log(3000 / 16_002)
    assert model.network.log_likelihoods([entries])[0] > by_count / 2


def test_packed_codes_are_small_and_complete():
    rng = np.random.default_rng(3)
    texts = [np.minimum(rng.zipf(1.3, n), 300_000).astype(np.int32) - 1 for n in (1, 700, 2, 30_000, 1, 5000)]
    packed = pack_codes(texts)
    found = unpack_codes(packed, np.array([len(t) for t in texts]))
    assert found.tolist() == [code for t in texts for code in sorted(t.tolist())]
    assert len(packed) < 2 * len(found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert score_documents(docs, F.lit(False), train(docs)).count() == 0
