"""The classifier on made-up texts, its tables against the filters, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from loomkit.llm import toxicity
from loomkit.llm.toxicity import ToxicityModel, drop_toxic, train, with_toxicity, word_buckets

WORDS = [f"word{i}" for i in range(200)]


def made_up(n: int, seed: int) -> list[tuple[int, str, str, int]]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = i % 5 == 0
        words = rng.choices(WORDS, k=40)
        if toxic:  # invented insults
            words[rng.randrange(40)] = rng.choice(["Blargh!", "zorp", "blargh."])
        rows.append((i, " ".join(words), "en", int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = made_up(900, 1)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    labels = docs.selectExpr("doc_id", "toxic").union(spark.sql("select 1L, 1")).union(spark.sql("select 2L, null"))
    return train(docs.drop("toxic"), labels)


def test_held_out_texts_are_told_apart(model):
    rows = made_up(300, 2)
    predicted = model.scores([r[1] for r in rows]) >= 0.5
    assert np.mean(predicted == [r[3] for r in rows]) > 0.97


def test_scores_do_not_depend_on_blocks_or_neighbours(model, monkeypatch):
    texts = [r[1] for r in made_up(20, 3)] + ["", None, "zorp", " ".join(WORDS * 5) + " zorp"]
    whole = model.scores(texts)
    assert np.allclose(whole, [model.scores([t])[0] for t in texts], atol=1e-5)
    monkeypatch.setattr(toxicity, "BLOCK_WORDS", 50)
    assert np.allclose(whole, model.scores(texts), atol=1e-5)


def test_word_buckets_ignore_case_and_punctuation():
    assert (word_buckets("Zorp!! blargh") == word_buckets("zorp BLARGH...")).all()


def test_odd_rows_and_filter(spark, model):
    rows = [(1, None, None, 5), (1, "", "xx", 5), (None, "zorp zorp blargh", "en", 5), (2, "word1 word2 " * 30, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score int")
    found = with_toxicity(docs, model).collect()
    assert all(0 <= r.toxicity <= 1 for r in found)
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(r[1] or "" for r in rows if r[0])


@pytest.mark.parametrize("train_texts", [4000, 300])
def test_every_language_with_enough_clean_texts_gets_a_threshold(spark, train_texts):
    rows = [(i, text, ("en", "fr", "de")[i % 3], toxic) for i, text, _, toxic in made_up(900, 4)]
    rows += [(i, "word1 word2", "es", 0) for i in range(900, 950)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    model = train(docs.drop("toxic"), docs.select("doc_id", "toxic"), train_texts)
    assert set(model.thresholds) == {"en", "fr", "de"}
    scores = model.scores([r[1] for r in rows])
    limits = np.array([model.thresholds.get(r[2], model.threshold) for r in rows])
    toxic = np.array([r[3] for r in rows])
    assert np.mean((scores >= limits) == toxic) > 0.95


def test_labels_of_other_texts_change_nothing(spark):
    docs = spark.createDataFrame(made_up(300, 5), "doc_id bigint, text string, lang string, toxic int")
    labels, texts = docs.select("doc_id", "toxic"), ["zorp word1 word2", "word3 word4"]
    found = [train(docs.drop("toxic"), labels.union(spark.range(1000, 1000 + n).selectExpr("id", "1")), 40).scores(texts).tolist()
             for n in (0, 900)]
    assert found[0] == found[1]


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a", "en")], "doc_id bigint, text string, lang string")
    model = train(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert drop_toxic(docs, model).count() == 1


def test_unseen_forms_share_their_stem():
    """Made-up texts: only other endings of the bad stem were ever labelled."""
    rng = np.random.default_rng(3)
    plain = ["stone", "river", "cloud", "maple", "ember"]
    endings = ["en", "ung", "isch", "ado", "eur", "ant", "ity", "aux"]
    texts = [" ".join(rng.choice(plain, 12)) + (f" blargz{endings[i % 8]}" if i % 2 else "") for i in range(800)]
    model = ToxicityModel()
    model.fit([word_buckets(t) for t in texts], np.arange(800, dtype=np.float32) % 2)
    model.tabulate()
    unseen, clean = model.scores(["stone river blargzoid cloud", "stone river cloud maple"])
    assert unseen > 0.5 > clean
