"""Code lengths against a direct computation, and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from loomkit.llm.language_id import ORDER, LanguageModel, keep_known_languages, train, with_language

# Made-up training texts.
TEXTS = {"en": ["the thing that the other one had", "and then there was nothing"],
         "de": ["der ding das die andere hatte", "und dann war da nichts über"]}


def direct(texts: list[str], text: str) -> float:
    """Bits of a text, one byte and one context after the other."""
    followers = defaultdict(Counter)
    for t in texts:
        data = b"\0" * ORDER + t.encode()
        for i in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                followers[data[i - k : i]][data[i]] += 1
    data, bits = b"\0" * ORDER + text.encode(), 0.0
    for i in range(ORDER, len(data)):
        for k in range(ORDER, -1, -1):
            seen = followers.get(data[i - k : i])
            if seen and data[i] in seen:
                bits -= math.log2(seen[data[i]] / (seen.total() + len(seen)))
                break
            if seen:
                bits -= math.log2(len(seen) / (seen.total() + len(seen)))
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_direct_computation():
    model = LanguageModel(TEXTS)
    texts = ["then the über zq", "d", "", None, "漢字 \0 the"]
    for text, bits in zip(texts, model.code_lengths(texts)):
        assert [round(b, 2) for b in bits] == [round(direct(TEXTS[x], text or ""), 2) for x in model.languages]


def test_long_texts_cost_the_same_in_blocks(monkeypatch):
    model = LanguageModel(TEXTS)
    text = "the other thing und nichts " * 50
    whole = model.code_lengths([text, "the"])
    monkeypatch.setattr("loomkit.llm.language_id.BLOCK_BYTES", 64)
    assert abs(model.code_lengths([text, "the"]) - whole).max() < 0.01


def test_odd_rows_and_filter(spark):
    rows = [(i, t, lang, "x") for lang, texts in TEXTS.items() for i, t in enumerate(texts * 3)]
    rows += [(90, None, "en", "x"), (91, "", None, "x"), (92, "12 34", None, "x"), (93, "漢字漢字漢字", None, "x"),
             (None, "the other thing", None, "x"), (94, "the " * 5000, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
    model = train(docs)
    found = {(r.doc_id, r.text): r.language for r in with_language(docs, model).collect()}
    assert found[90, None].lang_pred == found[91, ""].lang_pred == found[92, "12 34"].lang_pred == "und"
    assert found[None, "the other thing"].lang_pred == found[94, "the " * 5000].lang_pred == "en"
    assert all(0 <= x.score <= 1 for x in found.values())
    kept = keep_known_languages(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 4, 5, None, 94}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id bigint, text string, lang string")
    assert with_language(docs, train(docs)).first().language.lang_pred == "und"


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = train(docs.where("doc_id % 4 <> 2"))
    found = with_language(docs.where("doc_id % 4 = 2"), model)
    assert found.selectExpr("avg(int(language.lang_pred = lang))").first()[0] > 0.98
