"""Benchmark matches and licence notices against brute force."""

from __future__ import annotations

import random
import re

from loomkit.llm.decontamination import benchmark_matches, best_match, drop_contaminated
from loomkit.llm.licenses import PHRASES, build_index, scan_licenses

ITEM = "which of the seven rivers runs north before it meets the sea at the old harbour"


def edit_distance(item: str, text: str) -> int:
    """The least distance of an item to any part of a text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row = row, [i]
        for j, d in enumerate(text):
            row.append(min(last[j + 1] + 1, row[-1] + 1, last[j] + (c != d)))
    return min(row)


def test_bit_parallel_distance_equals_the_full_table():
    rng = random.Random(3)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc ", k=rng.randint(1, 20))) for _ in range(2))
        match = best_match(item, text, len(item))
        assert (match[0] if match else len(item)) == edit_distance(item, text)


def test_items_are_found_with_few_edits(spark):
    changed = ITEM.replace("seven", "sevn").replace("old", "odd")
    far = ITEM.replace("rivers", "xxxxxx")
    rows = [(1, f"Intro. {ITEM.upper()}\n end"), (2, f"a {changed} b"), (3, far), (4, None), (5, ""), (None, ITEM),
            (6, ("filler " * 5000) + ITEM.replace(" ", "\n")), (1, "clean")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id bigint, text string, items int")
    benchmark = spark.createDataFrame([(9, ITEM), (8, ITEM), (7, None), (6, "clean"), (5, "x" * 200)],
                                      "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in benchmark_matches(docs, benchmark).collect()}
    assert found == {(1, 8, 0), (2, 8, 2), (None, 8, 0), (6, 8, 0)}
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(3, far), (4, None), (5, ""), (1, "clean")}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_short_items_are_found_unchanged_and_as_whole_words(spark):
    rows = [(1, "So: Who wrote\nHamlet? Nobody."), (2, "who wrote hamlets"), (3, "who wrote hamlet"), (4, "who wrot hamlet"),
            (5, "问：中国的首都是哪里？北京"), (6, "中国的首都")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = [(1, "Who wrote Hamlet"), (2, "中国的首都是哪里"), (3, "nobody")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in benchmark_matches(docs, benchmark).collect()}
    assert found == {(1, 1, 0), (3, 1, 0), (5, 2, 0)}
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {2, 4, 6}


def test_licence_phrases_match_a_plain_search(spark):
    rng = random.Random(8)
    parts = [*PHRASES.values(), "Under the MIT-License!", "cc", "by", "nc", "under the", "license version 2", "é", "word"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(150)] + [None, "", "...", "CC BY-NC 4.0"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, labels int")
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for r in scan_licenses(docs, build_index(docs)).collect():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (texts[r.doc_id] or "").translate(low))
        places = [(i, label) for label, phrase in PHRASES.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_longer_notices_and_empty_tables(spark):
    text = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    row = scan_licenses(docs, build_index(docs)).first()
    assert (row.base_labels, row.labels, round(row.score, 6)) == ("", "mit", 1.0)
    assert scan_licenses(docs.limit(0), build_index(docs.limit(0))).count() == 0


def test_prose_with_words_of_a_notice_is_no_notice(spark):
    texts = ["The photographs were released into the public domain in 1950",
             "This is free and unencumbered software released into the public domain.",
             "See the GNU General Public License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.labels for r in scan_licenses(docs, build_index(docs)).collect()}
    assert found == {0: "", 1: "unlicense", 2: "gpl"}
