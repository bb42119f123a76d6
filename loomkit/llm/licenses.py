"""Licence notices in files, found by their rarest words.

Every notice is a short sequence of words.  An index holds, for the words that
the fewest files contain, where they stand in which notice.  A file's words are
looked up there; each hit says where the notice would have to start.  Where
several rare words of a notice agree on a start, the notice counts if its
mandatory phrase stands at that place.  The name of a licence counts by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that name a licence by themselves.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Openings of public licence texts; the words between asterisks are the mandatory phrase.
NOTICES = {
    "mit": "*permission is hereby granted free of charge* to any person obtaining a copy of this software",
    "isc": "*permission to use copy modify and or distribute this software* for any purpose with or without fee",
    "bsd": "*redistribution and use in source and binary forms* with or without modification are permitted",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the "
           "*gnu general public license*",
    "lgpl": "under the terms of the *gnu lesser general public license* as published by the free software foundation",
    "mpl-2": "subject to the terms of the *mozilla public license* v 2 0",
    "apache-2": "licensed under the *apache license version 2* 0 the license",
    "cc-by-nc": "licensed under *cc by nc* 4 0",
    "cc-by": "this work is licensed under a *creative commons attribution* 4 0 international license",
    "unlicense": "this is free and unencumbered software *released into the public domain*",
}
NAMED = {"gpl", "lgpl", "mpl-2", "apache-2", "cc-by-nc", "cc-by"}  # notices whose mandatory phrase is the licence's name
OTHER_WORDS = 2  # rare words outside the mandatory phrase that must agree with one inside it
# Words are runs of 0-9, a-z (A-Z in lower case) and non-ASCII characters.
_PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


class NoticeIndex:
    """Notices by their rarest words, given in how many of ``files`` each word occurs."""

    def __init__(self, files: int, containing: dict[bytes, int]):
        self.weight = {w: math.log((files + 1) / (containing.get(w, 0) + 1)) + 1e-6 for w in notice_words()}
        self.postings: dict[bytes, list[tuple]] = {}
        self.notices: list[tuple] = []
        for label, phrase in PHRASES.items():
            words = words_of(phrase)
            self._add(label, words, 0, len(words), True)
        for label, notice in NOTICES.items():
            before, phrase, _ = (words_of(part) for part in notice.split("*"))
            words, start, end = words_of(notice), len(before), len(before) + len(phrase)
            if label in NAMED:
                self._add(label, words, start, end, False)
                continue
            rarest = sorted(range(len(words)), key=lambda i: -self.weight[words[i]])
            inside = [i for i in rarest if start <= i < end][:1]
            outside = [i for i in rarest if not start <= i < end][:OTHER_WORDS]
            self.notices.append((label, words, start, end, [(i, words[i]) for i in inside + outside]))

    def _add(self, label: str, words: list[bytes], start: int, end: int, is_phrase: bool) -> None:
        rarest = max(range(start, end), key=lambda i: self.weight[words[i]])
        self.postings.setdefault(words[rarest], []).append((rarest, label, words, start, end, is_phrase))

    def scan(self, text: str | None) -> tuple:
        """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of a whole text."""
        words = words_of(text)
        places, base, labels, score = [], set(), set(), 0.0
        for rare in self.postings.keys() & set(words):
            at = -1
            for _ in range(words.count(rare)):
                at = words.index(rare, at + 1)
                for offset, label, notice, start, end, is_phrase in self.postings[rare]:
                    first = at - offset
                    if first + start < 0 or words[first + start : first + end] != notice[start:end]:
                        continue
                    labels.add(label)
                    if is_phrase:
                        places.append(first)
                        base.add(label)
                    else:
                        score = max(score, self._likeness(words, notice, first))
        present = set(words)
        for label, notice, start, end, rare in self.notices:
            if not all(w in present for _, w in rare):
                continue
            for first in set.intersection(*({i - offset for i, w in enumerate(words) if w == r} for offset, r in rare)):
                if first + start >= 0 and words[first + start : first + end] == notice[start:end]:
                    labels.add(label)
                    score = max(score, self._likeness(words, notice, first))
        if base:
            score = max(score, 0.5)
        joined = [",".join(sorted(x)) for x in (base, labels)]
        return (len(words), len(places), min(places, default=None), max(places, default=None), *joined, score)

    def _likeness(self, words: list[bytes], notice: list[bytes], first: int) -> float:
        """The share of the notice's words that stand in place, rare ones counting more."""
        weights = np.array([self.weight[w] for w in notice])
        same = [0 <= first + i < len(words) and words[first + i] == w for i, w in enumerate(notice)]
        return float(weights[same].sum() / weights.sum())


def notice_words() -> set[bytes]:
    return {w for text in [*PHRASES.values(), *NOTICES.values()] for w in words_of(text)}


def build_index(docs: DataFrame) -> NoticeIndex:
    """The index for a corpus, from how many of all its texts contain each word of the notices."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, found, files = notice_words(), dict.fromkeys(notice_words(), 0), 0
        for batch in batches:
            files += len(batch)
            for text in batch["text"]:
                for word in wanted.intersection(words_of(text)):
                    found[word] += 1
        yield pd.DataFrame({"word": [b"", *found], "files": [files, *found.values()]})

    counted = docs.select("text").mapInPandas(count, "word binary, files bigint")
    totals = {bytes(r.word): r.files for r in counted.groupBy("word").agg(F.sum("files").alias("files")).collect()}
    return NoticeIndex(totals.pop(b"", 0), totals)


def scan_licenses(docs: DataFrame, index: NoticeIndex) -> DataFrame:
    """The licence notices of every whole text, one row per row of ``docs``.

    ``n_base, first_word, last_word, base_labels`` tell where the phrases that
    name a licence stand; ``labels`` has those of longer notices too, and
    ``score`` is the share of the best notice that is there (0.5 at least with a
    phrase).  A NULL or empty text has no words and no labels (empty strings).
    Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([shared.value.scan(t) for t in batch["text"]], columns=names, dtype=object)
            yield found.assign(doc_id=batch["doc_id"].array)[["doc_id", *names]]

    schema = ("doc_id string, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")
    # Ids are text on the way through pandas, which would turn whole numbers beside a NULL into inexact ones.
    found = docs.select(F.col("doc_id").cast("bigint").cast("string").alias("doc_id"), "text").mapInPandas(scan, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every text of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scan_licenses(docs, build_index(docs))
