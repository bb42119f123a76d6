"""Language identification by prediction by partial matching.

Every language has a context tree: how often each byte followed each context of
up to ``ORDER`` bytes.  A byte costs its share of the longest context that the
language knows; where the byte never followed it, the text pays for the escape
and goes on with a context one byte shorter, down to one of 256 equal bytes.
The statistics are frozen after training, so the cost of a byte depends on the
last bytes alone and is worked out once per byte sequence.  A text's language is
the one with the shortest code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.hashing import IntegerIndex
from loomkit.session import bound_batches

ORDER = 4  # bytes of context
TRAIN_BYTES = 400_000  # bytes of text that each language learns from
LEAST_DOCS = 20  # texts a language learns from at least, where it has them
BLOCK_BYTES = 1 << 18
UNKNOWN = "und"
DOUBT_BITS = 16  # a short word in capitals may cost so much more than random bytes, and still be prose
_UNIFORM_BITS = 8.0
_BYTE = np.uint64(8)


def _recent(data: np.ndarray) -> np.ndarray:
    """At each byte the last ``ORDER + 1`` bytes as one integer, the newest in the lowest byte."""
    found = np.zeros(len(data), dtype=np.uint64)
    for back in range(min(ORDER + 1, len(data))):
        found[back:] |= data[: len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    return found


class _Level:
    """What one context length knows: the bits of each seen sequence, and of an escape from each context."""

    def __init__(self, order: int, recent: list[np.ndarray], lower: _Level | None):
        self.width, self.lower = np.uint64((1 << (8 * (order + 1))) - 1), lower
        counted = [np.unique(r & self.width, return_counts=True) for r in recent]
        sequences = np.unique(np.concatenate([s for s, _ in counted]))
        contexts = np.unique(sequences >> _BYTE)
        self.escape = np.zeros((len(contexts), len(recent)), dtype=np.float32)
        self.bits = np.tile(_UNIFORM_BITS, (len(sequences), len(recent))).astype(np.float32)
        if lower:
            self.bits = lower.cost(sequences)
        for language, (seen, count) in enumerate(counted):
            at = np.searchsorted(contexts, seen >> _BYTE)
            total = np.bincount(at, weights=count, minlength=len(contexts))
            kinds = np.bincount(at, minlength=len(contexts))
            known = kinds > 0
            self.escape[known, language] = -np.log2(kinds[known] / (total + kinds)[known])
            self.bits[:, language] += self.escape[np.searchsorted(contexts, sequences >> _BYTE), language]
            self.bits[np.searchsorted(sequences, seen), language] = -np.log2(count / (total + kinds)[at])
        self.sequences, self.contexts = IntegerIndex(sequences), IntegerIndex(contexts)

    def cost(self, recent: np.ndarray) -> np.ndarray:
        """Bits of each sequence's last byte, one column per language."""
        row = self.sequences.find(recent & self.width)
        bits = self.bits[row]
        new = np.flatnonzero(row < 0)
        if len(new):
            context = self.contexts.find((recent[new] & self.width) >> _BYTE)
            escaped = np.where((context >= 0)[:, None], self.escape[context], 0)
            bits[new] = escaped + (self.lower.cost(recent[new]) if self.lower else _UNIFORM_BITS)
        return bits


class LanguageModel:
    """Context trees of several languages, learnt from ``{language: texts}``."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        gap = b"\0" * ORDER  # every text starts without context
        recent = [np.concatenate([_recent(np.frombuffer(gap + t.encode(), dtype=np.uint8))[ORDER:] for t in texts[x]])
                  for x in self.languages]
        self.tree = None
        for order in range(ORDER + 1 if self.languages else 0):
            self.tree = _Level(order, recent, self.tree)

    def code_lengths(self, texts: list[str | None]) -> np.ndarray:
        """Bits of each whole text, one column per language."""
        found = np.zeros((len(texts), len(self.languages)))
        for data, starts, owners in self._blocks(texts):
            bits = self.tree.cost(_recent(data))
            for back in range(ORDER):  # the context in front of a piece costs nothing
                bits[starts + back] = 0
            np.add.at(found, owners, np.add.reduceat(bits, starts, axis=0, dtype=np.float64))
        return found

    @staticmethod
    def _blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of bytes with the start and the text of each piece; a long text goes on in the next block."""
        gap, pieces, owners, size = b"\0" * ORDER, [], [], 0
        for owner, text in enumerate(texts):
            data = gap + (text or "").encode()
            for at in range(ORDER, len(data), BLOCK_BYTES):
                pieces.append(data[at - ORDER : at + BLOCK_BYTES])
                owners.append(owner)
                size += len(pieces[-1])
                if size >= BLOCK_BYTES:
                    yield _joined(pieces, owners)
                    pieces, owners, size = [], [], 0
        if pieces:
            yield _joined(pieces, owners)


def _joined(pieces: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *(len(p) for p in pieces[:-1])])
    return np.frombuffer(b"".join(pieces), dtype=np.uint8), starts, np.array(owners)


def train(docs: DataFrame, train_bytes: int = TRAIN_BYTES) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a ``lang`` and a text.

    About ``train_bytes`` per language are used, of texts chosen by a hash of
    ``doc_id``; a longer text counts with its first ``train_bytes`` characters.
    """
    labelled = docs.where("lang is not null and text <> ''").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size"), F.count(F.lit(1)).alias("n"))
    shares = {r.lang: max(train_bytes / r.size, LEAST_DOCS / r.n) for r in sizes.collect()}
    if not shares:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    drawn = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0))), F.lit(1_000_000)) < share * 1_000_000
    texts: dict[str, list[str]] = {}
    for r in labelled.where(drawn).select("lang", F.substring("text", 1, train_bytes).alias("text")).collect():
        texts.setdefault(r.lang, []).append(r.text)
    return LanguageModel(texts)


def with_language(docs: DataFrame, model: LanguageModel, to: str = "language") -> DataFrame:
    """``docs`` with a struct column ``to``: ``lang_pred, score, bits_per_byte``.

    Only the text is looked at.  ``lang_pred`` is ``und`` (score 0) for texts
    that are NULL or have no letter.  ``score`` is the chance of the language
    against the others; ``bits_per_byte`` is the length of the shortest code.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    bound_batches(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        names = shared.value.languages
        if not names:
            return pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "bits_per_byte": _UNIFORM_BITS}, index=texts.index)
        bits = shared.value.code_lengths(list(texts))
        best = bits.argmin(axis=1)
        least = bits.min(axis=1)
        score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
        size = np.array([max(1, len((t or "").encode())) for t in texts])
        return pd.DataFrame({"lang_pred": np.array(names, dtype=object)[best], "score": score,
                             "bits_per_byte": least / size})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                       F.lit(_UNIFORM_BITS).alias("bits_per_byte"))
    found = docs.withColumn(to, identify.asNondeterministic()("text"))
    return found.withColumn(to, F.when(lettered, F.col(to)).otherwise(nothing))


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` in a language that the model knows, all columns as they are.

    A text goes if it has no letters, or if even its best language explains it
    worse than random bytes would, by more than ``DOUBT_BITS``.
    """
    found = with_language(docs, model, "_language")
    excess = (F.col("_language.bits_per_byte") - _UNIFORM_BITS) * F.octet_length("text")
    return found.where((F.col("_language.lang_pred") != UNKNOWN) & (excess < DOUBT_BITS)).drop("_language")


def held_out(modulus: int, remainder: int):
    """Whether a row is kept from training, by a checksum of its ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text in ``documents``, learnt from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = held_out(4, 2)
    found = with_language(docs.select("doc_id", "text"), train(docs.where(~kept)))
    return found.select("doc_id", kept.alias("held_out"), "language.*")
