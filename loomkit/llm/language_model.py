"""Scoring whole documents with a recurrent language model and corpus-wide word counts.

Frequent words are predicted by the recurrent model from what came before; all
others share one of its entries and are told apart by their counts in the whole
training text.  The recurrent model learns from all of that text too, in rounds:
shards of it are learnt from side by side, each from the same weights, and the
average of what they end in starts the next round.  Counting words takes two shuffles of distinct words per block of
text: to add a word's counts over all blocks, and to bring the sums back.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat
from zlib import compress, decompress

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.llm.recurrent import END, OTHER, STEP, VOCABULARY, RecurrentModel
from loomkit.operators import stage

SHARD_WORDS = 300_000  # learnt from in a row before weights are averaged
PIECE_WORDS = 30_000
ROUNDS = 8  # in which all training text is learnt from once
LEAST_SHARDS = 24  # fewer are learnt from again, up to ``MOST_PASSES`` times in all
MOST_PASSES = 3
DISTINCT_WORDS = 500_000  # counted in memory at a time
BLOCK_BYTES = 8_000_000
END_WORD = b""  # counts as a word of its own
_LOG10 = np.log(10)


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z in lower case, then the end."""
    return [*(text or "").encode().lower().split(), END_WORD]


class WordModel:
    """A recurrent model over frequent words, given the most frequent first with their counts."""

    def __init__(self, common: list[tuple[bytes, int]], ends: int, others: int):
        self.entries = {END_WORD: END} | {w: OTHER + 1 + i for i, (w, _) in enumerate(common)}
        self.network = RecurrentModel(np.array([ends, others, *(n for _, n in common)]))


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(words_of(text))
            if len(counts) >= DISTINCT_WORDS:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts = Counter()
    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def _pieces(shared):
    """Whole texts in a row as entries of the model."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries, number = shared.value.entries, TaskContext.get().partitionId() << 32
        found = []
        for batch in batches:
            for text in batch["text"]:
                found.extend(map(entries.get, words_of(text), repeat(OTHER)))
                if len(found) >= PIECE_WORDS:
                    yield pd.DataFrame({"piece": [number], "entries": [compress(np.array(found, dtype="<i2"), 1)]})
                    found, number = [], number + 1
        if found:
            yield pd.DataFrame({"piece": [number], "entries": [compress(np.array(found, dtype="<i2"), 1)]})

    return run


def _learn(shared, step: float):
    """The weights after each shard, times its words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = shared.value.network.flat()
        for batch in batches:
            for pieces in batch["pieces"]:
                entries = np.concatenate([np.frombuffer(decompress(p["entries"]), dtype="<i2") for p in pieces]).astype(np.int64)
                network = shared.value.network
                network.put(start)
                network.fit(entries, step)
                yield pd.DataFrame({"words": [len(entries)],
                                    "weights": [(network.flat().astype(np.float64) * len(entries)).tobytes()]})
        shared.value.network.put(start)  # the worker may use the model again

    return run


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words, weights = 0, 0
    for batch in batches:
        for n, part in zip(batch["words"], batch["weights"]):
            words, weights = words + n, weights + np.frombuffer(part)
    if words:
        yield pd.DataFrame({"words": [words], "weights": [weights.tobytes()]})


def train(docs: DataFrame) -> WordModel:
    """Learn from all texts of ``docs``; its most frequent words get entries of their own."""
    spark, texts = docs.sparkSession, docs.select("text")
    counts = stage(texts.mapInPandas(_count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")),
                   "word_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_end = F.length("word") == 0
    ends = counts.where(is_end).agg(F.sum("n")).first()[0] or 0
    common = [(bytes(r.word), r.n) for r in
              counts.where(~is_end).orderBy(F.desc("n"), "word").limit(VOCABULARY - 2).collect()]
    model = WordModel(common, ends, total - ends - sum(n for _, n in common))
    if not total:
        return model

    n_shards = math.ceil(total / SHARD_WORDS)
    pieces = texts.mapInPandas(_pieces(spark.sparkContext.broadcast(model)), "piece bigint, entries binary")
    shard = F.pmod(F.xxhash64("piece"), F.lit(n_shards)).alias("shard")
    shards = stage(pieces.groupBy(shard).agg(F.array_sort(F.collect_list(F.struct("piece", "entries"))).alias("pieces")),
                   "shards")
    rounds = min(ROUNDS, n_shards)
    passes = min(MOST_PASSES, math.ceil(LEAST_SHARDS / n_shards))
    side_by_side = math.ceil(n_shards / rounds)
    for i in range(rounds * passes):
        step = STEP / (1 + MOST_PASSES * i / (rounds * passes))
        part = shards.where(F.col("shard") % rounds == i % rounds).select("pieces").repartition(side_by_side)
        learnt = part.mapInPandas(_learn(spark.sparkContext.broadcast(model), step), "words bigint, weights binary")
        sums = learnt.repartition(math.isqrt(side_by_side)).mapInPandas(_add_up, learnt.schema).collect()
        if sums:
            weights = sum(np.frombuffer(r.weights) for r in sums) / sum(r.words for r in sums)
            model.network.put(weights)
    return model


def pack_codes(texts: list[np.ndarray]) -> bytes:
    """The word codes of texts in a few bits each; their order within a text is lost, as sums don't need it."""
    text = np.repeat(np.arange(len(texts), dtype=np.int64), [len(t) for t in texts])
    ordered = np.sort(text << 32 | np.concatenate(texts))
    steps = np.diff(ordered, prepend=0)
    first = np.diff(text, prepend=-1) > 0
    steps[first] = ordered[first] & 0xFFFFFFFF  # a text's first code stands as it is
    return compress(np.ascontiguousarray(steps.astype("<i4").view(np.uint8).reshape(-1, 4).T), 1)


def unpack_codes(packed: bytes, sizes: np.ndarray) -> np.ndarray:
    """The codes of all texts in a row, ascending in each; every text has at least one."""
    steps = np.ascontiguousarray(np.frombuffer(decompress(packed), np.uint8).reshape(4, -1).T).view("<i4").reshape(-1)
    sums = np.cumsum(steps, dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    return sums - np.repeat(sums[starts] - steps[starts], sizes)


_BLOCKS = ("block bigint, doc_ids array<bigint>, held_out array<boolean>, sizes array<bigint>, chances array<double>, "
           "codes binary, words array<binary>, counts array<bigint>, frequent binary, n_train bigint, n_frequent bigint")


def _blocks(shared):
    """Blocks of texts as codes of their distinct words, with counts of the training text and the network's part."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, number = shared.value, TaskContext.get().partitionId() << 32
        rows, size = [], 0
        for batch in batches:
            for row in zip(batch["doc_id"].array, batch["held_out"], batch["text"]):
                rows.append(row)
                size += len(row[2] or "")
                if size >= BLOCK_BYTES:
                    yield _block(model, number, rows)
                    rows, size, number = [], 0, number + 1
        if rows:
            yield _block(model, number, rows)

    return run


def _block(model: WordModel, number: int, rows: list[tuple]) -> pd.DataFrame:
    rows = sorted(rows, key=lambda r: bool(r[1]))  # codes set the order of sums: held-out texts get theirs last
    index: dict[bytes, int] = defaultdict()
    index.default_factory = index.__len__  # a new word gets the next code
    coded = [np.fromiter(map(index.__getitem__, words_of(text)), dtype=np.int32) for *_, text in rows]
    words = list(index)
    entries = np.array([model.entries.get(w, OTHER) for w in words], dtype=np.int64)
    frequent = entries != OTHER
    learnt = [c for c, (_, held_out, _) in zip(coded, rows) if not held_out]
    counts = np.bincount(np.concatenate(learnt) if learnt else np.array([], dtype=int), minlength=len(words))
    return pd.DataFrame({
        "block": [number], "doc_ids": [[None if pd.isna(r[0]) else int(r[0]) for r in rows]],
        "held_out": [[bool(r[1]) for r in rows]], "sizes": [[len(c) for c in coded]],
        "chances": [model.network.log_likelihoods([entries[c] for c in coded])],
        "codes": [pack_codes(coded)], "words": [words], "counts": [counts],
        "frequent": [frequent.tobytes()], "n_train": [counts.sum()], "n_frequent": [counts[frequent].sum()]})


def _score(total: int, distinct: int, others: int, distinct_others: int):
    """Put the network's part and the corpus counts together."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                counts = np.zeros(len(r.frequent), dtype=np.int64)
                counts[r.places] = r.totals
                rare = ~np.frombuffer(r.frequent, dtype=bool)
                base = np.log10((counts + 1) / (total + distinct + 1))
                among = np.where(rare, np.log10((counts + 1) / (others + distinct_others + 1)), 0)
                codes, starts = unpack_codes(r.codes, r.sizes), np.cumsum(r.sizes) - r.sizes
                yield pd.DataFrame({
                    "doc_id": list(r.doc_ids), "held_out": r.held_out, "n_tokens": r.sizes,
                    "n_known": np.add.reduceat((counts > 0)[codes].astype(np.int64), starts), "train_tokens": total,
                    "base_score": np.add.reduceat(base[codes], starts),
                    "score": r.chances / _LOG10 + np.add.reduceat(among[codes], starts)})

    return run


def score_documents(docs: DataFrame, held_out, model: WordModel) -> DataFrame:
    """The log10 likelihood of every whole text, next to that of an add-one unigram model.

    ``held_out`` is a condition on ``docs``; the word counts come from all other
    rows.  Returns ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score``, one row per row of ``docs``.  A NULL or empty text is
    its end alone.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    # Ids are text on the way through pandas, which would turn whole numbers beside a NULL into inexact ones.
    needed = docs.select(F.col("doc_id").cast("bigint").cast("string").alias("doc_id"), "text", held_out.alias("held_out"))
    blocks = needed.mapInPandas(_blocks(shared), _BLOCKS)
    blocks = stage(blocks, "word_blocks", compression="zstd")

    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word"))
    words = words.select("block", "place", "word.words", "word.counts")
    same = Window.partitionBy("words")
    summed = words.select("block", "place", F.sum("counts").over(same).alias("total"),
                          (F.min("block").over(same) == F.col("block")).alias("first"))
    back = stage(summed.groupBy("block").agg(
        F.collect_list("place").alias("places"), F.collect_list("total").alias("totals"),
        F.count_if(F.col("first") & (F.col("total") > 0)).alias("distinct")), "word_totals")

    n = blocks.agg(F.sum("n_train"), F.sum("n_frequent")).first()
    total, frequent = n[0] or 0, n[1] or 0
    distinct = back.agg(F.sum("distinct")).first()[0] or 0
    score = _score(total, distinct, total - frequent, max(0, distinct - len(model.entries)))
    ids = F.col("doc_ids").cast("array<string>").alias("doc_ids")
    joined = blocks.select("block", ids, "held_out", "sizes", "chances", "codes", "frequent").join(back, "block")
    found = joined.drop("distinct").mapInPandas(
        score, "doc_id string, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")
    return found.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood of every text in ``documents``, learnt from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_documents(docs, held_out, train(docs.where(~held_out)))
