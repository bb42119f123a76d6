"""Toxicity scores from a convolutional text classifier, trained in numpy.

Words are hashed into embeddings, whole and by their openings, so that an
inflected form not seen in training still shares its stem's.  Filters of several
widths slide over them, and the strongest answer of each filter anywhere in the
text feeds one logistic unit.  A filter is linear in its words' embeddings, so after training its answer
to every hashed word at every place in its window is a table: scoring a text is
looking words up and adding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import lookup_join, stage
from loomkit.session import bound_batches

WIDTHS = (1, 2, 3)
FILTERS = 6  # per width
EMBEDDING = 8
BUCKETS = 1 << 16
OPENINGS = (4, 6)  # bytes of a word that are hashed beside the whole of it
TRAIN_TEXTS = 4000  # texts of each label that are drawn at most, on average
EPOCHS = 4
BATCH_TEXTS = 32
STEP = 0.05
CALIBRATION_SHARE = 0.25  # of the drawn texts that the weights don't learn from
CLEAN_SHARE = 0.998  # of a language's clean calibration texts that must stay under its threshold
LEAST_CLEAN = 200  # calibration texts that a language needs for a threshold of its own
BLOCK_WORDS = 1 << 16
_GAP = max(WIDTHS) - 1

# Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
_PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def word_buckets(text: str | None) -> np.ndarray:
    """The hashed words of a whole text with their openings, a row each, then empty places (bucket 0)."""
    words = (text or "").encode().translate(_PLAIN).split()
    found = np.zeros((max(1, len(words)) + _GAP, 1 + len(OPENINGS)), dtype=np.int32)
    for i, size in enumerate((None, *OPENINGS)):
        hashes = np.fromiter((crc32(w[:size]) for w in words), dtype=np.uint32, count=len(words))
        found[: len(words), i] = hashes % (BUCKETS - 1) + 1
    return found


class ToxicityModel:
    """The network's weights, and thresholds by language once calibrated."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.words = rng.normal(0, 0.1, (BUCKETS, EMBEDDING)).astype(np.float32)
        self.words[0] = 0
        self.filters = [rng.normal(0, 0.5, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.biases = np.zeros((len(WIDTHS), FILTERS), dtype=np.float32)
        self.output = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.offset = np.float32(-2.0)
        self.threshold, self.thresholds = 0.5, {}
        self._squares: dict[str, np.ndarray] = {}

    def _move(self, name: str, value: np.ndarray, slope: np.ndarray, rows: np.ndarray | None = None) -> None:
        """One Adagrad step, for some rows of a table or for all of it."""
        squares = self._squares.setdefault(name, np.full(np.shape(value), 1e-2, dtype=np.float32))
        at = slice(None) if rows is None else rows
        squares[at] += slope**2
        value[at] -= STEP * slope / np.sqrt(squares[at])

    def fit(self, texts: list[np.ndarray], toxic: np.ndarray, rarer: float = 1.0, seed: int = 7) -> None:
        """Learn from hashed texts and their labels (0 or 1); toxic ones are ``rarer`` times as frequent outside."""
        rng = np.random.default_rng(seed)
        offset = np.array([self.offset])
        for _ in range(EPOCHS):
            order = rng.permutation(len(texts))
            for batch in np.split(order, range(BATCH_TEXTS, len(order), BATCH_TEXTS)):
                self._learn([texts[i] for i in batch], toxic[batch], offset)
        self.offset = offset[0] + np.float32(np.log(rarer))
        self._squares = {}

    def _learn(self, texts: list[np.ndarray], toxic: np.ndarray, offset: np.ndarray) -> None:
        words = np.concatenate([*texts, np.zeros_like(texts[0][:_GAP])])
        starts = np.cumsum([0, *(len(t) for t in texts[:-1])])
        ends = starts + [len(t) - _GAP for t in texts]  # windows that start later would see the next text
        embedded = self.words[words].sum(axis=1)
        pooled, places = [], []
        for i, width in enumerate(WIDTHS):
            answers = sum(embedded[j : len(words) - _GAP + j] @ self.filters[i][j] for j in range(width))
            peak = np.stack([answers[a:b].argmax(axis=0) + a for a, b in zip(starts, ends)])
            places.append(peak)
            pooled.append(np.take_along_axis(answers, peak, axis=0) + self.biases[i])
        pooled = np.concatenate(pooled, axis=1)
        active = np.maximum(pooled, 0)
        miss = (1 / (1 + np.exp(-(active @ self.output + offset))) - toxic).astype(np.float32)
        slopes = (miss[:, None] * self.output * (pooled > 0)).reshape(len(texts), len(WIDTHS), FILTERS)
        touched = np.zeros((len(words), EMBEDDING), dtype=np.float32)
        moves = []
        for i, width in enumerate(WIDTHS):
            for j in range(width):
                at = places[i] + j
                moves.append((i, j, np.einsum("tf,tfe->ef", slopes[:, i], embedded[at])))
                np.add.at(touched, at, slopes[:, i, :, None] * self.filters[i][j].T)
        self._move("output", self.output, active.T @ miss)
        self._move("offset", offset, np.array([miss.sum()]))
        self._move("biases", self.biases, slopes.sum(axis=0))
        for i, j, slope in moves:
            self._move(f"filter {i} {j}", self.filters[i][j], slope)
        at = np.flatnonzero(touched.any(axis=1) & (words[:, 0] > 0))
        rows, which = np.unique(words[at], return_inverse=True)
        slope = np.zeros((len(rows), EMBEDDING), dtype=np.float32)
        np.add.at(slope, which.reshape(len(at), -1), touched[at][:, None])
        if len(rows):
            self._move("words", self.words, slope, rows)

    def tabulate(self) -> None:
        """Each filter's answer to each hashed word at each place of its window."""
        self.table = np.concatenate([self.words @ f for filters in self.filters for f in filters], axis=1)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The chance that each whole text is toxic."""
        pooled = np.full((len(texts), len(WIDTHS), FILTERS), -np.inf, dtype=np.float32)
        for words, starts, owners in _blocks(texts):
            places = sum(self.table[column] for column in words.T)
            places = np.split(places, places.shape[1] // FILTERS, axis=1)  # one for each place of each width
            ends = np.append(starts[1:], len(words)) - _GAP  # later windows would see the next text
            spans = np.column_stack([starts, ends]).reshape(-1)
            for i, width in enumerate(WIDTHS):
                answers = places.pop(0).copy()
                for j in range(1, width):
                    answers[:-j] += places.pop(0)[j:]
                np.maximum.at(pooled[:, i], owners, np.maximum.reduceat(answers, spans, axis=0)[::2])
        active = np.maximum(pooled + self.biases, 0).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-np.clip(active @ self.output + self.offset, -60, 60).astype(np.float64)))

    def calibrate(self, clean: DataFrame) -> None:
        """Set the least score at which a text counts as toxic, by language: nearly all clean texts stay below.

        ``clean`` has ``lang, score`` of clean texts that the weights didn't learn
        from.  A threshold is never above one half: a text that is likelier toxic
        than not counts as such.
        """
        most = F.percentile_approx("score", F.lit(CLEAN_SHARE), F.lit(100_000))
        found = clean.rollup("lang").agg(F.grouping("lang").alias("pooled"), F.count("score").alias("n"), most.alias("most"))
        for r in found.where("n > 0").collect():
            least = float(np.clip(np.nextafter(r.most, 1), 0.05, 0.5))
            if r.pooled:
                self.threshold = least
            elif r.lang and r.n >= LEAST_CLEAN:
                self.thresholds[r.lang] = least


def _blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of hashed words, with the start and the text of each piece; pieces of a long text overlap."""
    pieces, owners, size = [], [], 0
    for owner, text in enumerate(texts):
        words = word_buckets(text)
        for at in range(0, max(1, len(words) - _GAP), BLOCK_WORDS):
            pieces.append(words[at : at + BLOCK_WORDS + _GAP])
            owners.append(owner)
            size += len(pieces[-1])
            if size >= BLOCK_WORDS:
                yield np.concatenate(pieces), np.cumsum([0, *(len(p) for p in pieces[:-1])]), np.array(owners)
                pieces, owners, size = [], [], 0
    if pieces:
        yield np.concatenate(pieces), np.cumsum([0, *(len(p) for p in pieces[:-1])]), np.array(owners)


def train(docs: DataFrame, labels: DataFrame, train_texts: int = TRAIN_TEXTS) -> ToxicityModel:
    """Learn from labelled rows of ``docs``; all clean ones that were not learnt from set the thresholds by language.

    The weights come from three quarters of about ``train_texts`` texts of each
    label, drawn by a hash of ``doc_id``.  Where that leaves a language too few
    clean texts for a threshold, those learnt from count too, each scored by
    weights that never saw it.  Labels that are NULL, or that contradict each
    other for one ``doc_id``, take no part, nor do labels of texts that are not in ``docs``.
    """
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.min("toxic").alias("toxic"),
                                                                  F.max("toxic").alias("_most"))
    marks = marks.where("toxic = _most").drop("_most")
    marks = stage(marks.join(docs.select("doc_id"), "doc_id", "left_semi"), "marks")  # no label of any other text counts
    totals = {r.toxic: r["count"] for r in marks.groupBy("toxic").count().collect()}
    share = [min(1.0, train_texts / max(1, totals.get(label, 0))) for label in (0, 1)]
    limit = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]) * 1_000_000
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("toxic")), F.lit(1_000_000)) < limit
    # About twice ``train_texts`` ids at most, so they are broadcast.
    texts = docs.select("doc_id", "text", "lang")
    rows = texts.join(F.broadcast(marks.where(drawn)), "doc_id").collect()
    model = ToxicityModel()
    if not rows:
        model.tabulate()
        return model
    rows.sort(key=lambda r: crc32(str(r.doc_id).encode()))
    keys = np.array([crc32(str(r.doc_id).encode()) for r in rows])
    first = int(keys[int(len(rows) * CALIBRATION_SHARE)])
    learnt = rows[int(np.searchsorted(keys, first)) :]
    model = _fitted(learnt, share[0] / share[1])

    unseen = marks.where((F.col("toxic") == 0) & ~(drawn & (F.crc32(F.col("doc_id").cast("string")) >= first)))
    clean = with_toxicity(lookup_join(texts, unseen.select("doc_id"), "doc_id", how="left_semi"), model, "score")
    clean = stage(clean.select("lang", "score"), "clean_scores")
    counts = {r.lang: r["count"] for r in clean.groupBy("lang").count().collect()}
    more = Counter(r.lang for r in learnt if r.lang and r.toxic == 0)
    if any(counts.get(x, 0) < LEAST_CLEAN <= counts.get(x, 0) + n for x, n in more.items()):
        scores = _left_out_scores(rows, learnt, share[0] / share[1])
        clean = clean.union(docs.sparkSession.createDataFrame(scores, "lang string, score double"))
    model.calibrate(clean)
    return model


def _fitted(rows: list, rarer: float) -> ToxicityModel:
    model = ToxicityModel()
    model.fit([word_buckets(r.text) for r in rows], np.array([r.toxic for r in rows], dtype=np.float32), rarer)
    model.tabulate()
    return model


def _left_out_scores(rows: list, learnt: list, rarer: float) -> list[tuple[str | None, float]]:
    """``lang, score`` of the clean texts in ``learnt``, a third at a time by weights from all other ``rows``."""
    found = []
    for third in range(3):
        part = [r for r in learnt if crc32(str(r.doc_id).encode()) % 3 == third]
        ids = {r.doc_id for r in part}
        others = [r for r in rows if r.doc_id not in ids]
        clean = [r for r in part if r.toxic == 0]
        if others and clean:
            scores = _fitted(others, rarer).scores([r.text for r in clean])
            found += [(r.lang, float(score)) for r, score in zip(clean, scores)]
    return found


def with_toxicity(docs: DataFrame, model: ToxicityModel, to: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``to``: the chance from 0 to 1 that the text is toxic, from the text alone.

    A NULL or empty text gets the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    bound_batches(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(list(texts)))

    return docs.withColumn(to, score.asNondeterministic()("text"))


def threshold_of(model: ToxicityModel, language):
    """The score from which a text of this language counts as toxic (a column expression)."""
    found = F.lit(model.threshold)
    for name, value in sorted(model.thresholds.items()):
        found = F.when(language == name, F.lit(value)).otherwise(found)
    return found


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score below their language's threshold or are empty, all columns as they are."""
    found = with_toxicity(docs, model, "_toxicity")
    empty = F.coalesce(F.col("text") == "", F.lit(True))
    return found.where(empty | (F.col("_toxicity") < threshold_of(model, F.col("lang")))).drop("_toxicity")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every text in ``documents``, learnt from four fifths of the ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs.where(~held_out), labels)
    found = with_toxicity(docs.select("doc_id", "text", "lang"), model, "score")
    flagged = F.col("score") >= threshold_of(model, F.col("lang"))
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), flagged.alias("above_threshold"))
