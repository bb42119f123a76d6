"""Finding benchmark items in documents, with a few edits allowed.

An item that occurs with at most ``k`` edits has, among any ``k + 1`` pieces it
is cut into, one that occurs unchanged.  One pass over a text finds all pieces of
all items; around each hit the bit-parallel edit distance of Myers decides.
Short items must occur unchanged and not as a part of longer words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.session import bound_batches

ERROR_SHARE = 0.05  # edits allowed per character of an item
LEAST_CHARS = 30  # shorter items are looked for without edits
LEAST_LETTERS = 15  # about three words; still shorter items can't be told from ordinary prose
DENSE_LETTERS = 3  # that a character counts for in scripts that write words in one or two of them
BLOCK_CHARS = 20_000_000  # of items that are looked for in one pass


# Thai, Lao, Burmese, Khmer, Chinese, Japanese and Korean: no blanks between words, or endings joined to them.
_DENSE = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uac00-\ud7a3\uf900-\ufaff\U00020000-\U0003ffff]")


def is_searchable(item: str) -> bool:
    """Whether a normalized item is long enough to be looked for."""
    return len(item) + (DENSE_LETTERS - 1) * len(_DENSE.findall(item)) >= LEAST_LETTERS


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across either end of a part of ``text``."""
    edges = [text[at - 1 : at + 1] for at in (start, end) if 0 < at < len(text)]
    return not any(edge[0].isalnum() and edge[1].isalnum() and not _DENSE.search(edge) for edge in edges)


def normalized(text: str | None) -> str:
    """Lower case, every run of white space one blank."""
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str, budget: int) -> tuple[int, int] | None:
    """The least edit distance of ``item`` to any part of ``text`` and where that part ends; None above ``budget``."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance, best = full, 0, len(item), None
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        if distance <= budget and (best is None or distance < best[0]):
            best = distance, end
    return best


class ItemFinder:
    """Looks for a block of items (``item_id, text``) in texts."""

    def __init__(self, items: list[tuple[int, str]], error_share: float = ERROR_SHARE):
        self.error_share = error_share
        self.items = [(i, t, int(len(t) * error_share) if len(t) >= LEAST_CHARS else 0) for i, t in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """Every item in a normalized text: ``item_id``, the least distance, and the end of that place."""
        found: dict[int, tuple[int, int]] = {}
        seen: dict[int, set[str]] = {}
        for last, (size, places) in self.automaton.iter(text):
            for n, offset in places:
                _, item, budget = self.items[n]
                if found.get(n, (1, 0))[0] == 0:
                    continue
                start = last + 1 - size - offset
                if len(item) < LEAST_CHARS:  # the piece is the whole item
                    if stands_alone(text, start, last + 1):
                        found[n] = 0, last + 1
                    continue
                if start >= 0 and text.startswith(item, start):
                    found[n] = 0, start + len(item)
                    continue
                window = text[max(0, start - budget) : start + len(item) + budget]
                if window in seen.setdefault(n, set()):  # the same passage again
                    continue
                seen[n].add(window)
                match = best_match(item, window, budget)
                if match and match[0] < found.get(n, (budget + 1, 0))[0]:
                    found[n] = match[0], max(0, start - budget) + match[1]
        return [(self.items[n][0], distance, end) for n, (distance, end) in sorted(found.items())]


def item_finders(benchmark: DataFrame, error_share: float = ERROR_SHARE) -> Iterator[ItemFinder]:
    """Finders for all items of ``benchmark``, in blocks of bounded size.

    Equal texts are looked for once, under their smallest ``item_id``.  Items
    that are NULL or too short to be told from ordinary prose take no part.
    """
    spaced = F.trim(F.regexp_replace(F.lower("text"), r"\s+", " "))
    items = benchmark.where(F.length(spaced) >= LEAST_LETTERS // DENSE_LETTERS).groupBy("text").agg(F.min("item_id").alias("item_id"))
    block, size = {}, 0
    for r in items.orderBy("item_id", "text").toLocalIterator():
        text = normalized(r.text)
        if text in block or not is_searchable(text):
            continue
        block[text] = r.item_id
        size += len(text)
        if size >= BLOCK_CHARS:
            yield ItemFinder([(i, t) for t, i in block.items()], error_share)
            block, size = {}, 0
    if block:
        yield ItemFinder([(i, t) for t, i in block.items()], error_share)


def _matches(docs: DataFrame, finder: ItemFinder, text: str = "text"):
    """A column with the items found in each text."""
    items = docs.sparkSession.sparkContext.broadcast([(i, t) for i, t, _ in finder.items])
    bound_batches(docs.sparkSession)
    share = finder.error_share
    made: list[ItemFinder] = []

    @F.pandas_udf("array<struct<item_id:bigint,distance:int,end:int>>")
    def find(texts: pd.Series) -> pd.Series:
        if not made:  # the automaton is built once per worker, not sent
            made.append(ItemFinder(items.value, share))
        return pd.Series([[dict(zip(("item_id", "distance", "end"), m)) for m in made[0].find(normalized(t))]
                          for t in texts])

    return find.asNondeterministic()(text)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """Every benchmark item that a document holds: ``doc_id, item_id, distance, end``.

    ``distance`` is the least number of edits, ``end`` the end of that passage in
    the text in lower case with single blanks.  Texts that are NULL or empty
    hold nothing; repeated rows are searched each.  Other columns are not read.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, distance int, end int")
    for finder in item_finders(benchmark, error_share):
        marked = docs.select(F.col("doc_id").cast("bigint"), _matches(docs, finder).alias("items"))
        found = found.union(marked.select("doc_id", F.inline("items")))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns as they are."""
    for finder in item_finders(benchmark, error_share):
        docs = docs.withColumn("_items", _matches(docs, finder)).where("size(_items) = 0").drop("_items")
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``benchmark`` items in every text of ``documents``."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/benchmark.parquet"))
