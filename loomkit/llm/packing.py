"""Packing tokenized documents into training sequences of fixed capacity.

Lengths are whole numbers up to the capacity, so the packing is worked out on
how many pieces have each length, not on the pieces: pieces above a third of the
capacity share a sequence at most two at a time, each with the largest partner
that fits; smaller ones go where they leave the smallest gap.  The result is a
short list of layouts with the number of sequences that use each, however many
documents there are, and pieces take their places in it by their number among
the pieces of their length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.llm.row_marks import FILE, ROW, join_by_file, with_places
from loomkit.llm.tokens import tokenizer_definition, word_encoder
from loomkit.operators import stage
from loomkit.operators.joins import DEFAULT_MAX_BROADCAST_BYTES
from loomkit.session import bound_batches, scratch_path

CAPACITY = 1024
END_ID = 2
BATCH_IDS = 1 << 20  # that a task hands over at a time


def layouts(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Layouts ``(lengths, number of sequences)`` that hold ``counts[length]`` pieces of every length."""
    left = {size: n for size, n in counts.items() if n}
    gaps: dict[int, list[list]] = defaultdict(list)  # free places -> [lengths, number]
    order: list[int] = []  # the gaps that exist, ascending

    def put(lengths: list[int], number: int) -> None:
        gap = capacity - sum(lengths)
        if gap not in gaps:
            insort(order, gap)
        gaps[gap].append([lengths, number])

    large = sorted(size for size in left if 3 * size > capacity)
    while large:
        size = large[-1]
        at = bisect_left(large, capacity - size + 1) - 1  # the largest partner that fits
        if at < 0:
            put([size], left[size])
            large.pop()
            continue
        mate = large[at]
        number = left[size] // 2 if mate == size else min(left[size], left[mate])
        if number == 0:  # one piece of this length is left: its partner is the next smaller length
            if at:
                put([size, large[at - 1]], 1)
                left[large[at - 1]] -= 1
            else:
                put([size], 1)
            left[size] -= 1
        else:
            put([size, mate], number)
            left[size] -= number
            left[mate] -= number
        large = [s for s in large if left[s]]
    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        while left[size]:
            at = bisect_left(order, size)
            if at == len(order):
                each = min(left[size], capacity // size)
                put([size] * each, left[size] // each)
                left[size] %= each
                continue
            gap = order[at]
            lengths, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], order[at]
            each = min(gap // size, left[size])
            used = min(number, left[size] // each)
            if used < number:
                put(lengths, number - used)
            put(lengths + [size] * each, used)
            left[size] -= each * used
    return [(lengths, number) for gap in order for lengths, number in gaps[gap]]


def _pieces(definition: str, end_id: int, capacity: int):
    """Tokenize whole texts and cut them; a piece is numbered among those of its length in its task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = word_encoder(definition), defaultdict(int)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            docs, ids, size = [], [], 0
            for row, found in enumerate(encoder.encode(batch.column("text"))):
                docs.append((row, len(found) + 1))
                ids += [found, end]
                size += len(found) + 1
                if size >= BATCH_IDS:
                    yield _batch(batch.column("doc_id"), docs, np.concatenate(ids), seen, capacity)
                    docs, ids, size = [], [], 0
            if docs:
                yield _batch(batch.column("doc_id"), docs, np.concatenate(ids), seen, capacity)

    return run


def _batch(doc_ids: pa.Array, docs: list[tuple[int, int]], ids: np.ndarray, seen: dict[int, int], capacity: int) -> pa.RecordBatch:
    """The pieces of documents, given as their rows in ``doc_ids`` and their lengths, whose ``ids`` stand in a row."""
    found = []
    for row, size in docs:
        first = size % capacity or capacity
        for piece, start in enumerate([0, *range(first, size, capacity)]):
            length = capacity if piece else first
            found.append((row, piece, start, length, seen[length]))
            seen[length] += 1
    row, piece, start, length, place = np.array(found, dtype=np.int64).T
    ends = np.append(0, 4 * np.cumsum(length)).astype(np.int32)
    data = pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4", copy=False))])
    return pa.record_batch({"doc_id": doc_ids.take(pa.array(row)), "piece": piece.astype(np.int32), "start": start,
                            "length": length, "place": place, "ids": data})


def pack(docs: DataFrame, definition: str, end_id: int = END_ID, capacity: int = CAPACITY,
         max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Pack all texts: one row per piece, with its ids and its place.

    Returns ``doc_id, piece, start, length, ids, sequence_id, offset``; ``ids``
    are little-endian unsigned 32-bit integers and end with ``end_id`` in the
    document's last piece.  Only texts with more ids than ``capacity`` are cut;
    their first piece takes the remainder.  A NULL or empty text is its end id
    alone; repeated rows are packed once each.  Other columns are not read.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    bound_batches(spark)
    cut = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _pieces(definition, end_id, capacity),
        "doc_id bigint, piece int, start bigint, length bigint, place bigint, ids binary")
    cut.write.option("compression", "zstd").option("maxRecordsPerFile", 0).parquet(path)
    pieces = with_places(spark.read.parquet(path)).drop(ROW)  # every task wrote one file

    # A piece's number among all of its length: those of earlier files, then its place in its own.
    per_file = stage(pieces.groupBy("length", FILE).agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    earlier = Window.partitionBy("length").orderBy(FILE).rowsBetween(Window.unboundedPreceding, -1)
    before = per_file.select("length", FILE, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = join_by_file(pieces, before, ["length"], max_broadcast_bytes)

    # One row per length at most comes to the driver, and a few per length go back.
    counts = {r.length: r.n for r in per_file.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(_slots(layouts(counts, capacity)),
                                  "length bigint, low bigint, high bigint, sequence bigint, offset bigint")
    number = F.col("before") + F.col("place")
    fits = (numbered["length"] == slots["length"]) & (number >= F.col("low")) & (number < F.col("high"))
    placed = numbered.join(F.broadcast(slots), fits)
    return placed.select("doc_id", "piece", "start", numbered["length"], "ids",
                         (F.col("sequence") + number - F.col("low")).alias("sequence_id"), "offset")


def _slots(found: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """Which pieces of a length, by number, take which place in which sequences."""
    slots, taken, sequence = [], defaultdict(int), 0
    for lengths, number in found:
        offset = 0
        for size in lengths:
            slots.append((size, taken[size], taken[size] + number, sequence, offset))
            taken[size] += number
            offset += size
        sequence += number
    return slots


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``documents`` packed into sequences of 1024 ids, with a checksum in place of the ids."""
    definition = tokenizer_definition(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack(spark.read.parquet(f"{folder}/documents.parquet"), definition)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
