"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's
word shingles.  Documents are linked when their fingerprints differ in few
bits.  Linked pairs are found in an embedding: 32 segments of two bits, each
replaced by its number of set bits.  The Manhattan distance of two such vectors
never exceeds the number of differing bits, so pairs within ``max_bits`` lie
within that distance too, and of ``max_bits + 3`` groups of segments at least
three are then equal.  Joining on every choice of three groups, a grid over the
vectors, finds all of them; the bits themselves decide.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loomkit.llm.row_marks import FILE, ROW, rows_at, with_places
from loomkit.operators import connected_components, stage
from loomkit.operators.joins import DEFAULT_MAX_BROADCAST_BYTES
from loomkit.session import bound_batches

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_SEGMENTS = 32
_FIRST_BITS = 0x5555555555555555  # the lower bit of every two-bit segment


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a whole text; zero if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    votes, total = np.zeros(64, dtype=np.int64), 0
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], dtype=np.uint64)
    for i in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int32)
        total += len(bits)
    return int(np.packbits(2 * votes > total).view(np.uint64)[0])


def _bits(shingle_words: int):
    """A column with the fingerprint of ``text`` as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def bits(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return bits.asNondeterministic()("text")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every row's text as a signed 64-bit integer."""
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", _bits(shingle_words).alias("bits"))


def close_pairs(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: every two different values of ``bits`` that differ in at most ``max_bits`` bits, once, ``a < b``.

    The grid cells are narrow (half of the vector must agree), so the rows made
    follow the number of true pairs, not the square of the table; a cell that
    many values share is split by adaptive execution.
    """
    groups = np.array_split(np.arange(_SEGMENTS), max_bits + 3)
    masks = [sum(3 << (2 * int(s)) for g in choice for s in g) for choice in combinations(groups, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    upper, lower = F.shiftrightunsigned("bits", 1), F.col("bits")
    both, one = upper.bitwiseAND(lower), upper.bitwiseXOR(lower)  # segments with two bits set, and with one
    vector = F.shiftleft(both.bitwiseAND(F.lit(_FIRST_BITS)), 1).bitwiseOR(one.bitwiseAND(F.lit(_FIRST_BITS)))
    cells = [F.struct(F.lit(i).alias("grid"), F.col("vector").bitwiseAND(F.lit(m)).alias("cell"))
             for i, m in enumerate(signed)]
    placed = codes.select("bits", vector.alias("vector")).select("bits", F.inline(F.array(*cells)))
    a, b = placed.alias("a"), placed.alias("b")
    near = (
        (F.col("a.bits") < F.col("b.bits"))
        & (F.abs(F.bit_count("a.bits") - F.bit_count("b.bits")) <= max_bits)
        & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits)
    )
    same_cell = (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
    return a.join(b, same_cell & near).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b")).distinct()


def _roots(codes: DataFrame, max_bits: int) -> DataFrame:
    """``bits, root``: the smallest fingerprint that each linked one can reach."""
    return stage(connected_components(close_pairs(codes, max_bits)).withColumnRenamed("node", "bits"), "roots")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  Texts that are NULL, empty or without words have
    fingerprint zero and are linked like any other; repeated rows stay; a NULL
    ``doc_id`` links others but never names a group.  Other columns of ``docs``
    are not read.  No pair is ever built for copies: equal fingerprints are one
    node of the link graph.
    """
    marked = stage(fingerprints(docs, shingle_words), "fingerprints")
    codes = stage(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "codes")
    roots = _roots(codes, max_bits)
    least = stage(roots.join(codes, "bits").groupBy("root").agg(F.min("first_id").alias("least_id")), "least_ids")
    named = stage(roots.join(least, "root").select("bits", "least_id"), "named")
    groups = stage(codes.join(named, "bits", "left")
                   .select("bits", F.coalesce("least_id", "first_id").alias("component_id")), "groups")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return marked.join(groups, "bits").select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                       max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest ``doc_id`` of each group stays, in one row.

    All columns are kept as they are.  A row whose ``doc_id`` is NULL stays only
    if its whole group has no id.  Different texts that share an id, or have none,
    are rows of their own.  ``docs`` is best a table of Parquet files (see
    ``row_marks.with_places``): it is read twice, and no text is shuffled.
    """
    bound_batches(docs.sparkSession)
    placed = with_places(docs)
    marked = placed.select("doc_id", _bits(shingle_words).alias("bits"), FILE, ROW)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", FILE, ROW)).alias("first")
    codes = stage(marked.groupBy("bits").agg(first), "codes")
    grouped = codes.join(_roots(codes.select("bits"), max_bits), "bits", "left")
    kept = grouped.groupBy(F.coalesce("root", "bits").alias("group")).agg(F.min("first").alias("first"))
    return rows_at(placed, kept.select("first.*"), max_broadcast_bytes)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
