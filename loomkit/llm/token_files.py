"""Tokenized corpora as compressed files of token ids, in document order.

Each row of the written table is one self-contained segment (see
``range_coding``) with the documents it holds, so files split anywhere between
segments, a lost task rewrites its own rows alone, and readers decode segments
in parallel.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.llm.range_coding import decode, encode
from loomkit.llm.tokens import tokenizer_definition, word_encoder
from loomkit.operators import lookup_join
from loomkit.session import bound_batches, scratch_path

END_ID = 1
SEGMENT_IDS = 1 << 21  # a segment ends with the document that reaches so many ids
_SEGMENTS = pa.schema({"segment": pa.int32(), "n_ids": pa.int64(), "doc_ids": pa.list_(pa.int64()),
                       "lengths": pa.list_(pa.int64()), "data": pa.binary()})


def _encode_segments(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, docs, ids, size, segment = word_encoder(definition), [], [], 0, 0
        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                docs.append((doc_id, len(found) + 1))
                ids += [found, end]
                size += len(found) + 1
                if size >= SEGMENT_IDS:
                    yield _row(segment, docs, np.concatenate(ids))
                    docs, ids, size, segment = [], [], 0, segment + 1
        if docs:
            yield _row(segment, docs, np.concatenate(ids))

    return run


def _row(segment: int, docs: list[tuple[int | None, int]], ids: np.ndarray) -> pa.RecordBatch:
    row = {"segment": segment, "n_ids": len(ids), "doc_ids": [d for d, _ in docs], "lengths": [n for _, n in docs], "data": encode(ids)}
    return pa.RecordBatch.from_pylist([row], _SEGMENTS)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending ``doc_id`` order.

    ``end_id`` follows each document; a NULL or empty text is that id alone.
    Rows without ``doc_id`` come first, repeated ones stand in the order of
    their texts.  Other columns are not read.
    """
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", "text")
    bound_batches(docs.sparkSession)
    schema = "segment int, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, data binary"
    coded = ordered.mapInArrow(_encode_segments(definition, end_id), schema)
    coded.withColumn("part", F.spark_partition_id()).write.parquet(path)


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for before, doc_ids, lengths, data in zip(*batch.select(["before", "doc_ids", "lengths", "data"]).columns):
            ids = decode(data.as_buffer()).astype("<u4", copy=False)
            ends = np.append(0, np.cumsum(lengths.values.to_numpy()))
            found = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
            yield pa.record_batch({"doc_id": doc_ids.values, "start": before.as_py() + ends[:-1], "ids": found.cast(pa.binary())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of written token files: ``doc_id, start, ids``.

    ``start`` is the number of ids before the document in the whole corpus,
    ``ids`` are little-endian unsigned 32-bit integers.  Damaged blocks raise.
    """
    segments = spark.read.parquet(path)
    # One small row per segment, so that their order fits one task at any size.
    earlier = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    before = segments.select("part", "segment", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    placed = lookup_join(segments, before, ["part", "segment"], how="inner")
    bound_batches(spark)
    return placed.select("before", "doc_ids", "lengths", "data").mapInArrow(_decode_segments, "doc_id bigint, start bigint, ids binary")


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``documents`` as token files, read them back, and return each document's place and checksum."""
    definition = tokenizer_definition(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = scratch_path(spark, "tokens")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, definition)
    found = read_token_files(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))
