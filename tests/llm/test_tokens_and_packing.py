"""Cached encoding, token files and packing: exact round trips."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomkit.llm.packing import layouts, pack
from loomkit.llm.range_coding import decode, encode
from loomkit.llm.token_files import read_token_files, write_token_files
from loomkit.llm.tokens import WordEncoder, tokenizer_definition
from loomkit.session import BATCH_BYTES

ODD = ["", None, " a", "a  b", "a\n\nb.", "x y\tz", "Ünï cöde, a. b.", "don't. İstanbul ǅ", "a ., b", "é́a ́b",
       "한국 어. 漢字, 9a. 12.", "a\x1cb c", "<|endoftext|> a. <|endoftext|>", "x<|endoftext|>y <|EndOfText|>", "a\n. b", "\0 a \0", "it's, we'll. 'S", "a b c"]
SCHEMA = "doc_id bigint, text string, ids string"


def definition(name: str) -> str:
    return tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("remembered", [5, 100_000])
def test_words_encode_as_in_their_text(name, remembered):
    encoder = WordEncoder(definition(name), remembered)
    rng = random.Random(4)
    pieces = ["the", "The", "and,", "nothing.", "über", "x1", "a-b", "...", "don't"]
    texts = ODD + ["".join(p + rng.choice([" ", " ", "\n"]) for p in rng.choices(pieces, k=30)).strip() for _ in range(40)]
    library = Tokenizer.from_str(definition(name))
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_signs_behind_letters_encode_as_in_their_text(name):
    """Made-up texts of letters, marks and signs in any order; a column of Arrow strings gives the same ids as a list."""
    rng = random.Random(6)
    signs = list("abzZ9é'’.,;!?-(×÷İıß") + ["'s", "'ll", "e\u0301", "\ufb1d", "\u0338", "ж", "й", "...", " ", " ", "\n"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(5000)]
    library = Tokenizer.from_str(definition(name))
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    encoder = WordEncoder(definition(name))
    assert [ids.tolist() for ids in encoder.encode(texts)] == want
    assert [ids.tolist() for ids in encoder.encode(pa.array([*texts, None]))] == [*want, []]


def test_a_word_is_remembered_once_with_and_without_signs():
    encoder = WordEncoder(definition("word_bpe_49k.json"))
    list(encoder.encode(["word word, word. word; (word) word!"]))
    assert sum("word" in known for known in encoder.known) <= 2


def test_long_texts_reach_python_in_small_batches(spark, tmp_dir):
    docs = spark.range(0, 200, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("text "), 40_000).alias("text"))
    pack(docs.limit(0), definition("byte_bpe_50k.json"))

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    assert docs.mapInArrow(sizes, "size bigint").agg(F.max("size")).first()[0] < 2 * BATCH_BYTES


@pytest.mark.parametrize("n", [0, 1, 63, 65, 32_769, 100_000])
def test_coded_segments_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in [np.minimum(rng.zipf(1.2, n), 50_000), np.full(n, 7), rng.integers(0, 2**32, n)]:
        data = encode(ids.astype(np.uint32))
        assert (decode(data) == ids).all()
        if n > 40_000:
            assert (decode(data, 1) == ids[len(decode(data, 0)) :][: len(decode(data, 1))]).all()


def test_damage_is_noticed():
    data = bytearray(encode(np.arange(5000, dtype=np.uint32) % 300))
    data[-100] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode(bytes(data))


def odd_docs(spark):
    rows = [(i % 14, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", None), (2**53 + 1, "large id", None), (50, "word " * 3000, None)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_token_files_hold_every_document_in_order(spark, tmp_dir):
    rows, docs = odd_docs(spark)
    name = definition("word_bpe_49k.json")
    write_token_files(docs, f"{tmp_dir}/tokens", name)
    found = sorted(read_token_files(spark, f"{tmp_dir}/tokens").collect(), key=lambda r: r.start)
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    encoder, start = WordEncoder(name), 0
    for row, got in zip(rows, found, strict=True):
        want = [*encoder.plain(row[1] or ""), 1]
        assert (got.doc_id, got.start, np.frombuffer(got.ids, "<u4").tolist()) == (row[0], start, want)
        start += len(want)


def test_layouts_hold_all_pieces_and_waste_little():
    rng = random.Random(2)
    for top in (1024, 700, 300):
        counts = Counter(rng.randint(1, top) for _ in range(20_000))
        held = Counter()
        found = layouts(counts)
        for lengths, number in found:
            assert sum(lengths) <= 1024 and number > 0
            for size in lengths:
                held[size] += number
        assert held == counts
        assert sum(n for _, n in found) <= 1.05 * sum(s * n for s, n in counts.items()) / 1024 + 1


@pytest.mark.parametrize("limit", [1 << 27, 3_000])  # bytes that a broadcast may take
def test_packed_sequences_are_gapless_and_complete(spark, limit):
    rows, docs = odd_docs(spark)
    name = definition("byte_bpe_50k.json")
    found = pack(docs, name, capacity=64, max_broadcast_bytes=limit).collect()
    sequences = defaultdict(list)
    for r in found:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    encoder = WordEncoder(name)
    want = Counter((r[0], tuple([*encoder.plain(r[1] or "").tolist(), 2])) for r in rows)
    long = [r for r in found if r.doc_id == 50]
    whole = b"".join(r.ids for r in sorted(long, key=lambda r: r.piece))
    assert want[50, tuple(np.frombuffer(whole, "<u4").tolist())] == 1
    short = Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found if r.doc_id != 50)
    assert short == Counter({k: n for k, n in want.items() if k[0] != 50})


def test_empty_tables(spark, tmp_dir):
    docs = spark.createDataFrame([], SCHEMA)
    assert pack(docs, definition("byte_bpe_50k.json")).count() == 0
    write_token_files(docs, f"{tmp_dir}/tokens", definition("word_bpe_49k.json"))
    assert read_token_files(spark, f"{tmp_dir}/tokens").count() == 0
