"""Pieces joined after parallel encoding against the library on the whole text."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from loomkit.llm.bpe import PieceJoiner, decoded, encode, encoded_documents
from loomkit.llm.tokens import WordEncoder, tokenizer_definition

PARTS = ["a", "a", "b", "the", "ing", "s", "'s", "'re", "'", "İ", "é", "é", "한", "한", "漢字", "12", "3", "--", "...", "!", " ", "\n",
         "  ", "ß", "Σ", "<|endoftext|>", "<|ENDOFTEXT|>", "<|endof", "́", "ا", "　", "x"]


@pytest.fixture(scope="module")
def definition() -> str:
    return tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_joined_pieces_equal_the_whole(definition):
    library, joiner, encoder, rng = Tokenizer.from_str(definition), PieceJoiner(definition), WordEncoder(definition), random.Random(1)
    texts = ["".join(rng.choices(rng.sample(PARTS, rng.choice([3, len(PARTS)])), k=rng.randint(1, 80))) for _ in range(2000)]
    for text in [*texts, "a" * 5001, "ab" * 3000 + " c", "-" * 999, "漢" * 2000]:
        cuts = list(joiner.cuts(text, rng.randint(1, 30)))
        assert "".join(piece for piece, _ in cuts) == text
        found = joiner.join_all(list(encoder.encode([piece for piece, _ in cuts])), [inside for _, inside in cuts])
        assert found.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_texts_round_trip_on_the_cluster(spark, definition, tmp_dir):
    library, rng = Tokenizer.from_str(definition), random.Random(2)
    texts = [None, "", " ", "Short one.", "short one.", "x" * 70_000, "Long text's words, " * 4000, "".join(rng.choices(PARTS, k=30_000))]
    rows = [(2**53 + i if i != 3 else None, text, "other") for i, text in enumerate(texts)] + [(5, "twice " * 9000, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    found = encode(docs, definition, decode=True).collect()
    ids = [library.encode(text or "", add_special_tokens=False).ids for _, text, _ in rows]
    want = [(row[0], i, library.decode(i, skip_special_tokens=False)) for row, i in zip(rows, ids)]
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in found), key=str) == sorted(want, key=str)

    again = encode(docs, definition).select(decoded(definition).alias("text")).collect()
    assert sorted(r.text for r in again) == sorted(text for *_, text in want)

    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    digests = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in encoded_documents(spark, tmp_dir).collect()}
    assert digests == {(doc_id, len(i), sha256(np.array(i, "<u4").tobytes()).hexdigest(), sha256(text.encode()).hexdigest())
                       for doc_id, i, text in want}


def test_no_documents(spark, definition):
    assert encode(spark.createDataFrame([], "doc_id bigint, text string"), definition).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError, match="where words end"):
        PieceJoiner(tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
