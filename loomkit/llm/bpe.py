"""Byte-pair encoding and decoding of whole texts, long ones in pieces that are encoded in parallel.

A text longer than a piece is cut without regard to its words, so most cuts fall
inside one; the pieces are encoded anywhere on the cluster and joined pair by pair,
pairs of pairs and so on.  Only the tokens next to a cut can be wrong.  They are encoded
again in a window that grows until its first and its last token are the ones that
stood there before.  The joined ids are then exactly those of the uncut text: merges
are ranked, so a row of tokens is an encoding if and only if each two neighbours are
one, and every two neighbours have now been encoded together.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import models

from loomkit.llm.tokens import tokenizer_definition, word_encoder
from loomkit.operators import stage

PIECE_CHARS = 1 << 15
_MARKED = 0xE000  # private characters stand for a word's last character
# Where a text may be cut: at white space and before a digit, where words end anyway, and (``inside``) between
# letters or between signs of one word.  Contractions, capital I with a dot and Korean vowels that join the letter
# before them must stay whole.
_CUT = regex.compile(
    r"(?V1)(?<=\S)(?=[ \t\n\r])|(?=[0-9])"
    r"|(?P<inside>(?<=[\p{L}--İ]{3})(?=[\p{L}&&[A-ᅟሀ-퟿]])|(?<=[!-&(-/:-@\[-`{-~])(?=[!-&(-/:-@\[-`{-~]))")


class PieceJoiner:
    """Joins the ids of neighbouring pieces, for vocabularies that mark a word's last token."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, self.suffix = parsed["model"], parsed["model"].get("end_of_word_suffix")
        if not self.suffix:
            raise ValueError("the vocabulary doesn't mark where words end")
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        vocabulary = {self._marked(token): i for token, i in model["vocab"].items()}
        self.model = models.BPE(vocabulary, [(self._marked(a), self._marked(b)) for a, b in pairs])
        added = {token["id"]: token["content"] for token in parsed["added_tokens"]}
        self.added = list(added.values())
        self.strings = np.empty(max([*vocabulary.values(), *added]) + 1, dtype=object)
        self.closing = np.ones(len(self.strings), dtype=bool)  # no word goes on after this token
        for token, i in vocabulary.items():
            self.strings[i], self.closing[i] = token, ord(token[-1]) >= _MARKED

    def _marked(self, token: str) -> str:
        whole = token.removesuffix(self.suffix)
        return whole[:-1] + chr(_MARKED + ord(whole[-1])) if whole and whole != token else token

    def cuts(self, text: str, size: int) -> Iterator[tuple[str, bool]]:
        """Pieces of about ``size`` characters, and whether a word goes on after the piece."""
        start = at = 0
        while len(text) - start > size and (cut := _CUT.search(text, max(at, start + size))):
            at = cut.start()
            within = [i + len(t) for t in self.added if -1 < (i := text.find(t, max(0, at - len(t) + 1), at + len(t) - 1)) < at]
            if within:
                at = max(within)
                if at < len(text):
                    continue
                break
            if at == len(text):
                break
            yield text[start:at], cut["inside"] is not None
            start = at
        yield text[start:], False

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two pieces with a word across the cut, as if the two had been encoded together."""
        if self.strings[left[-1]] is None or self.strings[right[0]] is None:  # a special token stands alone
            return np.concatenate([left, right])
        ends = np.flatnonzero(self.closing[left[:-1]])
        most_left = len(left) - (ends[-1] + 1 if len(ends) else 0)
        most_right = int(np.argmax(self.closing[right])) + 1
        width = 4
        while True:
            a, b = min(width, most_left), min(width, most_right)
            before = "".join(self.strings[left[-a:]])
            text = before[:-1] + chr(ord(before[-1]) - _MARKED) + "".join(self.strings[right[:b]])
            found = [token.id for token in self.model.tokenize(text)]
            if (a == most_left or found[0] == left[-a]) and (b == most_right or found[-1] == right[b - 1]):
                return np.concatenate([left[:-a], np.array(found, dtype=np.uint32), right[b:]])
            width *= 2

    def join_all(self, pieces: list[np.ndarray], inside: list[bool]) -> np.ndarray:
        """All pieces of a text, in pairs; ``inside`` says for each whether a word goes on after it."""
        while len(pieces) > 1:
            pairs = zip(pieces[::2], pieces[1::2], inside[::2])
            joined = [self.join(a, b) if across else np.concatenate([a, b]) for a, b, across in pairs]
            odd = len(pieces) % 2
            pieces, inside = joined + pieces[len(pieces) - odd :], inside[1::2] + inside[len(inside) - odd :]
        return pieces[0]


_joiners: dict[int, PieceJoiner] = {}


def piece_joiner(definition: str) -> PieceJoiner:
    """The worker's joiner for a tokenizer definition, kept between tasks."""
    key = hash(definition)
    if key not in _joiners:
        _joiners.clear()
        _joiners[key] = PieceJoiner(definition)
    return _joiners[key]


def _coded(definition: str, decode: bool) -> Column:
    """``text`` as ids and, if wanted, as the text that these ids stand for."""

    @F.pandas_udf("ids binary, decoded string")
    def coded(texts: pd.Series) -> pd.DataFrame:
        encoder = word_encoder(definition)
        rows = [(ids.astype("<u4").tobytes(), encoder.decode(ids) if decode else None) for ids in encoder.encode(list(texts))]
        return pd.DataFrame(rows, columns=["ids", "decoded"], dtype=object)

    return coded.asNondeterministic()("text").alias("coded")


def encode(docs: DataFrame, definition: str, decode: bool = False, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``doc_id, ids``: every whole text as little-endian unsigned 32-bit token ids.

    ``definition`` is the text of a tokenizer's JSON file.  The ids are those of its
    library without special tokens around the text; names of special tokens inside a
    text become their ids.  A NULL or empty text has no ids; repeated rows and rows
    without ``doc_id`` stay.  Other columns are not read.  Texts above ``piece_chars``
    are shuffled in pieces, shorter ones not at all.  With ``decode`` there is a third
    column ``decoded``: the library's text for the ids, special tokens included.
    """
    texts = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text") > piece_chars, F.lit(False))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        joiner = piece_joiner(definition)
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                pieces = joiner.cuts(text, piece_chars)
                yield pd.DataFrame([(row, i, inside, piece) for i, (piece, inside) in enumerate(pieces)],
                                   columns=["row", "piece", "inside", "text"])

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row, pieces, inside = None, [], []
        joiner, encoder = piece_joiner(definition), word_encoder(definition)

        def joined() -> pd.DataFrame:
            ids = joiner.join_all(pieces, inside)
            decoded = encoder.decode(ids) if decode else None
            return pd.DataFrame({"row": [row], "ids": [ids.astype("<u4").tobytes()], "decoded": [decoded]})

        for batch in batches:
            for at, goes_on, ids in zip(batch["row"], batch["inside"], batch["ids"]):
                if at != row and pieces:
                    yield joined()
                    pieces, inside = [], []
                row = at
                pieces.append(np.frombuffer(ids, "<u4"))
                inside.append(bool(goes_on))
        if pieces:
            yield joined()

    columns = ["doc_id", "ids", "decoded"][: 2 + decode]
    rows = stage(texts.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long_texts")
    pieces = rows.select("row", "text").mapInPandas(cut, "row bigint, piece int, inside boolean, text string")
    coded = pieces.repartition("row", "piece").select("row", "piece", "inside", _coded(definition, False))
    coded = coded.select("row", "piece", "inside", "coded.ids")
    whole = coded.repartition("row").sortWithinPartitions("row", "piece").select("row", "inside", "ids")
    whole = whole.mapInPandas(join, "row bigint, ids binary, decoded string")
    long = rows.select("doc_id", "row").join(whole, "row").select(columns)
    short = texts.where(~is_long).select("doc_id", _coded(definition, decode)).select("doc_id", "coded.*").select(columns)
    return short.union(long)


def decoded(definition: str, ids: str = "ids") -> Column:
    """The text that the tokenizer's library makes of the ids, special tokens included (a column expression)."""

    @F.pandas_udf("string")
    def decode(coded: pd.Series) -> pd.Series:
        encoder = word_encoder(definition)
        return pd.Series([encoder.decode(np.frombuffer(ids, "<u4")) for ids in coded], dtype=object)

    return decode(ids)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``, with digests in place of ids and text."""
    definition = tokenizer_definition(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coded = encode(spark.read.parquet(f"{folder}/documents.parquet"), definition, decode=True)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
