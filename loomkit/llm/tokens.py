"""Whole texts to token ids with a fixed vocabulary, one encoding per distinct word.

Sub-word tokenizers never join characters across white space, so the ids of a
text are the ids of its words in a row.  A worker therefore encodes a word the
first time it meets it and copies the ids afterwards, which makes encoding
several times faster on running text.  Signs are split from the letters before
them, as the tokenizers do, so that a word is the same one with and without a
comma.  Texts whose white space is unusual take the tokenizer's plain path.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

# White space beside the blank and the line feed, and runs of those two.
RARE_SPACE = r"[\t\x0b\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SPACE_RUN = r"[ \n][ \n]|^[ \n]|[ \n]$"
FIRST = "\0"  # stands before a word that has no blank: a text's first one, and signs behind letters
# Letters that are the same in every Unicode normal form and stay letters in lower case.
LETTERS = r"A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{12f}\x{131}-\x{24f}\x{400}-\x{481}\x{48a}-\x{52f}"
SIGN_AFTER_LETTER = rf"([{LETTERS}])([!-&(-/:-@\[-`{{-~])"  # not the apostrophe, which opens contractions
MAX_WORDS = 200_000  # words a worker remembers; later ones are encoded once per chunk of texts
CHUNK_CHARS = 2_000_000
WORDS_PER_CALL = 64


class WordEncoder:
    """Encodes texts to unsigned 32-bit ids.

    Works for vocabularies that mark a word's first token (byte-level pairs,
    the blank belongs to the word after it) and for those that mark its last
    one (``</w>``, lower case, white space dropped).
    """

    def __init__(self, definition: str, max_words: int = MAX_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_marked = any(token.endswith("</w>") for token in vocabulary)
        self.unusual = RARE_SPACE if self.ends_marked else f"{RARE_SPACE}|{SPACE_RUN}|{FIRST}"
        for token in self.tokenizer.get_added_tokens_decoder().values():  # its name in a text is the token, in this spelling only
            self.unusual += f"|(?i:{re.escape(token.content)})"
        self.marks = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        for token, i in vocabulary.items():
            self.marks[i] = token.endswith("</w>") if self.ends_marked else token[:1] in ("Ġ", "Ċ")
        self.letters = self._letters_only(definition)
        self.max_words = max_words
        self.known: dict[str, int] = {}
        self.pool = np.array([], dtype=np.uint32)  # the known words' ids, in the order of their numbers
        self.ends = np.array([0], dtype=np.int64)

    def _letters_only(self, definition: str) -> Tokenizer:
        """The same tokenizer without the steps that change nothing in words of ``LETTERS``."""
        found = Tokenizer.from_str(definition)
        if self.ends_marked:
            found.normalizer = normalizers.Lowercase()
            words = pre_tokenizers.WhitespaceSplit()
        else:
            words = pre_tokenizers.Split(" ", "merged_with_next")
        found.pre_tokenizer = pre_tokenizers.Sequence([words, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        return found

    def plain(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each whole text in turn (none for a missing or empty one)."""
        sizes = pc.binary_length(texts).fill_null(0).to_pylist() if isinstance(texts, pa.Array) else [len(t or "") for t in texts]
        start, chars = 0, 0
        for i, size in enumerate(sizes):
            chars += size
            if chars >= CHUNK_CHARS or i == len(sizes) - 1:
                chunk = texts[start : i + 1]
                yield from self._chunk(pc.fill_null(chunk.cast(pa.large_string()) if isinstance(chunk, pa.Array)
                                                    else pa.array(chunk, pa.large_string()), ""))
                start, chars = i + 1, 0

    def _chunk(self, texts: pa.Array) -> list[np.ndarray]:
        unusual = pc.match_substring_regex(texts, self.unusual)
        odd = iter(texts.filter(unusual).to_pylist())
        usual = texts.filter(pc.invert(unusual)) if pc.any(unusual).as_py() else texts
        if self.ends_marked:
            usual = pc.ascii_lower(pc.replace_substring(usual, "\n", " "))
            usual = pc.replace_substring_regex(usual, SIGN_AFTER_LETTER, r"\1 \2")
        else:
            usual = pc.replace_substring_regex(pc.replace_substring(usual, "\n", " \n"), SIGN_AFTER_LETTER, f"\\1 {FIRST}\\2")
            usual = pc.binary_join_element_wise(pa.scalar(FIRST, pa.large_string()), usual, pa.scalar("", pa.large_string()))
        split = pc.split_pattern(usual, " ")
        coded = split.flatten().dictionary_encode()
        starts, lengths, pool = self._look_up(coded.dictionary)
        word = coded.indices.to_numpy()
        size = lengths[word]
        ends = np.append(0, np.cumsum(size))
        ids = pool[np.repeat(starts[word] - ends[:-1], size) + np.arange(ends[-1])]
        cuts = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        found = iter([ids[a:b] for a, b in zip(cuts, cuts[1:])])
        return [self.plain(next(odd)) if is_odd else next(found) for is_odd in unusual.to_pylist()]

    def _look_up(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word's ids start in the pool that is returned too, and how many there are."""
        words = distinct.to_pylist()
        at = np.fromiter(map(self.known.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        unknown = np.flatnonzero(at < 0)
        new = distinct.take(pa.array(unknown))
        lettered = pc.match_substring_regex(new, f"^[{LETTERS}]+$").to_numpy(zero_copy_only=False)
        unknown = np.concatenate([unknown[lettered], unknown[~lettered]])
        new = [words[i] for i in unknown.tolist()]
        ids, sizes = self._encode_words(new, int(lettered.sum()))
        pool = np.concatenate([self.pool, ids])
        ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64))
        at[unknown] = np.arange(len(new)) + len(self.known)
        if len(self.known) + len(new) <= self.max_words:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.pool, self.ends = pool, ends
        return ends[at], ends[at + 1] - ends[at], pool

    def _encode_words(self, words: list[str], lettered: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has; the first ``lettered`` are letters only.

        Those are encoded many in a call, since marked tokens tell them apart; a count that differs means one by one.
        """
        joined = [" " + " ".join(words[i : min(i + WORDS_PER_CALL, lettered)]) for i in range(0, lettered, WORDS_PER_CALL)]
        ids = self._ids(self.letters, joined)[0]
        at = np.flatnonzero(self.marks[ids])
        sizes = np.diff(at, prepend=-1) if self.ends_marked else np.diff(at, append=len(ids))
        if len(at) != lettered:
            return self._ids(self.tokenizer, [self._spaced(w) for w in words])
        rest, more = self._ids(self.tokenizer, [self._spaced(w) for w in words[lettered:]])
        return np.concatenate([ids, rest]), np.concatenate([sizes, more])

    @staticmethod
    def _ids(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [encoding.ids for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(sizes.sum())), sizes

    def _spaced(self, word: str) -> str:
        """The word as it stands in a text: with its blank, unless it opens the text or a line."""
        if word[:1] == FIRST and not self.ends_marked:
            return word[1:]
        return word if word[:1] == "\n" else f" {word}"


_encoders: dict[str, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition (the text of its JSON file), kept between tasks."""
    key = hashlib.md5(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()  # one vocabulary's words at a time
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def tokenizer_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
