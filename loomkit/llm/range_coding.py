"""Range asymmetric numeral system (rANS) with static tables and interleaved blocks.

A segment of token ids has one frequency table and many blocks.  Each block holds
its ids interleaved over ``LANES`` coder states and its own stream of 32-bit
words, so blocks decode independently: one alone, or all of a segment side by
side.  A directory in front of the streams is the set of checkpoints: where each
block's words start, its states, and a checksum of its ids.

Layout, little-endian: ``magic, precision, ids, distinct ids, blocks, steps`` and
the table's packed size (unsigned 32-bit each); the packed table (distinct ids as differences,
then their frequencies, deflated); per block the number of words before it, the checksum
and the states (64-bit each); all words.
"""

from __future__ import annotations

from zlib import compress, crc32, decompress

import numpy as np

MAGIC = 0x31534E52
PRECISION = 20  # frequencies add up to 2^PRECISION
LANES = 64
BLOCK_IDS = 32_768
_LOW = np.uint64(1 << 31)  # a state stays from here up to 2^63
_WORD = np.uint64(32)
_HEAD = 7


def frequencies(counts: np.ndarray, precision: int = PRECISION) -> np.ndarray:
    """Counts scaled to whole frequencies of at least 1 that add up to ``2^precision``."""
    total = 1 << precision
    if len(counts) > total:
        raise ValueError(f"{len(counts)} distinct ids need a higher precision than {precision}")
    scaled = np.maximum(1, counts * total // counts.sum()).astype(np.int64)
    while (over := int(scaled.sum()) - total) > 0:  # rare ids were rounded up: frequent ones pay
        spare = scaled - 1
        scaled -= np.minimum(spare, -(-spare * over // spare.sum()))
    scaled[scaled.argmax()] -= over
    return scaled


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids ascending, each id's place among them, and their counts; sorts only where ids are large."""
    if int(ids.max()) >= max(1 << 16, len(ids)):
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    places = np.zeros(len(counts), dtype=np.int64)
    places[symbols] = np.arange(len(symbols))
    return symbols, places[ids], counts[symbols]


def encode(ids: np.ndarray, precision: int = PRECISION) -> bytes:
    """One segment of unsigned 32-bit ids."""
    if not len(ids):
        return np.array([MAGIC, precision, 0, 0, 0, 0, 0], dtype="<u4").tobytes()
    symbols, which, counts = _distinct(ids)
    freq = frequencies(counts, precision)
    start = np.cumsum(freq) - freq
    blocks = -(-len(ids) // BLOCK_IDS)
    steps = -(-len(ids) // (blocks * LANES))
    padded = np.full(blocks * steps * LANES, freq.argmax(), dtype=np.int64)  # the likeliest id fills the last block
    padded[: len(ids)] = which
    lanes = np.ascontiguousarray(padded.reshape(blocks, steps, LANES).transpose(1, 0, 2))
    freq, start = freq.astype(np.uint64), start.astype(np.uint64)
    bits, limit = np.uint64(precision), np.uint64(63 - precision)
    state = np.full((blocks, LANES), _LOW)
    words = np.empty((steps, blocks, LANES), dtype="<u4")
    sent = np.empty((steps, blocks, LANES), dtype=bool)
    for step in range(steps - 1, -1, -1):
        f = freq[lanes[step]]
        full = state >= f << limit
        words[step], sent[step] = state.astype(np.uint32), full
        state = np.where(full, state >> _WORD, state)
        whole = state // f
        state = (whole << bits) + (state - whole * f) + start[lanes[step]]
    sent, words = sent.transpose(1, 0, 2), words.transpose(1, 0, 2)
    before = np.append(0, np.cumsum(sent.sum(axis=(1, 2))))[:-1]
    data = ids.astype("<u4")
    sums = [crc32(data[b : b + steps * LANES]) for b in range(0, blocks * steps * LANES, steps * LANES)]
    table = compress(np.concatenate([np.diff(symbols, prepend=0), freq]).astype("<u4").tobytes(), 6)
    head = np.array([MAGIC, precision, len(ids), len(symbols), blocks, steps, len(table)], dtype="<u4")
    directory = np.empty((blocks, 2 + LANES), "<u8")
    directory[:, 0], directory[:, 1], directory[:, 2:] = before, sums, state
    return b"".join([head.tobytes(), table, directory.tobytes(), words[sent].tobytes()])


def decode(segment: bytes, block: int | None = None) -> np.ndarray:
    """The ids of a segment, or of one of its blocks; raises ``ValueError`` if they don't match their checksum."""
    magic, precision, total, distinct, blocks, steps, packed = map(int, np.frombuffer(segment, "<u4", _HEAD))
    if magic != MAGIC:
        raise ValueError("not a segment of coded ids")
    if not total:
        return np.array([], dtype=np.uint32)
    at = 4 * _HEAD
    table = np.frombuffer(decompress(segment[at : at + packed]), "<u4").astype(np.uint64)
    symbols, freq = np.cumsum(table[:distinct]).astype(np.uint32), table[distinct:]
    start = np.cumsum(freq) - freq
    slots = np.repeat(np.arange(distinct, dtype=np.int32), freq.astype(np.int64))
    directory = np.frombuffer(segment, "<u8", blocks * (2 + LANES), at + packed).reshape(blocks, 2 + LANES)
    words = np.frombuffer(segment, "<u4", offset=at + packed + directory.nbytes).astype(np.uint64)
    chosen = slice(None) if block is None else slice(block, block + 1)
    before, sums, state = directory[chosen, 0].astype(np.int64), directory[chosen, 1], directory[chosen, 2:].copy()
    bits, mask = np.uint64(precision), np.uint64((1 << precision) - 1)
    found = np.empty((len(state), steps, LANES), dtype="<u4")
    for step in range(steps):
        low = state & mask
        row = slots[low]
        found[:, step] = symbols[row]
        state = freq[row] * (state >> bits) + low - start[row]
        short = state < _LOW
        nth = np.cumsum(short, axis=1)
        word = words.take((before[:, None] + nth - 1)[short], mode="clip")  # damage may ask for words past the end
        state[short] = (state[short] << _WORD) | word
        before += nth[:, -1]
    if (state != _LOW).any():  # where coding began
        raise ValueError("a block's words are damaged")
    first, size = (block or 0) * steps * LANES, steps * LANES
    ids = found.reshape(-1)[: max(0, total - first)]
    for i, expected in enumerate(sums):
        if crc32(ids[i * size : (i + 1) * size]) != expected:
            raise ValueError(f"block {i + (block or 0)} is damaged")
    return ids
