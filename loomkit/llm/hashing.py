"""A read-only hash table from 64-bit integers to row numbers, looked up for whole arrays at once."""

from __future__ import annotations

import numpy as np

_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class IntegerIndex:
    """Maps each of ``keys`` (distinct, below 2^64 - 1) to its position in that array."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(4 * max(1, len(keys)) - 1).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, _FREE)
        self.rows = np.full(1 << bits, -1, dtype=np.int32)
        todo = np.arange(len(keys))
        slot = self._slot(keys)
        while len(todo):  # keys that find their slot taken go on to the next one
            free = self.keys[slot] == _FREE
            self.keys[slot[free]] = keys[todo[free]]
            placed = self.keys[slot] == keys[todo]
            self.rows[slot[placed]] = todo[placed]
            todo, slot = todo[~placed], (slot[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _FACTOR) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, -1 where it is unknown."""
        slot = self._slot(keys)
        held = self.keys[slot]
        found = np.where(held == keys, self.rows[slot], -1)
        todo = np.flatnonzero((held != keys) & (held != _FREE))
        slot = slot[todo]
        while len(todo):
            slot = (slot + 1) & self.mask
            held = self.keys[slot]
            hit = held == keys[todo]
            found[todo[hit]] = self.rows[slot[hit]]
            more = ~hit & (held != _FREE)
            todo, slot = todo[more], slot[more]
        return found
