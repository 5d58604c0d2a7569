"""A fixed hash table from integer keys to positions, for whole numpy arrays at once."""

from __future__ import annotations

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class KeyTable:
    """Finds keys (distinct non-negative 64-bit integers) by open addressing.

    Keys lie in at most one in eight slots, so most lookups touch a single one.
    """

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(np.ceil(np.log2(len(keys) + 1))) + 3)
        self.shift = np.uint64(64 - bits)
        self.mask = (1 << bits) - 1
        self.slots = np.full(1 << bits, -1, np.int64)
        self.places = np.zeros(1 << bits, np.int32)
        left = np.arange(len(keys))
        slot = self._slot(keys)
        while len(left):
            free = self.slots[slot] == -1
            chosen, first = np.unique(slot[free], return_index=True)
            put = np.flatnonzero(free)[first]
            self.slots[chosen] = keys[left[put]]
            self.places[chosen] = left[put]
            stay = np.ones(len(left), bool)
            stay[put] = False
            left, slot = left[stay], (slot[stay] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _SPREAD) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's position in the array that the table was made of, or -1."""
        slot = self._slot(keys)
        there = self.slots[slot]
        out = np.where(there == keys, self.places[slot], np.int32(-1))
        left = np.flatnonzero((there != keys) & (there != -1))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & self.mask
            there = self.slots[slot]
            hit = there == keys[left]
            out[left[hit]] = self.places[slot[hit]]
            on = ~hit & (there != -1)
            left, slot = left[on], slot[on]
        return out
