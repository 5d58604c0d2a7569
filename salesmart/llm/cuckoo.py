"""A cuckoo filter over numpy arrays: approximate membership of keys, with removal."""

from __future__ import annotations

import numpy as np

SLOTS = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)


class CuckooFilter:
    """Holds a 16-bit mark of each key in one of two buckets.

    Keys are 16 random bytes each. `contains` never misses a key that was added and not
    removed; it wrongly reports about one in 8,000 others. Only added keys may be removed.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots
        self.mask = np.int64(len(slots) - 1)

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of distinct keys, with room for them."""
        buckets = 1 << max(1, int(np.ceil(np.log2(len(keys) / SLOTS / 0.8 + 1))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if made._add(keys):
                return made
            buckets *= 2

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.slots.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        halves = np.ascontiguousarray(keys).view("<u8").reshape(-1, 2)
        marks = (halves[:, 0] >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        return (halves[:, 1] & np.uint64(self.mask)).astype(np.int64), marks

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        jump = ((marks.astype(np.uint64) * _MIX) >> np.uint64(20)).astype(np.int64)
        return (bucket ^ jump) & self.mask

    def _add(self, keys: np.ndarray) -> bool:
        bucket, marks = self._places(keys)
        for turn in range(1000):
            if not len(marks):
                return True
            # One key per bucket and turn: into a free slot, else in place of a mark that moves on.
            _, first = np.unique(bucket, return_index=True)
            at, mark = bucket[first], marks[first]
            free = self.slots[at] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % SLOTS)
            out = self.slots[at, slot]
            self.slots[at, slot] = mark
            rest = np.ones(len(marks), bool)
            rest[first] = False
            moved = out != 0
            bucket = np.concatenate([bucket[rest], self._other(at[moved], out[moved])])
            marks = np.concatenate([marks[rest], out[moved]])
        return False

    def contains(self, keys: np.ndarray) -> np.ndarray:
        bucket, marks = self._places(keys)
        here = (self.slots[bucket] == marks[:, None]).any(axis=1)
        return here | (self.slots[self._other(bucket, marks)] == marks[:, None]).any(axis=1)

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were added before."""
        for bucket, mark in zip(*self._places(keys)):
            for b in (bucket, self._other(np.array([bucket]), np.array([mark]))[0]):
                found = np.flatnonzero(self.slots[b] == mark)
                if len(found):
                    self.slots[b, found[0]] = 0
                    break
