"""Token ids of repeated text units, looked up instead of computed again."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np


class UnitCache:
    """Ids of distinct units (words, mostly), each encoded once while it is remembered.

    `encode` turns a list of units into each one's number of ids and all ids in a row.
    Beyond `capacity` units the less used half is forgotten, which bounds memory and never
    changes a result.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], capacity: int = 400_000):
        self.encode = encode
        self.capacity = capacity
        self.codes: dict = {}
        self.lengths = self.starts = self.uses = np.empty(0, np.int64)
        self.flat = np.empty(0, np.int32)

    def _forget(self, room: int) -> None:
        """Keep the units asked for most often, `room` below the capacity and half of it at most."""
        kept = max(0, min(self.capacity // 2, self.capacity - room))
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:kept])
        units = list(self.codes)
        _, self.flat = self.expand(kept)
        self.codes = {units[i]: code for code, i in enumerate(kept.tolist())}
        self.lengths, self.uses = self.lengths[kept], self.uses[kept] // 2
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _learn(self, units: list) -> None:
        lengths, flat = self.encode(units)
        first = len(self.codes)
        self.codes.update(zip(units, range(first, first + len(units))))
        self.lengths = np.concatenate([self.lengths, lengths])
        self.uses = np.concatenate([self.uses, np.zeros(len(units), np.int64)])
        self.flat = np.concatenate([self.flat, flat])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def look_up(self, units: list) -> np.ndarray:
        """A code for each unit; codes hold until the next call."""
        find = lambda: np.fromiter(map(self.codes.get, units, repeat(-1)), np.int64, len(units))
        codes = find()
        new = np.flatnonzero(codes < 0)
        if len(new):
            unknown = list({units[i] for i in new.tolist()})
            if len(self.codes) + len(unknown) > self.capacity:
                self._forget(len(unknown))
                codes = find()
                new = np.flatnonzero(codes < 0)
                unknown = list({units[i] for i in new.tolist()})
            self._learn(unknown)
            codes[new] = [self.codes[units[i]] for i in new.tolist()]
        self.uses[codes] += 1
        return codes

    def expand(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids behind each code, and the ids of all in a row."""
        lengths = self.lengths[codes]
        before = np.cumsum(lengths) - lengths
        places = np.repeat(self.starts[codes] - before, lengths)
        places += np.arange(len(places))
        return lengths, self.flat[places]

    def ids(self, units: list) -> tuple[np.ndarray, np.ndarray]:
        """Each unit's number of ids, and the ids of all units in a row."""
        return self.expand(self.look_up(units))


def per_text(lengths: np.ndarray, units_in: list[int]) -> np.ndarray:
    """Number of ids of each text, from those of its units."""
    total = np.concatenate([[0], np.cumsum(lengths)])
    ends = np.cumsum(np.asarray(units_in, np.int64))
    return np.diff(total[np.concatenate([[0], ends])])
