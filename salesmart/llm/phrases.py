"""Content-defined phrases of texts and rolling hashes of any part of them."""

from __future__ import annotations

import numpy as np

#: Odd bases, so that powers can be undone modulo 2**64.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_PLACE_BITS = 28
_MIX = np.uint64(0xD6E8FEB86659FD93)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}
#: A random value for each byte.
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse, remembered for the next block."""
    known = _POWERS.get(base)
    if known is None or len(known[0]) < size:
        both = []
        for factor in (base, pow(base, -1, 2**64)):
            row = np.full(size, factor, np.uint64)
            row[0] = 1
            both.append(np.multiply.accumulate(row))
        _POWERS[base] = known = (both[0], both[1])
    return known


class Hashes:
    """Hashes of parts of some bytes: equal parts have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray, base: int = 0):
        up, self.down = _powers(_BASES[base], len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return (h ^ (h >> np.uint64(32))) * _MIX

    def all_of(self, length: int) -> np.ndarray:
        """Hashes of all parts of one length, in order of their starts."""
        h = (self.sums[length:] - self.sums[:-length]) * self.down[: len(self.sums) - length]
        return (h ^ (h >> np.uint64(32))) * _MIX


def triggers(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each start, the place of the lowest hash among the next `span` (the leftmost of equals).

    What is picked depends on the bytes that the span covers and on nothing around them.
    """
    low = (hashes >> np.uint64(_PLACE_BITS)) << np.uint64(_PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return (low & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
