"""Stretches of text that repeat themselves at once, such as a sentence pasted over and over.

A run is a stretch of words in which every word equals the one `period` words later, at least
twice as long as its smallest period and not extendable on either side.

For each possible period q, words at the multiples of q are compared with those q further on. A
run of period q holds two such neighbours, so no run is missed, and over all periods these are
only about n ln n pairs. How far the texts around a pair agree is found by comparing a few
words and, beyond those, from a sorted sample of suffixes (`CommonExtensions`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesmart.llm.batches import coded_words, flat_bytes, from_flat_bytes, lists, with_computed

#: Positions with these remainders are sampled. Any two positions meet in the sample at most
#: `COVER - 1` words further on, as each difference occurs between two of the remainders.
COVER = 7
REMAINDERS = (0, 1, 3)
#: Shortest run that counts, in words; at least 5.
MIN_LENGTH = 12

_SPACED = bytes.maketrans(b"\t\n\r\x0b\x0c", b" " * 5)
#: For the remainders of two positions, the steps until both are sampled.
_STEPS = np.array(
    [[next(s for s in range(COVER) if {(a + s) % COVER, (b + s) % COVER} <= set(REMAINDERS)) for b in range(COVER)] for a in range(COVER)]
)


class CommonExtensions:
    """How many words agree from two positions on, for many pairs at once.

    `words` are whole numbers. No two suffixes may be equal up to their end, so texts in a row
    are closed by numbers that occur nowhere else.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.arange(-COVER, 0) + min(0, int(words.min(initial=0)))])
        size = len(self.words)
        places = np.arange(size)
        self.places = places[np.isin(places % COVER, REMAINDERS)]
        self.sample = np.full(size, -1, np.int64)
        self.sample[self.places] = np.arange(len(self.places))

        # Ranks by the next 7, 14, 28, ... words, until no two suffixes share one.
        rank = np.zeros(len(self.places), np.int64)
        for step in range(COVER):
            rank = self._rank(rank, self._word(self.places + step))
        ranks, reach = [rank], COVER
        while len(rank) and rank.max() < len(rank) - 1:
            rank = self._rank(rank, self._later(rank, self.places + reach))
            ranks.append(rank)
            reach *= 2
        self.rank = rank

        order = np.argsort(rank)
        left, right = self.places[order[:-1]], self.places[order[1:]]
        agree = np.zeros(len(left), np.int64)
        for known in reversed(ranks[:-1]):
            reach //= 2
            same = self._later(known, left + agree) == self._later(known, right + agree)
            agree[same] += reach
        agree += self._direct(left + agree, right + agree)
        #: Lowest agreement over 1, 2, 4, ... neighbours in sorted order.
        self.lowest = [agree]
        while 2 << len(self.lowest) - 1 <= len(agree):
            last, half = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _rank(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Ranks of pairs; equal pairs share one."""
        order = np.lexsort((second, first))
        a, b = first[order], second[order]
        new = np.zeros(len(order), np.int64)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        out = np.empty(len(order), np.int64)
        out[order] = np.cumsum(new)
        return out

    def _word(self, at: np.ndarray) -> np.ndarray:
        return self.words[np.minimum(at, len(self.words) - 1)]

    def _later(self, rank: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of sampled positions; past the end each has one of its own."""
        inside = at < len(self.words)
        return np.where(inside, rank[self.sample[np.where(inside, at, 0)]], -1 - at)

    def _direct(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree, counted one by one up to `COVER`."""
        out, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(COVER):
            going = going[self._word(a[going] + step) == self._word(b[going] + step)]
            out[going] += 1
        return out

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of words that agree from each `a` and `b` (different positions) on."""
        out = self._direct(a, b)
        far = np.flatnonzero(out == COVER)
        if len(far):
            a, b = a[far], b[far]
            steps = _STEPS[a % COVER, b % COVER]
            ranks = np.sort([self.rank[self.sample[a + steps]], self.rank[self.sample[b + steps]]], axis=0)
            level = np.frexp((ranks[1] - ranks[0]).astype(np.float64))[1] - 1
            for n in np.unique(level).tolist():
                of = level == n
                low, high = ranks[0][of], ranks[1][of]
                out[far[of]] = steps[of] + np.minimum(self.lowest[n][low], self.lowest[n][high - (1 << n)])
        return out


def _equal_neighbours(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Multiples of each period up to `longest` whose word comes again one period later."""
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for q in range(1, longest + 1):
        found = np.flatnonzero(words[:-q:q] == words[q::q])
        if len(found):
            places.append(found * q)
            periods.append(np.full(len(found), q))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, doc: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """start, length and smallest period of all runs in texts that follow each other.

    `words` holds a number of 0 or more for each word, `doc` the ascending number of its text.
    Runs never reach across texts; they come sorted by start, then period.
    """
    if min_length < 5:
        raise ValueError(f"min_length is {min_length}; it is 5 at least")
    if not len(words):
        return (np.empty(0, np.int64),) * 3
    longest = int(np.bincount(doc).max()) // 2
    at, period = _equal_neighbours(words, longest)

    def agree(step: int) -> np.ndarray:
        a = np.clip(at + step, 0, len(words) - 1)
        b = np.clip(at + step + period, 0, len(words) - 1)
        return (words[a] == words[b]) & (doc[a] == doc[b]) & (a != b)

    # Around the pair, a run agrees over half its least length, so over three words.
    near = agree(0) & (agree(1) & agree(2) | agree(-1) & agree(-2) | agree(-1) & agree(1))
    at, period = at[near], period[near]
    same_text = doc[at] == doc[at + period]
    at, period = at[same_text], period[same_text]
    if not len(at):
        return (np.empty(0, np.int64),) * 3

    # Only texts with such pairs go on, each closed by a number of its own.
    keep = np.zeros(int(doc[-1]) + 1, bool)
    keep[doc[at]] = True
    kept = np.flatnonzero(keep[doc])
    ends = np.flatnonzero(np.append(doc[kept][1:] != doc[kept][:-1], True)) + 1
    closed = np.insert(words[kept], ends, -1 - np.arange(len(ends)))
    shift = np.searchsorted(ends, np.arange(len(kept)), side="right")
    moved = np.zeros(len(words), np.int64)
    moved[kept] = np.arange(len(kept)) + shift
    a = moved[at]
    forward = CommonExtensions(closed).lengths(a, a + period)
    back = len(closed) - a
    backward = CommonExtensions(closed[::-1]).lengths(back, back - period)

    enough = forward + backward >= np.maximum(period, min_length - period)
    start, period = (at - backward)[enough], period[enough]
    length = (forward + backward)[enough] + period
    # Multiples of a period span the same stretch; the smallest comes first.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def with_runs(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """Add each text's `runs` and `collapsed`, the text with every run cut to one period.

    Words are what lies between blanks, tabs and line breaks. `runs` lists start and length in
    words and the smallest period, by start, then period. `collapsed` has the remaining words
    joined by single spaces. A null or empty text has no runs and collapses to the empty
    text. All rows and columns stay; columns of the two new names are replaced.
    """

    def compute(block: pa.RecordBatch) -> list[pa.Array]:
        data, ends = flat_bytes(block.column(text))
        counts, codes, distinct = coded_words(from_flat_bytes(data.tobytes().translate(_SPACED), ends))
        distinct = pa.array(distinct, pa.string())
        words = pc.not_equal(distinct, "").to_numpy(zero_copy_only=False)[codes]
        doc, codes = np.repeat(np.arange(block.num_rows), counts)[words], codes[words].astype(np.int64)
        start, length, period = find_runs(codes, doc, min_length)

        change = np.zeros(len(codes) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        stay = np.cumsum(change[:-1]) == 0
        remaining = lists_of(distinct.take(pa.array(codes[stay])), np.bincount(doc[stay], minlength=block.num_rows))
        first = np.searchsorted(doc, doc[start]) if len(start) else start
        runs = pa.StructArray.from_arrays(
            [pa.array(start - first), pa.array(length), pa.array(period)], names=["start", "length", "period"]
        )
        per_text = np.bincount(doc[start], minlength=block.num_rows) if len(start) else np.zeros(block.num_rows, np.int64)
        return [lists_of(runs, per_text), pc.binary_join(remaining, " ")]

    def lists_of(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), values)

    columns = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return with_computed(docs, text, columns, lambda: compute)
