"""Find passages of benchmark items in documents, also when they were edited a little.

A passage is any part of an item of at least `LEAST` characters, wherever it begins, or the
whole of a shorter item. By the q-gram lemma, a passage of m characters that occurs with at
most k edits shares at least m - q + 1 - k * q of its q-grams with that place, all on
neighbouring diagonals. Shared q-grams are counted in overlapping bands of diagonals; in bands
that reach the bound every passage is aligned, and kept if its edits are within the budget.
Items shorter than a q-gram are looked for as they are, between other characters than letters
and digits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import texts, with_computed
from salesmart.llm.lookup import KeyTable

Q = 8
#: One edit is allowed for so many characters of a passage.
CHARS_PER_EDIT = 10
#: Fewest characters of a passage. Shorter items must be there whole.
LEAST = 100
#: Longer passages need no search: cut into parts of LEAST to MOST characters, one part is within its budget.
MOST = 2 * LEAST - 1
#: Diagonals in half a band: more than the edits of a passage.
HALF_BAND = MOST // CHARS_PER_EDIT + 1
#: Diagonals that are aligned: a band and half a band on either side.
WIDTH = 4 * HALF_BAND
#: Long items are aligned in pieces in which so many passages begin.
PIECE = 10_000
#: A passage's ends are where so many characters for each edit no longer pay off.
CHARS_TO_GO_ON = 3
#: Items are searched in blocks of so many characters, one pass over the documents each. The
#: q-grams of a block take about 100 MB in every worker.
BLOCK_CHARS = 1_000_000
_MULTIPLIER = 0x9E3779B97F4A7C15

MATCHES = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: int>>"


def _lower(text: str) -> str:
    """Lower-cased text with every character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower()[:1] for c in text)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32)


def _grams(text: str) -> np.ndarray:
    """Hashes of all q-grams as non-negative integers."""
    h = _codes(text).astype(np.uint64)
    power, width = _MULTIPLIER, 1
    while width < Q:  # Q is a power of two
        h = h[:-width] * np.uint64(power) + h[width:]
        power, width = power * power % 2**64, 2 * width
    return ((h * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(1)).astype(np.int64)


def _edits_allowed(length: int) -> int:
    return max(0, min(length // CHARS_PER_EDIT, (length - Q) // Q))


def _bound(length: int) -> int:
    """Fewest q-grams that a passage shares with a place where it occurs."""
    return length - Q + 1 - Q * _edits_allowed(length)


def _rows(pattern: str, text: str) -> Iterator[np.ndarray]:
    """For each beginning of the pattern, its fewest edits from text that ends at each place."""
    codes = _codes(text)
    steps = np.arange(len(codes) + 1)
    row = np.zeros(len(codes) + 1, np.int64)
    for c in pattern:
        new = row + 1
        np.minimum(new[1:], row[:-1] + (codes != ord(c)), out=new[1:])
        row = np.minimum.accumulate(new - steps) + steps
        yield row


def align(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn some part of the text into the pattern, and that part's end."""
    for row in _rows(pattern, text):
        pass
    end = int(row.argmin())
    return int(row[end]), end


def align_beginning(pattern: str, text: str) -> tuple[int, int, int]:
    """Length, edits and end in the text of the pattern's beginning that is worth its edits."""
    best = (0, 0, 0, 0)
    for length, row in enumerate(_rows(pattern, text), 1):
        end = int(row.argmin())
        edits = int(row[end])
        best = max(best, (length - CHARS_TO_GO_ON * edits, length, edits, end))
    return best[1:]


def passages(item: str, text: str, diagonal: int, least: int) -> list[tuple[int, int]]:
    """Parts of the item made up of passages that occur in the text near the diagonal.

    Passages have `least` characters or more. All that begin at some place of the item are
    aligned side by side, each with the text on `WIDTH` diagonals from the given one.
    """
    n = len(item)
    near = np.full(n + WIDTH - 1, -1, np.int32)
    there = _codes(text[max(0, diagonal) : max(0, diagonal + len(near))])
    near[max(0, -diagonal) :][: len(there)] = there
    differs = np.lib.stride_tricks.sliding_window_view(near, n) != _codes(item)
    same = ~differs
    for step in (1, 2, 4):  # runs of Q equal characters
        same = same[:, :-step] & same[:, step:]
    shared = np.concatenate([[0], np.cumsum(same.any(axis=0))])
    starts = np.arange(n - least + 1)
    starts = starts[shared[np.minimum(starts + MOST, n) - Q + 1] - shared[starts] >= _bound(least)]
    if not len(starts):
        return []
    first, last = int(starts[0]), int(starts[-1])
    edits = np.zeros((WIDTH, last - first + 1), np.int16)
    steps = np.arange(WIDTH, dtype=np.int16)[:, None]
    change = np.zeros(n + 1, np.int64)
    for length in range(1, min(MOST, n - first) + 1):
        last = min(last, n - length)
        edits = edits[:, : last - first + 1]
        new = edits + differs[:, first + length - 1 : last + length]
        np.minimum(new[:-1], edits[1:] + 1, out=new[:-1])
        edits = np.minimum.accumulate(new - steps, axis=0) + steps
        if length >= least:
            found = first + np.flatnonzero(edits.min(axis=0) <= _edits_allowed(length))
            change[found] += 1
            change[found + length] -= 1
        elif length % 20 == 0:
            left = np.flatnonzero(edits.min(axis=0) <= _edits_allowed(min(MOST, n)))
            if not len(left):
                return []
            edits = edits[:, left[0] : left[-1] + 1]
            first, last = first + int(left[0]), first + int(left[-1])
    inside = np.concatenate([[False], np.cumsum(change) > 0])
    cuts = np.flatnonzero(inside[1:] != inside[:-1]).tolist()
    return list(zip(cuts[::2], cuts[1::2]))


@dataclass
class Items:
    """Benchmark items with an index of their q-grams."""

    ids: list[int]
    texts: list[str]

    def __post_init__(self):
        grams = [_grams(t) for t in self.texts]
        flat = np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        keys, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        self.item, self.place = item[order], place[order]
        self.table = KeyTable(keys)
        self.bounds = np.array([_bound(min(LEAST, len(t))) for t in self.texts])
        # Of items of one length, only one can begin at a place.
        short = defaultdict(dict)
        for i, t in enumerate(self.texts):
            if len(t) < Q:
                short[len(t)].setdefault(t, []).append(i)
        self.short = [
            (re.compile(rf"(?<![^\W_])(?=({'|'.join(map(re.escape, items))})(?![^\W_]))"), items) for items in short.values()
        ]

    def candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Items and the first diagonal of bands that share enough of their q-grams."""
        if len(text) < Q:
            return
        at = self.table.find(_grams(text))
        hits = np.flatnonzero(at >= 0)
        at = at[hits]
        counts = self.count[at]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        posting = np.repeat(self.first[at], counts) + within
        item = self.item[posting]
        half = (np.repeat(hits, counts) - self.place[posting]) // HALF_BAND + (1 << 30)
        keys, shared = np.unique(item << 32 | half, return_counts=True)
        # A band is two neighbouring halves, so bands overlap by one.
        both = shared.copy()
        adjoining = np.flatnonzero(keys[1:] == keys[:-1] + 1)
        both[adjoining] += shared[adjoining + 1]
        for key in keys[both >= self.bounds[keys >> 32]].tolist():
            yield key >> 32, ((key & 0xFFFFFFFF) - (1 << 30)) * HALF_BAND

    def verify(self, item: int, text: str, diagonal: int) -> list[tuple[int, int, int]]:
        """Start, end and edits of the places near the diagonal where passages of the item occur."""
        whole, found = self.texts[item], []
        exact = text.find(whole, max(0, diagonal - HALF_BAND), max(0, diagonal + len(whole) + 3 * HALF_BAND))
        if exact >= 0:
            return [(exact, exact + len(whole), 0)]
        least = min(LEAST, len(whole))
        for at in range(0, len(whole) - least + 1, PIECE):
            piece = whole[at : at + PIECE + MOST]
            for s, e in passages(piece, text, diagonal + at - HALF_BAND, least):
                begin = max(0, diagonal + at + s - HALF_BAND)
                window = text[begin : max(0, diagonal + at + e + 3 * HALF_BAND)]
                if len(whole) > least:
                    length, _, end = align_beginning(piece[s:e], window)
                    _, edits, back = align_beginning(piece[s : s + length][::-1], window[:end][::-1])
                else:
                    edits, end = align(whole, window)
                    back = align(whole[::-1], window[:end][::-1])[1]
                found.append((begin + end - back, begin + end, edits))
        return found

    def search(self, block: list[str]) -> list[list[dict]]:
        """Matches in each text, one for each place of an item."""
        # Between texts lies a gap wider than any band.
        gap = "\0" * (4 * HALF_BAND)
        lowered = [_lower(t) for t in block]
        starts = np.cumsum([0] + [len(t) + len(gap) for t in lowered])
        places = defaultdict(set)
        for item, diagonal in self.candidates(gap.join(lowered)):
            last = diagonal + len(self.texts[item]) + 2 * HALF_BAND
            first_doc = max(0, int(np.searchsorted(starts, diagonal, side="right")) - 1)
            for doc in range(first_doc, min(len(block), int(np.searchsorted(starts, last)))):
                places[doc, item].update(self.verify(item, lowered[doc], diagonal - int(starts[doc])))
        for pattern, items in self.short:
            for doc, text in enumerate(lowered):
                for m in pattern.finditer(text):
                    for item in items[m[1]]:
                        places[doc, item].add((m.start(), m.end(1), 0))
        out: list[list[dict]] = [[] for _ in block]
        for (doc, item), found in places.items():
            for start, end, edits in _apart(found):
                out[doc].append({"item_id": self.ids[item], "start": start, "end": end, "edits": edits})
        return [sorted(m, key=lambda x: (x["start"], x["item_id"])) for m in out]


def _apart(places: Iterable[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The longer one of places that share over half of the shorter one, as neighbouring bands find them."""
    kept: list[tuple[int, int, int]] = []
    for place in sorted(places):
        if kept and 2 * (min(kept[-1][1], place[1]) - place[0]) > min(kept[-1][1] - kept[-1][0], place[1] - place[0]):
            kept[-1] = max(kept[-1], place, key=lambda p: (p[1] - p[0], -p[2]))
        else:
            kept.append(place)
    return kept


def _item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """Items in blocks of bounded size; those without a letter or digit are left out."""
    usable = benchmark.where(F.col("text").rlike(r"[\p{L}\p{N}]")).select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    chars = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // BLOCK_CHARS + 1
    for i in range(n if chars else 0):
        part = usable.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i).distinct().collect()
        if part:
            yield Items([r.item_id for r in part], [_lower(r.text) for r in part])


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add `matches` to every document: item_id, start, end (characters) and edits of each place.

    Found is every part of an item of `LEAST` characters or more, and every shorter item as a
    whole, with at most one edit for each `CHARS_PER_EDIT` characters. Items of fewer than `Q`
    characters must stand by themselves, and those without a letter or digit are left out.
    Letter case does not count. Documents without matches, or with a null or empty text, get
    an empty list; so do all if there are no items.
    """

    def search(rows: DataFrame, items: Items) -> DataFrame:
        kind = pa.list_(
            pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])
        )

        def setup():
            return lambda block: [pa.array(items.search(texts(block, text)), kind)]

        return with_computed(rows, text, f"_found {MATCHES}", setup)

    found = docs.withColumn("matches", F.array().cast(MATCHES))
    for items in _item_blocks(benchmark):
        found = search(found, items).withColumn("matches", F.concat("matches", "_found")).drop("_found")
    return found


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents in which no benchmark item occurs; their columns stay as they are."""
    found = find_items(docs.select(F.struct("*").alias("row"), "text"), benchmark)
    return found.where(F.size("matches") == 0).select("row.*")
