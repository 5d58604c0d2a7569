"""Packing token pieces into training sequences of one fixed length, with few gaps.

How pieces are combined depends on their lengths alone, and there are at most as many lengths
as a sequence has tokens. So the counts of all lengths decide the plan, however many pieces
there are, and each piece finds its own place in the plan.

1. `token_pieces` encodes documents and cuts only those longer than a sequence.
2. `plan_sequences` starts each sequence with the longest piece left and looks for one, two or
   three others that fill the rest exactly. What remains is packed by best fit.
3. `pack` numbers the pieces of each length and gives each its sequence and offset.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.batches import BLOCK_BYTES, blocks, lists
from salesmart.llm.token_files import text_encoder

PIECE_COLUMNS = (
    "doc_id bigint, piece int, start bigint, length bigint, part int, nth bigint, tokens array<int>"
)


def _running_count(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How often each value has come before it, `seen` included; adds the values to `seen`."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(values)]
    first = np.flatnonzero(new)
    out = np.empty(len(values), np.int64)
    out[order] = np.arange(len(values)) - np.repeat(first, np.diff(np.append(first, len(values))))
    out += seen[values]
    seen += np.bincount(values, minlength=len(seen))
    return out


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, text: str = "text") -> DataFrame:
    """Token pieces (`PIECE_COLUMNS`) of whole documents, each closed by `end_id`.

    A document of more than `capacity` tokens is cut into pieces of that length and a last,
    maybe shorter one; `start` counts its tokens before the piece. A null or empty text has
    the end id only. `part` and `nth` number the pieces of each length within a task: write
    the result before packing it, so that they stay.
    """
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    names = [c.split()[0] for c in PIECE_COLUMNS.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for block in blocks(batches, text, 4 * BLOCK_BYTES):
            lengths, ids = encode(block.column(text))
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            lengths = lengths + 1
            pieces = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            size = np.minimum(capacity, lengths[doc] - piece * capacity)
            columns = [
                block.column("doc_id").take(pa.array(doc)),
                pa.array(piece.astype(np.int32)),
                pa.array(piece * capacity),
                pa.array(size),
                pa.array(np.full(len(doc), part, np.int32)),
                pa.array(_running_count(size, seen)),
                lists(ids.astype(np.int32), size),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text).mapInArrow(run, PIECE_COLUMNS)


class _Lengths:
    """Counts of the pieces left, with an index of the sums that two of them make."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.taken = np.zeros_like(counts)
        there = (self.left > 0).astype(np.float64)
        #: Ordered pairs of lengths left, by their sum. Equal lengths count as a pair.
        size = 1 << int(2 * len(there) - 1).bit_length()
        spectrum = np.fft.rfft(there, size)
        self.pairs = np.rint(np.fft.irfft(spectrum * spectrum, size)).astype(np.int64)[: len(there)]

    def take(self, length: int, count: int) -> int:
        """Use `count` pieces; returns the number of the first one."""
        first = int(self.taken[length])
        self.taken[length] += count
        self.left[length] -= count
        if count and not self.left[length]:
            others = (self.left > 0)[: len(self.left) - length]
            self.pairs[length:] -= 2 * others
            if 2 * length < len(self.pairs):
                self.pairs[2 * length] -= 1
        return first

    def times(self, combination: tuple[int, ...]) -> int:
        """How often the pieces left can make the combination."""
        return min(int(self.left[n]) // combination.count(n) for n in set(combination))

    def _pair(self, start: tuple[int, ...], gap: int) -> tuple[int, ...] | None:
        if gap < 2 or not self.pairs[gap]:
            return None
        longer = np.arange(gap - 1, (gap - 1) // 2, -1)
        for x in longer[(self.left[longer] > 0) & (self.left[gap - longer] > 0)].tolist():
            if self.times((*start, x, gap - x)):
                return (*start, x, gap - x)
        return None

    def fill(self, length: int, capacity: int, others: int) -> tuple[int, ...] | None:
        """A combination of `length` and one to `others` more with exactly `capacity` tokens."""
        gap = capacity - length
        if others and self.left[gap] and self.times((length, gap)):
            return length, gap
        found = self._pair((length,), gap) if others > 1 else None
        if found or others < 3 or gap < 3:
            return found
        longest = np.arange(gap - 2, (gap - 1) // 3, -1)
        for x in longest[(self.left[longest] > 0) & (self.pairs[gap - longest] > 0)].tolist():
            found = self._pair((length, x), gap - x)
            if found:
                return found
        return None


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Places for `counts[n]` pieces of each length n, up to the length of a sequence.

    Returns rows (length, first, count, sequence, offset): the pieces of that length numbered
    from `first` on go into the sequences numbered from `sequence` on, one each, at `offset`.
    There are a few rows for each length, whatever the counts.

    Where long pieces are many, using up short ones early costs more than it saves. So plans
    that fill up with three, two, one or no others are made, and the shortest is taken.
    """
    plans = [_plan(counts, others) for others in (3, 2, 1, 0)]
    return min(plans, key=lambda plan: (plan[:, 3] + plan[:, 2]).max(initial=0))


def _plan(counts: np.ndarray, others: int) -> np.ndarray:
    """One plan, which fills up with combinations of at most `others` pieces before best fit."""
    capacity = len(counts) - 1
    lengths, rows, sequences = _Lengths(counts), [], 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        rows.append((length, lengths.take(length, count), count, sequence, offset))

    place(capacity, int(lengths.left[capacity]), 0, 0)
    sequences += int(lengths.taken[capacity])
    for length in range(capacity - 1, 0, -1):
        while lengths.left[length] and (found := lengths.fill(length, capacity, others)):
            times, offset = lengths.times(found), 0
            for n in found:
                place(n, times, sequences, offset)
                offset += n
            sequences += times

    # Best fit, longest first. Sequences with equal gaps lie in ranges: gap -> [(first, count)].
    gaps: dict[int, list[tuple[int, int]]] = {}
    for length in range(capacity - 1, 0, -1):
        while lengths.left[length]:
            left = int(lengths.left[length])
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                each = capacity // length
                opened = -(-left // each)
                gap, sequences = capacity, sequences + opened
                gaps[gap] = [(sequences - opened, opened)]
            first, count = gaps[gap].pop()
            used = min(left, count)
            place(length, used, first, capacity - gap)
            if used < count:
                gaps[gap].append((first + used, count - used))
            if not gaps[gap]:
                del gaps[gap]
            if gap > length:
                gaps.setdefault(gap - length, []).append((first, used))
    return np.array([r for r in rows if r[2]], np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to stored pieces, whose lengths are 1 to `capacity`.

    Every piece is placed, and the pieces of a sequence follow each other without a gap.
    Needs the columns `length`, `part` and `nth` of `token_pieces` and drops the last two; all
    other columns stay. Only the count of each length reaches the driver.
    """
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    total = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        total[length] = n
    plan = plan_sequences(total)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    widest = int(total.max(initial=0)) + 1
    keys = plan[:, 0] * widest + plan[:, 1]

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_base"))
    numbered = pieces.join(bases, ["part", "length"]).withColumn("nth", F.col("_base") + F.col("nth"))
    kept = [f for f in pieces.schema.fields if f.name not in ("part", "nth", "sequence_id", "offset")]
    names = [f.name for f in kept]
    schema = pieces.select(*names).withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "nth"))
            row = plan[np.searchsorted(keys, length * widest + nth, side="right") - 1]
            places = [pa.array(row[:, 3] + nth - row[:, 1]), pa.array(np.ascontiguousarray(row[:, 4]))]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + places, names=schema.names)

    return numbered.select(*names, "nth").mapInArrow(run, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and its tokens in a row.

    `packed` has the column `tokens`; a group holds no more than one sequence.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["tokens"])).alias("tokens"))
