"""Remove every part of a corpus that is covered by a long string occurring more than once.

Texts are parsed into phrases at triggers, places picked by a rolling hash. The parse is
prefix-free in effect: what a window of `length` bytes picks depends on its own bytes alone,
so equal windows belong to equal phrases at equal places. A phrase that occurs once settles
all its windows at one stroke, and so does a phrase whose whole context repeats. Only where
equal phrases have different contexts, near the ends of repeats, are single windows put in
order, by their hashes, and compared with their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import blocks
from salesmart.llm.phrases import Hashes, triggers
from salesmart.session import new_work_folder

#: Bytes at a trigger that make up a phrase; a window holds one wherever it starts.
PHRASE = 100
REPEATED, OPEN, WITNESS = 0, 1, 2
#: How a run of windows stands in its block of texts: settled, as another run with the same context
#: stands for it; alone; or for several.
SETTLED, ALONE, SEVERAL = 0, 1, 2
_RANGES = "row bigint, start int, size int, kind tinyint"


def _batch(arrays: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=names)


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, row (a hash of id and text) and the compressed text, which is what gets shuffled."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for block in blocks(batches, "text"):
            data = [pack(t) for t in block.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), pa.array(data, pa.binary())], names)

    names = ["doc_id", "row", "data"]
    return _with_row(docs).mapInArrow(run, "doc_id bigint, row bigint, data binary")


def _with_row(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", text).alias("row"), text.alias("text"))


def _phrases(docs: DataFrame, length: int) -> DataFrame:
    """The phrase of each run of windows, and a hash of all bytes that these windows cover.

    Of runs with equal contexts in a block of texts one stands for all, so that a phrase that is
    everywhere in the corpus comes to its task once per block only.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = block.column("text").cast(pa.binary()).to_pylist()
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            data = np.frombuffer(b"".join(texts), np.uint8)
            if len(data) < length:
                continue
            hashes, begins = Hashes(data), np.cumsum(sizes) - sizes
            phrase = triggers(hashes.all_of(PHRASE), length - PHRASE + 1)
            last = np.repeat(begins + sizes - length, sizes)[: len(phrase)]
            starts = np.flatnonzero(np.arange(len(phrase)) <= last)
            if not len(starts):
                continue
            phrase = phrase[starts]
            new = np.flatnonzero((phrase[1:] != phrase[:-1]) | (starts[1:] != starts[:-1] + 1)) + 1
            first = np.concatenate([[0], new])
            size = np.diff(np.append(first, len(starts)))
            first, place = starts[first], phrase[first]
            context = hashes.of(first, first + size - 1 + length) + (place - first).astype(np.uint64)
            text = np.searchsorted(begins + sizes, first, side="right")
            order = np.argsort(context, kind="stable")
            leads = np.flatnonzero(np.concatenate([[True], context[order[1:]] != context[order[:-1]]]))
            stands = np.full(len(first), SETTLED, np.int8)
            stands[order[leads]] = np.where(np.diff(np.append(leads, len(first))) > 1, SEVERAL, ALONE)
            yield _batch(
                [
                    np.where(stands == SETTLED, 0, hashes.of(place, place + PHRASE).view(np.int64)),
                    np.where(stands == SETTLED, 0, context.view(np.int64)),
                    _column(block, "row")[text],
                    (first - begins[text]).astype(np.int32),
                    size.astype(np.int32),
                    stands,
                ],
                ["phrase", "context", "row", "start", "size", "stands"],
            )

    schema = "phrase bigint, context bigint, row bigint, start int, size int, stands tinyint"
    return _with_row(docs).mapInArrow(run, schema)


def _settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of repeated phrases, from rows in order of phrase and context.

    Windows in a repeated context are REPEATED. If a phrase has several contexts, those that
    occur once are OPEN and one place of each other is a WITNESS. Of what goes on in the next
    batch only one row is held back.
    """
    names = ["phrase", "context", "row", "start", "size", "stands"]
    held: list[np.ndarray] | None = None
    told = varied = False

    def settle(rows: list[np.ndarray], final: bool) -> pa.RecordBatch:
        nonlocal held, told, varied
        n = len(rows[0])
        new_phrase = np.concatenate([[True], rows[0][1:] != rows[0][:-1]])
        new_context = new_phrase | np.concatenate([[True], rows[1][1:] != rows[1][:-1]])
        first = np.flatnonzero(new_context)
        count = np.diff(np.append(first, n))
        phrase = np.cumsum(new_phrase[first]) - 1
        various = (np.bincount(phrase) > 1)[phrase]
        various[phrase == 0] |= varied
        repeated = (count > 1) | (np.maximum.reduceat(rows[5], first) == SEVERAL)
        repeated[0] |= told
        every = np.repeat(repeated, count)
        every[0] &= not told
        closed = np.ones(len(first), bool)
        closed[-1] = final
        told, varied = bool(repeated[-1]), bool(various[-1])
        held = [c[-1:] for c in rows]
        parts = [
            (np.flatnonzero(every), REPEATED),
            (first[closed & various & ~repeated], OPEN),
            (first[closed & various & repeated], WITNESS),
        ]
        at = np.concatenate([p for p, _ in parts])
        kind = np.repeat(np.array([k for _, k in parts], np.int8), [len(p) for p, _ in parts])
        return _batch([*(c[at] for c in rows[2:5]), kind], ["row", "start", "size", "kind"])

    for batch in batches:
        rows = [_column(batch, c) for c in names]
        settled = rows[5] == SETTLED
        if settled.any():
            kind = np.full(settled.sum(), REPEATED, np.int8)
            yield _batch([*(c[settled] for c in rows[2:5]), kind], ["row", "start", "size", "kind"])
            rows = [c[~settled] for c in rows]
        if len(rows[0]):
            yield settle(rows if held is None else [np.concatenate(p) for p in zip(held, rows)], False)
    if held is not None:
        yield settle(held, True)


def _recurring(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Open windows that equal a neighbour, from windows in order of their hashes."""
    names = ["low", "high", "row", "start", "kind"]

    def found(rows: list[np.ndarray], known: bool, until: int) -> pa.RecordBatch:
        same = (rows[0][1:] == rows[0][:-1]) & (rows[1][1:] == rows[1][:-1])
        twice = np.concatenate([[known], same]) | np.concatenate([same, [False]])
        at = np.flatnonzero((twice & (rows[4] == OPEN))[:until])
        kind = np.full(len(at), REPEATED, np.int8)
        return _batch([rows[2][at], rows[3][at], np.ones(len(at), np.int32), kind], ["row", "start", "size", "kind"])

    held, known = None, False
    for batch in batches:
        if batch.num_rows:
            rows = [_column(batch, c) for c in names]
            rows = rows if held is None else [np.concatenate(p) for p in zip(held, rows)]
            yield found(rows, known, -1)
            if len(rows[0]) > 1:
                known = bool(rows[0][-1] == rows[0][-2] and rows[1][-1] == rows[1][-2])
            held = [c[-1:] for c in rows]
    if held is not None:
        yield found(held, known, 1)


def _windows(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Two hashes of every window that is open or a witness."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row, data, places in zip(*(batch.column(c) for c in ("row", "data", "places"))):
            data = np.frombuffer(unpack(data.as_py()), np.uint8)
            place = np.array([(p["start"], p["size"], p["kind"]) for p in places.as_py()], np.int64)
            size = place[:, 1]
            before = np.cumsum(size) - size
            starts = np.repeat(place[:, 0] - before, size) + np.arange(size.sum())
            low, high = (Hashes(data, base).of(starts, starts + length).view(np.int64) for base in (0, 1))
            yield _batch(
                [low, high, np.full(len(starts), row.as_py()), starts.astype(np.int32), np.repeat(place[:, 2], size).astype(np.int8)],
                ["low", "high", "row", "start", "kind"],
            )


def _places(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("row").agg(F.collect_list(F.struct("start", "size", "kind")).alias("places"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut out all bytes covered by a string of `length` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes, and strings do not reach over the end of a text. Returned are
    doc_id, n_bytes, n_removed, n_spans (removed runs) and `kept`, the remaining bytes, which
    may end within a character. A null text is empty. Rows that repeat a doc_id, or lack one,
    are texts of their own.
    """
    if length < 2 * PHRASE:
        raise ValueError(f"length is {length}; it has to be at least {2 * PHRASE}")
    spark = docs.sparkSession
    folder = new_work_folder(spark, "repeats")
    docs = docs.select("doc_id", "text")
    # Settled runs need no neighbours, so they are dealt evenly.
    dealt = F.when(F.col("stands") == SETTLED, F.xxhash64("row", "start")).otherwise(F.col("phrase"))
    ordered = _phrases(docs, length).repartition(dealt).sortWithinPartitions("phrase", "context")
    ordered.mapInArrow(_settle, _RANGES).write.parquet(f"{folder}/phrases")
    ranges = spark.read.parquet(f"{folder}/phrases")

    texts = _packed(docs)
    unsettled = _places(ranges.where(F.col("kind") != REPEATED))
    windows = (
        # Rows that repeat both id and text share their phrases; one of them is enough.
        texts.join(unsettled, "row").select("row", "data", "places")
        .mapInArrow(lambda b: _windows(b, length), "low bigint, high bigint, row bigint, start int, kind tinyint")
        .repartition("low")
        .sortWithinPartitions("low", "high")
    )
    windows.mapInArrow(_recurring, _RANGES).write.parquet(f"{folder}/windows")
    found = ranges.where(F.col("kind") == REPEATED).unionByName(spark.read.parquet(f"{folder}/windows"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for doc_id, data, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "data", "places"))):
                data = unpack(data)
                removed = spans = 0
                if places:
                    edge = np.zeros(len(data) + 1, np.int64)
                    np.add.at(edge, [p["start"] for p in places], 1)
                    np.add.at(edge, [p["start"] + p["size"] - 1 + length for p in places], -1)
                    gone = np.cumsum(edge[:-1]) > 0
                    removed = int(gone.sum())
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((doc_id, len(data), removed, spans, kept if places else data))
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    whole = texts.join(_places(found), "row", "left").select("doc_id", "data", "places")
    return whole.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
