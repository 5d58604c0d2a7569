"""Arrow batches of documents, cut so that a task's memory does not depend on text lengths."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text worked on at once; one longer text forms a block of its own.
BLOCK_BYTES = 2 << 20


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches, in order, with about `limit` bytes in `column` each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts(block: pa.RecordBatch, column: str) -> list[str]:
    """The block's texts; a null counts as empty."""
    return [t or "" for t in block.column(column).to_pylist()]


def flat_bytes(column: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row as UTF-8 bytes, and where each begins and the last ends; a null counts as empty."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    column = pc.fill_null(column, "")
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def from_flat_bytes(data: np.ndarray | bytes, ends: np.ndarray) -> pa.StringArray:
    """The texts that `flat_bytes` takes apart."""
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def coded_words(column: pa.StringArray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Texts split at single spaces, each word as its place in a list of distinct words.

    Returns each text's number of words, all places in a row, and the list. Spaces in a row
    have an empty word between them.
    """
    words = pc.split_pattern(column, " ")
    coded = words.flatten().dictionary_encode()
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    return counts, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_numpy(zero_copy_only=False).tolist()


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat values and each row's number of them."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def with_computed(
    df: DataFrame,
    text: str,
    added: str,
    setup: Callable[[], Callable[[pa.RecordBatch], list]],
) -> DataFrame:
    """Append columns that Python computes from blocks of rows.

    `added` names and types the new columns as in a table definition; they replace input
    columns of the same name. `setup` runs once per task and returns the function that
    turns a block into one Arrow array for each new column.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema.fields if f.name not in new.names]
    out = StructType(kept + new.fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = setup()
        for block in blocks(batches, text):
            columns = [block.column(f.name) for f in kept] + compute(block)
            yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return df.mapInArrow(run, out)
