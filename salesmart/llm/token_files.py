"""Tokenised corpora as Parquet files: one row per document, in document order.

A file holds, for each document, its id, where its tokens start among those of the file,
their number, and the tokens as a list column. Row groups and pages are kept small and
Parquet writes an index of pages, so a reader takes single columns, or the pages of some
documents, without the rest. Ids are dictionary-encoded by default; with
`encoding="delta"` they are stored as differences.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from salesmart.llm.batches import BLOCK_BYTES, blocks, coded_words, flat_bytes, from_flat_bytes, lists
from salesmart.llm.units import UnitCache, per_text

FILE_COLUMNS = "doc_id bigint, file_no int, start_in_file bigint, n_tokens bigint, tokens array<int>"
_SPACED = bytes.maketrans(b"\t\n\r\x0b\x0c", b" " * 5)
_SPACED_LOWER = _SPACED.lower()
# Kinds of bytes: space or not ASCII 0, letter 1, digit 2, apostrophe 3, other marks 4.
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = [1 if chr(c).isalpha() else 2 if chr(c).isdigit() else 3 if chr(c) == "'" else 4 for c in range(33, 127)]
# Tokens never reach across a change between these kinds. An apostrophe can belong to the letters after it.
_APART = np.zeros((5, 5), bool)
_APART[2, 1:] = _APART[1:, 2] = _APART[1, 3:] = _APART[4, 1] = True
_WORD = re.compile(r"([^\W\d_²³¹¼½¾]*)(.*)", re.DOTALL)


class WordEncoder:
    """Ids of single words from a byte-level BPE tokenizer that ignores case.

    The tokenizer has to split at white space, which it drops, and between letters and other
    characters. Plain words of Western letters, maybe with marks after them, then go
    straight to its merges; all others take the way through its whole pipeline.
    """

    def __init__(self, tokenizer: str):
        self.lib = Tokenizer.from_str(tokenizer)
        self.model = self.lib.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: spell(chr(c))[0][0] for c in range(128, 256) if chr(c).isalpha()}
        self.marks = lru_cache(10_000)(lambda m: self.lib.encode(m, add_special_tokens=False).ids)

    def ids(self, word: str) -> list[int] | None:
        stem, marks = _WORD.fullmatch(word).groups()
        if not stem or not stem.isascii() and max(stem) > "\u00ff":
            return None
        if marks and (not marks.isascii() or any(map(str.isalnum, marks))):
            return None
        stem = stem.lower()
        ids = [t.id for t in self.model.tokenize(stem if stem.isascii() else stem.translate(self.letters))]
        return ids + self.marks(marks) if marks else ids

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids in a row."""
        found = list(map(self.ids, words))
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, e in zip(others, self.lib.encode_batch_fast([words[i] for i in others], add_special_tokens=False)):
            found[i] = e.ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return lengths, np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))


def _cut_apart(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flat texts with a space wherever two tokens meet for certain, so that fewer distinct parts remain."""
    kind = _KIND[data]
    cuts = np.flatnonzero(_APART.ravel()[kind[:-1] * np.uint8(5) + kind[1:]]) + 1
    return np.insert(data, cuts, ord(" ")), ends + np.searchsorted(cuts, ends)


class TextEncoder:
    """Token ids of whole texts, for a tokenizer as `WordEncoder` takes it.

    Arrow splits texts into words, marks and digits and finds the distinct ones; only those
    are looked up.
    """

    def __init__(self, tokenizer: str):
        self.cache = UnitCache(WordEncoder(tokenizer), 800_000)

    def __call__(self, column: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids in a row; a null counts as empty."""
        data, ends = flat_bytes(column)
        plain = data.tobytes().translate(_SPACED_LOWER)
        if b"<|" in plain:
            # Special tokens are told by their case and stand in no smaller parts.
            spaced = from_flat_bytes(data.tobytes().translate(_SPACED), ends)
            plain = from_flat_bytes(plain, ends)
            parts = pc.if_else(pc.match_substring(spaced, "<|"), spaced, plain)
        else:
            parts = from_flat_bytes(*_cut_apart(np.frombuffer(plain, np.uint8), ends))
        counts, places, words = coded_words(parts)
        lengths, ids = self.cache.expand(self.cache.look_up(words)[places])
        return per_text(lengths, counts), ids


@lru_cache(maxsize=2)
def text_encoder(tokenizer: str) -> TextEncoder:
    """The encoder of this process, which keeps what it has learned from earlier tasks."""
    return TextEncoder(tokenizer)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int | None, text: str = "text") -> DataFrame:
    """Token rows (`FILE_COLUMNS`) of documents, in the order in which each task reads them.

    `tokenizer` is the JSON of a tokenizer as `WordEncoder` takes it. Words are encoded once
    and looked up after that.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file_no, before = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for block in blocks(batches, text, 4 * BLOCK_BYTES):
            lengths, ids = encode(block.column(text))
            if end_id is not None:
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                lengths = lengths + 1
            starts = before + np.cumsum(lengths) - lengths
            before += int(lengths.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(np.full(len(lengths), file_no, np.int32)),
                    pa.array(starts),
                    pa.array(lengths),
                    lists(ids.astype(np.int32), lengths),
                ],
                names=["doc_id", "file_no", "start_in_file", "n_tokens", "tokens"],
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text).mapInArrow(run, FILE_COLUMNS)


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int | None = None,
    files: int | None = None,
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_rows: int = 1000,
) -> None:
    """Tokenise whole texts and write them in ascending `doc_id` order to a new folder.

    A null or empty text has no tokens but `end_id`, if that is given. Null ids come first;
    rows that share an id follow one another. Ranges of ids are cut so that files have about
    as many documents each; `files` defaults to the session's shuffle partitions.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"encoding is {encoding!r}; it can be 'dictionary' or 'delta'")
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    rows = tokenize(ordered, Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    (
        rows.write.option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .option("parquet.dictionary.page.size", 4 << 20)
        .option("parquet.writer.version", "v2" if encoding == "delta" else "v1")
        .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
        .option("compression", "zstd")
        .parquet(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: doc_id, start (tokens of all before it), n_tokens, tokens.

    Only the columns that are used are read: without `tokens`, this is an index of the corpus.
    """
    rows = spark.read.schema(FILE_COLUMNS).parquet(folder)
    # One row per file, so the running total and its broadcast stay small.
    totals = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("file_no", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "file_no").select(
        "doc_id", (F.col("base") + F.col("start_in_file")).alias("start"), "n_tokens", "tokens"
    )


def token_checksums(rows: DataFrame) -> DataFrame:
    """Replace `tokens` by `ids_crc32`: CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    kept = [f for f in rows.schema.fields if f.name not in ("tokens", "ids_crc32")]
    schema = StructType([*kept, StructField("ids_crc32", LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ids = np.ascontiguousarray(tokens.values.to_numpy(), "<i4")
            ends = tokens.offsets.to_pylist()
            sums = [crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], names=schema.names)

    return rows.select(*(f.name for f in kept), "tokens").mapInArrow(run, schema)
