"""Ranked search of short texts in all documents, with integer scores.

The terms of the searched items are dealt out to a few owners, rarest terms first. A bundle of
items visits the owners one after the other and carries, for each block of documents, the
scores that its items have there so far; each owner adds what its own terms contribute. Blocks
of documents never meet, so no task holds more than one block, however common a term is.

On the way, scores too low to end among the highest of their block are left behind: what the
owners still to come can add at most is known. That changes no result.

A term's weight falls with the number of documents that hold it, and its contribution grows
with its occurrences, less so in long documents. See `contributions` for the formula.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from salesmart.llm.batches import BLOCK_BYTES, blocks, coded_words, flat_bytes, from_flat_bytes, lists
from salesmart.session import new_work_folder

#: Letters, digits and all that is not ASCII make terms; A-Z count as a-z.
_TERM_BYTES = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
#: Most documents in a block, however short they are.
BLOCK_DOCUMENTS = 4096
#: Items that are searched for together, and their characters; a bundle goes to every task.
BUNDLE_ITEMS = 400
BUNDLE_CHARS = 1_000_000

INDEX_COLUMNS = (
    "block bigint, n_documents bigint, n_terms bigint, "
    "doc_ids array<bigint>, sizes array<bigint>, docs array<int>, terms array<int>, counts array<int>"
)
POSTING_COLUMNS = "block bigint, docs array<int>, terms array<int>, gains array<int>"
SCORE_COLUMNS = "block bigint, items array<int>, docs array<int>, scores array<bigint>"


def _one_row(columns: str, *values) -> pa.RecordBatch:
    """A batch of one row; arrays become lists."""
    whole = lambda v: lists(v, np.array([len(v)])) if isinstance(v, np.ndarray) else pa.array([v], pa.int64())
    return pa.RecordBatch.from_arrays([whole(v) for v in values], names=[c.split()[0] for c in columns.split(", ")])


def index_documents(docs: DataFrame, vocabulary: list[str], text: str = "text") -> DataFrame:
    """How often each document holds each term of `vocabulary`, one row per block of documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = pa.array(vocabulary, pa.string()), TaskContext.get().partitionId() << 32
        for large in blocks(batches, text, 4 * BLOCK_BYTES):
            for start in range(0, large.num_rows, BLOCK_DOCUMENTS):
                block = large.slice(start, BLOCK_DOCUMENTS)
                data, ends = flat_bytes(block.column(text))
                in_text, places, words = coded_words(from_flat_bytes(data.tobytes().translate(_TERM_BYTES), ends))
                words = pa.array(words, pa.string())
                is_term = pc.not_equal(words, "").to_numpy(zero_copy_only=False)[places]
                doc = np.repeat(np.arange(block.num_rows), in_text)
                sizes = np.bincount(doc[is_term], minlength=block.num_rows)
                term = pc.fill_null(pc.index_in(words, known), -1).to_numpy(zero_copy_only=False)[places]
                held = term >= 0
                keys, counts = np.unique(doc[held] * len(vocabulary) + term[held], return_counts=True)
                doc_ids = block.column("doc_id")
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array([int(n)], pa.int64()) for n in (number, (sizes > 0).sum(), sizes.sum())),
                        pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                        *(
                            lists(values, np.array([len(values)]))
                            for values in (
                                sizes,
                                (keys // max(1, len(vocabulary))).astype(np.int32),
                                (keys % max(1, len(vocabulary))).astype(np.int32),
                                counts.astype(np.int32),
                            )
                        ),
                    ],
                    names=[c.split()[0] for c in INDEX_COLUMNS.split(", ")],
                )
                number += 1

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text).mapInArrow(run, INDEX_COLUMNS)


def document_counts(index: DataFrame, terms: int) -> np.ndarray:
    """Number of documents that hold each term; the index has each term once per document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms)), pa.array(total)], names=["term", "n"])

    out = np.zeros(terms, np.int64)
    sums = index.select("terms").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    for term, n in sums.collect():
        out[term] = n
    return out


def weights(n_documents: int, held_in: np.ndarray) -> np.ndarray:
    """floor(1000 ln((2N + 2) / (2 df + 1))) for each term."""
    return np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in held_in.tolist()], np.int64)


def contributions(counts: np.ndarray, sizes: np.ndarray, n_documents: int, n_terms: int) -> np.ndarray:
    """10^9 tf div (1000 tf + 12 m), with m = 75 + (25 n N) div L, before the term's weight."""
    m = 75 + (25 * sizes * n_documents) // max(1, n_terms)
    return (1_000_000_000 * counts) // (1000 * counts + 12 * m)


@dataclass(frozen=True)
class Bundle:
    """Items that travel together: which hold each term, and with what factor."""

    #: For each term, its items are `items[first[t]:first[t + 1]]`, its factors likewise.
    first: np.ndarray
    items: np.ndarray
    factors: np.ndarray
    #: Owner of each term, and what each item can still gain after each owner.
    owner: np.ndarray
    to_come: np.ndarray


def make_bundle(item_terms: list[np.ndarray], weight: np.ndarray, held_in: np.ndarray, owners: int) -> Bundle:
    """Deal terms out to owners, rarest first, with about as many index entries each."""
    pairs = [np.unique(t, return_counts=True) for t in item_terms]
    term = np.concatenate([t for t, _ in pairs] or [np.empty(0, np.int64)]).astype(np.int64)
    item = np.repeat(np.arange(len(pairs)), [len(t) for t, _ in pairs])
    times = np.concatenate([n for _, n in pairs] or [np.empty(0, np.int64)])
    order = np.argsort(term, kind="stable")
    term, item, factors = term[order], item[order], (times * weight[term])[order]
    by_rarity = np.argsort(held_in, kind="stable")
    done = np.cumsum(held_in[by_rarity])
    owner = np.empty(len(weight), np.int64)
    owner[by_rarity] = np.minimum(owners - 1, (done - 1).clip(0) * owners // max(1, int(held_in.sum())))
    # A contribution before its weight is below 10^6.
    most = np.zeros((owners, len(pairs)), np.int64)
    np.add.at(most, (owner[term], item), factors * 1_000_000)
    to_come = most.sum(axis=0) - np.cumsum(most, axis=0)
    return Bundle(np.searchsorted(term, np.arange(len(weight) + 1)), item, factors, owner, to_come)


def owned_postings(index: DataFrame, bundle: Bundle, owner: int, n_documents: int, n_terms: int) -> DataFrame:
    """What the owner's terms contribute to each document, before their weights."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, sizes, docs, terms, counts = (batch.column(i)[row] for i in range(5))
                sizes, docs, terms, counts = (v.values.to_numpy() for v in (sizes, docs, terms, counts))
                own = bundle.owner[terms] == owner
                docs, terms = docs[own], terms[own]
                gains = contributions(counts[own].astype(np.int64), sizes[docs], n_documents, n_terms)
                yield _one_row(POSTING_COLUMNS, block.as_py(), docs, terms, gains.astype(np.int32))

    return index.select("block", "sizes", "docs", "terms", "counts").mapInArrow(run, POSTING_COLUMNS)


def _first_row(table: pa.Table) -> list[np.ndarray]:
    """The arrays of the only row, after its block; empty ones without a row."""
    if not table.num_rows:
        return [np.empty(0, np.int64)] * (table.num_columns - 1)
    return [table.column(i).combine_chunks().flatten().to_numpy() for i in range(1, table.num_columns)]


def visit_owner(scores: DataFrame, postings: DataFrame, bundle: Bundle, owner: int, k: int) -> DataFrame:
    """The bundle's scores after one more owner has added its terms' contributions.

    Of each item and block, scores that cannot reach the `k` highest any more are left out.
    """
    n_items, to_come = bundle.to_come.shape[1], bundle.to_come[owner]

    def run(carried: pa.Table, owned: pa.Table) -> pa.Table:
        block = (carried if carried.num_rows else owned).column("block")[0].as_py()
        items, docs, values = _first_row(carried)
        to, term, gain = _first_row(owned)
        held = bundle.first[term + 1] - bundle.first[term]
        at = np.repeat(bundle.first[term] - (np.cumsum(held) - held), held) + np.arange(held.sum())
        keys = np.concatenate([items * np.int64(BLOCK_DOCUMENTS) + docs, bundle.items[at] * BLOCK_DOCUMENTS + np.repeat(to, held)])
        values = np.concatenate([values, bundle.factors[at] * np.repeat(gain, held)]).astype(np.int64)
        total = np.zeros(n_items * BLOCK_DOCUMENTS, np.int64)
        np.add.at(total, keys.astype(np.int64), values)
        total = total.reshape(n_items, BLOCK_DOCUMENTS)
        bar = np.partition(total, -k, axis=1)[:, -k] if k < BLOCK_DOCUMENTS else np.zeros(n_items, np.int64)
        items, docs = np.nonzero((total > 0) & (total + to_come[:, None] >= bar[:, None]))
        return pa.Table.from_batches(
            [_one_row(SCORE_COLUMNS, block, items.astype(np.int32), docs.astype(np.int32), total[items, docs])]
        )

    return scores.groupBy("block").cogroup(postings.groupBy("block")).applyInArrow(run, SCORE_COLUMNS)


def _highest(index: DataFrame, scores: DataFrame, k: int) -> DataFrame:
    """item, rank, doc_id and score of each item's `k` highest scores over all blocks.

    Each task keeps `k` rows per item before anything is dealt out by item.
    """
    named = F.transform(
        F.arrays_zip("items", "docs", "scores"),
        lambda s: F.struct(s["items"].alias("item"), F.get("doc_ids", s["docs"]).alias("doc_id"), s["scores"].alias("score")),
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        scores.join(index.select("block", "doc_ids"), "block")
        .select(F.inline(named))
        .select("item", F.row_number().over(order).alias("rank"), "doc_id", "score")
        .where(F.col("rank") <= k)
    )


def _search_bundle(docs: DataFrame, texts: list[str], k: int, owners: int) -> DataFrame:
    """The `k` highest scores of the items with these texts, numbered as listed."""
    spark = docs.sparkSession
    item_terms = [text.encode().translate(_TERM_BYTES).decode().split(" ") for text in texts]
    vocabulary = sorted({t for terms in item_terms for t in terms if t})
    number = {t: i for i, t in enumerate(vocabulary)}

    folder = new_work_folder(spark, "search")
    index_documents(docs, vocabulary).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    n_documents, n_terms = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    held_in = document_counts(index, len(vocabulary))
    numbered = [np.array([number[t] for t in terms if t], np.int64) for terms in item_terms]
    bundle = make_bundle(numbered, weights(n_documents or 0, held_in), held_in, owners)

    scores = spark.createDataFrame([], SCORE_COLUMNS)
    for owner in range(owners):
        postings = owned_postings(index, bundle, owner, n_documents or 0, n_terms or 0)
        scores = visit_owner(scores, postings, bundle, owner, k)
    return _highest(index, scores, k)


def search(docs: DataFrame, items: DataFrame, k: int = 20, owners: int = 3) -> DataFrame:
    """The `k` highest-scoring documents of each item: item_id, rank, doc_id and score.

    Takes `doc_id` and `text` of documents and `item_id` and `text` of items. Every document
    is scored for every item; only scores above 0 count, so an item can have fewer than `k`
    rows, and one without text or terms has none. Equal scores go by ascending doc_id, rows
    without one last. Rows that repeat a doc_id are documents of their own. Item rows that are
    equal count once; different texts under one item_id are searched for one by one.

    Items travel in bundles of bounded size, each with its own pass over the documents.
    """
    spark = docs.sparkSession
    distinct = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    n_items, chars = distinct.agg(F.count(F.lit(1)), F.sum(F.length("text"))).first()
    bundles = 1 + max(n_items // BUNDLE_ITEMS, (chars or 0) // BUNDLE_CHARS)
    id_type = items.schema["item_id"].dataType
    found = []
    for bundle in range(bundles):
        rows = distinct.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(bundles)) == bundle).collect()
        ids = spark.createDataFrame(
            [(i, row["item_id"]) for i, row in enumerate(rows)],
            StructType([StructField("item", IntegerType()), StructField("item_id", id_type)]),
        )
        ranked = _search_bundle(docs, [row["text"] for row in rows], k, owners)
        found.append(ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, found)
