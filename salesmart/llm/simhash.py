"""SimHash fingerprints and their groups, found by covering locality-sensitive hashing.

A fingerprint goes into one table per bit mask. The masks are built so that for any few
differing bits at least one mask leaves all of them out, so two fingerprints within the
distance always share a key in some table and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import texts, with_computed
from salesmart.llm.components import connected_components
from salesmart.session import new_work_folder

BITS = 64


def fingerprint(text: str, words: int, seed: int = 42) -> int:
    """Bits set in over half the hashes of all shingles of `words` words, repeats included."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in found)]
    starts = [0] + [e + 1 for e in ends[:-1]]
    ends = ends[words - 1 :] or ends[-1:]
    shingles = [joined[s:e] for s, e in zip(starts, ends)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8", len(shingles))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over = bits.sum(axis=0, dtype=np.int64) * 2 > len(shingles)
    return int(np.packbits(over, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, words: int = 4, text: str = "text") -> DataFrame:
    """Add `simhash` (bigint, the 64 bits) to every row; a text without words has 0."""

    def setup():
        def compute(block: pa.RecordBatch) -> list[pa.Array]:
            return [pa.array([fingerprint(t, words) for t in texts(block, text)], pa.int64())]

        return compute

    return with_computed(docs, text, "simhash bigint", setup)


def covering_masks(distance: int) -> list[int]:
    """Masks of about half the bits each, such that any `distance` bits are all outside of one.

    Bits carry the non-zero vectors of distance + 1 binary digits in turn. The mask of a
    vector v has the bits whose own vector has an odd overlap with v. Any `distance` vectors
    are orthogonal to some v, whose mask therefore leaves their bits out.
    """
    vectors = range(1, 2 ** (distance + 1))
    of_bit = [vectors[i % len(vectors)] for i in range(BITS)]
    return [sum(1 << i for i, b in enumerate(of_bit) if (b & v).bit_count() % 2) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected within the distance: fewer than there are prints."""
    left = np.arange(1, len(prints))
    queue = [0]
    while len(left):
        if not queue:
            queue.append(int(left[0]))
            left = left[1:]
        at = queue.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
        if near.any():
            found = left[near].tolist()
            left = left[~near]
            queue += found
            yield from zip(repeat(at), found)


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (src, dst) between the `id`s of distinct `simhash` values within the distance.

    The links of one table key connect its close fingerprints without listing all pairs.
    Rows of a key come sorted through the task, and a key's fingerprints take 16 bytes each.
    """
    keys = F.array(
        *[
            F.struct(F.lit(t).cast("smallint").alias("table"), F.col("simhash").bitwiseAND(F.lit(_signed(m))).alias("key"))
            for t, m in enumerate(covering_masks(distance))
        ]
    )
    dealt = (
        prints.select("id", "simhash", F.explode(keys).alias("k"))
        .select("k.table", "k.key", "id", "simhash")
        .repartition("table", "key")
        .sortWithinPartitions("table", "key", "simhash")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: np.ndarray) -> pa.RecordBatch:
            """rows: table, key, id and simhash of whole runs of keys."""
            new = (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])
            starts = np.concatenate([[0], np.flatnonzero(new) + 1])
            ends = np.append(starts[1:], rows.shape[1])
            links = []
            for s, e in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
                ids = rows[2, s:e].tolist()
                links += [(ids[a], ids[b]) for a, b in spanning_links(rows[3, s:e].view(np.uint64), distance)]
            src, dst = zip(*set(links)) if links else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in range(4)])
            if not rows.shape[1]:
                continue
            # The last key may go on in the next batch.
            last = rows[:2, -1:]
            begins = int(np.argmax((rows[:2] == last).all(axis=0)))
            if begins or (held and (held[-1][:2, -1:] != last).any()):
                yield linked(np.concatenate([*held, rows[:, :begins]], axis=1))
                held = []
            held.append(rows[:, begins:])
        if held:
            yield linked(np.concatenate(held, axis=1))

    return dealt.mapInArrow(run, "src bigint, dst bigint")


def near_duplicate_groups(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, simhash and component_id (smallest doc_id reachable over links) of every row.

    Fingerprints link when at most `distance` bits differ. Texts without words share the
    fingerprint 0. Rows without a doc_id get their group's component_id too, or null if no
    close fingerprint belongs to a row with one. Rows that repeat a doc_id are texts of
    their own.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "simhash")
    with_fingerprints(docs.select("doc_id", "text"), words).select("doc_id", "simhash").write.parquet(folder)
    rows = spark.read.parquet(folder)
    # Copies meet here, before any comparison: one row for each distinct fingerprint.
    prints = rows.where("doc_id IS NOT NULL").groupBy("simhash").agg(F.min("doc_id").alias("id"))
    groups = connected_components(link_fingerprints(prints, distance))
    of_print = (
        prints.join(groups, prints["id"] == groups["node"], "left")
        .select("simhash", F.coalesce("component", "id").alias("component_id"))
    )
    return rows.join(of_print, "simhash", "left").select("doc_id", "simhash", "component_id")


def one_per_group(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """The documents that stay when each near-duplicate group keeps its smallest doc_id.

    All columns stay. Rows that share the kept doc_id all stay; a row without a doc_id stays
    only if no close text has one.
    """
    groups = near_duplicate_groups(docs, words, distance)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi")
    lone = groups.where("component_id IS NULL").select("simhash").distinct()
    rows = docs.where("doc_id IS NULL").select(F.struct("*").alias("row"), "text")
    unnamed = with_fingerprints(rows, words).join(lone, "simhash", "left_semi")
    return named.select(docs.columns).unionByName(unnamed.select("row.*"))
