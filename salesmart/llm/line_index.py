"""Line deduplication over documents that come and go.

An index keeps, below one folder, exact reference counts (which document holds which line)
and cuckoo filters in shards. New lines are first looked for in the filters; only those that
may be known are looked up in the exact table, so adding documents costs little however many
the index holds. Deleting documents takes their references back, after which the index
decides as if they had never been there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.batches import blocks, texts, with_computed
from salesmart.llm.cuckoo import CuckooFilter
from salesmart.operators.joins import hot_keys
from salesmart.session import new_stamp, raise_unless_missing

#: Shorter lines, such as brackets and headings, may repeat.
LEAST_CHARS = 10
REFERENCES = "key binary, doc_id bigint, layer string, change int"
FILTERS = "shard int, layer string, stamp string, filter binary"


def line_keys(text: str) -> list[bytes | None]:
    """A key of each line that counts: stripped of white space, A-Z lower-cased; None if short."""
    keys = []
    for line in text.encode("utf-8", "surrogatepass").lower().split(b"\n"):
        line = line.strip()
        long = len(line) >= 4 * LEAST_CHARS or len(line) >= LEAST_CHARS and len(line.decode()) >= LEAST_CHARS
        keys.append(xxhash.xxh3_128_digest(line) if long else None)
    return keys


def _keys_of(docs: DataFrame) -> DataFrame:
    """key, doc_id: each line key once per row of documents that have an id."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            keys, ids = [], []
            for doc_id, text in zip(block.column("doc_id").to_pylist(), texts(block, "text")):
                found = set(line_keys(text)) - {None}
                keys += found
                ids += [doc_id] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["key", "doc_id"])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, "key binary, doc_id bigint")


def _look_up(refs: DataFrame, known: DataFrame, column: str, common: DataFrame) -> DataFrame:
    """Add `column` of `known`, one row per key, to the references; null where a key is not in it.

    Keys of very common lines, `common`, get theirs by broadcast and are then dealt by document,
    so that no line fills a task however many documents hold it. There can be only few of them,
    as each has to hold a share of all references (see `hot_keys`).
    """
    common = known.join(F.broadcast(common), "key", "left_semi").select("key", F.col(column).alias("_common"))
    by_document = F.concat("key", F.encode(F.col("doc_id").cast("string"), "UTF-8"))
    dealt = refs.join(F.broadcast(common), "key", "left").withColumn(
        "_dealt", F.when(F.col("_common").isNull(), F.col("key")).otherwise(by_document)
    )
    found = dealt.join(known.select(F.col("key").alias("_dealt"), F.col(column).alias("_rare")), "_dealt", "left")
    return found.select(*refs.columns, F.coalesce("_common", "_rare").alias(column))


class LineIndex:
    """Reference counts and filters of the lines of all added documents.

    The folder holds everything, so an index opened on it later goes on where the last one
    stopped. What a broken-off `add` or `delete` has written does not count; open the index
    anew after one. `shards` stays the same for the life of a folder.
    """

    def __init__(self, spark: SparkSession, folder: str, shards: int = 64):
        self.spark = spark
        self.folder = folder
        self.shards = shards
        try:
            done = spark.read.schema("layer string").json(f"{folder}/layers/*").collect()
        except AnalysisException as error:
            raise_unless_missing(error)
            done = []
        self.layers = sorted(r["layer"] for r in done)

    def _finish(self, stamps: list[str]) -> None:
        """Let later readers of the folder see layers that are complete, all at once."""
        rows = self.spark.createDataFrame([(s,) for s in stamps], "layer string")
        rows.coalesce(1).write.json(f"{self.folder}/layers/{stamps[-1]}")

    def _read(self, table: str, schema: str) -> DataFrame:
        paths = [f"{self.folder}/{table}/{s}" for s in self.layers]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def counts(self) -> DataFrame:
        """key, n_docs, first_doc and layer of every line that some document holds now."""
        held = self._read("references", REFERENCES).groupBy("key", "doc_id").agg(
            F.sum("change").alias("n"), F.max("layer").alias("layer")
        )
        return held.where("n > 0").groupBy("key").agg(
            F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"), F.max("layer").alias("layer")
        )

    def _filters(self) -> DataFrame:
        """The newest state of each shard's filters: one for every batch that brought new keys."""
        newest = self._read("filters", FILTERS).groupBy("shard", "layer").agg(F.max_by("filter", "stamp").alias("filter"))
        return newest.select("shard", "layer", "filter", F.lit(None).cast("binary").alias("key"))

    def _with_filters(self, keys: DataFrame, run, schema: str) -> DataFrame:
        """Run over the shards' filters, each followed by the keys that fall to its shard."""
        shard = F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int")
        rows = keys.select(shard.alias("shard"), "layer", F.lit(None).cast("binary").alias("filter"), "key")
        both = rows.unionByName(self._filters()) if self.layers else rows
        return both.repartition("shard").sortWithinPartitions("shard", F.col("key").isNotNull()).mapInArrow(run, schema)

    def maybe_known(self, keys: DataFrame) -> DataFrame:
        """Those of the distinct keys that the filters do not rule out."""
        if not self.layers:
            return keys.limit(0)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, filters = None, []
            for batch in batches:
                found = []
                for s, part in _by_shard(batch):
                    if s != shard:
                        shard, filters = s, []
                    column = part.column("key")
                    filters += [CuckooFilter.load(f) for f in part.column("filter").drop_null().to_pylist()]
                    column = column.drop_null()
                    if len(column) and filters:
                        hit = np.any([f.contains(_as_array(column)) for f in filters], axis=0)
                        found += column.filter(pa.array(hit)).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["key"])

        return self._with_filters(keys.select("key", F.lit("").alias("layer")), run, "key binary")

    def _write_filters(self, new: DataFrame, stamp: str) -> None:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def made() -> pa.RecordBatch:
                data = CuckooFilter.of(np.concatenate(held)).dump()
                return pa.RecordBatch.from_pylist(
                    [{"shard": shard, "layer": stamp, "stamp": stamp, "filter": data}], schema
                )

            schema = pa.schema([("shard", pa.int32()), ("layer", pa.string()), ("stamp", pa.string()), ("filter", pa.binary())])
            shard, held = None, []
            for batch in batches:
                for s, part in _by_shard(batch):
                    if s != shard and held:
                        yield made()
                        held = []
                    shard = s
                    held.append(_as_array(part.column("key")))
            if held:
                yield made()

        shard = F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard")
        rows = new.select(shard, "key").repartition("shard").sortWithinPartitions("shard")
        rows.mapInArrow(run, FILTERS).write.parquet(f"{self.folder}/filters/{stamp}")

    def add(self, docs: DataFrame, batches: int = 1) -> None:
        """Count the lines of documents that are not in the index yet.

        With several batches, documents are dealt out by id. Each batch asks the filters of those
        before it, and only lines that may be known are looked up in the exact counts.
        """
        work = f"{self.folder}/work/{new_stamp()}"
        batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch")
        _keys_of(docs).select("key", "doc_id", batch).write.parquet(work)
        refs = self.spark.read.schema("key binary, doc_id bigint, batch int").parquet(work)
        self._finish([self._add_batch(refs.where(F.col("batch") == i).select("key", "doc_id")) for i in range(batches)])

    def _add_batch(self, rows: DataFrame) -> str:
        """Write the references and filters of a new layer."""
        stamp, refs = new_stamp(), rows.distinct()
        if self.layers:
            maybe = f"{self.folder}/work/{stamp}"
            self.maybe_known(rows.select("key").distinct()).write.parquet(maybe)
            keys = self.spark.read.schema("key binary").parquet(maybe)
            refs = _look_up(refs, self.counts().join(keys, "key", "left_semi"), "layer", hot_keys(rows, ["key"]))
        else:
            refs = refs.withColumn("layer", F.lit(None).cast("string"))
        refs = refs.select("key", "doc_id", F.coalesce("layer", F.lit(stamp)).alias("layer"), F.lit(1).alias("change"))
        refs.write.parquet(f"{self.folder}/references/{stamp}")
        written = self.spark.read.schema(REFERENCES).parquet(f"{self.folder}/references/{stamp}")
        self._write_filters(written.where(F.col("layer") == stamp).select("key").distinct(), stamp)
        self.layers.append(stamp)
        return stamp

    def delete(self, docs: DataFrame) -> None:
        """Take back the lines of documents that were added before, by their doc_id."""
        stamp = new_stamp()
        gone = docs.select("doc_id").distinct()
        held = self._read("references", REFERENCES).groupBy("key", "doc_id").agg(
            F.sum("change").alias("n"), F.max("layer").alias("layer")
        )
        back = held.where("n > 0").join(gone, "doc_id", "left_semi")
        back.select("key", "doc_id", "layer", (-F.col("n")).cast("int").alias("change")).write.parquet(
            f"{self.folder}/references/{stamp}"
        )
        before = self.counts().select("key", "layer")
        filters = self._filters().select("shard", "layer", "filter")
        self.layers.append(stamp)
        self.spark.createDataFrame([], FILTERS).write.parquet(f"{self.folder}/filters/{stamp}")
        dead = before.join(self.counts(), "key", "left_anti")
        shard = F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard")

        def run(key: tuple, lost: pa.Table, old: pa.Table) -> pa.Table:
            if not len(lost) or not len(old):
                return schema.empty_table()
            found = CuckooFilter.load(old.column("filter")[0].as_py())
            found.remove(_as_array(lost.column("key").combine_chunks()))
            row = {"shard": key[0].as_py(), "layer": key[1].as_py(), "stamp": stamp, "filter": found.dump()}
            return pa.Table.from_pylist([row], schema)

        schema = pa.schema([("shard", pa.int32()), ("layer", pa.string()), ("stamp", pa.string()), ("filter", pa.binary())])
        changed = dead.select(shard, "layer", "key").groupBy("shard", "layer").cogroup(filters.groupBy("shard", "layer"))
        changed.applyInArrow(run, FILTERS).write.mode("append").parquet(f"{self.folder}/filters/{stamp}")
        self._finish([stamp])

    def to_drop(self) -> DataFrame:
        """doc_id and keys: lines that each document loses, as a document with a smaller id holds them."""
        work = f"{self.folder}/work/{new_stamp()}"
        self.counts().where("n_docs > 1").select("key", "first_doc", "n_docs").write.parquet(work)
        repeated = self.spark.read.schema("key binary, first_doc bigint, n_docs bigint").parquet(work)
        changes = self._read("references", REFERENCES)
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        common = repeated.where(F.col("n_docs") * 4 * parts > changes.count()).select("key")
        refs = changes.groupBy("key", "doc_id").agg(F.sum("change").alias("n")).where("n > 0").select("key", "doc_id")
        lost = _look_up(refs, repeated, "first_doc", common).where("doc_id > first_doc")
        return lost.groupBy("doc_id").agg(F.collect_list("key").alias("drop_keys"))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop from added documents each line that a document with a smaller id holds.

        `text` holds the lines that stay, joined by line breaks; a null text stays null. Added
        are `n_lines` (before dropping) and `n_dropped`. Rows without a doc_id lose nothing,
        and rows that share one count as one document.
        """
        rows = docs.join(self.to_drop(), "doc_id", "left").withColumnRenamed("text", "_whole")

        def setup():
            def compute(block: pa.RecordBatch) -> list[pa.Array]:
                kept, before, dropped = [], [], []
                for text, keys in zip(block.column("_whole").to_pylist(), block.column("drop_keys").to_pylist()):
                    lines = (text or "").split("\n")
                    stay = lines
                    if keys:
                        gone = set(keys)
                        stay = [line for line, k in zip(lines, line_keys(text)) if k not in gone]
                    kept.append("\n".join(stay) if text is not None else None)
                    before.append(len(lines))
                    dropped.append(len(lines) - len(stay))
                return [pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]

            return compute

        found = with_computed(rows, "_whole", "text string, n_lines bigint, n_dropped bigint", setup)
        return found.select([c for c in docs.columns if c not in ("n_lines", "n_dropped")] + ["n_lines", "n_dropped"])


def _as_array(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint8).reshape(-1, 16)


def _by_shard(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Runs of rows of one shard."""
    shards = batch.column("shard").to_numpy()
    cuts = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), len(shards)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            yield int(shards[a]), batch.slice(a, b - a)
