"""Streaming jobs over an export split into several arriving files, with a restart."""

from __future__ import annotations

import os
import shutil

from salesmart import jobs
from salesmart.streaming import state
from salesmart.streaming.duplicates import COUNT_SCHEMA, summed_counts
from salesmart.streaming.state import read_batches, write_batch


def _split(raw, folder, parts):
    """Write `raw` as `parts` files; half land now, half later. Returns both folders."""
    raw.repartition(parts).write.parquet(f"{folder}/all")
    files = sorted(p for p in os.listdir(f"{folder}/all") if p.endswith(".parquet"))
    landing, later = f"{folder}/landing", f"{folder}/later"
    os.makedirs(landing)
    os.makedirs(later)
    for i, name in enumerate(files):
        shutil.copy(f"{folder}/all/{name}", f"{landing if i < len(files) // 2 else later}/{name}")
    return landing, later


def _arrive(later, landing):
    for name in os.listdir(later):
        shutil.copy(f"{later}/{name}", f"{landing}/{name}")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_replayed_batch_keeps_only_its_newest_attempt(spark, scratch):
    def write(rows, batch_id):
        write_batch(spark.createDataFrame(rows, COUNT_SCHEMA), scratch, "counts", batch_id, COUNT_SCHEMA, summed_counts)

    write([(1, 5)], 0)
    write([(1, 2), (2, 1)], 0)
    write([(3, 1)], 1)
    assert _sorted(read_batches(spark, scratch, "counts", COUNT_SCHEMA)) == [(1, 2), (2, 1), (3, 1)]
    assert read_batches(spark, f"{scratch}/nothing", "counts", COUNT_SCHEMA).count() == 0


def test_old_batches_are_merged(spark, scratch, monkeypatch):
    monkeypatch.setattr(state, "EPOCH_BATCHES", 3)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7):  # batch 3 is replayed
        rows = spark.createDataFrame([(1, 1), (batch_id, 1)], COUNT_SCHEMA)
        write_batch(rows.coalesce(1), scratch, "counts", batch_id, COUNT_SCHEMA, summed_counts)
    stored = read_batches(spark, scratch, "counts", COUNT_SCHEMA)
    expected = {i: 1 for i in range(8)} | {1: 9}
    assert dict(_sorted(summed_counts(stored))) == expected
    batches = {path.split("/batch=")[1].split("/")[0] for path in stored.inputFiles()}
    assert batches == {"-1", "6", "7"}
