"""Export readers and stream paths."""

from __future__ import annotations

from fixture_rows import LINES, write_csv
from salesmart.sources.exports import read_csv_export, spread_over_cores, write_csv_export


def test_splittable_csv_reading_gives_the_same_rows(spark, scratch):
    path = write_csv(scratch, LINES)
    whole = sorted(tuple(r) for r in read_csv_export(spark, path).collect())
    split = sorted(tuple(r) for r in read_csv_export(spark, path, multiline=False).collect())
    assert whole == split and len(whole) == len(LINES)


def test_written_csv_files_are_bounded(spark, scratch):
    raw = read_csv_export(spark, write_csv(scratch, LINES))
    write_csv_export(raw.coalesce(1), f"{scratch}/parts", records_per_file=2)
    written = read_csv_export(spark, f"{scratch}/parts")
    assert len(written.inputFiles()) == -(-len(LINES) // 2)
    assert sorted(map(str, written.collect())) == sorted(map(str, raw.collect()))


def test_exports_that_keep_most_cores_busy_are_not_shuffled(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread_over_cores(spark.range(9, numPartitions=cores - 1)).rdd.getNumPartitions() == cores - 1
    assert spread_over_cores(spark.range(9, numPartitions=1)).rdd.getNumPartitions() == cores
