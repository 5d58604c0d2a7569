"""Watch an arriving export for repeated line ids.

Each micro-batch stores its line counts per row_id (`salesmart.streaming.state`); the
current listing sums them over all batches, so copies split across arrivals are counted
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.typing import DEFAULT_SHIFT_YEARS
from salesmart.operators.staging import typed_staging
from salesmart.streaming.state import read_batches, write_batch

COUNT_SCHEMA = "row_id int, row_count bigint"


def summed_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("row_id").agg(F.sum("row_count").alias("row_count"))


def start_duplicate_watch(
    source: DataFrame,
    state: str,
    checkpoint: str,
    available_now: bool = True,
    shift_years: int = DEFAULT_SHIFT_YEARS,
) -> StreamingQuery:
    """Start counting lines per row_id of the raw export stream `source`."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lines = typed_staging(batch, shift_years).select("row_id", F.lit(1).alias("row_count"))
        write_batch(summed_counts(lines), state, "counts", batch_id, COUNT_SCHEMA, summed_counts)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def repeated_row_ids(spark: SparkSession, state: str) -> DataFrame:
    """row_id and row_count of ids seen more than once so far."""
    counts = read_batches(spark, state, "counts", COUNT_SCHEMA)
    return summed_counts(counts).where(F.col("row_count") > 1)
