"""Global ordering without a single-partition window.

A plain `row_number().over(Window.orderBy(...))` moves every row into one task. Here
rows are range-partitioned on the sort key into buckets whose order follows the key,
the bucket of each row is frozen with a reliable checkpoint (a range partitioner
samples, so recomputing could move rows), rank and running sum are computed inside
each bucket, and per-bucket counts and sums become offsets. The offsets table has one
row per bucket, so broadcasting it is bounded by the bucket count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def rank_globally(
    df: DataFrame,
    order: list[Column],
    rank_col: str,
    running_sum: str | None = None,
    running_col: str | None = None,
    buckets: int | None = None,
    count_col: str | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Add `rank_col` (1..N in `order`) and optionally a running sum of `running_sum`.

    `order` must be a total order (end it with a unique key) for ranks to be
    repeatable. The running sum covers ranks 1..rank inclusive. `count_col` and
    `total_col` add N and the grand total of `running_sum`, taken from the same
    per-bucket table, so the input is not aggregated a second time.
    """
    n = _bucket_count(df, buckets)
    spread = (
        df.repartitionByRange(n, *order)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_bucket").orderBy(*order)
    local = spread.withColumn("_local_rank", F.row_number().over(within))
    sums = [F.count(F.lit(1)).alias("_rows")]
    if running_sum:
        upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = local.withColumn("_local_sum", F.sum(running_sum).over(upto))
        sums.append(F.sum(running_sum).alias("_total"))

    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    per_bucket = spread.groupBy("_bucket").agg(*sums)
    extra = []
    if running_sum:
        extra.append(F.sum("_total").over(before).alias("_total_before"))
        if total_col:
            extra.append(F.sum("_total").over(every).alias(total_col))
    if count_col:
        extra.append(F.sum("_rows").over(every).alias(count_col))
    offsets = per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        *extra,
    )
    out = local.join(F.broadcast(offsets), "_bucket")
    out = out.withColumn(rank_col, F.col("_rows_before") + F.col("_local_rank"))
    if running_sum:
        total = F.coalesce(F.col("_total_before") + F.col("_local_sum"), F.col("_local_sum"))
        out = out.withColumn(running_col or f"{running_sum}_running", total)
    return out.drop("_bucket", "_local_rank", "_local_sum", "_rows_before", "_total_before")


def number_rows(
    df: DataFrame,
    order: list[Column],
    id_col: str,
    start_after: Column | int = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Give each row a distinct bigint `id_col`: start_after + 1, +2, ... in `order`."""
    ranked = rank_globally(df, order, "_number", buckets=buckets)
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return ranked.withColumn(id_col, start.cast("long") + F.col("_number")).drop("_number")
