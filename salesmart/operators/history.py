"""Customer records over successive exports, each with the period in which it was valid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import fits_broadcast
from salesmart.schemas import CUSTOMER_COLUMNS

_RECORD = ("customer_name", "segment")


def customer_history(exports: list[DataFrame]) -> DataFrame:
    """One row per customer and period: the record, valid_from and valid_to (null for the last).

    `exports` are typed, oldest first. On each order date the newest export that has the
    customer's lines of that date decides; if these differ, the smallest name, then segment.
    A record is valid until the next order date with another one; one that comes back later
    starts a new period. Lines are reduced to one row per customer and date before any window,
    so a customer's rows never exceed the days of the calendar.
    """
    dated = [
        typed.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select(F.lit(-i).alias("age"), *CUSTOMER_COLUMNS, "order_date")
        for i, typed in enumerate(exports)
    ]
    rank = F.struct("age", *(part for c in _RECORD for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    days = reduce(DataFrame.unionByName, dated).groupBy("customer_id", "order_date").agg(F.min(rank).alias("r"))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    record = F.struct(*(F.col(f"r.{c}").alias(c) for c in _RECORD))
    starts = (
        days.select("customer_id", "order_date", record.alias("record"))
        .withColumn("before", F.lag("record").over(by_date))
        .where(~F.col("record").eqNullSafe(F.col("before")))
    )
    return starts.select(
        "customer_id",
        "record.*",
        F.col("order_date").alias("valid_from"),
        F.date_sub(F.lead("order_date").over(by_date), 1).alias("valid_to"),
    )


def lines_with_record(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct lines with the record of their customer that was valid on the order date.

    Needs row_id, customer_id and order_date; lines without a customer or date have no record.
    """
    keys = lines.select("row_id", "customer_id", "order_date").distinct()
    periods = history.withColumnRenamed("customer_id", "_id")
    if fits_broadcast(periods):
        periods = F.broadcast(periods)
    valid = (F.col("order_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("order_date") <= F.col("valid_to")))
    return keys.join(periods, (F.col("customer_id") == F.col("_id")) & valid, "left").select(
        "row_id", "customer_id", "order_date", *_RECORD, "valid_from", "valid_to"
    )
