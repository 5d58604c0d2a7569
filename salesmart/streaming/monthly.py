"""Monthly sales KPIs kept current while sales lines arrive as a stream.

Spark's streaming aggregations cannot count distinct values, so each micro-batch
stores two small results below a state folder, keyed by its batch id
(`salesmart.streaming.state`):

* `partials`: per order month, sums of sales, profit, units and discounts, and the
  discount count;
* `keys`: the distinct (month, kind, key) triples of orders, customers and products
  seen in the batch.

Readers take one attempt per batch, so a restart neither loses nor double counts an
arrival. The current view merges all partials and counts distinct keys
over all batches, which keeps distinct counts exact across arrivals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.measures import margin, ratio
from salesmart.functions.typing import DEFAULT_SHIFT_YEARS
from salesmart.operators.dimensions import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, dim_date
from salesmart.operators.facts import addressed_lines
from salesmart.operators.semantic import MONTH_COLUMNS
from salesmart.operators.staging import typed_staging
from salesmart.streaming.state import read_batches, write_batch

_KINDS = {"orders": "order_id", "customers": "customer_id", "products": "product_id"}

PARTIAL_SCHEMA = (
    "start_of_month date, sales decimal(28,4), profit decimal(28,4), quantity bigint, "
    "discount_sum decimal(38,4), discount_count bigint"
)
KEY_SCHEMA = "start_of_month date, kind string, key string"


def resolved_lines(typed: DataFrame, dates: DataFrame) -> DataFrame:
    """Lines a full load keeps, with their order month.

    A line keeps its geography only when all five address parts are present (every
    such address is a member, and a null part never matches). An order date that is
    no calendar day stops the stream, as it stops a load.
    """
    months = F.broadcast(dates.select("date_key", F.col("start_of_month").alias("_month")))
    lines = addressed_lines(typed).join(months, F.col("order_date") == F.col("date_key"), "left")
    stop = F.raise_error(F.concat(F.lit("order date outside the calendar: row "), F.col("row_id").cast("string")))
    return lines.withColumn("start_of_month", F.coalesce("_month", stop.cast("date"))).drop("_month")


def batch_partials(lines: DataFrame) -> DataFrame:
    return lines.groupBy("start_of_month").agg(
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").alias("quantity"),
        F.sum("discount").cast("decimal(38,4)").alias("discount_sum"),
        F.count("discount").alias("discount_count"),
    )


def batch_keys(lines: DataFrame) -> DataFrame:
    pairs = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(col).alias("key")) for kind, col in _KINDS.items()))
    return (
        lines.select("start_of_month", F.inline(pairs))
        .where(F.col("key").isNotNull())
        .distinct()
    )


def merged_partials(partials: DataFrame) -> DataFrame:
    """One row per order month, with the types of `PARTIAL_SCHEMA`."""
    fields = T.StructType.fromDDL(PARTIAL_SCHEMA).fields[1:]
    return partials.groupBy("start_of_month").agg(*(F.sum(f.name).cast(f.dataType).alias(f.name) for f in fields))


def start_monthly_sales(
    source: DataFrame,
    state: str,
    checkpoint: str,
    calendar_start: dt.date = DEFAULT_CALENDAR_START,
    calendar_end: dt.date = DEFAULT_CALENDAR_END,
    available_now: bool = True,
    shift_years: int = DEFAULT_SHIFT_YEARS,
) -> StreamingQuery:
    """Start folding the raw export stream `source` into the state folder `state`."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        dates = dim_date(batch.sparkSession, calendar_start, calendar_end)
        lines = resolved_lines(typed_staging(batch, shift_years), dates).persist()
        try:
            write_batch(batch_partials(lines), state, "partials", batch_id, PARTIAL_SCHEMA, merged_partials)
            write_batch(batch_keys(lines), state, "keys", batch_id, KEY_SCHEMA, DataFrame.distinct)
        finally:
            lines.unpersist()

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_sales_from_state(
    spark: SparkSession,
    state: str,
    calendar_start: dt.date = DEFAULT_CALENDAR_START,
    calendar_end: dt.date = DEFAULT_CALENDAR_END,
) -> DataFrame:
    """The monthly KPI view over everything folded into `state` so far."""
    partials = read_batches(spark, state, "partials", PARTIAL_SCHEMA)
    keys = read_batches(spark, state, "keys", KEY_SCHEMA)
    sums = merged_partials(partials).withColumn("avg_discount", ratio(F.col("discount_sum"), F.col("discount_count")))
    counts = (
        keys.groupBy("start_of_month")
        .pivot("kind", list(_KINDS))
        .agg(F.count_distinct("key"))
    )
    months = dim_date(spark, calendar_start, calendar_end).select(*MONTH_COLUMNS).distinct()
    return (
        sums.join(counts, "start_of_month", "left")
        .join(F.broadcast(months), "start_of_month")
        .select(
            *MONTH_COLUMNS,
            "sales",
            "profit",
            "quantity",
            "avg_discount",
            *(F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in _KINDS),
            margin(),
        )
    )
