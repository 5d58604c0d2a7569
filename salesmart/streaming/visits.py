"""Visits of users, kept right while their events arrive late, twice or in any order.

A visit is a run of one user's events without a pause of more than 30 minutes. Each micro-batch
stores its events and computes the visits of the users it holds anew, over all their events so
far; of a user's stored visits the newest count. A late event thereby extends its visit, or
joins two whose gap it closes. Every batch reads the stored events, so prefer few large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.joins import join_dimension
from salesmart.streaming.state import read_batches, write_batch

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
PAUSE = "INTERVAL 30 MINUTES"
_VISIT_COLUMNS = "user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, events bigint, purchases bigint, purchase_value double"
_STORED_VISITS = f"{_VISIT_COLUMNS}, written bigint"
_STORED_NAMES = [c.split()[0] for c in _STORED_VISITS.split(", ")]


def _joined(parts: DataFrame, *within: str) -> DataFrame:
    """Join visits of the same `within` columns that are no more than a pause apart."""
    by_start = Window.partitionBy(*within).orderBy("visit_start", "visit_end")
    reached = F.max("visit_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("visit_start") > reached + F.expr(PAUSE), F.lit(True)).cast("int")
    numbered = parts.withColumn("_opens", opens).withColumn("_visit", F.sum("_opens").over(by_start))
    return numbered.groupBy(*within, "_visit").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        *(F.sum(c).alias(c) for c in ("events", "purchases", "purchase_value")),
    )


def visits(events: DataFrame) -> DataFrame:
    """One row per visit of distinct events; those without a time or user belong to none.

    Events are joined within each day first and days afterwards, so the events of a very busy
    user are spread over many tasks.
    """
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    single = events.distinct().where("ts IS NOT NULL AND user_id IS NOT NULL").select(
        "user_id",
        F.to_date("ts").alias("day"),
        F.col("ts").alias("visit_start"),
        F.col("ts").alias("visit_end"),
        F.lit(1).cast("bigint").alias("events"),
        bought.cast("bigint").alias("purchases"),
        F.when(bought, F.coalesce("value", F.lit(0.0))).otherwise(0.0).alias("purchase_value"),
    )
    return _joined(_joined(single, "user_id", "day"), "user_id").drop("_visit")


def _newest(stored: DataFrame) -> DataFrame:
    """Of each user's visits those written last."""
    last = stored.groupBy("user_id").agg(F.max("written").alias("written"))
    return stored.join(last, ["user_id", "written"], "left_semi").select(*_STORED_NAMES)


def start_visits(source: DataFrame, state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the visits of the event stream `source` in the folder `state`."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.distinct(), state, "events", batch_id, EVENT_SCHEMA, DataFrame.distinct)
        stored = read_batches(spark, state, "events", EVENT_SCHEMA)
        users = batch.select("user_id").where("user_id IS NOT NULL").distinct()
        found = visits(join_dimension(stored, users, ["user_id"]).select(*stored.columns))
        write_batch(found.withColumn("written", F.lit(batch_id).cast("bigint")), state, "visits", batch_id, _STORED_VISITS, _newest)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_visits(spark: SparkSession, state: str) -> DataFrame:
    """Every visit as the events so far make it."""
    return _newest(read_batches(spark, state, "visits", _STORED_VISITS)).drop("written")


def events_without_visit(spark: SparkSession, state: str) -> DataFrame:
    """Distinct events that lack a time or a user."""
    return read_batches(spark, state, "events", EVENT_SCHEMA).where("ts IS NULL OR user_id IS NULL").distinct()
