"""The four dimensions of the star schema, built from a typed export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.ordering import number_rows
from salesmart.schemas import ADDRESS_COLUMNS, CUSTOMER_COLUMNS, PRODUCT_COLUMNS

DEFAULT_CALENDAR_START = dt.date(2021, 1, 1)
DEFAULT_CALENDAR_END = dt.date(2024, 12, 31)


def dim_customer(typed: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_name, segment) records with an id.

    Records are not merged: an id with two names gives two rows, for the key check
    to reject.
    """
    return typed.where(F.col("customer_id").isNotNull()).select(*CUSTOMER_COLUMNS).distinct()


def product_record_counts(typed: DataFrame) -> DataFrame:
    """Lines per (product_id, category, sub_category, product_name) record.

    Partial aggregation runs before the shuffle, so a product that holds a large share
    of all lines costs one row per task, not one per line.
    """
    return (
        typed.where(F.col("product_id").isNotNull())
        .groupBy(*PRODUCT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def _canonical_order():
    # Most lines first; ties to the smallest name by code point, null names last. The
    # last two keys only make the choice repeatable when count and name both tie.
    return [
        F.col("line_count").desc(),
        F.col("product_name").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("sub_category").asc_nulls_last(),
    ]


def canonical_products(counts: DataFrame) -> DataFrame:
    """One record per product_id from `product_record_counts`, with its line_count."""
    best = Window.partitionBy("product_id").orderBy(*_canonical_order())
    return (
        counts.withColumn("_pick", F.row_number().over(best))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def dim_product(typed: DataFrame) -> DataFrame:
    """One canonical record per product id: the record seen on the most lines."""
    return canonical_products(product_record_counts(typed)).select(*PRODUCT_COLUMNS)


def product_name_variants(typed: DataFrame) -> DataFrame:
    """Product ids with more than one distinct record, and the name the dimension keeps.

    Columns: product_id, record_count, line_count (all lines of the id), chosen_name.
    """
    counts = product_record_counts(typed)
    best = Window.partitionBy("product_id").orderBy(*_canonical_order())
    whole = Window.partitionBy("product_id")
    return (
        counts.select(
            "product_id",
            "product_name",
            F.row_number().over(best).alias("_pick"),
            F.count(F.lit(1)).over(whole).alias("record_count"),
            F.sum("line_count").over(whole).alias("line_count"),
        )
        .where((F.col("_pick") == 1) & (F.col("record_count") > 1))
        .select(
            "product_id",
            "record_count",
            F.col("line_count").cast("long").alias("line_count"),
            F.col("product_name").alias("chosen_name"),
        )
    )


def distinct_addresses(typed: DataFrame) -> DataFrame:
    """Distinct five-part addresses with a country; other parts may be null."""
    return (
        typed.where(F.col("country").isNotNull()).select(*ADDRESS_COLUMNS).distinct()
    )


def address_order():
    """Order in which new geography members are numbered."""
    return [F.col(c).asc_nulls_last() for c in ADDRESS_COLUMNS]


def dim_geography(typed: DataFrame, start_after: int = 0) -> DataFrame:
    """Distinct addresses, numbered start_after + 1, + 2, ... in address order."""
    numbered = number_rows(distinct_addresses(typed), address_order(), "geography_id", start_after)
    return numbered.select("geography_id", *ADDRESS_COLUMNS)


def dim_date(
    spark: SparkSession,
    start: dt.date = DEFAULT_CALENDAR_START,
    end: dt.date = DEFAULT_CALENDAR_END,
) -> DataFrame:
    """One row per day from `start` to `end` inclusive, with its calendar attributes."""
    if end < start:
        raise ValueError(f"calendar end {end} is before its start {start}")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )
    d = F.col("date_key")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        (F.year(d) * 100 + F.month(d)).alias("year_month"),
        F.trunc(d, "month").alias("start_of_month"),
    )
