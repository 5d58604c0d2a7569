"""Reconciliations, load validation figures and the two audit views.

Reconciliations report both sides and assert nothing: a difference is data for the
reader. Every figure is a one-row aggregate; several are placed side by side as
scalar subqueries, which the optimizer merges when they aggregate the same input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import DEFAULT_BROADCAST_ROWS, join_dimension, rows_with_unseen_keys
from salesmart.schemas import ADDRESS_COLUMNS


def side_by_side(*rows: DataFrame) -> DataFrame:
    """One row holding every column of several one-row aggregates."""
    figures = [df.select(c).scalar().alias(c) for df in rows for c in df.columns]
    return rows[0].sparkSession.range(1).select(*figures)


def money_totals(df: DataFrame, prefix: str) -> DataFrame:
    """{prefix}_sales and {prefix}_profit: exact sums; null over no rows."""
    return df.agg(
        F.sum("sales").alias(f"{prefix}_sales"), F.sum("profit").alias(f"{prefix}_profit")
    )


def reconcile(fact: DataFrame, view: DataFrame, name: str) -> DataFrame:
    """fact_sales, {name}_sales, fact_profit, {name}_profit."""
    return side_by_side(money_totals(fact, "fact"), money_totals(view, name)).select(
        "fact_sales", f"{name}_sales", "fact_profit", f"{name}_profit"
    )


def view_totals(view: DataFrame, prefix: str) -> DataFrame:
    """{prefix}_rows, {prefix}_sales, {prefix}_profit of one view."""
    return view.agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
        F.sum("sales").alias(f"{prefix}_sales"),
        F.sum("profit").alias(f"{prefix}_profit"),
    )


def semantic_reconciliation(fact: DataFrame, views: dict[str, DataFrame]) -> DataFrame:
    """One row per grain: view_rows, view_sales, view_profit beside the fact's totals."""
    per_grain = [
        view.agg(
            F.count(F.lit(1)).alias("view_rows"),
            F.sum("sales").cast("decimal(38,4)").alias("view_sales"),
            F.sum("profit").cast("decimal(38,4)").alias("view_profit"),
        ).select(F.lit(grain).alias("grain"), "*")
        for grain, view in views.items()
    ]
    grains = reduce(lambda a, b: a.unionByName(b), per_grain)
    totals = money_totals(fact, "fact")
    return grains.select("*", *(totals.select(c).scalar().alias(c) for c in totals.columns))


def row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def reconcile_row_counts(typed: DataFrame, fact: DataFrame) -> DataFrame:
    """staging_rows beside fact_rows."""
    return side_by_side(row_count(typed, "staging_rows"), row_count(fact, "fact_rows"))


def dimension_counts(customer: DataFrame, product: DataFrame, geography: DataFrame, dates: DataFrame) -> DataFrame:
    """Row counts of the four dimensions in one row."""
    return side_by_side(
        row_count(customer, "customer_count"),
        row_count(product, "product_count"),
        row_count(geography, "geography_count"),
        row_count(dates, "date_count"),
    )


def calendar_bounds(dates: DataFrame) -> DataFrame:
    """min_date, max_date, date_rows of the calendar."""
    return dates.agg(
        F.min("date_key").alias("min_date"),
        F.max("date_key").alias("max_date"),
        F.count(F.lit(1)).alias("date_rows"),
    )


def fact_surplus_rows(fact: DataFrame) -> DataFrame:
    """duplicate_row_ids: fact rows beyond one per distinct non-null row_id."""
    return fact.agg(
        (F.count(F.lit(1)) - F.count_distinct("row_id")).alias("duplicate_row_ids")
    )


def unmatched_addresses(
    typed: DataFrame, geography: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Typed rows whose five address parts equal no member (a null never matches)."""
    members = geography.select(*ADDRESS_COLUMNS)
    return join_dimension(typed, members, ADDRESS_COLUMNS, "left_anti", max_broadcast_rows)


def missing_geography(
    typed: DataFrame, geography: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """missing_geography_matches: the rows the fact load drops for their address."""
    return row_count(unmatched_addresses(typed, geography, max_broadcast_rows), "missing_geography_matches")


def duplicate_row_ids(typed: DataFrame) -> DataFrame:
    """row_id and row_count for ids that occur more than once; nulls form one group."""
    return (
        typed.groupBy("row_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


NOT_LOADED_COLUMNS = ("row_id", "order_id", "order_date", "customer_id", "product_id", "sales", "profit")


def rows_not_loaded(
    typed: DataFrame, fact: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Export rows whose row_id is not in the fact (compared by id only)."""
    candidates = typed.select(*NOT_LOADED_COLUMNS)
    return rows_with_unseen_keys(candidates, fact, "row_id", max_broadcast_rows)


def audit_counts(
    typed: DataFrame, fact: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """duplicate_row_id_count (repeated ids) and new_rows_not_loaded_count."""
    return side_by_side(
        row_count(duplicate_row_ids(typed), "duplicate_row_id_count"),
        row_count(rows_not_loaded(typed, fact, max_broadcast_rows), "new_rows_not_loaded_count"),
    )


def post_load_totals(fact: DataFrame) -> DataFrame:
    """fact_rows, total_sales, total_profit."""
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
    )


def load_validation_report(
    typed: DataFrame,
    customer: DataFrame,
    product: DataFrame,
    geography: DataFrame,
    dates: DataFrame,
    fact: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One row of load figures: staging and fact rows, dimension sizes, calendar
    bounds, surplus fact rows and staged rows lost to unmatched addresses."""
    bounds = calendar_bounds(dates).select("min_date", "max_date")
    return side_by_side(
        reconcile_row_counts(typed, fact),
        dimension_counts(customer, product, geography, dates),
        bounds,
        fact_surplus_rows(fact),
        missing_geography(typed, geography, max_broadcast_rows),
    )
