"""Typed staging of a raw export, its reject listing and first-look profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.typing import (
    DEFAULT_SHIFT_YEARS,
    is_reject,
    parse_column,
    strict,
)
from salesmart.schemas import RAW_COLUMNS, TYPED_COLUMNS


def typed_staging(raw: DataFrame, shift_years: int = DEFAULT_SHIFT_YEARS) -> DataFrame:
    """The export with seven columns typed and 14 text columns unchanged.

    row_id and quantity become int, sales and profit decimal(18,4), discount
    decimal(6,4) (half away from zero), and the two US-format dates move
    `shift_years` later. Any present value that does not type fails the job when that
    column is computed; the error names the value and its row.
    """
    row_id = F.col("row_id")
    columns = []
    for name in RAW_COLUMNS:
        raw_col = F.col(name)
        if name in TYPED_COLUMNS:
            typed = parse_column(name, raw_col, shift_years)
            columns.append(strict(name, raw_col, typed, row_id).alias(name))
        else:
            columns.append(raw_col)
    return raw.select(*columns)


def typing_rejects(raw: DataFrame, shift_years: int = DEFAULT_SHIFT_YEARS) -> DataFrame:
    """One row per present raw value that typing cannot convert.

    Columns: row_id (raw text), column_name, raw_value (exact raw text). A single pass
    with no shuffle: a plain filter keeps rows with any reject, and only those are
    expanded into one row per rejected value.
    """
    rejected = {name: is_reject(F.col(name), parse_column(name, F.col(name), shift_years)) for name in TYPED_COLUMNS}
    any_rejected = None
    for flag in rejected.values():
        any_rejected = flag if any_rejected is None else any_rejected | flag
    entries = F.array(
        *(
            F.when(flag, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")))
            for name, flag in rejected.items()
        )
    )
    return (
        raw.where(any_rejected)
        .select("row_id", F.explode(entries).alias("reject"))
        .where(F.col("reject").isNotNull())
        .select("row_id", "reject.column_name", "reject.raw_value")
    )


def raw_row_count(raw: DataFrame) -> DataFrame:
    """raw_rows: rows of the export, repeats counted."""
    return raw.agg(F.count(F.lit(1)).alias("raw_rows"))


def raw_date_range(raw: DataFrame) -> DataFrame:
    """Smallest and largest order-date text, compared as text (not chronological)."""
    return raw.agg(
        F.min("order_date").alias("min_order_date_raw"),
        F.max("order_date").alias("max_order_date_raw"),
    )


def raw_preview(raw: DataFrame, n: int = 20) -> DataFrame:
    """Up to `n` unchanged raw rows for inspection."""
    return raw.limit(n)


def typed_date_range(typed: DataFrame) -> DataFrame:
    """Extremes of the typed (shifted) order and ship dates."""
    return typed.agg(
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
        F.min("ship_date").alias("min_ship_date"),
        F.max("ship_date").alias("max_ship_date"),
    )


def typed_sales_stats(typed: DataFrame) -> DataFrame:
    """Smallest and largest typed line sales and their exact total."""
    return typed.agg(
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
        F.sum("sales").alias("total_sales"),
    )


def typed_column_types(typed: DataFrame) -> DataFrame:
    """Type names of the typed money columns; no row for an empty export."""
    return typed.select(
        F.typeof("sales").alias("sales_type"), F.typeof("profit").alias("profit_type")
    ).limit(1)
