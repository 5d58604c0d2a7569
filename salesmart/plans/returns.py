"""Returned lines as a second fact that hangs on the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.typing import DEFAULT_SHIFT_YEARS, parse_decimal, parse_int, parse_us_date, strict
from salesmart.operators.joins import join_dimension
from salesmart.schemas import MONEY, RETURNS_SCHEMA
from salesmart.session import new_work_folder
from salesmart.sources.store import RETURNS_TABLE, UNMATCHED_RETURNS_TABLE, WarehouseStore


def typed_returns(raw: DataFrame, shift_years: int = DEFAULT_SHIFT_YEARS) -> DataFrame:
    """Returns with their text typed like a sales export; a present value that does not type fails."""
    parsed = {
        "row_id": parse_int(F.col("row_id")),
        "return_date": parse_us_date(F.col("return_date"), shift_years),
        "quantity": parse_int(F.col("quantity")),
        "refund": parse_decimal(F.col("refund"), MONEY),
    }
    return raw.select("return_id", *(strict(n, F.col(n), typed, F.col("row_id")).alias(n) for n, typed in parsed.items()))


def load_returns(raw: DataFrame, store: WarehouseStore, shift_years: int = DEFAULT_SHIFT_YEARS) -> DataFrame:
    """Store the returns of loaded lines and, apart from them, those of lines the fact lacks.

    An export of returns replaces the one before it; both tables change at once. Returns the
    returns of loaded lines.
    """
    spark, version = store.spark, store.require_version()
    folder = new_work_folder(spark, "returns")
    typed_returns(raw, shift_years).write.parquet(folder)
    typed = spark.read.schema(RETURNS_SCHEMA).parquet(folder)
    ids = typed.select("row_id").distinct()
    sold = join_dimension(store.read(version).fact.select("row_id"), ids, ["row_id"])
    append = store.begin_append(version)
    matched = store.write_table(version, RETURNS_TABLE, join_dimension(typed, sold, ["row_id"]).select(*typed.columns), append)
    unmatched = join_dimension(typed, sold, ["row_id"], "left_anti").select(*typed.columns)
    store.write_table(version, UNMATCHED_RETURNS_TABLE, unmatched, append)
    store.commit_append(version, append, {RETURNS_TABLE: True, UNMATCHED_RETURNS_TABLE: True})
    return matched
