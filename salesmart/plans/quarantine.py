"""Loading the good lines of a faulty export and setting the bad ones aside.

A full load refuses an export with a single bad value. Here each line is judged first, by its
own values and by the other lines of the export; the good lines are loaded as an export of
their own, and the others are stored beside them as they came, with the columns at fault.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.typing import DEFAULT_SHIFT_YEARS, is_reject, parse_column
from salesmart.operators.constraints import customer_key_conflicts
from salesmart.operators.dimensions import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START
from salesmart.operators.joins import join_dimension
from salesmart.plans.load import LoadResult, full_load
from salesmart.schemas import RAW_COLUMNS, TYPED_COLUMNS
from salesmart.session import new_work_folder
from salesmart.sources.store import WarehouseStore

# Columns that a good line may leave empty.
OPTIONAL_COLUMNS = ("ship_mode", "customer_name", "segment", "category", "sub_category", "product_name")


@dataclass(frozen=True)
class QuarantineResult:
    """The load of the good lines, and every raw line with its faulty columns."""

    load: LoadResult
    judged: DataFrame


def judge_lines(
    raw: DataFrame,
    calendar_start: dt.date = DEFAULT_CALENDAR_START,
    calendar_end: dt.date = DEFAULT_CALENDAR_END,
    shift_years: int = DEFAULT_SHIFT_YEARS,
) -> DataFrame:
    """The raw lines with `faulty_columns`: names in alphabetical order, none for a good line.

    At fault is a value that does not type or is missing, an order date outside the calendar,
    a row_id that types to the same number as another line's, and a customer_id that comes
    with several names or segments.
    """
    lines = raw.select(*RAW_COLUMNS, parse_column("row_id", F.col("row_id"), shift_years).alias("_number"))
    repeated = lines.where("_number IS NOT NULL").groupBy("_number").agg(F.count(F.lit(1)).alias("_lines")).where("_lines > 1")
    conflicts = customer_key_conflicts(raw).select("customer_id", F.lit(True).alias("_conflict"))
    lines = join_dimension(lines, repeated, ["_number"], "left")
    lines = join_dimension(lines, conflicts, ["customer_id"], "left")

    order_date = parse_column("order_date", F.col("order_date"), shift_years)
    beyond_own_value = {
        "order_date": ~order_date.between(F.lit(calendar_start), F.lit(calendar_end)),
        "row_id": F.col("_lines").isNotNull(),
        "customer_id": F.col("_conflict").isNotNull(),
    }
    faults = []
    for name in sorted(RAW_COLUMNS):
        fault = F.lit(False) if name in OPTIONAL_COLUMNS else F.col(name).isNull()
        if name in TYPED_COLUMNS:
            fault = fault | is_reject(F.col(name), parse_column(name, F.col(name), shift_years))
        if name in beyond_own_value:
            fault = fault | F.coalesce(beyond_own_value[name], F.lit(False))
        faults.append(F.when(fault, F.lit(name)))
    return lines.select(*RAW_COLUMNS, F.array_compact(F.array(*faults)).alias("faulty_columns"))


def load_with_quarantine(
    spark: SparkSession,
    raw: DataFrame,
    store: WarehouseStore,
    calendar_start: dt.date = DEFAULT_CALENDAR_START,
    calendar_end: dt.date = DEFAULT_CALENDAR_END,
    shift_years: int = DEFAULT_SHIFT_YEARS,
) -> QuarantineResult:
    """Full load of the good lines; the version's quarantine table takes the others."""
    folder = new_work_folder(spark, "judged")
    judge_lines(raw, calendar_start, calendar_end, shift_years).write.parquet(folder)
    judged = spark.read.parquet(folder)
    good = F.size("faulty_columns") == 0
    load = full_load(
        spark,
        judged.where(good).select(*RAW_COLUMNS),
        store,
        calendar_start,
        calendar_end,
        shift_years,
        set_aside=judged.where(~good),
    )
    return QuarantineResult(load, judged)
