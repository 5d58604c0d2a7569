"""Full load: type an export and rebuild the star schema as a new warehouse version.

Steps:

1. Type the export into a work folder. Writing reads every column, so any value that does
   not type fails here.
2. Check line ids, customer records, required columns and order dates there. References to
   products, addresses and customers hold by construction: the dimensions come from the
   same lines. A load that fails up to here has written nothing into the store.
3. Write the typed export, the four dimensions and the fact; independent tables side by
   side, the fact after the geography.
4. Commit the version, and the published views with it. Until then readers keep the previous
   warehouse; rerunning on the same input gives equal tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.typing import DEFAULT_SHIFT_YEARS
from salesmart.operators import constraints as ck
from salesmart.operators.dimensions import (
    DEFAULT_CALENDAR_END,
    DEFAULT_CALENDAR_START,
    dim_customer,
    dim_date,
    dim_geography,
    dim_product,
)
from salesmart.operators.facts import addressed_lines, fact_sales
from salesmart.operators.joins import DEFAULT_BROADCAST_ROWS
from salesmart.operators.staging import typed_staging
from salesmart.plans.concurrent import run_together
from salesmart.plans.publish import commit_and_renew
from salesmart.schemas import FACT_REQUIRED, TYPED_SCHEMA, WAREHOUSE_KEYS
from salesmart.session import new_work_folder
from salesmart.sources.exports import spread_over_cores
from salesmart.sources.store import QUARANTINE_TABLE, STAGING_TABLE, Warehouse, WarehouseStore


@dataclass(frozen=True)
class LoadResult:
    """A committed load: its version folder, the warehouse and the typed staging."""

    version: str
    warehouse: Warehouse
    typed: DataFrame


def load_checks(typed: DataFrame, calendar_start: dt.date, calendar_end: dt.date) -> dict[str, DataFrame]:
    """Every rule that a typed export can break, as violation finders."""
    lines = addressed_lines(typed)
    required = [c for c in FACT_REQUIRED if c in typed.columns]
    outside = ~F.col("order_date").between(F.lit(calendar_start), F.lit(calendar_end))
    return {
        "dim_customer key is repeated": ck.check_primary_key(dim_customer(typed), WAREHOUSE_KEYS["dim_customer"]),
        "fact_sales key is null or repeated": ck.check_primary_key(lines, WAREHOUSE_KEYS["fact_sales"]),
        "fact_sales required column is null": ck.check_not_null(lines, required),
        "fact_sales order_date without a member": lines.where(outside).select("row_id", "order_date"),
    }


def warehouse_references(wh: Warehouse) -> list[tuple[str, DataFrame, str]]:
    """(fact column, dimension, dimension key) of every reference the fact makes.

    Ship dates are exempt: shipments may fall after the calendar's end.
    """
    return [
        ("order_date", wh.date, "date_key"),
        ("customer_id", wh.customer, "customer_id"),
        ("product_id", wh.product, "product_id"),
        ("geography_id", wh.geography, "geography_id"),
    ]


def reference_checks(fact: DataFrame, wh: Warehouse) -> dict[str, DataFrame]:
    """Every order date, customer, product and geography of `fact` has its member."""
    return {"fact_sales reference without a member": ck.missing_by_reference(fact, warehouse_references(wh))}


def full_load(
    spark: SparkSession,
    raw: DataFrame,
    store: WarehouseStore,
    calendar_start: dt.date = DEFAULT_CALENDAR_START,
    calendar_end: dt.date = DEFAULT_CALENDAR_END,
    shift_years: int = DEFAULT_SHIFT_YEARS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    spread_input: bool = False,
    set_aside: DataFrame | None = None,
) -> LoadResult:
    """Rebuild the warehouse in `store` from one raw export; returns the new version.

    `set_aside` are lines kept out of `raw`, to be stored with the version. `spread_input` deals an export of few files out over all cores first, which shuffles
    it once.
    """
    folder = new_work_folder(spark, "load")
    typed_staging(spread_over_cores(raw) if spread_input else raw, shift_years).write.parquet(folder)
    typed = spark.read.schema(TYPED_SCHEMA).parquet(folder)
    ck.raise_violations(load_checks(typed, calendar_start, calendar_end))

    version = store.begin_version()

    def geography_then_fact() -> None:
        geography = store.write_table(version, "dim_geography", dim_geography(typed))
        store.write_table(version, "fact_sales", fact_sales(typed, geography, max_broadcast_rows))

    run_together(
        lambda: store.write_table(version, STAGING_TABLE, typed),
        lambda: store.write_table(version, "dim_customer", dim_customer(typed)),
        lambda: store.write_table(version, "dim_product", dim_product(typed)),
        lambda: store.write_table(version, "dim_date", dim_date(spark, calendar_start, calendar_end)),
        geography_then_fact,
    )
    if set_aside is not None:
        append = store.begin_append(version)
        store.write_table(version, QUARANTINE_TABLE, set_aside, append)
        store.commit_append(version, append, {QUARANTINE_TABLE: True})
    commit_and_renew(store, version, store.visible_parts(version), lambda: store.commit(version))
    return LoadResult(version, store.read(version), store.newest_export(version))
