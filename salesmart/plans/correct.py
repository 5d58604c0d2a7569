"""Refresh that also takes over corrections of lines that are already loaded.

An ordinary refresh keeps the first version of every line. Here a line that the new export
repeats with other values replaces the loaded one, and both versions go on record. The fact is
then written anew as a whole, so corrections are best taken over in few large exports; an
export that corrects nothing only adds its lines. Customers, products and addresses that are
already known stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.typing import DEFAULT_SHIFT_YEARS
from salesmart.operators import constraints as ck
from salesmart.operators.facts import fact_sales
from salesmart.operators.incremental import new_customers, new_geographies, new_products
from salesmart.operators.joins import DEFAULT_BROADCAST_ROWS, filter_by_keys, rows_with_unseen_keys
from salesmart.operators.staging import typed_staging
from salesmart.plans.publish import commit_and_renew
from salesmart.plans.refresh import check_refresh, delta_sizes
from salesmart.schemas import FACT_COLUMNS, FACT_SCHEMA
from salesmart.session import new_work_folder
from salesmart.sources.exports import spread_over_cores
from salesmart.sources.store import CORRECTIONS_TABLE, STAGING_TABLE, Warehouse, WarehouseStore


@dataclass(frozen=True)
class CorrectionResult:
    """Rows added per table, loaded lines that changed, and the warehouse afterwards."""

    added: dict[str, int]
    corrected: int
    warehouse: Warehouse


def compare_lines(fact: DataFrame, lines: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """row_id, old and new of the fact lines for which `lines` has other values."""
    new = lines.select("row_id", F.struct(*FACT_COLUMNS).alias("new"))
    known = filter_by_keys(fact, lines, "row_id", True, max_broadcast_rows)  # leaves no more than `lines` to join
    both = known.select("row_id", F.struct(*FACT_COLUMNS).alias("old")).join(new, "row_id")
    return both.where(~F.col("old").eqNullSafe(F.col("new")))


def correcting_refresh(
    spark: SparkSession,
    raw: DataFrame,
    store: WarehouseStore,
    shift_years: int = DEFAULT_SHIFT_YEARS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    spread_input: bool = False,
) -> CorrectionResult:
    """Add the export's new lines and members, and let its lines replace loaded ones.

    Copies of a line count once; different lines with one row_id are refused. A line without a
    complete address changes nothing. All checks come before any change, and tables and
    published views change together, so a failed run leaves everything as it was. Running it
    again with the same export changes nothing.
    """
    version = store.require_version()
    append = store.begin_append(version)
    raw = spread_over_cores(raw) if spread_input else raw
    typed = store.write_table(version, STAGING_TABLE, typed_staging(raw, shift_years).distinct(), append)
    wh = store.read(version)
    deltas = {
        "dim_customer": store.write_table(version, "dim_customer", new_customers(typed, wh.customer), append),
        "dim_product": store.write_table(version, "dim_product", new_products(typed, wh.product), append),
        "dim_geography": store.write_table(version, "dim_geography", new_geographies(typed, wh.geography), append),
    }
    folder = new_work_folder(spark, "correction")
    fact_sales(typed, wh.geography.unionByName(deltas["dim_geography"]), max_broadcast_rows).write.parquet(folder)
    lines = spark.read.schema(FACT_SCHEMA).parquet(folder)
    ck.raise_violations({"row_id has different lines": ck.check_unique(typed, ["row_id"])})
    check_refresh(deltas | {"fact_sales": lines}, wh)

    changed = compare_lines(wh.fact, lines, max_broadcast_rows).select(F.lit(append).alias("append"), "row_id", "old", "new")
    changed = store.write_table(version, CORRECTIONS_TABLE, changed, append)
    corrected = changed.count()
    if corrected:
        kept = filter_by_keys(wh.fact, lines, "row_id", False, max_broadcast_rows).select(*FACT_COLUMNS)
        rows = kept.unionByName(lines)
    else:
        rows = rows_with_unseen_keys(lines, wh.fact, "row_id", max_broadcast_rows).select(*FACT_COLUMNS)
    fact = store.write_table(version, "fact_sales", rows, append)

    sizes = delta_sizes(deltas | {"fact_sales": fact})
    changes = {STAGING_TABLE: True} | {table: False for table, n in sizes.items() if n}
    if corrected:
        changes |= {CORRECTIONS_TABLE: False, "fact_sales": True}
        sizes["fact_sales"] -= wh.fact.count()
    parts = store.visible_parts(version, append, changes)
    commit_and_renew(store, version, parts, lambda: store.commit_append(version, append, changes))
    return CorrectionResult(sizes, corrected, store.read(version, parts))
