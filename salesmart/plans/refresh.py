"""Insert-only refresh of the current warehouse version with a new export.

The typed export and all four deltas (customers, products, addresses, lines) are written
to their final places in the store, where readers do not see them yet, and checked
together against the warehouse's rules. The audit and all published views are computed over
them as well. Only then does one marker make the rows visible, and the views are switched with
it, so a refresh that fails at any point leaves every table and view unchanged. Deltas hold
only what the tables lack, so running a refresh again adds nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.typing import DEFAULT_SHIFT_YEARS
from salesmart.operators import constraints as ck
from salesmart.operators.incremental import new_customers, new_facts, new_geographies, new_products
from salesmart.operators.joins import DEFAULT_BROADCAST_ROWS
from salesmart.operators.quality import audit_counts, post_load_totals, side_by_side
from salesmart.operators.staging import typed_staging
from salesmart.plans.concurrent import run_together
from salesmart.plans.load import reference_checks
from salesmart.plans.publish import commit_and_renew
from salesmart.schemas import FACT_REQUIRED
from salesmart.sources.exports import spread_over_cores
from salesmart.sources.store import STAGING_TABLE, Warehouse, WarehouseStore

# Tables a refresh adds rows to, members before the lines that refer to them.
APPEND_ORDER = ("dim_customer", "dim_product", "dim_geography", "fact_sales")


@dataclass(frozen=True)
class RefreshResult:
    """Rows appended per table, the refreshed warehouse, the typed export and the figures
    of `post_refresh_audit` (none for a streamed batch)."""

    added: dict[str, int]
    warehouse: Warehouse
    typed: DataFrame
    audit: Row | None


def write_deltas(
    store: WarehouseStore,
    version: str,
    append: str,
    typed: DataFrame,
    wh: Warehouse,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> dict[str, DataFrame]:
    """The rows each table would gain, written as the not yet visible parts `append`.

    Customer and product deltas are written alongside the address and line deltas.
    """

    def write(table: str, df: DataFrame) -> DataFrame:
        return store.write_table(version, table, df, append)

    def geographies_then_lines() -> tuple[DataFrame, DataFrame]:
        geographies = write("dim_geography", new_geographies(typed, wh.geography))
        members = wh.geography.unionByName(geographies)
        return geographies, write("fact_sales", new_facts(typed, members, wh.fact, max_broadcast_rows))

    customers, products, (geographies, lines) = run_together(
        lambda: write("dim_customer", new_customers(typed, wh.customer)),
        lambda: write("dim_product", new_products(typed, wh.product)),
        geographies_then_lines,
    )
    return {"dim_customer": customers, "dim_product": products, "dim_geography": geographies, "fact_sales": lines}


def check_refresh(deltas: dict[str, DataFrame], wh: Warehouse) -> None:
    """Raise ConstraintViolation if appending `deltas` would break a warehouse rule.

    All checks run as one Spark job.
    """
    checks = {
        "new customer id has several records": ck.check_primary_key(deltas["dim_customer"], ["customer_id"]),
        "new product id repeats": ck.check_primary_key(deltas["dim_product"], ["product_id"]),
        "new geography id repeats": ck.check_primary_key(deltas["dim_geography"], ["geography_id"]),
        "new row_id repeats": ck.check_primary_key(deltas["fact_sales"], ["row_id"]),
        "new line has a null required column": ck.check_not_null(deltas["fact_sales"], FACT_REQUIRED),
    }
    after = Warehouse(
        customer=wh.customer.unionByName(deltas["dim_customer"]),
        product=wh.product.unionByName(deltas["dim_product"]),
        geography=wh.geography.unionByName(deltas["dim_geography"]),
        date=wh.date,
        fact=wh.fact,
    )
    checks.update(reference_checks(deltas["fact_sales"], after))
    ck.raise_violations(checks)


def delta_sizes(deltas: dict[str, DataFrame]) -> dict[str, int]:
    """Row count of every delta, from one Spark job."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("t"), "rows") for t, df in deltas.items()]
    union = counts[0]
    for more in counts[1:]:
        union = union.unionByName(more)
    return {row["t"]: row["rows"] for row in union.collect()}


def append_unseen(
    store: WarehouseStore,
    version: str,
    append: str,
    typed: DataFrame,
    tables=APPEND_ORDER,
    with_export: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> RefreshResult:
    """Write, check, audit and commit what `typed` adds to `tables`; published views follow.

    `with_export` also commits the typed export that the append has stored.
    """
    wh = store.read(version)
    deltas = write_deltas(store, version, append, typed, wh, max_broadcast_rows)
    check_refresh(deltas, wh)
    sizes = delta_sizes({table: deltas[table] for table in APPEND_ORDER if table in tables})
    changes = {STAGING_TABLE: True} if with_export else {}
    changes |= {table: False for table, rows in sizes.items() if rows}
    parts = store.visible_parts(version, append, changes)
    after = store.read(version, parts)
    audit = post_refresh_audit(typed, after.fact, max_broadcast_rows).first() if with_export else None
    if changes:
        commit_and_renew(store, version, parts, lambda: store.commit_append(version, append, changes))
    return RefreshResult(sizes, after, typed, audit)


def incremental_refresh(
    spark: SparkSession,
    raw: DataFrame,
    store: WarehouseStore,
    shift_years: int = DEFAULT_SHIFT_YEARS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    tables=APPEND_ORDER,
    spread_input: bool = False,
) -> RefreshResult:
    """Append the export's unseen customers, products, addresses and lines, and audit them.

    `tables` limits which tables gain rows; a later full run completes the rest.
    Nothing is appended if any write or check fails. `spread_input` deals an export of few
    files out over all cores first, which shuffles it once. Published views are renewed.
    """
    version = store.require_version()
    append = store.begin_append(version)
    raw = spread_over_cores(raw) if spread_input else raw
    typed = store.write_table(version, STAGING_TABLE, typed_staging(raw, shift_years), append)
    return append_unseen(store, version, append, typed, tables, True, max_broadcast_rows)


def post_refresh_audit(
    typed: DataFrame, fact: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Repeated ids and still-missing lines of the export, with the fact's totals."""
    return side_by_side(audit_counts(typed, fact, max_broadcast_rows), post_load_totals(fact))
