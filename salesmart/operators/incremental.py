"""Rows an insert-only refresh appends for a new export.

The first load wins: members and lines already in the warehouse are never changed,
so edited values in re-exported lines are ignored. Each function returns the rows to
append; `salesmart.plans.refresh` checks them together and appends them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.dimensions import address_order, dim_customer, dim_product, distinct_addresses
from salesmart.operators.facts import fact_sales
from salesmart.operators.joins import DEFAULT_BROADCAST_ROWS, null_safe_condition, rows_with_unseen_keys
from salesmart.operators.ordering import number_rows
from salesmart.schemas import ADDRESS_COLUMNS


# Member deltas compare two dimension-sized inputs (distinct members of the export
# against the dimension); the join strategy is left to adaptive execution, which
# broadcasts a side when its measured size is small.


def new_customers(typed: DataFrame, existing: DataFrame) -> DataFrame:
    """Customer records of the export whose customer_id the dimension lacks."""
    return dim_customer(typed).join(existing.select("customer_id"), "customer_id", "left_anti")


def new_products(typed: DataFrame, existing: DataFrame) -> DataFrame:
    """Canonical records, chosen from this export alone, of unseen product ids."""
    return dim_product(typed).join(existing.select("product_id"), "product_id", "left_anti")


def unseen_addresses(typed: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct addresses of the export equal to no member, nulls comparing equal."""
    candidates = distinct_addresses(typed)
    members = existing.select(*ADDRESS_COLUMNS)
    return candidates.join(members, null_safe_condition(candidates, members, ADDRESS_COLUMNS), "left_anti")


def next_geography_id(existing: DataFrame) -> int:
    """The largest geography id in use, or 0 for an empty dimension."""
    top = existing.agg(F.max("geography_id")).first()[0]
    return int(top or 0)


def new_geographies(typed: DataFrame, existing: DataFrame) -> DataFrame:
    """Unseen addresses with fresh ids above every existing id; existing ids stay."""
    start = next_geography_id(existing)
    fresh = number_rows(unseen_addresses(typed, existing), address_order(), "geography_id", start)
    return fresh.select("geography_id", *ADDRESS_COLUMNS)


def new_facts(
    typed: DataFrame,
    geography: DataFrame,
    existing_fact: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Fact rows for export lines whose row_id is not in the fact yet.

    `geography` is the dimension after the new members were added. Lines with a null
    address part match nothing and are dropped, as in a full load.
    """
    unseen = rows_with_unseen_keys(typed, existing_fact, "row_id", max_broadcast_rows)
    return fact_sales(unseen, geography, max_broadcast_rows)
