"""The sales-line fact."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.operators.joins import DEFAULT_BROADCAST_ROWS, join_dimension
from salesmart.schemas import ADDRESS_COLUMNS, FACT_COLUMNS


def addressed_lines(typed: DataFrame) -> DataFrame:
    """Typed lines with a complete address: those that the fact keeps."""
    return typed.dropna(subset=list(ADDRESS_COLUMNS))


def fact_sales(
    typed: DataFrame,
    geography: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Typed lines with their geography_id, twelve columns, no key checks.

    The address is resolved by plain equality on all five parts, so a line with a
    null part matches no member and is dropped (count them with
    `missing_geography_matches`). Customer and product ids are copied, not looked up.
    The geography is broadcast when small; otherwise hot addresses are split off
    (`join_dimension`).
    """
    members = geography.select("geography_id", *ADDRESS_COLUMNS)
    return join_dimension(typed, members, ADDRESS_COLUMNS, "inner", max_broadcast_rows).select(*FACT_COLUMNS)
