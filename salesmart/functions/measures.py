"""Ratio and mean expressions shared by the KPI views.

Money stays decimal through every sum and difference. A ratio casts each exact operand
to double and divides once, so results carry about 16 significant digits and never
depend on decimal division scale rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)


def mean(column: str) -> Column:
    """Mean of the non-null values as double, from the exact sum and the count."""
    return ratio(F.sum(column), F.count(column))


def set_size(column: str) -> Column:
    """Distinct non-null values, gathered as one set: for groups that are known to be small."""
    return F.size(F.collect_set(column)).cast("long")


def base_measures(distinct: Callable[[str], Column] = F.count_distinct) -> list[Column]:
    """Sums and counts every sales grain reports: sales, profit, units, discount, orders.

    `distinct` counts the distinct values of a column.
    """
    return [
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").alias("quantity"),
        mean("discount").alias("avg_discount"),
        distinct("order_id").alias("orders"),
    ]


def margin(profit: str = "profit", sales: str = "sales") -> Column:
    """Profit over sales; null when sales is zero."""
    return ratio(F.col(profit), F.col(sales)).alias("profit_margin")
