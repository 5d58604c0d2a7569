"""Approximate KPIs for very large facts.

Distinct counts use HyperLogLog sketches (Apache DataSketches, built into Spark):
a sketch holds its first few thousand values exactly and switches to a fixed-size
register array only for large groups, so small counts come out exact and memory
per group stays bounded. Quantiles use Spark's percentile sketch. Both merge
partial results per task, so no distinct key set or sort of the whole input is
ever built.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.semantic import MONTH_COLUMNS

# log2 of the sketch's register count: 2^14 registers give a relative standard error
# near 0.8%, so a 5% error is about a six-sigma event.
DEFAULT_LG_K = 14
# Rank accuracy of percentile sketches: the rank error is about 1 / accuracy.
DEFAULT_ACCURACY = 10_000
DEFAULT_QUANTILES = (0.5, 0.8, 0.9, 0.99)


def approx_distinct(column: str, lg_k: int = DEFAULT_LG_K):
    """Sketched distinct count of a column's non-null values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_monthly_distinct_counts(fact: DataFrame, dates: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per order month with lines: sketched distinct orders, customers and products."""
    lines = fact.join(
        F.broadcast(dates.select("date_key", *MONTH_COLUMNS)),
        fact["order_date"] == F.col("date_key"),
    )
    return lines.groupBy("start_of_month").agg(
        approx_distinct("order_id", lg_k).alias("orders_approx"),
        approx_distinct("customer_id", lg_k).alias("customers_approx"),
        approx_distinct("product_id", lg_k).alias("products_approx"),
    )


def approx_product_reach(fact: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per product with lines: sketched distinct customers and orders."""
    return fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        approx_distinct("customer_id", lg_k).alias("customers_approx"),
        approx_distinct("order_id", lg_k).alias("orders_approx"),
    )


def approx_sales_quantiles(
    customers: DataFrame, quantiles=DEFAULT_QUANTILES, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """One row per quantile: a customer sales total at about that rank."""
    qs = [float(q) for q in quantiles]
    sketch = customers.agg(F.percentile_approx("sales", qs, accuracy).alias("values"))
    return sketch.select(
        F.inline(
            F.arrays_zip(F.array(*(F.lit(q) for q in qs)).alias("quantile"), F.col("values").alias("sales_at_quantile"))
        )
    )


def approx_top_customers_share(
    customers: DataFrame, fraction: float = 0.20, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Share of total sales from customers at or above the (1 - fraction) sales
    quantile: the top-customer share without ranking anyone.

    Null when fewer than 1 / fraction customers or total sales is zero, as the
    exact figure.
    """
    stats = customers.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("sales").alias("total"),
        F.percentile_approx("sales", 1.0 - fraction, accuracy).alias("cut"),
    )
    cut = stats.select("cut").scalar()
    top = customers.where(F.col("sales") > cut).agg(
        F.sum("sales").alias("top"), F.count(F.lit(1)).alias("top_n")
    )
    enough = F.col("n").cast("decimal(20,0)") * F.lit(Decimal(str(fraction))) >= 1
    share = (
        F.coalesce(top.select("top").scalar(), F.lit(0)).cast("double")
        + (F.floor(F.col("n") * F.lit(fraction)) - top.select("top_n").scalar()) * F.col("cut").cast("double")
    ) / F.col("total").cast("double")
    return stats.select(
        F.when(enough & (F.col("total") != 0), share).alias("top20pct_customers_sales_share_approx")
    )
