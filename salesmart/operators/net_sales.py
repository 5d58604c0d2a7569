"""Net sales after returns, by month, customer, product and address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_dimension
from salesmart.schemas import ADDRESS_COLUMNS

_MEASURES = ("sales", "refunds", "quantity", "returned_quantity")


def net_sales_views(fact: DataFrame, returns: DataFrame, geography: DataFrame) -> DataFrame:
    """One row per grain and member with sales; all four grains have equal totals.

    A return counts where its line counts, so in the month of the order. Returns are summed
    per line before they meet the fact, so no line counts twice.
    """
    sums = returns.groupBy("row_id").agg(
        F.coalesce(F.sum("refund"), F.lit(0)).cast("decimal(28,4)").alias("refunds"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("returned_quantity"),
    )
    lines = join_dimension(fact.select("row_id", "order_date", "customer_id", "product_id", "geography_id", "sales", "quantity"), sums, ["row_id"], "left")
    members = {
        "start_of_month": ("month", F.trunc("order_date", "month")),
        "customer_id": ("customer", F.col("customer_id")),
        "product_id": ("product", F.col("product_id")),
        "geography_id": ("geography", F.col("geography_id")),
    }
    types = {"start_of_month": "date", "customer_id": "string", "product_id": "string", "geography_id": "bigint"}
    # Each line counts once per grain; partial sums per task keep the four copies off the network.
    grains = F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"),
                *((value if c == column else F.lit(None)).cast(types[c]).alias(c) for c in members),
            )
            for column, (grain, value) in members.items()
        )
    )
    totals = (
        lines.select(F.explode(grains).alias("member"), *_MEASURES)
        .select("member.*", *_MEASURES)
        .groupBy("grain", *members)
        .agg(
            F.sum("sales").cast("decimal(28,4)").alias("sales"),
            F.coalesce(F.sum("refunds"), F.lit(0)).cast("decimal(28,4)").alias("refunds"),
            F.sum("quantity").alias("quantity"),
            F.coalesce(F.sum("returned_quantity"), F.lit(0)).alias("returned_quantity"),
        )
    )
    named = join_dimension(totals, geography.select("geography_id", *ADDRESS_COLUMNS), ["geography_id"], "left")
    return named.select(
        "grain",
        "start_of_month",
        "customer_id",
        "product_id",
        *ADDRESS_COLUMNS,
        "sales",
        "refunds",
        (F.col("sales") - F.col("refunds")).cast("decimal(28,4)").alias("net_sales"),
        "quantity",
        "returned_quantity",
    )
