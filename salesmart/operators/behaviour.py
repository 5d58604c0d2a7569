"""How customers buy: basket sizes, retention, and growth by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import ratio


def _month(column: str = "order_date"):
    return F.trunc(column, "month").alias("start_of_month")


def order_basket_sizes(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of each size, in lines and in units, per customer segment and order month.

    An order whose lines fall into several months counts in each with the lines it has there.
    Shares are of all orders of the segment and month; the cumulative one includes smaller sizes.
    """
    orders = fact.groupBy("customer_id", "order_id", _month()).agg(
        F.count("*").alias("lines"), F.sum("quantity").cast("bigint").alias("units")
    )
    baskets = (
        orders.join(customers.select("customer_id", "segment"), "customer_id")
        .groupBy("segment", "start_of_month", "order_id")
        .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))
    )
    measures = F.explode(F.create_map(F.lit("lines"), "lines", F.lit("units"), "units")).alias("measure", "size")
    keys = ("segment", "start_of_month", "measure")
    sizes = baskets.select("segment", "start_of_month", measures).groupBy(*keys, "size").agg(F.count("*").alias("orders"))
    # One row per size is left, so these windows hold few rows each.
    group = Window.partitionBy(*keys)
    total, so_far = F.sum("orders").over(group), F.sum("orders").over(group.orderBy("size"))
    return sizes.select(
        *keys, "size", "orders", ratio(F.col("orders"), total).alias("order_share"), ratio(so_far, total).alias("cum_order_share")
    )


def customer_retention(fact: DataFrame, months: int = 12) -> DataFrame:
    """Share of each month's customers who ordered again within the next `months` calendar months."""
    active = fact.select("customer_id", _month()).distinct()
    following = F.lead("start_of_month").over(Window.partitionBy("customer_id").orderBy("start_of_month"))
    again = active.withColumn("again", following <= F.add_months("start_of_month", months))
    return (
        again.groupBy("start_of_month")
        .agg(F.count("*").alias("customers"), F.count_if("again").alias("retained_customers"))
        .withColumn("retention_share", ratio(F.col("retained_customers"), F.col("customers")))
    )


def region_month_growth(fact: DataFrame, geography: DataFrame, periods: int = 12) -> DataFrame:
    """Monthly sales of each region beside those `periods` rows earlier in its own series."""
    by_address = fact.groupBy("geography_id", _month()).agg(F.sum("sales").alias("sales"))
    monthly = (
        by_address.join(geography.select("geography_id", "region"), "geography_id")
        .groupBy("region", "start_of_month")
        .agg(F.sum("sales").cast("decimal(28,4)").alias("sales"))
    )
    earlier = F.lag("sales", periods).over(Window.partitionBy("region").orderBy("start_of_month"))
    return monthly.withColumn("sales_ly", earlier).withColumn(
        "sales_yoy_pct", ratio(F.col("sales") - F.col("sales_ly"), F.col("sales_ly"))
    )
