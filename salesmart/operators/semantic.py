"""The semantic layer: KPI views at monthly, customer, product and geography grain.

Base measures are the same at every grain: exact decimal sums of sales and profit,
summed units, the mean line discount and distinct orders. Members without sales
lines have no row. Per-member grains aggregate the fact by its key first and then
attach the member's attributes: partial aggregation absorbs hot customers, products
or addresses, and the join that follows has one row per member on each side, so
the large fact is never shuffled to meet a dimension (adaptive execution broadcasts
the smaller side when it is small).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import base_measures, margin, ratio, set_size
from salesmart.operators.ordering import rank_globally
from salesmart.schemas import ADDRESS_COLUMNS, CUSTOMER_COLUMNS, PRODUCT_COLUMNS

# Members with a larger share of all lines have too many orders to gather them in one set.
LARGE_SHARE = 0.001

MONTH_COLUMNS = ("start_of_month", "year", "month_number", "month_name", "year_month")


def sales_monthly(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly KPIs by order month, for months with at least one line.

    The calendar is joined by broadcast (its size is its day count) and drops lines
    whose order date it does not hold.
    """
    lines = fact.join(
        F.broadcast(dates.select("date_key", "start_of_month")),
        fact["order_date"] == F.col("date_key"),
    )
    months = lines.groupBy("start_of_month").agg(
        *base_measures(),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
    )
    # The other calendar columns join the few result rows, not every line.
    calendar = dates.select(*MONTH_COLUMNS).distinct()
    measures = months.columns[1:]
    return months.join(F.broadcast(calendar), "start_of_month").select(*MONTH_COLUMNS, *measures, margin())


def _series():
    # Monthly series are at most a few hundred rows, so one ordered partition is fine.
    return Window.orderBy("start_of_month")


def sales_monthly_yoy(monthly: DataFrame, periods: int = 12) -> DataFrame:
    """Adds values from `periods` rows back and signed fractional changes.

    'Last year' counts rows, so a missing month shifts the comparison; changes are
    (x - x_ly) / x_ly as double, null when x_ly is null or 0.
    """
    w = _series()
    lagged = monthly.select(
        "*",
        *(
            F.lag(c, periods).over(w).alias(f"{c}_ly")
            for c in ("sales", "profit", "orders", "customers", "profit_margin")
        ),
    )
    return lagged.select(
        *monthly.columns,
        "sales_ly",
        "profit_ly",
        "orders_ly",
        "customers_ly",
        "profit_margin_ly",
        *(
            ratio(F.col(c) - F.col(f"{c}_ly"), F.col(f"{c}_ly")).alias(f"{c}_yoy_pct")
            for c in ("sales", "profit", "orders", "customers")
        ),
        (F.col("profit_margin") - F.col("profit_margin_ly")).alias("profit_margin_delta"),
    )


def sales_monthly_ma(monthly: DataFrame, windows=(3, 6)) -> DataFrame:
    """Adds trailing means of sales and profit over the last n rows, as double.

    Early rows average the rows that exist.
    """
    w = _series()
    columns = []
    for measure in ("sales", "profit"):
        for n in windows:
            frame = w.rowsBetween(-(n - 1), Window.currentRow)
            columns.append(
                ratio(F.sum(measure).over(frame), F.count(measure).over(frame)).alias(
                    f"{measure}_ma{n}"
                )
            )
    return monthly.select("*", *columns)


def seasonality(monthly: DataFrame) -> DataFrame:
    """Per month_number: the smallest month_name and the mean monthly sales."""
    return monthly.groupBy("month_number").agg(
        F.min("month_name").alias("month_name"),
        ratio(F.sum("sales"), F.count("sales")).alias("avg_monthly_sales"),
    )


def _per_member(fact: DataFrame, key: str, partner: str, name: str) -> DataFrame:
    """Base measures of each `key`, and its distinct `partner` values as `name`.

    The orders and partners of a member travel as sets beside its sums, in one shuffle, instead
    of as a row each. Members that may hold more than `LARGE_SHARE` of all lines, a bounded
    number, are counted row by row, so no set outgrows its task. Lines without a key are left out.
    """
    found = fact.select(key).freqItems([key], LARGE_SHARE).first()[0]
    large = F.col(key).isin([member for member in found if member is not None])

    def measured(lines: DataFrame, distinct) -> DataFrame:
        return lines.groupBy(key).agg(*base_measures(distinct), distinct(partner).alias(name))

    present = fact.where(F.col(key).isNotNull())
    return measured(present.where(~large), set_size).unionByName(measured(present.where(large), F.count_distinct))


def customer_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per-customer KPIs for customers with lines, named from the dimension."""
    per = _per_member(fact, "customer_id", "product_id", "products")
    return per.join(customers.select(*CUSTOMER_COLUMNS), "customer_id").select(
        *CUSTOMER_COLUMNS,
        "sales",
        "profit",
        "quantity",
        "avg_discount",
        "orders",
        "products",
        ratio(F.col("sales"), F.col("orders")).alias("avg_sales_per_order"),
        margin(),
    )


def customer_sales_ranked(customers: DataFrame, buckets: int | None = None) -> DataFrame:
    """Pareto table: rank by sales (descending, ties by customer_id) with shares.

    Adds customer_rank, total_customers, total_sales, sales_share, cum_sales_share
    and customer_pct_rank (rank / N). Ranking is spread over range buckets instead of
    one partition; N and the total come from the per-bucket counts and sums.
    """
    order = [F.col("sales").desc(), F.col("customer_id").asc()]
    ranked = rank_globally(
        customers,
        order,
        "customer_rank",
        running_sum="sales",
        running_col="_cum_sales",
        buckets=buckets,
        count_col="total_customers",
        total_col="total_sales",
    )
    return ranked.select(
        *customers.columns,
        F.col("customer_rank").cast("int").alias("customer_rank"),
        "total_customers",
        "total_sales",
        ratio(F.col("sales"), F.col("total_sales")).alias("sales_share"),
        ratio(F.col("_cum_sales"), F.col("total_sales")).alias("cum_sales_share"),
        ratio(F.col("customer_rank"), F.col("total_customers")).alias("customer_pct_rank"),
    )


def top_customers_share(ranked: DataFrame, fraction: float = 0.20) -> DataFrame:
    """Largest cumulative share among ranks <= fraction x N, compared exactly.

    Null with fewer than 1 / fraction customers or zero total sales.
    """
    cut = F.lit(Decimal(str(fraction))) * F.col("total_customers").cast("decimal(20,0)")
    inside = F.col("customer_rank").cast("decimal(20,0)") <= cut
    return ranked.agg(
        F.max(F.when(inside, F.col("cum_sales_share"))).alias("top20pct_customers_sales_share")
    )


def product_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per-product KPIs under the dimension's canonical record."""
    per = _per_member(fact, "product_id", "customer_id", "customers")
    return per.join(products.select(*PRODUCT_COLUMNS), "product_id").select(
        *PRODUCT_COLUMNS,
        "sales",
        "profit",
        "quantity",
        "avg_discount",
        "orders",
        "customers",
        ratio(F.col("sales"), F.col("orders")).alias("avg_sales_per_order"),
        margin(),
    )


def geography_sales(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Per-member KPIs for geography members with lines."""
    per = _per_member(fact, "geography_id", "customer_id", "customers")
    return per.join(geography.select("geography_id", *ADDRESS_COLUMNS), "geography_id").select(
        "geography_id",
        *ADDRESS_COLUMNS,
        "sales",
        "profit",
        "quantity",
        "avg_discount",
        "orders",
        "customers",
        margin(),
    )


def headline_kpis(fact: DataFrame) -> DataFrame:
    """Total sales and profit, distinct orders and active customers over the fact."""
    return fact.agg(
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("active_customers"),
    )


def yoy_latest(yoy: DataFrame, n: int = 20) -> DataFrame:
    """The `n` latest months of the year-over-year view, newest first."""
    return (
        yoy.orderBy(F.col("start_of_month").desc())
        .limit(n)
        .select(
            "start_of_month",
            "sales",
            "sales_ly",
            "sales_yoy_pct",
            "orders",
            "orders_ly",
            "orders_yoy_pct",
            "profit_margin",
            "profit_margin_ly",
            "profit_margin_delta",
        )
    )


def ma_earliest(ma: DataFrame, n: int = 12) -> DataFrame:
    """The `n` earliest months of the moving-average view, oldest first."""
    return (
        ma.orderBy("start_of_month")
        .limit(n)
        .select(
            "start_of_month",
            "sales",
            "sales_ma3",
            "sales_ma6",
            "profit",
            "profit_ma3",
            "profit_ma6",
        )
    )


def shipping_lead_times(fact: DataFrame, dates: DataFrame, target_days: int = 3) -> DataFrame:
    """Days from order to shipment per order month and ship mode.

    Columns: start_of_month, ship_mode (null is its own group), lines, avg_days
    (double), max_days, within_target_share (share of lines shipped within
    `target_days` days, as double).
    """
    days = F.datediff("ship_date", "order_date")
    lines = fact.join(
        F.broadcast(dates.select("date_key", "start_of_month")), fact["order_date"] == F.col("date_key")
    )
    return lines.groupBy("start_of_month", "ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        ratio(F.sum(days), F.count(days)).alias("avg_days"),
        F.max(days).alias("max_days"),
        ratio(F.count_if(days <= target_days), F.count(F.lit(1))).alias("within_target_share"),
    )


# Discount bands: upper bounds (inclusive) and labels, in increasing order.
DISCOUNT_BANDS = ((Decimal("0"), "none"), (Decimal("0.2"), "up to 20%"), (Decimal("0.5"), "up to 50%"))
TOP_DISCOUNT_BAND = "above 50%"


def discount_band(discount: Column) -> Column:
    """Band label of a line discount."""
    band = F.lit(TOP_DISCOUNT_BAND)
    for bound, label in reversed(DISCOUNT_BANDS):
        band = F.when(discount <= F.lit(bound), F.lit(label)).otherwise(band)
    return band


def discount_band_margins(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, profit and margin by order year, product category and discount band.

    Lines are first summed per product, year and band, so a hot product is reduced
    before its category is attached from the product dimension.
    """
    per_product = fact.groupBy(
        "product_id", F.year("order_date").alias("year"), discount_band(F.col("discount")).alias("discount_band")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
    )
    return (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("year", "category", "discount_band")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("sales").cast("decimal(28,4)").alias("sales"),
            F.sum("profit").cast("decimal(28,4)").alias("profit"),
        )
        .select("*", margin())
    )
