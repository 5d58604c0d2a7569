"""Monthly sales of product sub-categories, forecast from earlier years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_dimension

# Months held back to test the forecasts, and months forecast beyond the last known one.
BACKTEST_MONTHS = 6
FORECAST_MONTHS = 12
# Months from which a sub-category's share of all sales is taken.
SHARE_MONTHS = 24


def monthly_by_sub_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """sub_category, start_of_month and sales; only months with lines have a row."""
    lines = join_dimension(fact.select("product_id", "order_date", "sales"), dim_product.select("product_id", "sub_category"), ["product_id"])
    month = F.trunc("order_date", "month").alias("start_of_month")
    return lines.groupBy("sub_category", month).agg(F.sum("sales").cast("decimal(28,4)").alias("sales"))


def forecast_from(monthly: DataFrame, first: dt.date, months: int) -> DataFrame:
    """sub_category, start_of_month and forecast_sales for up to twelve months from `first` on.

    Uses nothing from `first` on. All sales of a month are forecast as the mean of the same
    month in earlier years, each raised by the yearly growth; a sub-category gets its share.
    Pooling the season over all sub-categories keeps single large orders from repeating.
    """
    start = F.lit(first)
    history = monthly.where(F.col("start_of_month") < start)
    totals = history.groupBy("start_of_month").agg(F.sum("sales").cast("double").alias("total")).where("total > 0")
    before = totals.select(F.add_months("start_of_month", 12).alias("start_of_month"), F.col("total").alias("year_before"))
    last_year = totals.where(F.col("start_of_month") >= F.add_months(start, -12)).join(before, "start_of_month")
    growth = F.coalesce(last_year.agg(F.sum("total") / F.sum("year_before")).scalar(), F.lit(1.0))
    recent = F.coalesce(
        totals.where(F.col("start_of_month") >= F.add_months(start, -12)).agg(F.avg("total")).scalar(), F.lit(0.0)
    )

    years = F.ceil(F.months_between(start, "start_of_month") / 12).cast("int")
    season = (
        totals.select(F.add_months("start_of_month", 12 * years).alias("start_of_month"), (F.col("total") * F.pow(growth, years)).alias("grown"))
        .groupBy("start_of_month")
        .agg(F.avg("grown").alias("expected"))
    )
    of_late = history.where(F.col("start_of_month") >= F.add_months(start, -SHARE_MONTHS))
    whole = of_late.agg(F.sum("sales").cast("double")).scalar()
    shares = of_late.groupBy("sub_category").agg(F.sum("sales").cast("double").alias("of_late"))

    targets = F.explode(F.sequence(start, F.add_months(start, months - 1), F.expr("INTERVAL 1 MONTH")))
    rows = monthly.select("sub_category").distinct().select("sub_category", targets.alias("start_of_month"))
    rows = rows.join(F.broadcast(season), "start_of_month", "left")
    rows = rows.join(shares.withColumnRenamed("sub_category", "_sub"), F.col("sub_category").eqNullSafe(F.col("_sub")), "left")
    share = F.when(whole > 0, F.greatest(F.coalesce("of_late", F.lit(0.0)), F.lit(0.0)) / whole).otherwise(0.0)
    return rows.select("sub_category", "start_of_month", (share * F.coalesce("expected", recent)).alias("forecast_sales"))


def sales_forecast(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The next twelve months, and the last six known ones as they would have been forecast.

    One row per sub-category and month; `actual_sales` of known months lets readers judge the
    forecasts. An empty fact gives no rows.
    """
    monthly = monthly_by_sub_category(fact, dim_product)
    dates = fact.agg(
        F.add_months(F.trunc(F.max("order_date"), "month"), 1 - BACKTEST_MONTHS), F.add_months(F.trunc(F.max("order_date"), "month"), 1)
    ).first()
    if dates[0] is None:
        dates = (dt.date(2000, 1, 1), dt.date(2000, 1, 1))
    known = monthly.select(F.col("sub_category").alias("_sub"), F.col("start_of_month").alias("_month"), "sales")
    backtest = forecast_from(monthly, dates[0], BACKTEST_MONTHS)
    same = F.col("sub_category").eqNullSafe(F.col("_sub")) & (F.col("start_of_month") == F.col("_month"))
    zero = F.lit(0).cast("decimal(28,4)")
    tested = backtest.join(known, same, "left").select(
        "sub_category", "start_of_month", F.lit("backtest").alias("phase"), F.coalesce("sales", zero).alias("actual_sales"), "forecast_sales"
    )
    coming = forecast_from(monthly, dates[1], FORECAST_MONTHS).select(
        "sub_category", "start_of_month", F.lit("forecast").alias("phase"), F.lit(None).cast("decimal(28,4)").alias("actual_sales"), "forecast_sales"
    )
    return tested.unionByName(coming)
