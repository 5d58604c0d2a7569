"""Basket sizes, retention and regional growth against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart.operators import behaviour

# Lines made up for the test: order, customer, address, order date, quantity, sales.
LINES = [
    ("O1", "A", 1, "2021-01-05", 2, 10),
    ("O1", "A", 1, "2021-01-05", 3, 20),
    ("O2", "B", 2, "2021-01-20", 5, 40),
    ("O3", "A", 1, "2022-01-31", 1, 60),
    ("O4", "B", 2, "2022-02-01", 1, 0),
    ("O5", "A", 1, "2022-02-10", 4, 90),
]
JAN21, JAN22, FEB22 = dt.date(2021, 1, 1), dt.date(2022, 1, 1), dt.date(2022, 2, 1)


def fact(spark):
    rows = [(o, c, g, dt.date.fromisoformat(d), q, Decimal(s)) for o, c, g, d, q, s in LINES]
    return spark.createDataFrame(
        rows, "order_id string, customer_id string, geography_id bigint, order_date date, quantity int, sales decimal(18,4)"
    )


def test_basket_sizes(spark):
    customers = spark.createDataFrame([("A", "Home"), ("B", "Home"), ("C", "Home")], "customer_id string, segment string")
    found = {tuple(r)[1:] for r in behaviour.order_basket_sizes(fact(spark), customers).collect() if r.start_of_month == JAN21}
    assert found == {
        (JAN21, "lines", 1, 1, 0.5, 0.5),
        (JAN21, "lines", 2, 1, 0.5, 1.0),
        (JAN21, "units", 5, 2, 1.0, 1.0),
    }


def test_retention_counts_twelve_calendar_months(spark):
    # A comes back in the twelfth month after January 2021, B only in the thirteenth.
    found = {tuple(r) for r in behaviour.customer_retention(fact(spark)).collect()}
    assert found == {(JAN21, 2, 1, 0.5), (JAN22, 1, 1, 1.0), (FEB22, 2, 0, 0.0)}


def test_growth_compares_rows_of_a_region(spark):
    geography = spark.createDataFrame([(1, "East"), (2, "West")], "geography_id bigint, region string")
    found = {tuple(r) for r in behaviour.region_month_growth(fact(spark), geography, periods=1).collect()}
    assert found == {
        ("East", JAN21, 30, None, None),
        ("East", JAN22, 60, 30, 1.0),
        ("East", FEB22, 90, 60, 0.5),
        ("West", JAN21, 40, None, None),
        ("West", FEB22, 0, 40, -1.0),
    }
