"""The seven-line invented export, loaded end to end, against hand-computed values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixture_rows import LINES, write_csv
from salesmart.operators import quality, semantic
from salesmart.operators.constraints import check_unique
from salesmart.operators.staging import typed_staging
from salesmart.plans.load import full_load
from salesmart.schemas import ADDRESS_COLUMNS
from salesmart.sources.exports import read_csv_export
from salesmart.sources.store import WarehouseStore


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fixture"))
    raw = read_csv_export(spark, write_csv(folder))
    store = WarehouseStore(spark, f"{folder}/warehouse")
    return raw, full_load(spark, raw, store)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_typing(loaded):
    raw, _ = loaded
    rows = by_key(typed_staging(raw), "row_id")
    assert rows[2]["sales"] == Decimal("10.0001")
    assert rows[5]["order_date"] == dt.date(2023, 2, 28)
    assert rows[7]["ship_date"] == dt.date(2025, 1, 4)
    assert rows[2]["product_name"] == 'Pad 8" ruled'
    assert rows[1]["postal_code"] == "04401"


def test_dimensions(loaded):
    _, result = loaded
    wh = result.warehouse
    products = {r["product_id"]: r["product_name"] for r in wh.product.collect()}
    assert products == {"P1": "Chair, oak", "P2": 'Pad 8" ruled', "P3": "Phone A"}
    geo = {r["city"]: r["geography_id"] for r in wh.geography.collect()}
    assert geo == {"Alton": 1, "Bend": 2, "Cody": 3}
    counts = quality.dimension_counts(wh.customer, wh.product, wh.geography, wh.date).first()
    assert tuple(counts) == (5, 3, 3, 1461)


def test_headline(loaded):
    _, result = loaded
    row = semantic.headline_kpis(result.warehouse.fact).first()
    assert row["total_sales"] == Decimal("560.0001")
    assert row["total_profit"] == Decimal("100.0000")
    assert (row["total_orders"], row["active_customers"]) == (6, 5)


def monthly_of(result):
    wh = result.warehouse
    return semantic.sales_monthly(wh.fact, wh.date)


def test_monthly(loaded):
    _, result = loaded
    rows = by_key(monthly_of(result), "year_month")
    assert {k: r["sales"] for k, r in rows.items()} == {
        202101: Decimal("110.0001"),
        202102: Decimal("200.0000"),
        202201: Decimal("150.0000"),
        202302: Decimal("50.0000"),
        202306: Decimal("0.0000"),
        202412: Decimal("50.0000"),
    }
    assert rows[202306]["profit_margin"] is None
    assert rows[202101]["orders"] == 1 and rows[202101]["products"] == 2


def test_year_over_year_needs_twelve_rows(loaded):
    _, result = loaded
    for row in semantic.sales_monthly_yoy(monthly_of(result)).collect():
        assert row["sales_ly"] is None and row["sales_yoy_pct"] is None
        assert row["profit_margin_delta"] is None


def test_moving_averages(loaded):
    _, result = loaded
    rows = semantic.sales_monthly_ma(monthly_of(result)).orderBy("start_of_month").collect()
    got = [round(r["sales_ma3"], 6) for r in rows]
    assert got == [110.0001, 155.00005, 153.333367, 133.333333, 66.666667, 33.333333]


def test_seasonality(loaded):
    _, result = loaded
    rows = {r["month_name"]: r["avg_monthly_sales"] for r in semantic.seasonality(monthly_of(result)).collect()}
    assert rows == pytest.approx({"Jan": 130.00005, "Feb": 125.0, "Jun": 0.0, "Dec": 50.0})


def test_customer_pareto(loaded):
    _, result = loaded
    wh = result.warehouse
    customers = semantic.customer_sales(wh.fact, wh.customer)
    ranked = semantic.customer_sales_ranked(customers, buckets=3).orderBy("customer_rank").collect()
    assert [r["customer_id"] for r in ranked] == ["C1", "C2", "C3", "C5", "C4"]
    assert ranked[0]["sales"] == Decimal("260.0001")
    assert ranked[-1]["cum_sales_share"] == pytest.approx(1.0)
    share = semantic.top_customers_share(semantic.customer_sales_ranked(customers)).first()[0]
    assert share == pytest.approx(260.0001 / 560.0001)


def test_product_and_geography_sales(loaded):
    _, result = loaded
    wh = result.warehouse
    products = {r["product_id"]: r["sales"] for r in semantic.product_sales(wh.fact, wh.product).collect()}
    assert products == {"P1": Decimal("450.0000"), "P2": Decimal("60.0001"), "P3": Decimal("50.0000")}
    places = {r["city"]: r["sales"] for r in semantic.geography_sales(wh.fact, wh.geography).collect()}
    assert places == {"Alton": Decimal("160.0001"), "Bend": Decimal("400.0000"), "Cody": Decimal("0.0000")}


def test_audits_are_quiet(loaded):
    _, result = loaded
    assert quality.duplicate_row_ids(result.typed).count() == 0
    assert quality.rows_not_loaded(result.typed, result.warehouse.fact).count() == 0


def test_every_grain_reconciles(loaded):
    _, result = loaded
    wh = result.warehouse
    views = {
        "monthly": monthly_of(result),
        "customer": semantic.customer_sales(wh.fact, wh.customer),
        "product": semantic.product_sales(wh.fact, wh.product),
        "geography": semantic.geography_sales(wh.fact, wh.geography),
    }
    for row in quality.semantic_reconciliation(wh.fact, views).collect():
        assert row["view_sales"] == row["fact_sales"], row["grain"]
        assert row["view_profit"] == row["fact_profit"], row["grain"]


def test_lines_are_seven(loaded):
    raw, result = loaded
    assert raw.count() == len(LINES) == result.warehouse.fact.count()


def test_reconciliation_reports_a_missing_member(loaded):
    _, result = loaded
    wh = result.warehouse
    without_c2 = wh.customer.where("customer_id <> 'C2'")
    row = quality.reconcile(wh.fact, semantic.customer_sales(wh.fact, without_c2), "customer").first()
    assert row["fact_sales"] == Decimal("560.0001")
    assert row["customer_sales"] == Decimal("360.0001")
    per_grain = quality.semantic_reconciliation(wh.fact, {"customer": semantic.customer_sales(wh.fact, without_c2)})
    assert per_grain.first()["view_rows"] == 4


def test_uniqueness_check_finds_copied_members(loaded):
    _, result = loaded
    geo = result.warehouse.geography
    copied = geo.unionByName(geo.where("city = 'Bend'").selectExpr("geography_id + 10 AS geography_id", *ADDRESS_COLUMNS))
    found = check_unique(copied, ADDRESS_COLUMNS).collect()
    assert [(r["city"], r["member_count"]) for r in found] == [("Bend", 2)]
