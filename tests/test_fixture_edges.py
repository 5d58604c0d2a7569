"""One change at a time to the invented export, each exercising one rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from fixture_rows import HEADER, LINES, replace_field, write_csv
from salesmart.operators import constraints, quality, semantic
from salesmart.operators.staging import typed_staging
from salesmart.plans.load import full_load
from salesmart.plans.refresh import incremental_refresh
from salesmart.sources.exports import read_csv_export
from salesmart.sources.store import WarehouseStore

FAILED_JOB = (PySparkException, Py4JJavaError)


def load(spark, folder, lines, name="export.csv"):
    raw = read_csv_export(spark, write_csv(folder, lines, name))
    store = WarehouseStore(spark, f"{folder}/warehouse")
    return raw, store, full_load(spark, raw, store)


def test_csv_keeps_quoting_empties_and_line_breaks(spark, scratch):
    # Made-up record: a line break inside a quoted name, a quoted empty segment, an empty city.
    odd = '8,O-7,1/5/2014,1/6/2014,Ground,C6,"Fir\nTree","",US,,Maine,04401,East,P1,Furniture,Chairs,"Chair, oak",1,1,0,1'
    raw = read_csv_export(spark, write_csv(scratch, LINES + [odd]))
    rows = {r["row_id"]: r for r in raw.collect()}
    assert len(rows) == 8
    assert rows["8"]["customer_name"] == "Fir\nTree"
    assert rows["8"]["segment"] == ""
    assert rows["8"]["city"] is None


def test_short_record_fails_the_read(spark, scratch):
    short = LINES[0].rsplit(",", 1)[0]
    with pytest.raises(FAILED_JOB):
        read_csv_export(spark, write_csv(scratch, [short])).collect()


@pytest.mark.parametrize("index,value", [(2, "2/30/2014"), (18, "1.5"), (19, "100")])
def test_untypeable_value_fails_the_load(spark, scratch, index, value):
    bad = replace_field(LINES[3], index, value)
    with pytest.raises(FAILED_JOB):
        load(spark, scratch, LINES[:3] + [bad] + LINES[4:])
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    assert store.current_version() is None


def test_second_segment_breaks_customer_key(spark, scratch):
    changed = replace_field(LINES[3], 7, "Home")
    with pytest.raises(constraints.ConstraintViolation, match="dim_customer"):
        load(spark, scratch, LINES[:3] + [changed] + LINES[4:])


def test_null_name_loses_the_tie(spark, scratch):
    changed = replace_field(LINES[5], 16, "")
    _, _, result = load(spark, scratch, LINES[:5] + [changed] + LINES[6:])
    products = {r["product_id"]: r["product_name"] for r in result.warehouse.product.collect()}
    assert products["P3"] == "Phone B"


def test_null_postal_code_drops_the_line_and_is_reported(spark, scratch):
    changed = replace_field(LINES[5], 11, "")
    lines = LINES[:5] + [changed] + LINES[6:]
    raw, store, result = load(spark, scratch, lines)
    wh = result.warehouse
    assert wh.geography.count() == 3
    assert wh.fact.count() == 6
    assert quality.missing_geography(result.typed, wh.geography).first()[0] == 1
    assert [r["row_id"] for r in quality.rows_not_loaded(result.typed, wh.fact).collect()] == [6]
    replay = incremental_refresh(spark, raw, store)
    assert set(replay.added.values()) == {0}


def test_order_after_calendar_fails_reference_check(spark, scratch):
    changed = replace_field(LINES[6], 2, "1/2/2018")
    with pytest.raises(constraints.ConstraintViolation, match="order_date"):
        load(spark, scratch, LINES[:6] + [changed])


def test_four_customers_give_no_pareto_share(spark, scratch):
    _, _, result = load(spark, scratch, LINES[:6])
    wh = result.warehouse
    ranked = semantic.customer_sales_ranked(semantic.customer_sales(wh.fact, wh.customer))
    assert semantic.top_customers_share(ranked).collect()[0][0] is None


def test_repeated_line(spark, scratch):
    lines = LINES + [LINES[0], LINES[0]]
    raw = read_csv_export(spark, write_csv(scratch, lines))
    typed = typed_staging(raw)
    assert [tuple(r) for r in quality.duplicate_row_ids(typed).collect()] == [(1, 3)]
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    with pytest.raises(constraints.ConstraintViolation, match="fact_sales key"):
        full_load(spark, raw, store)


def test_refresh_adds_only_unseen_members_and_lines(spark, scratch):
    raw, store, _ = load(spark, scratch, LINES[:5], "first.csv")
    delta = read_csv_export(spark, write_csv(scratch, LINES, "next.csv"))
    result = incremental_refresh(spark, delta, store)
    assert result.added == {"dim_customer": 2, "dim_product": 0, "dim_geography": 1, "fact_sales": 2}
    wh = result.warehouse
    assert {r["city"]: r["geography_id"] for r in wh.geography.collect()}["Cody"] == 3
    assert {r["product_id"]: r["product_name"] for r in wh.product.collect()}["P3"] == "Phone B"
    assert sorted(r["customer_id"] for r in wh.customer.collect()) == ["C1", "C2", "C3", "C4", "C5"]
    again = incremental_refresh(spark, delta, store)
    assert set(again.added.values()) == {0}


def test_refresh_ignores_edited_values(spark, scratch):
    raw, store, first = load(spark, scratch, LINES, "first.csv")
    edited = replace_field(LINES[0], 17, "999")
    delta = read_csv_export(spark, write_csv(scratch, [edited] + LINES[1:], "next.csv"))
    result = incremental_refresh(spark, delta, store)
    assert set(result.added.values()) == {0}
    sales = {r["row_id"]: r["sales"] for r in result.warehouse.fact.collect()}
    assert sales[1] == Decimal("100.0000")


def test_header_only(spark, scratch):
    raw, _, result = load(spark, scratch, [])
    wh = result.warehouse
    assert quality.post_load_totals(wh.fact).first().asDict() == {
        "fact_rows": 0,
        "total_sales": None,
        "total_profit": None,
    }
    ranked = semantic.customer_sales_ranked(semantic.customer_sales(wh.fact, wh.customer))
    assert [tuple(r) for r in semantic.top_customers_share(ranked).collect()] == [(None,)]
    assert HEADER.count(",") == 20


def test_signed_year_over_year(spark):
    # A made-up monthly series: a loss of 10 followed a year later by a profit of 10,
    # and a zero-profit month followed by a profit.
    months = [dt.date(2020 + (i // 12), i % 12 + 1, 1) for i in range(26)]
    profits = [Decimal(i) for i in range(26)]
    profits[1], profits[13] = Decimal(-10), Decimal(10)
    profits[2], profits[14] = Decimal(0), Decimal(5)
    rows = [(m, Decimal(100), p, 1, 1, 0.1) for m, p in zip(months, profits)]
    monthly = spark.createDataFrame(
        rows,
        "start_of_month date, sales decimal(28,4), profit decimal(28,4), orders bigint, customers bigint, profit_margin double",
    )
    yoy = {r["start_of_month"]: r for r in semantic.sales_monthly_yoy(monthly).collect()}
    assert yoy[months[13]]["profit_yoy_pct"] == -2.0
    assert yoy[months[14]]["profit_yoy_pct"] is None
    assert yoy[months[11]]["profit_ly"] is None
    assert yoy[months[12]]["profit_ly"] == Decimal(0)
