"""Jobs over small invented exports, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest

from fixture_rows import LINES, replace_field, write_csv
from salesmart import jobs
from salesmart.operators.constraints import missing_by_reference
from salesmart.operators.dimensions import dim_date
from salesmart.sources.exports import read_csv_export


def _export(spark, folder, name, lines):
    read_csv_export(spark, write_csv(folder, lines, f"{name}.csv")).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    """The seven lines, then an export that repeats a phone line under two new ids."""
    folder = str(tmp_path_factory.mktemp("clean"))
    _export(spark, folder, "store_lines", LINES)
    _export(spark, folder, "store_lines_delta", [replace_field(LINES[4], 0, row_id) for row_id in "89"])
    return folder


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    """Two loaded lines; an export with a repeated line and a customer in two segments; and
    one with a value that is no number and a missing customer. Corrupted for the test."""
    folder = str(tmp_path_factory.mktemp("dirty"))
    _export(spark, folder, "store_lines", LINES[:2])
    _export(spark, folder, "store_lines_delta", [*LINES[:3], replace_field(LINES[3], 7, "Home"), LINES[0]])
    _export(spark, folder, "store_lines_malformed", [replace_field(LINES[3], 18, "two"), replace_field(LINES[4], 5, "")])
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_shipping_lead_times(spark, clean):
    assert rows(jobs.shipping_lead_times(spark, clean)) == [
        (dt.date(2021, 1, 1), "Ground", 2, 4.0, 4, 0.0),
        (dt.date(2021, 2, 1), "Air", 1, 2.0, 2, 1.0),
        (dt.date(2022, 1, 1), "Ground", 1, 3.0, 3, 1.0),
        (dt.date(2023, 2, 1), "Air", 1, 2.0, 2, 1.0),
        (dt.date(2023, 6, 1), "Ground", 1, 2.0, 2, 1.0),
        (dt.date(2024, 12, 1), "Ground", 1, 5.0, 5, 0.0),
    ]


def test_discount_band_margins(spark, clean):
    got = {tuple(r)[:3]: (r["lines"], float(r["sales"]), float(r["profit"]), r["profit_margin"])
           for r in jobs.discount_band_margins(spark, clean).collect()}
    assert got == {
        (2021, "Furniture", "none"): (1, 100.0, 20.0, 0.2),
        (2021, "Furniture", "up to 20%"): (1, 200.0, 30.0, 0.15),
        (2021, "Office", "up to 20%"): (1, 10.0001, -2.0, pytest.approx(-0.199998)),
        (2022, "Furniture", "none"): (1, 150.0, 45.0, 0.3),
        (2023, "Tech", "above 50%"): (1, 0.0, -8.0, None),
        (2023, "Tech", "none"): (1, 50.0, 5.0, 0.1),
        (2024, "Office", "none"): (1, 50.0, 10.0, 0.2),
    }


def test_product_name_variants(spark, clean):
    assert rows(jobs.product_name_variants(spark, clean)) == [("P1", 2, 3, "Chair, oak"), ("P3", 2, 2, "Phone A")]


def test_refresh_keeps_a_name_that_a_rebuild_would_change(spark, clean):
    assert rows(jobs.refresh_rebuild_product_drift(spark, clean)) == [("P3", "Phone A", "Phone B")]


def test_latest_and_earliest_months(spark, clean):
    latest = jobs.yoy_latest_months(spark, clean).collect()
    assert [r["start_of_month"].isoformat() for r in latest][:2] == ["2024-12-01", "2023-06-01"]
    assert len(latest) == 6 and latest[0]["sales"] == 50 and latest[0]["sales_ly"] is None
    earliest = jobs.ma_earliest_months(spark, clean).collect()
    assert [r["start_of_month"].isoformat() for r in earliest][:2] == ["2021-01-01", "2021-02-01"]
    assert earliest[1]["profit_ma3"] == pytest.approx((18 + 30) / 2)


def test_view_totals(spark, clean):
    totals = (Decimal("560.0001"), Decimal("100.0000"))
    assert tuple(jobs.semantic_view_totals(spark, clean).first()) == (5, *totals, 3, *totals, 3, *totals)


def test_typing_rejects(spark, dirty):
    assert rows(jobs.typing_rejects(spark, dirty)) == [("4", "quantity", "two")]


def test_not_null_violations(spark, dirty):
    counts = dict(rows(jobs.not_null_violations(spark, dirty)))
    assert counts.pop("customer_id") == 1 and set(counts.values()) == {0}


def test_customer_key_conflicts(spark, dirty):
    assert rows(jobs.customer_key_conflicts(spark, dirty)) == [("C1", 2)]


def test_repeated_and_missing_lines(spark, dirty):
    assert jobs.fact_surplus_rows(spark, dirty).first()[0] == 1
    assert tuple(jobs.audit_counts(spark, dirty).first()) == (1, 2)


def test_missing_references(spark, clean):
    wh = jobs.loaded(spark, clean).warehouse
    short = replace(
        wh,
        date=dim_date(spark, dt.date(2021, 1, 1), dt.date(2023, 3, 1)),
        customer=wh.customer.where("customer_id <> 'C2'"),
    )
    found = missing_by_reference(wh.fact, jobs.warehouse_references(short))
    assert rows(found) == [("customer_id", 1, "C2"), ("order_date", 2, "2023-06-01")]
    lines = jobs.foreign_key_orphan_lines(wh.fact, short)
    assert [row[0] for row in rows(lines)] == [3, 6, 7]


def test_record_with_too_many_fields_fails_the_read(spark, scratch):
    path = write_csv(scratch, [LINES[3], LINES[4] + ",more"])
    for multiline in (True, False):
        with pytest.raises(Exception, match="[Mm]alformed"):
            read_csv_export(spark, path, multiline=multiline).collect()
