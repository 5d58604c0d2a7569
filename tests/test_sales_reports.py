"""Drill-down, pairs of products, net sales and forecasts on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pyarrow as pa
from salesmart import jobs
from salesmart.functions.typing import parse_int
from salesmart.operators.baskets import products_bought_together
from salesmart.operators.drilldown import MEMBERS, _mark_firsts, sales_drilldown
from salesmart.operators.forecast import forecast_from, monthly_by_sub_category, sales_forecast
from salesmart.operators.semantic import headline_kpis
from salesmart.sources.store import UNMATCHED_RETURNS_TABLE, WarehouseStore
from salesmart.plans.load import full_load
from salesmart.plans.returns import load_returns


def test_line_breaks_do_not_type(spark):
    df = spark.createDataFrame([("12",), (" 12\t",), ("12\n",), ("\n12",)], "t string")
    assert [r[0] for r in df.select(parse_int(df.t)).collect()] == [12, 12, None, None]


def test_pairs_of_a_very_large_order(spark):
    baskets = {"big": [f"p{i:03}" for i in range(60)], "two": ["p001", "p002"], "one": ["p001"], "again": ["p002", "p001"]}
    rows = [(o, p) for o, products in baskets.items() for p in products * 2]
    found = products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string"), block=7)
    counts = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    held = Counter(p for products in baskets.values() for p in products)
    expected = {
        (a, b): (n, held[a], held[b], n / held[a], n / held[b], n * 4 / (held[a] * held[b])) for (a, b), n in counts.items()
    }
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == expected


def test_drilldown_has_every_level_and_the_totals(spark, small_dir):
    wh = jobs.loaded(spark, small_dir).warehouse
    rows = sales_drilldown(wh.fact, wh.product, wh.geography).collect()
    levels = {tuple(r[i] is None for i in range(6)) for r in rows}
    assert len(levels) == 27
    total = [r for r in rows if all(r[i] is None for i in range(6))]
    kpis = headline_kpis(wh.fact).first()
    assert [(t["sales"], t["profit"], t["orders"], t["customers"]) for t in total] == [tuple(kpis)]
    assert sales_drilldown(wh.fact.limit(0), wh.product, wh.geography).count() == 0


def test_returns_without_a_line_are_set_aside(spark, small_dir, scratch):
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    fact = full_load(spark, jobs.raw_export(spark, small_dir), store).warehouse.fact
    known = str(fact.agg({"row_id": "min"}).first()[0])
    rows = [(1, known, "1/2/2015", "1", " 2.50"), (2, known, "1/3/2015", "2", None), (3, "999999999", "1/2/2015", "1", "1")]
    raw = spark.createDataFrame(rows, "return_id bigint, row_id string, return_date string, quantity string, refund string")
    matched = load_returns(raw, store)
    assert sorted((r["return_id"], r["refund"]) for r in matched.collect()) == [(1, Decimal("2.5000")), (2, None)]
    assert [r["return_id"] for r in store.read_table(UNMATCHED_RETURNS_TABLE).collect()] == [3]


def test_net_sales_have_equal_totals_in_every_grain(spark, small_dir):
    totals = jobs.net_sales_views(spark, small_dir).groupBy("grain").agg({"sales": "sum", "net_sales": "sum", "returned_quantity": "sum"})
    assert len({tuple(r)[1:] for r in totals.collect()}) == 1 and totals.count() == 4


def test_forecasts_beat_last_years_month(spark, data_root):
    for size in ("sf0.001", "sf0.01"):
        wh = jobs.loaded(spark, str(data_root / size)).warehouse
        sales = {(r[0], r[1]): float(r[2]) for r in monthly_by_sub_category(wh.fact, wh.product).collect()}
        rows = sales_forecast(wh.fact, wh.product).collect()
        tested = [r for r in rows if r["phase"] == "backtest"]
        subs = {s for s, _ in sales}
        assert len(tested) == 6 * len(subs) and len(rows) == 18 * len(subs)
        assert all(r["forecast_sales"] >= 0 for r in rows)
        assert all(float(r["actual_sales"]) == sales.get((r[0], r[1]), 0) for r in tested)
        year_before = lambda r: sales.get((r[0], r[1].replace(year=r[1].year - 1)), 0)
        error = sum(abs(r["forecast_sales"] - float(r["actual_sales"])) for r in tested)
        assert error < sum(abs(year_before(r) - float(r["actual_sales"])) for r in tested)


def test_later_lines_do_not_change_a_forecast(spark):
    month = lambda i: dt.date(2021 + i // 12, 1 + i % 12, 1)
    rows = [("Chairs", month(i), Decimal(100 + i)) for i in range(30)] + [("Lamps", month(29), Decimal(5))]
    schema = "sub_category string, start_of_month date, sales decimal(28,4)"
    first = month(24)
    short = forecast_from(spark.createDataFrame([r for r in rows if r[1] < first], schema), first, 6)
    whole = forecast_from(spark.createDataFrame(rows, schema), first, 6)
    assert {tuple(r) for r in short.collect()} == {tuple(r) for r in whole.collect() if r[0] == "Chairs"}
    assert {r["forecast_sales"] for r in whole.collect() if r[0] == "Lamps"} == {0.0}


# Rows as they reach the marking of distinct orders; months are numbers here.
LINES_BY_ORDER = pa.schema(
    [("order_id", pa.string()), ("year", pa.int32()), ("start_of_month", pa.int32()), *((c, pa.string()) for c in MEMBERS[2:])]
)


def test_drilldown_counts_an_order_once_whatever_batch_its_lines_come_in():
    columns = ("order_id", *MEMBERS)
    lines = [
        ("a", 2021, 1, "Chairs", "Stools", "West", "Utah"),
        ("a", 2021, 2, "Chairs", None, "West", "Utah"),
        ("a", 2022, 1, "Chairs", "Stools", "East", "Ohio"),
        ("b", 2021, 1, "Chairs", "Stools", "West", "Utah"),
        (None, 2021, 1, "Tables", "Desks", "West", "Utah"),
    ]
    for size in (1, 2, 5):
        parts = [lines[i : i + size] for i in range(0, len(lines), size)]
        batches = [pa.RecordBatch.from_pylist([dict(zip(columns, r)) for r in part], LINES_BY_ORDER) for part in parts]
        firsts = [f for batch in _mark_firsts(iter(batches)) for f in batch["firsts"].to_pylist()]
        # Level 0 has all lines, level 9 those of a year, level 26 the finest members.
        assert [sum(f >> level & 1 for f in firsts) for level in (0, 9, 26)] == [3, 4, 5]
