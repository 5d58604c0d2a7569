"""Customer groups, histories and the erasure of lapsed customers, on lines made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from fixture_rows import LINES, replace_field, write_csv
from salesmart import jobs
from salesmart.operators.comparison import export_comparison
from salesmart.operators.history import customer_history
from salesmart.operators.segments import assign_segments, buying_behaviour, find_segments
from salesmart.plans.erase import ERASED, erase_lapsed_customers
from salesmart.plans.correct import correcting_refresh
from salesmart.plans.load import full_load
from salesmart.plans.publish import publish_views
from salesmart.sources.exports import read_csv_export
from salesmart.sources.store import CORRECTIONS_TABLE, STAGING_TABLE, WarehouseStore


def test_a_record_that_returns_starts_a_new_period(spark):
    day = lambda n: dt.date(2024, 1, n)
    schema = "customer_id string, customer_name string, segment string, order_date date"
    old = [("a", "Ann", "x", day(1)), ("a", "Ann", "x", day(3)), ("a", "Bea", "x", day(5)), ("a", "Ann", "x", day(9)), ("b", None, "x", day(2))]
    new = [("a", "ANN", "x", day(3)), ("a", "Zoe", "x", day(3)), (None, "Eve", "x", day(1))]
    found = customer_history([spark.createDataFrame(rows, schema) for rows in (old, new)])
    assert sorted(map(tuple, found.collect())) == [
        ("a", "ANN", "x", day(3), day(4)),
        ("a", "Ann", "x", day(1), day(2)),
        ("a", "Ann", "x", day(9), None),
        ("a", "Bea", "x", day(5), day(8)),
        ("b", None, "x", day(2), None),
    ]


def test_an_export_equals_itself(spark, small_dir):
    export = jobs.raw_export(spark, small_dir)
    rows = export_comparison(export, export).collect()
    assert len(rows) == 21 and {(r["unseen_values"], r["unseen_rows"], r["share_distance"]) for r in rows} == {(0, 0, 0.0)}
    assert export_comparison(export.limit(0), export.limit(0)).count() == 21


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_customer_groups_are_compact_and_repeatable(spark, data_root, size):
    behaviour = buying_behaviour(jobs.loaded(spark, str(data_root / size)).warehouse.fact)
    segments = find_segments(behaviour)
    rows = assign_segments(behaviour, segments).toPandas().sort_values("customer_id", ignore_index=True)
    x = np.column_stack([rows.recency_days, np.log1p(rows.orders), np.log1p(np.maximum(rows.sales.astype(float), 0))]).astype(float)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    within = sum(((x[rows.customer_group == g] - x[rows.customer_group == g].mean(axis=0)) ** 2).sum() for g in range(1, 6))
    assert within / (x**2).sum() == pytest.approx(segments.spread, abs=1e-4) and segments.spread <= 0.35
    means = rows.assign(sales=rows.sales.astype(float)).groupby("customer_group").sales.mean()
    assert list(means.index) == [1, 2, 3, 4, 5] and means.is_monotonic_decreasing
    again = assign_segments(behaviour.repartition(5), find_segments(behaviour.repartition(5))).toPandas()
    assert rows.equals(again.sort_values("customer_id", ignore_index=True))


def test_lapsed_customers_leave_every_table(spark, scratch, monkeypatch):
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    full_load(spark, read_csv_export(spark, write_csv(scratch, LINES, "first.csv")), store)
    correcting_refresh(spark, read_csv_export(spark, write_csv(scratch, [replace_field(LINES[2], 4, "Rail"), *LINES[3:]], "next.csv")), store)
    publish_views(spark, store)
    before = {r["row_id"]: r for r in store.read().fact.collect()}

    def failing(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patched:
        patched.setattr(WarehouseStore, "commit_append", failing)
        with pytest.raises(OSError):
            erase_lapsed_customers(store)
    assert {r["row_id"]: r for r in store.read().fact.collect()} == before

    # The latest order is of 2024-12-30; C1 and C2 have not ordered since 2022.
    assert erase_lapsed_customers(store).erased == 2
    after = {r["row_id"]: r for r in store.read().fact.collect()}
    ids = {i: r["customer_id"] for i, r in after.items()}
    assert ids[1] == ids[2] == ids[4] != ids[3] and all(ids[i].startswith(ERASED) for i in (1, 2, 3, 4))
    assert all(after[i] == before[i] for i in (5, 6, 7))
    assert [(r["row_id"], r["sales"]) for r in after.values()] == [(i, before[i]["sales"]) for i in after]
    tables = {name: df.collect() for name, df in store.read().tables().items()}
    tables |= {name: store.read_table(name).collect() for name in (STAGING_TABLE, CORRECTIONS_TABLE)}
    tables["view"] = spark.table("sem.v_customer_sales").collect()
    for rows in tables.values():
        assert not any(word in repr(r) for r in rows for word in ("'C1'", "'C2'", "Acme", "Birch"))
    assert len(tables["dim_customer"]) == len(tables["view"]) == 5
    assert erase_lapsed_customers(store).erased == 0
