"""Load versions, reruns, interrupted refreshes and published views on the invented export."""

from __future__ import annotations

import os

import pytest

from fixture_rows import LINES, replace_field, write_csv
from salesmart import jobs
from salesmart.operators.constraints import ConstraintViolation
from salesmart.operators import semantic
from salesmart.plans import publish
from salesmart.plans.load import full_load
from salesmart.plans.publish import publish_views, published_totals
from salesmart.plans.refresh import APPEND_ORDER, incremental_refresh
from salesmart.sources.exports import read_csv_export
from salesmart.sources.store import WarehouseStore


def _tables(wh):
    return {name: sorted(tuple(r) for r in df.collect()) for name, df in wh.tables().items()}


def test_failed_load_keeps_previous_version(spark, scratch):
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    good = full_load(spark, read_csv_export(spark, write_csv(scratch, LINES, "good.csv")), store)
    bad_lines = LINES[:3] + [replace_field(LINES[3], 7, "Home")] + LINES[4:]
    with pytest.raises(ConstraintViolation):
        full_load(spark, read_csv_export(spark, write_csv(scratch, bad_lines, "bad.csv")), store)
    assert store.current_version() == good.version
    assert store.read().fact.count() == len(LINES)


def test_rerun_gives_the_same_tables(spark, scratch):
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    raw = read_csv_export(spark, write_csv(scratch, LINES))
    first = full_load(spark, raw, store)
    second = full_load(spark, raw, store)
    assert second.version != first.version
    assert _tables(first.warehouse) == _tables(second.warehouse)


@pytest.mark.parametrize("stop_after", range(1, len(APPEND_ORDER)))
def test_interrupted_refresh_converges(spark, scratch, stop_after):
    raw_first = read_csv_export(spark, write_csv(scratch, LINES[:4], "first.csv"))
    delta = read_csv_export(spark, write_csv(scratch, LINES, "next.csv"))

    straight = WarehouseStore(spark, f"{scratch}/straight")
    full_load(spark, raw_first, straight)
    expected = _tables(incremental_refresh(spark, delta, straight).warehouse)

    stopped = WarehouseStore(spark, f"{scratch}/stopped")
    full_load(spark, raw_first, stopped)
    incremental_refresh(spark, delta, stopped, tables=APPEND_ORDER[:stop_after])
    resumed = incremental_refresh(spark, delta, stopped)
    assert _tables(resumed.warehouse) == expected
    assert set(incremental_refresh(spark, delta, stopped).added.values()) == {0}


def test_publish_registers_twelve_views(spark, scratch):
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    full_load(spark, read_csv_export(spark, write_csv(scratch, LINES)), store)
    counts = {(r["namespace"], r["view_name"]): r["row_count"] for r in publish_views(spark, store).collect()}
    assert len(counts) == 12
    assert counts[("stg", "v1_fact_sales_typed")] == 7
    assert counts[("sem", "v_sales_monthly")] == 6
    assert counts[("sem", "v_kpi_top20pct_customers_sales_share")] == 1
    assert counts[("sem", "v_dq_new_rows_not_loaded")] == 0
    total = spark.sql("SELECT sum(sales) FROM sem.v_customer_sales").first()[0]
    assert str(total) == "560.0001"
    assert spark.sql("SELECT count(*) FROM dw.fact_sales").first()[0] == 7


def _files(folder):
    return sorted(os.path.join(top, name) for top, _, names in os.walk(folder) for name in names)


def test_failed_load_writes_nothing_into_the_store(spark, small_dir, scratch):
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    full_load(spark, read_csv_export(spark, write_csv(scratch, LINES, "good.csv")), store)
    before = _files(store.root)
    with pytest.raises(Exception, match="[Cc]annot|not "):
        full_load(spark, jobs.raw_export(spark, small_dir, jobs.MALFORMED_EXPORT), store)
    repeated = read_csv_export(spark, write_csv(scratch, [*LINES, LINES[0]], "repeated.csv"))
    with pytest.raises(ConstraintViolation, match="fact_sales key"):
        full_load(spark, repeated, store)
    late = read_csv_export(spark, write_csv(scratch, [replace_field(LINES[3], 2, "1/15/2019")], "late.csv"))
    with pytest.raises(ConstraintViolation, match="order_date without a member"):
        full_load(spark, late, store)
    assert _files(store.root) == before


def test_refresh_that_fails_to_write_lines_changes_no_table(spark, scratch, monkeypatch):
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    before = _tables(full_load(spark, read_csv_export(spark, write_csv(scratch, LINES[:4], "first.csv")), store).warehouse)
    delta = read_csv_export(spark, write_csv(scratch, LINES, "next.csv"))
    write_table = WarehouseStore.write_table

    def failing(self, version, table, df, *part):
        if table == "fact_sales":
            raise OSError("disk full")
        return write_table(self, version, table, df, *part)

    with monkeypatch.context() as patched:
        patched.setattr(WarehouseStore, "write_table", failing)
        with pytest.raises(OSError):
            incremental_refresh(spark, delta, store)
    assert _tables(store.read()) == before
    result = incremental_refresh(spark, delta, store)
    assert result.added == {"dim_customer": 3, "dim_product": 1, "dim_geography": 1, "fact_sales": 3}
    assert (result.audit["new_rows_not_loaded_count"], result.audit["fact_rows"]) == (0, 7)


def test_folding_appends_keeps_every_row(spark, scratch):
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    full_load(spark, read_csv_export(spark, write_csv(scratch, LINES[:4], "first.csv")), store)
    for last in (5, 6, 7):
        incremental_refresh(spark, read_csv_export(spark, write_csv(scratch, LINES[3:last], f"{last}.csv")), store)
    before = _tables(store.read())
    assert len(before["fact_sales"]) == 7
    folded = store.fold_appends()
    assert store.current_version() == folded and store.appends(folded) == {}
    assert _tables(store.read()) == before
    assert store.newest_export().count() == 4


def test_published_views_follow_refreshes_and_loads(spark, small_dir, scratch):
    def counts():
        names = ("stg.v1_fact_sales_typed", "dw.fact_sales", "sem.v_dq_duplicate_row_ids", "sem.v_dq_new_rows_not_loaded")
        return [spark.table(name).count() for name in names]

    store = WarehouseStore(spark, f"{scratch}/warehouse")
    first, following = jobs.raw_export(spark, small_dir), jobs.raw_export(spark, small_dir, jobs.NEXT_EXPORT)
    full_load(spark, first, store)
    publish_views(spark, store)
    result = incremental_refresh(spark, following, store)
    audited = [result.audit["duplicate_row_id_count"], result.audit["new_rows_not_loaded_count"]]
    assert counts() == [following.count(), result.warehouse.fact.count(), *audited]
    assert audited == [6, 11]
    reloaded = full_load(spark, read_csv_export(spark, write_csv(scratch, LINES)), store)
    assert counts() == [7, reloaded.warehouse.fact.count(), 0, 0]


def _published(spark):
    return sorted(map(tuple, published_totals(spark).collect()))


@pytest.mark.parametrize("broken", ["v_customer_sales_ranked", "marker", "switch"])
def test_refresh_that_fails_at_the_views_changes_nothing(spark, scratch, monkeypatch, broken):
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    before = _tables(full_load(spark, read_csv_export(spark, write_csv(scratch, LINES[:4], "first.csv")), store).warehouse)
    publish_views(spark, store)
    shown = _published(spark)
    delta = read_csv_export(spark, write_csv(scratch, LINES, "next.csv"))

    def failing(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patched:
        if broken == "marker":
            patched.setattr(WarehouseStore, "commit_append", failing)
        elif broken == "switch":
            compute = publish.compute_views
            patched.setattr(publish, "compute_views", lambda *a: compute(*a) | {("sem", "v_broken"): "SELECT * FROM nowhere"})
        else:
            patched.setattr(semantic, "customer_sales_ranked", failing)
        with pytest.raises(Exception, match="disk full|nowhere"):
            incremental_refresh(spark, delta, store)
    assert _tables(store.read()) == before
    assert _published(spark) == shown
    incremental_refresh(spark, delta, store)
    assert _published(spark) != shown
    assert spark.sql("SELECT sum(sales) FROM sem.v_sales_monthly").first()[0] == store.read().fact.agg({"sales": "sum"}).first()[0]
