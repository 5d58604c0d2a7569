"""Corrections of loaded lines, and exports of which only some lines are good."""

from __future__ import annotations

import pytest

from fixture_rows import LINES, replace_field, write_csv
from salesmart.operators.constraints import ConstraintViolation
from salesmart.plans.correct import correcting_refresh
from salesmart.plans.load import full_load
from salesmart.plans.quarantine import load_with_quarantine
from salesmart.sources.exports import read_csv_export
from salesmart.sources.store import CORRECTIONS_TABLE, QUARANTINE_TABLE, WarehouseStore


def _export(spark, folder, lines, name):
    return read_csv_export(spark, write_csv(folder, lines, name))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _tables(store):
    return {name: _rows(df) for name, df in store.read().tables().items()}


@pytest.fixture()
def store(spark, scratch):
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    full_load(spark, _export(spark, scratch, LINES[:5], "first.csv"), store)
    return store


def test_corrections_replace_loaded_lines_and_go_on_record(spark, scratch, store):
    # Line 1 has another name and region only for a known customer and a missing address part.
    ignored = replace_field(replace_field(LINES[0], 6, "ACME"), 12, "")
    changed = replace_field(LINES[2], 4, "Rail")
    delta = _export(spark, scratch, [ignored, changed, changed, LINES[3], LINES[5]], "next.csv")
    before = {r["row_id"]: r for r in store.read().fact.collect()}
    result = correcting_refresh(spark, delta, store)
    after = {r["row_id"]: r for r in store.read().fact.collect()}
    assert sorted(after) == [1, 2, 3, 4, 5, 6]
    assert {i for i in before if before[i] != after[i]} == {3}
    assert (after[3]["ship_mode"], result.corrected, result.added["fact_sales"]) == ("Rail", 1, 1)
    record = store.read_table(CORRECTIONS_TABLE).collect()
    assert [(r["row_id"], r["old"], r["new"]) for r in record] == [(3, before[3], after[3])]

    tables = _tables(store)
    again = correcting_refresh(spark, delta, store)
    assert (again.corrected, set(again.added.values())) == (0, {0})
    assert _tables(store) == tables
    store.fold_appends()
    assert _tables(store) == tables and store.read_table(CORRECTIONS_TABLE).count() == 1


def test_refused_corrections_change_nothing(spark, scratch, store, monkeypatch):
    tables = _tables(store)
    two_versions = [replace_field(LINES[2], 4, "Rail"), replace_field(LINES[2], 4, "Ship")]
    with pytest.raises(ConstraintViolation, match="different lines"):
        correcting_refresh(spark, _export(spark, scratch, two_versions, "two.csv"), store)
    late = replace_field(LINES[2], 2, "1/15/2019")
    with pytest.raises(ConstraintViolation):
        correcting_refresh(spark, _export(spark, scratch, [late], "late.csv"), store)

    def failing(*_):
        raise OSError("disk full")

    monkeypatch.setattr(WarehouseStore, "commit_append", failing)
    with pytest.raises(OSError):
        correcting_refresh(spark, _export(spark, scratch, two_versions[:1], "one.csv"), store)
    assert _tables(store) == tables


def test_only_good_lines_are_loaded(spark, scratch):
    bad = {
        "11": (replace_field(LINES[0], 2, "2/30/2016"), ["order_date"]),
        "12": (replace_field(LINES[3], 2, "1/15/2019"), ["order_date"]),
        "13": (replace_field(LINES[4], 11, ""), ["postal_code"]),
        "x14": (LINES[4], ["row_id"]),
        " 15": (LINES[4], ["row_id"]),
        "15": (replace_field(LINES[4], 18, "1.5"), ["quantity", "row_id"]),
        "16": (replace_field(LINES[5], 6, "DUNE"), ["customer_id"]),
        "6": (LINES[5], ["customer_id"]),
    }
    lines = [LINES[1], LINES[2], LINES[3], LINES[6]] + [replace_field(line, 0, row_id) for row_id, (line, _) in bad.items()]
    export = _export(spark, scratch, lines, "mixed.csv")
    store = WarehouseStore(spark, f"{scratch}/mixed")
    result = load_with_quarantine(spark, export, store)
    faults = {r["row_id"]: r["faulty_columns"] for r in result.judged.collect()}
    expected = {line.split(",")[0]: [] for line in (LINES[1], LINES[2], LINES[3], LINES[6])}
    assert faults == expected | {row_id: columns for row_id, (_, columns) in bad.items()}

    quarantined = {tuple(r)[:21]: r["faulty_columns"] for r in store.read_table(QUARANTINE_TABLE).collect()}
    raw = {tuple(r) for r in export.collect()}
    assert set(quarantined) == {r for r in raw if faults[r[0]]}

    alone = WarehouseStore(spark, f"{scratch}/alone")
    full_load(spark, _export(spark, scratch, lines[:4], "good.csv"), alone)
    assert _tables(store) == _tables(alone)
