"""Profiles without a fixed answer, checked against their input."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from salesmart import jobs
from salesmart.plans.load import full_load
from salesmart.sources.store import WarehouseStore


def test_raw_preview_shows_unchanged_input_rows(spark, small_dir):
    preview = jobs.raw_preview(spark, small_dir).collect()
    raw = {tuple(r) for r in jobs.raw_export(spark, small_dir).collect()}
    assert len(preview) == min(20, len(raw))
    assert len({tuple(r) for r in preview}) == len(preview)
    assert all(tuple(r) in raw for r in preview)


def test_refresh_keeps_existing_geography_ids(spark, small_dir):
    before = {tuple(r[1:]): r[0] for r in jobs.loaded(spark, small_dir).warehouse.geography.collect()}
    after = {tuple(r[1:]): r[0] for r in jobs.refreshed(spark, small_dir)[1].warehouse.geography.collect()}
    assert all(after[address] == gid for address, gid in before.items())
    fresh = [gid for address, gid in after.items() if address not in before]
    assert all(gid > max(before.values()) for gid in fresh)
    assert len(set(after.values())) == len(after)


def test_malformed_export_fails_typing_and_loading(spark, small_dir, scratch):
    with pytest.raises((PySparkException, Py4JJavaError)):
        jobs.typed_export(spark, small_dir, jobs.MALFORMED_EXPORT).collect()
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    with pytest.raises((PySparkException, Py4JJavaError)):
        full_load(spark, jobs.raw_export(spark, small_dir, jobs.MALFORMED_EXPORT), store)
    assert store.current_version() is None
