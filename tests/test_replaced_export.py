"""Jobs see an export that was replaced within the session; streams stop at unknown dates."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart import jobs
from salesmart.operators.dimensions import dim_date
from salesmart.streaming.monthly import resolved_lines


def test_jobs_see_a_replaced_export(spark, small_dir, scratch):
    export = jobs.raw_export(spark, small_dir)
    path = f"{scratch}/store_lines.parquet"
    export.where("row_id % 2 = 0").write.parquet(path)
    before = jobs.headline_kpis(spark, scratch).first()
    export.where("row_id % 2 = 1").write.mode("overwrite").parquet(path)
    after = jobs.headline_kpis(spark, scratch).first()
    assert before != after


def test_a_date_outside_the_calendar_stops_the_stream(spark, small_dir):
    typed = jobs.typed_export(spark, small_dir)
    known = dim_date(spark, dt.date(2021, 1, 1), dt.date(2024, 12, 31))
    assert resolved_lines(typed, known).where("start_of_month IS NULL").count() == 0
    short = dim_date(spark, dt.date(2021, 1, 1), dt.date(2022, 12, 31))
    with pytest.raises(Exception, match="outside the calendar"):
        resolved_lines(typed, short).collect()
