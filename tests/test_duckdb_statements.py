"""Every job with an exact result equals its DuckDB statement on the smallest tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from salesmart import jobs
from salesmart.duckdb_sql import statements

TABLES = ("store_lines", "store_lines_delta", "store_lines_malformed", "monthly_figures", "store_returns", "events")
# Jobs defined outside the library (their input is prepared first) have no function here.
JOBS = {name: getattr(jobs, name) for name in statements() if hasattr(jobs, name)}


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    yield con
    con.close()


def _normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.12g}")
    return value


def _rows(rows):
    return sorted((tuple(_normal(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_statement(spark, small_dir, duck, name):
    result = JOBS[name](spark, small_dir)
    expected = duck.sql(statements()[name])
    assert result.columns == expected.columns
    assert _rows(result.collect()) == _rows(expected.fetchall())
