"""The small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math

import duckdb
import pytest

from salesmart import jobs
from salesmart.duckdb_sql import statements
from salesmart.operators.constraints import ConstraintViolation
from salesmart.plans.refresh import incremental_refresh

TABLES = ("store_lines", "store_lines_delta", "store_lines_malformed", "monthly_figures")
CHECKED = (
    "typed_staging",
    "typing_rejects",
    "dim_product",
    "dim_geography",
    "product_name_variants",
    "sales_monthly",
    "customer_sales_ranked",
    "geography_sales",
    "load_validation_report",
    "duplicate_row_ids",
    "rows_not_loaded",
    "customer_key_conflicts",
    "new_geographies",
    "new_facts",
    "fact_surplus_rows",
)


@pytest.fixture(scope="module")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    yield con
    con.close()


def _rows(rows):
    def normal(v):
        return float(f"{v:.12g}") if isinstance(v, float) and not math.isnan(v) else v

    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", CHECKED)
def test_job_equals_statement(spark, odd_dir, duck, name):
    got = getattr(jobs, name)(spark, odd_dir)
    expected = duck.sql(statements()[name])
    assert _rows(got.collect()) == _rows(expected.fetchall())


def test_refresh_with_repeated_new_ids_changes_nothing(spark, odd_dir):
    store, _ = jobs.load_first_export(spark, odd_dir)
    before = {name: df.count() for name, df in store.read().tables().items()}
    with pytest.raises(ConstraintViolation, match="row_id"):
        incremental_refresh(spark, jobs.raw_export(spark, odd_dir, jobs.NEXT_EXPORT), store)
    after = {name: df.count() for name, df in store.read().tables().items()}
    assert after == before
