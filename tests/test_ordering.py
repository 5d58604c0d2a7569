"""Bucketed global ranking equals a plain single-partition window."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators.ordering import number_rows, rank_globally


def _customers(spark, n, seed):
    rng = random.Random(seed)
    # Made-up customers with many equal and some negative totals, to stress ties.
    rows = [(f"C{i:05d}", Decimal(rng.choice([0, 5, 5, 12, -3, rng.randint(-50, 500)]))) for i in range(n)]
    return spark.createDataFrame(rows, "customer_id string, sales decimal(28,4)")


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_rank_and_running_sum_match_plain_window(spark, buckets):
    df = _customers(spark, 400, buckets)
    order = [F.col("sales").desc(), F.col("customer_id").asc()]
    got = rank_globally(
        df, order, "rank", running_sum="sales", running_col="running", buckets=buckets,
        count_col="n", total_col="total",
    )
    w = Window.orderBy(*order)
    expected = df.select(
        "customer_id",
        F.row_number().over(w).alias("rank"),
        F.sum("sales").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
    )
    a = sorted((r["customer_id"], r["rank"], r["running"], r["n"], r["total"]) for r in got.collect())
    total = sum(r["sales"] for r in df.collect())
    b = sorted((r["customer_id"], r["rank"], r["running"], 400, total) for r in expected.collect())
    assert a == b


def test_number_rows_is_dense_after_offset(spark):
    df = spark.createDataFrame([(f"k{i % 37}", i) for i in range(37)], "k string, v int")
    ids = [r["id"] for r in number_rows(df, [F.col("k")], "id", start_after=100, buckets=5).collect()]
    assert sorted(ids) == list(range(101, 138))


def test_empty_input(spark):
    df = spark.createDataFrame([], "customer_id string, sales decimal(28,4)")
    got = rank_globally(df, [F.col("sales").desc()], "rank", running_sum="sales", buckets=4)
    assert got.count() == 0
