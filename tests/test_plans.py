"""Plan shape: no Python in the hot path, pruned scans, no single-task ranking."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators import semantic
from salesmart.operators.joins import filter_by_keys, rows_with_unseen_keys


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_views_run_without_python_workers(spark, small_dir):
    for name in ("sales_monthly", "customer_sales", "product_sales", "geography_sales", "typed_staging"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "EvalPython" not in plan and "ArrowEval" not in plan, name


def test_fact_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.headline_kpis(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "ship_mode" not in schema and "discount" not in schema


def test_customer_ranking_is_partitioned(spark, small_dir):
    ranked = jobs.customer_sales_ranked(spark, small_dir)
    plan = _plan(ranked)
    window_lines = [line for line in plan.splitlines() if "Window [" in line and "row_number" in line]
    assert window_lines and all("_bucket" in line for line in window_lines)


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            ranked = jobs.customer_sales_ranked(spark, small_dir)
            results.append(sorted(tuple(r) for r in ranked.collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_large_dimension_join_splits_hot_keys_and_keeps_every_row(spark, small_dir):
    from salesmart.operators.facts import fact_sales
    from salesmart.operators.joins import hot_keys
    from salesmart.operators.quality import unmatched_addresses

    typed = jobs.typed_export(spark, small_dir)
    geography = jobs.dim_geography(spark, small_dir)
    hot = hot_keys(typed, ["country", "region", "state", "city", "postal_code"])
    assert 0 < hot.count() <= 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    broadcast = sorted(tuple(r) for r in fact_sales(typed, geography).collect())
    split = sorted(tuple(r) for r in fact_sales(typed, geography, max_broadcast_rows=0).collect())
    assert split == broadcast
    missing = unmatched_addresses(typed, geography, max_broadcast_rows=0).count()
    assert missing == unmatched_addresses(typed, geography).count() == len(typed.collect()) - len(split)


def test_geography_numbering_is_partitioned(spark, small_dir):
    plan = _plan(jobs.dim_geography(spark, small_dir))
    window_lines = [line for line in plan.splitlines() if "Window [" in line and "row_number" in line]
    assert window_lines and all("_bucket" in line for line in window_lines)


def test_large_dimension_join_reads_the_lines_once(spark):
    from salesmart.operators.joins import join_dimension

    lines = spark.range(400).selectExpr("nullif(id % 7, 6) * (id % 2) AS k", "id AS line")
    members = spark.createDataFrame([(0, "a"), (1, "b"), (9, "c")], "k bigint, name string")
    for how in ("inner", "left", "left_anti"):
        split = join_dimension(lines, members, ["k"], how, max_rows=0)
        assert _plan(split).count("Range (") == 1, how
        assert sorted(map(str, split.collect())) == sorted(map(str, join_dimension(lines, members, ["k"], how).collect()))


def test_many_keys_are_looked_up_without_moving_the_rows(spark):
    rows = spark.range(-1500, 3000, 7).selectExpr("cast(id as int) id", "'x' text").union(spark.sql("select null, 'x'"))
    keys = spark.range(-1400, 2500, 3).selectExpr("cast(id as int) id").union(spark.sql("select cast(null as int)"))
    for present, how in ((True, "left_semi"), (False, "left_anti")):
        found = filter_by_keys(rows, keys, "id", present, max_broadcast_rows=100)
        assert sorted(map(str, found.collect())) == sorted(map(str, rows.join(keys, "id", how).collect()))
        shuffled = filter_by_keys(rows, keys, "id", present, max_broadcast_rows=0)
        assert sorted(map(str, found.collect())) == sorted(map(str, shuffled.collect()))
    plan = _plan(rows_with_unseen_keys(rows, keys, "id", max_broadcast_rows=100))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_members_with_few_lines_are_counted_in_one_shuffle(spark):
    # 2,000 customers with three lines in two orders each, and one with 3,000 lines of as many orders.
    columns = "order_id string, customer_id string, product_id string"
    rows = [(f"o{c}-{line // 2}", f"c{c}", f"p{line}" if line else None) for c in range(2000) for line in range(3)]
    rows += [(f"large-{n}", "large", f"p{n % 7}") for n in range(3000)] + [("o", None, "p1")]
    measures = {"sales": "decimal(18,4)", "profit": "decimal(18,4)", "quantity": "int", "discount": "decimal(6,4)"}
    fact = spark.createDataFrame(rows, columns).withColumns({c: F.lit(1).cast(t) for c, t in measures.items()})
    customers = fact.select("customer_id").distinct().withColumns({c: F.lit("x") for c in ("customer_name", "segment")})

    found = semantic.customer_sales(fact, customers)
    assert "collect_set(order_id" in _plan(found)
    counts = {r["customer_id"]: (r["quantity"], r["orders"], r["products"]) for r in found.collect()}
    assert counts.pop("large") == (3000, 3000, 7)
    assert len(counts) == 2000 and set(counts.values()) == {(3, 2, 2)}
    assert semantic.customer_sales(fact.limit(0), customers).collect() == []
