"""Approximate KPIs stay within their stated error of the exact figures."""

from __future__ import annotations

from salesmart import jobs


def test_monthly_distinct_counts(spark, small_dir):
    exact = {r["start_of_month"]: r for r in jobs.sales_monthly(spark, small_dir).collect()}
    approx = jobs.approx_monthly_distinct_counts(spark, small_dir).collect()
    assert {r["start_of_month"] for r in approx} == set(exact)
    for r in approx:
        e = exact[r["start_of_month"]]
        for kind in ("orders", "customers", "products"):
            assert abs(r[f"{kind}_approx"] - e[kind]) <= max(1, 0.05 * e[kind])


def test_product_reach(spark, small_dir):
    exact = {r["product_id"]: r for r in jobs.product_sales(spark, small_dir).collect()}
    approx = jobs.approx_product_reach(spark, small_dir).collect()
    assert {r["product_id"] for r in approx} == set(exact)
    for r in approx:
        e = exact[r["product_id"]]
        assert abs(r["customers_approx"] - e["customers"]) <= max(1, 0.05 * e["customers"])
        assert abs(r["orders_approx"] - e["orders"]) <= max(1, 0.05 * e["orders"])


def test_sales_quantiles_rank_error(spark, small_dir):
    totals = sorted(r["sales"] for r in jobs.customer_sales(spark, small_dir).collect())
    n = len(totals)
    rows = jobs.approx_customer_sales_quantiles(spark, small_dir).collect()
    assert sorted(r["quantile"] for r in rows) == [0.5, 0.8, 0.9, 0.99]
    for r in rows:
        v, q = r["sales_at_quantile"], r["quantile"]
        assert v in totals
        assert sum(t < v for t in totals) <= (q + 0.01) * n
        assert sum(t <= v for t in totals) >= (q - 0.01) * n


def test_top_customers_share(spark, small_dir):
    exact = jobs.top_customers_share(spark, small_dir).first()[0]
    approx = jobs.approx_top_customers_share(spark, small_dir).first()[0]
    assert abs(approx - exact) <= 0.02 * abs(exact)
