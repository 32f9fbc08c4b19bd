"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from tierhouse.plans import reports
from tierhouse.plans.model import Model


def test_distinct_customers_within_five_percent(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    sales = Model(spark, src).silver("crm_sales_details")
    exact = {r["month"]: r["n"] for r in sales.where(F.col("sls_order_dt").isNotNull()).groupBy(
        F.trunc("sls_order_dt", "month").cast("date").alias("month")).agg(
        F.count_distinct("sls_cust_id").alias("n")).collect()}
    approx = {r["month"]: r["customers"] for r in reports.approx_distinct_customers_by_month(spark, src).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, month


def test_quantiles_within_rank_tolerance(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    base = Model(spark, src).sales_base.where(F.col("sales_amount").isNotNull())
    values = {}
    for r in base.select("category", "sales_amount").collect():
        values.setdefault(r["category"], []).append(r["sales_amount"])
    got = {r["category"]: r for r in reports.sales_amount_quantiles_by_category(spark, src).collect()}
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][col]
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            assert lo <= hi, (cat, col)
            # some position r holding v is within 1% of n from q*n
            assert not (hi < q * n - 0.01 * n or lo > q * n + 0.01 * n), (cat, col)


def test_heavy_products(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    raw = Model(spark, src).bronze("crm_sales_details")
    n = raw.count()
    exact = {r["k"]: r["c"] for r in raw.groupBy(F.col("sls_prd_key").alias("k")).agg(
        F.count(F.lit(1)).alias("c")).collect() if r["k"] is not None}
    got = {r["product_number"]: r["lines"] for r in reports.approx_top_products(spark, src).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)
