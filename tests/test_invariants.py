"""Invariants of the warehouse: results do not depend on partitioning, bad
values fail a load without touching the layer, and no report runs Python
code per row."""

from __future__ import annotations

import io
import uuid
from contextlib import redirect_stdout

import pytest

from tierhouse.plans import quality, reports
from tierhouse.plans.loads import load_silver_layer
from tierhouse.plans.model import Model
from tierhouse.schemas import BRONZE_TABLES
from tierhouse.sources.tables import read_typed
from tierhouse.warehouse import LoadError, Warehouse


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_gold_does_not_depend_on_partitioning(spark, data_dir):
    src = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            m = Model(spark, src)
            results.append((_rows(m.dim_customers), _rows(m.dim_products), _rows(m.fact_sales)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@pytest.mark.parametrize("table,bad", [
    # made-up bad rows for this test: an int overflow and an over-long name
    ("crm_sales_details", ("SO-X", "P", 1, 20240101, 20240102, 20240103, 5, 2, 2147483647)),
    ("crm_cust_info", (99, "CX99", "N" * 51, "L", "S", "F", None)),
])
def test_bad_value_fails_silver_and_keeps_layer(spark, data_dir, scratch_dir, table, bad):
    src = f"{data_dir}/sf0.001"
    tag = uuid.uuid4().hex[:6]
    wh = Warehouse(spark, f"{scratch_dir}/inv-{tag}", namespaces={"silver": f"si_{tag}"})
    first = {t.table: t.row_count for t in load_silver_layer(wh, lambda t: read_typed(spark, src, t))}

    def with_bad_row(t):
        df = read_typed(spark, src, t)
        return df.unionByName(spark.createDataFrame([bad], df.schema)) if t == table else df

    with pytest.raises(LoadError) as err:
        load_silver_layer(wh, with_bad_row)
    assert err.value.table == table
    assert {t: wh.read("silver", t).count() for t in BRONZE_TABLES} == first


def test_no_python_code_in_report_plans(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    jobs = [reports.sales_by_year_country_category, reports.monthly_sales, reports.rfm_scores,
            reports.top_products_by_revenue, reports.customer_cohorts, quality.orphan_sales,
            quality.column_null_profile, reports.product_cost_history]
    for job in jobs:
        buf = io.StringIO()
        with redirect_stdout(buf):
            job(spark, src).explain("formatted")
        plan = buf.getvalue()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__
