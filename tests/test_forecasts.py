"""Forecasts beat last year's same month and never look at the year itself."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierhouse.plans.forecasts import demand_by_month
from tierhouse.plans.model import Model


@pytest.mark.parametrize("folder,year", [("odd", 2025), ("sf0.001", 2025), ("sf0.01", 2020), ("sf0.01", 2025)])
def test_closer_than_last_year(spark, data_dir, folder, year):
    sales = Model(spark, f"{data_dir}/{folder}").silver("crm_sales_details")
    rows = {(r.product_number, r.month): r for r in demand_by_month(sales, year).collect()}
    known = sales.where(F.year("sls_order_dt") < year).select("sls_prd_key").dropna().distinct().count()
    assert len(rows) == 12 * known
    sold = {(r[0], r[1]): r[2] or 0 for r in sales.groupBy(
        "sls_prd_key", F.trunc("sls_order_dt", "month")).agg(F.sum("sls_quantity")).collect()}
    assert all(r.units == sold.get(key, 0) for key, r in rows.items())
    own = sum((r.forecast_units - r.units) ** 2 for r in rows.values())
    before = sum((sold.get((p, m.replace(year=year - 1)), 0) - r.units) ** 2 for (p, m), r in rows.items())
    assert own <= before

    later = sales.where(F.year("sls_order_dt") >= year).withColumn("sls_quantity", F.lit(1_000))
    changed = demand_by_month(sales.where((F.year("sls_order_dt") < year) | F.col("sls_order_dt").isNull())
                              .unionByName(later), year)
    assert {(r.product_number, r.month): r.forecast_units for r in changed.collect()} == pytest.approx(
        {key: r.forecast_units for key, r in rows.items()})


def test_seasons_and_levels_are_learned(spark):
    """Made-up products: one sells in December alone, one steadily, one is new, one is only returned."""
    rows = [("xmas", dt.date(y, 12, 5), 120) for y in range(2018, 2025)]
    rows += [("steady", dt.date(y, m, 1), 10) for y in range(2018, 2025) for m in range(1, 13)]
    rows += [("new", dt.date(2024, 11, 1), 6), ("returned", dt.date(2023, 5, 5), -9), ("future", dt.date(2025, 1, 1), 5),
             ("undated", None, 5), (None, dt.date(2024, 1, 1), 5), ("empty", dt.date(2024, 1, 1), None)]
    found = {(r.product_number, r.month.month): r.forecast_units for r in demand_by_month(
        spark.createDataFrame(rows, "sls_prd_key string, sls_order_dt date, sls_quantity int")).collect()}
    assert {p for p, _ in found} == {"xmas", "steady", "new", "returned", "empty"}
    assert found["xmas", 12] == pytest.approx(120) and found["xmas", 6] == pytest.approx(0, abs=1e-6)
    assert all(found["steady", m] == pytest.approx(10) for m in range(1, 13))
    assert 0 < found["new", 3] <= 6 and found["returned", 5] == 0 and found["empty", 1] == 0
