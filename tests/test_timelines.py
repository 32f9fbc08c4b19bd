"""Backlog, margins and customer history against plain SQL and hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from tierhouse.plans import timelines


def day(number: int) -> dt.date:
    return dt.date(2024, 1, number)


def test_backlog_of_few_lines(spark):
    lines = [(day(1), day(4), day(2)), (day(1), day(1), None), (day(3), day(4), None),
             (day(5), day(3), day(9)), (None, day(9), day(9))]
    sales = spark.createDataFrame(lines, "sls_order_dt date, sls_ship_dt date, sls_due_dt date")
    rows = [tuple(r) for r in timelines.backlog_by_day(sales).orderBy("day").collect()]
    assert rows == [(day(1), 2, 1, 1, 0), (day(2), 0, 0, 1, 0), (day(3), 1, 0, 2, 1), (day(4), 0, 2, 0, 0)]
    assert timelines.backlog_by_day(sales.limit(0)).collect() == []


def test_cost_on_the_order_date(spark):
    sales = spark.createDataFrame(
        [("A", day(1), 50, 2), ("A", day(2), 50, 2), ("A", day(9), 50, 1), ("A", None, 9, 1),
         (None, day(2), 7, 1), ("A", day(9), None, 1)],
        "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    products = spark.createDataFrame(
        [("A", day(2), 10), ("A", day(5), 20), ("A", day(5), 30), (None, day(1), 1), ("A", None, 99)],
        "prd_key string, prd_start_dt date, prd_cost int")
    assert {tuple(r) for r in timelines.margin_by_year(sales, products).collect()} == {
        ("A", 2024, 4, 2, 100, 50, 50), ("A", None, 1, 0, None, None, None),
        (None, 2024, 1, 0, None, None, None)}
