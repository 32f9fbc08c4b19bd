"""Alerts of overdue orders don't depend on how the lines arrive."""

from __future__ import annotations

import uuid

import pytest

from tests.compare import assert_same
from tierhouse.plans.reference_sql import reference_sql
from tierhouse.streaming import alerts
from tierhouse.streaming.sales import read_sales_stream


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_the_statement(spark, data_dir, tables):
    source_dir = f"{data_dir}/{tables}"
    assert_same(alerts.overdue_order_alerts(spark, source_dir), reference_sql("overdue_order_alerts"), source_dir)
