"""The sales cube counts orders and customers anew at every level."""

from __future__ import annotations

import datetime
import itertools
import random

import pytest

from tierhouse.plans import gold, reports
from tierhouse.plans.reports import cube_by_year_country_category

SCHEMA = ("order_date date, country string, category string, order_number string, customer_id long, "
          "sales_amount int, quantity int")


def total(values: list[int | None]) -> int | None:
    known = [v for v in values if v is not None]
    return sum(known) if known else None


@pytest.mark.parametrize("tasks", [None, 5])
def test_equals_a_plain_count_at_each_level(spark, tasks):
    pick = random.Random(3)
    days = [None, datetime.date(2020, 5, 1), datetime.date(2021, 5, 1)]
    lines = [(pick.choice(days), pick.choice([None, "DE", "FR"]), pick.choice([None, "Bikes", "Hats"]),
              pick.choice([None, *"ABCDEFGH"]), pick.choice([None, 1, 2, 3, 4]), pick.choice([None, 5, -7]), 1)
             for _ in range(60)]
    expected = {}
    for kept in itertools.product([True, False], repeat=3):
        for line in lines:
            values = (line[0] and line[0].year, line[1], line[2])
            key = tuple(v if k else None for v, k in zip(values, kept, strict=True)) + tuple(not k for k in kept)
            expected.setdefault(key, []).append(line)
    cube = cube_by_year_country_category(spark.createDataFrame(lines, SCHEMA), tasks)
    assert {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()} == {
        key: (total([x[5] for x in group]), len(group), len({x[3] for x in group} - {None}), len(group),
              len({x[4] for x in group} - {None})) for key, group in expected.items()}


def test_only_finest_groups_are_multiplied_by_the_levels(spark):
    plan = cube_by_year_country_category(spark.createDataFrame([], SCHEMA))._jdf.queryExecution()
    text = plan.optimizedPlan().toString()
    assert text.count("Expand") == 1 and text.index("Expand") < text.index("Window")


def test_tasks_grow_with_the_lines(spark, data_dir, monkeypatch):
    source_dir = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{source_dir}/crm_sales_details.parquet").count()
    few = reports.sales_cube(spark, source_dir).collect()
    monkeypatch.setattr(reports, "CUBE_LINES_PER_TASK", lines // 6)
    monkeypatch.setattr(gold, "fits_broadcast", lambda df: False)  # as with many customers
    many = reports.sales_cube(spark, source_dir)
    plan = many._jdf.queryExecution().optimizedPlan().toString()
    shared = [line for line in plan.splitlines() if "RepartitionByExpression" in line]
    assert len(shared) == 3 and all(line.endswith("], 7") for line in shared), shared  # two joins and the sorts
    assert sorted(map(str, many.collect())) == sorted(map(str, few))
