"""Rows that occur more than once, among many that do not."""

from __future__ import annotations

from tierhouse.plans.quality import duplicates


def test_rare_and_very_frequent_copies(spark):
    rows = spark.range(20_000).selectExpr("if(id % 2 = 0, null, id div 4) as a", "if(id % 2 = 0, 'often', 'x') as b")
    once = spark.createDataFrame([(None, None), (None, None), (None, "x"), (-1, None)], "a long, b string")
    found = {(r.a, r.b): r.copies for r in duplicates(rows.unionByName(once)).collect()}
    assert found == {(None, "often"): 10_000, (None, None): 2} | {(i, "x"): 2 for i in range(5_000)}


def test_rows_are_dealt_out_before_they_are_counted(spark):
    rows = spark.range(10).selectExpr("id", "cast(id as string) as text")
    plan = duplicates(rows)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange"):]
