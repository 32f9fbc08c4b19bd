"""ERP numbers find the CRM numbers that a plain comparison of all pairs finds."""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_same
from tierhouse.plans.customer_matching import erp_customer_matching, match_customers, one_error_apart
from tierhouse.plans.reference_sql import reference_sql


def edits(form: str, letters: str) -> set[str]:
    """Every text one typing error away."""
    cuts = [(form[:i], form[i:]) for i in range(len(form) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}) - {form}


def test_pairs_equal_a_plain_search(spark):
    pick, letters = random.Random(5), "AB1é𝄞"
    own, others = ({"".join(pick.choices(letters, k=pick.randint(0, 6))) for _ in range(300)} for _ in range(2))
    found = one_error_apart(spark.createDataFrame([(f,) for f in own], "form string"),
                            spark.createDataFrame([(f,) for f in others], "other_form string")).collect()
    expected = {(a, b) for a in own for b in others & edits(a, letters)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 100


def test_ties_spellings_and_repeated_rows(spark):
    crm = spark.createDataFrame([(k,) for k in ("CX100", "CX200", "cx-200", "CX305", "CX306", None, "CX100")],
                                "cst_key string")
    cids = ["NASCX100", "nas cx100", "CX010", "CX20O", "CX30", "CX99999", "", None, "CX010"]
    people = spark.createDataFrame([(c,) for c in cids], "cid string")
    places = spark.createDataFrame([("CX-100",), ("cx-100",)], "cid string")
    found = match_customers(crm, people, places).collect()
    assert {tuple(r)[1:] for r in found if r.table_name == "erp_cust_az12"} == {
        ("nas cx100", 0, 1, "CX100"), ("CX010", 1, 1, "CX100"), ("CX20O", 1, 2, None),
        ("CX30", 1, 2, None), ("CX99999", None, 0, None), ("", None, 0, None)}
    assert [tuple(r)[1:] for r in found if r.table_name == "erp_loc_a101"] == [("cx-100", 0, 1, "CX100")]
    assert len(found) == 7
    assert match_customers(crm.limit(0), people.limit(0), places.limit(0)).count() == 0


def test_customer_numbers_are_not_sent_through_the_driver(spark):
    crm = spark.createDataFrame([("CX100",), ("CX200",)], "cst_key string")
    cids = spark.createDataFrame([("CX010",)], "cid string")
    plan = match_customers(crm, cids, cids)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastExchange") <= 1  # the shortened ERP numbers, once counted


def test_many_open_numbers_are_shuffled(spark):
    forms, others = (spark.createDataFrame([(f,) for f in fs], f"{c} string")
                     for c, fs in (("form", ["AB", "XYZ"]), ("other_form", ["BA", "AB", "B", "XZ"])))
    found = one_error_apart(forms, others, max_sent=0)
    assert {tuple(r) for r in found.collect()} == {("AB", "BA"), ("AB", "B"), ("XYZ", "XZ")}
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_the_statement(spark, data_dir, tables):
    source_dir = f"{data_dir}/{tables}"
    assert_same(erp_customer_matching(spark, source_dir), reference_sql("erp_customer_matching"), source_dir)
