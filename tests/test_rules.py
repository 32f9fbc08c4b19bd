"""Column rules on hand-worked values."""

from __future__ import annotations

import datetime as dt

from tierhouse.functions import rules as R

# sales, quantity, price -> repaired sales, repaired price
MONEY = [
    (20, 2, 10, 20, 10), (None, 2, 10, 20, 10), (0, 2, 10, 20, 10), (-20, 2, 10, 20, 10),
    (25, 2, 10, 20, 10), (20, 2, -10, 20, 10), (7, 2, None, 7, 3), (-7, 2, None, None, -3),
    (50, 2, 0, 0, 25), (None, 2, -10, 20, None), (-20, 2, -10, 20, -10), (30, 2, -10, 20, 15),
    (20, 0, None, 20, None), (20, 0, 10, 0, 10), (20, None, 10, 20, 10), (None, 2, None, None, None),
    (20, -2, 10, -20, 10),
]


def values(spark, rule, given: list, kind: str = "string") -> list:
    df = spark.createDataFrame([(i, v) for i, v in enumerate(given)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(rule("v")).collect()]


def test_money_repair(spark):
    df = spark.createDataFrame([(i, *m[:3]) for i, m in enumerate(MONEY)], "i int, s int, q int, p int")
    got = df.orderBy("i").select(R.repair_sales_amount("s", "q", "p"), R.repair_price("s", "q", "p"))
    assert [tuple(r) for r in got.collect()] == [m[3:] for m in MONEY]


def test_codes_and_names(spark):
    assert values(spark, R.decode_marital_status, [" s", "M", "Single", None]) == [
        "Single", "Married", "n/a", "n/a"]
    assert values(spark, R.decode_gender_crm, ["Female", "f "]) == ["n/a", "Female"]
    assert values(spark, R.decode_gender_erp, ["Female", "MALE ", "U", None]) == ["Female", "Male", "n/a", "n/a"]
    assert values(spark, R.normalize_country, [" DE ", "de", "USA", " ", None]) == [
        "Germany", "de", "United States", "n/a", "n/a"]


def test_keys(spark):
    assert values(spark, R.extract_category_id, ["AA-BB-X-1", "AA-B"]) == ["AA_BB", "AA_B"]
    assert values(spark, R.extract_product_number, ["AA-BB-X-1", "AA-B"]) == ["X-1", ""]
    assert values(spark, R.strip_id_prefix, ["NASCU1", "NASNAS1", "nasCU1"]) == ["CU1", "NAS1", "nasCU1"]
    assert values(spark, R.remove_id_hyphens, ["C-U-1"]) == ["CU1"]


def test_dates(spark):
    assert values(spark, R.parse_int_date, [20240229, 0, None, 5489, 202401011, -20240101], "int") == [
        dt.date(2024, 2, 29), None, None, None, None, None]
    day = dt.date(2025, 1, 1)
    given = [day, dt.date(2025, 1, 2), dt.date(1900, 1, 1)]
    assert values(spark, lambda c: R.null_future_dates(c, day), given, "date") == [day, None, given[2]]


def test_resolved_gender(spark):
    rows = [("Male", "Female"), ("n/a", "Female"), ("n/a", None)]
    got = spark.createDataFrame(rows, "c string, e string").select(R.resolve_gender("c", "e")).collect()
    assert [r[0] for r in got] == ["Male", "Female", "n/a"]
