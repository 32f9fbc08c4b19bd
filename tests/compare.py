"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import functools
import math
from collections import Counter

import duckdb

from tierhouse.plans.model import Model
from tierhouse.schemas import BRONZE_TABLES

TABLES = (*BRONZE_TABLES, "extract_lines")


# Cleaned tables that the statements read; their rules have tests of their own.
CLEANED = {"silver_sales": "crm_sales_details", "silver_demographics": "erp_cust_az12",
           "silver_locations": "erp_loc_a101"}


@functools.cache
def cleaned_tables(spark, source_dir: str) -> dict:
    model = Model(spark, source_dir)
    return {name: model.silver(table).toArrow() for name, table in CLEANED.items()}


def duck_rows(sql: str, source_dir: str, cleaned: dict) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name, table in cleaned.items():
        con.register(name, table)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, sql: str, source_dir: str) -> None:
    cols, expected = duck_rows(sql, source_dir, cleaned_tables(df.sparkSession, source_dir))
    assert df.columns == cols, (df.columns, cols)
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
