"""The Spark extract parser against a plain Python, line-by-line parser of
the same field rules, on the test tables and on hand-made lines."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from tierhouse.plans import loads

INT_RANGE = {"bigint": (-(2**63), 2**63 - 1), "int": (-(2**31), 2**31 - 1)}


def split_line(line: str) -> list:
    """Fields of a CSV line, scanning left to right: (text, quoted)."""
    fields, cur, quoted, in_q, i = [], [], False, False, 0
    while i < len(line):
        ch = line[i]
        if in_q:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                in_q = False
            else:
                cur.append(ch)
        elif ch == '"':
            in_q, quoted = True, True
        elif ch == ",":
            fields.append(("".join(cur), quoted))
            cur, quoted = [], False
        else:
            cur.append(ch)
        i += 1
    fields.append(("".join(cur), quoted))
    return [None if (text == "" and not q) else text for text, q in fields]


def check(value, dtype: str):
    """(typed value, reason or None) for one field."""
    if value is None:
        return None, None
    if dtype in INT_RANGE:
        if not re.fullmatch(r" *[+-]?[0-9]+ *", value):
            return None, "integer"
        v = int(value.strip(" "))
        lo, hi = INT_RANGE[dtype]
        return (v, None) if lo <= v <= hi else (None, "integer")
    if dtype == "date":
        try:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
                raise ValueError
            return dt.datetime.strptime(value, "%Y-%m-%d").date(), None
        except ValueError:
            return None, "date"
    if dtype == "timestamp_ntz":
        try:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", value):
                raise ValueError
            return dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S"), None
        except ValueError:
            return None, "timestamp"
    if len(value.rstrip(" ")) > 50:
        return None, "too_long"
    return value, None


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def source_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


def _rows(source_dir):
    t = pq.read_table(f"{source_dir}/extract_lines.parquet").to_pylist()
    return [(r["file_name"], r["line_no"], r["line"]) for r in t]


@pytest.mark.parametrize("deliveries", [1, 12])
def test_loaded_rows_of_files_read_in_several_tasks(spark, deliveries):
    # made-up deliveries for this test: locations of different length, headers only for the rest
    names = [f"d{i:02d}" for i in range(deliveries)]
    length = {f"{d}/{loads.SOURCE_FILES['erp_loc_a101']}": 40 + 7 * i for i, d in enumerate(names)}
    lines = [(f"{d}/{file}", 1, "header") for d in names for file in loads.SOURCE_FILES.values()]
    lines += [(file, i + 2, f"CX-{i},Germany") for file, n in length.items() for i in range(n)]
    wh = loads.own_warehouse(spark)
    loads.load_bronze_layer(wh, spark.createDataFrame(lines, "file_name string, line_no bigint, line string").repartition(9))
    report = [(r["file_name"], r["data_lines"], r["loaded_rows"]) for r in loads.bronze_file_report(wh).collect()]
    assert sorted(report) == sorted((f, length.get(f, 0), length.get(f, 0)) for f, n, _ in lines if n == 1)
