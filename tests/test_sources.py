"""CSV files, table recreation and the all-or-nothing layer publish."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.errors import PySparkException

from tierhouse.schemas import BRONZE_SCHEMAS, SILVER_SCHEMAS
from tierhouse.sources.csv_files import read_csv_extract
from tierhouse.warehouse import LoadError, Warehouse


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_csv_extract_rules(spark, scratch_dir):
    # made-up location extract for this test
    folder = f"{scratch_dir}/csv-{uuid.uuid4().hex[:8]}"
    _write(folder, "LOC_A101.csv", 'CID,CNTRY\r\nCX-1,"Bonn, ""DE"""\r\nCX-2,""\r\nCX-3,\r\n, USA \r\n')
    rows = [tuple(r) for r in read_csv_extract(spark, folder, "erp_loc_a101").collect()]
    assert sorted(rows, key=repr) == sorted(
        [("CX-1", 'Bonn, "DE"'), ("CX-2", ""), ("CX-3", None), (None, " USA ")], key=repr)


def test_csv_extract_fails_on_bad_value(spark, scratch_dir):
    # made-up demographics extract with an impossible date
    folder = f"{scratch_dir}/csv-{uuid.uuid4().hex[:8]}"
    _write(folder, "CUST_AZ12.csv", "CID,BDATE,GEN\nNAS1,2023-02-31,F\n")
    with pytest.raises(PySparkException):
        read_csv_extract(spark, folder, "erp_cust_az12").collect()


def test_csv_extract_types(spark, scratch_dir):
    # made-up sales extract: padded integers are accepted
    folder = f"{scratch_dir}/csv-{uuid.uuid4().hex[:8]}"
    _write(folder, "sales_details.csv", "h\nSO1,P1, 7 ,20240101,20240102,20240103,10,2,5\n")
    assert [tuple(r) for r in read_csv_extract(spark, folder, "crm_sales_details").collect()] == [
        ("SO1", "P1", 7, 20240101, 20240102, 20240103, 10, 2, 5)]


def test_recreate_then_failed_load_keeps_tables(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}", namespaces={"silver": "silver_t"})
    wh.recreate_tables("silver", {"crm_cust_info": SILVER_SCHEMAS["crm_cust_info"]})
    assert wh.read("silver", "crm_cust_info").count() == 0
    assert spark.table("silver_t.crm_cust_info").schema.fieldNames() == SILVER_SCHEMAS["crm_cust_info"].fieldNames()
    good = spark.createDataFrame([(1, "k", "a", "b", "Single", "Male", dt.date(2020, 1, 1), None)],
                                 SILVER_SCHEMAS["crm_cust_info"])
    wh.load_layer("silver", {"crm_cust_info": lambda: good})

    def bad():
        return spark.createDataFrame([(1,)], "v int").selectExpr("raise_error('boom') as v")

    with pytest.raises(LoadError) as err:
        wh.load_layer("silver", {"crm_cust_info": lambda: good, "erp_loc_a101": bad})
    assert err.value.table == "erp_loc_a101"
    assert wh.read("silver", "crm_cust_info").count() == 1
    # a new warehouse object (as after a restart) finds the same tables
    again = Warehouse(spark, wh.root, namespaces={"silver": "silver_t"})
    again.attach()
    assert spark.table("silver_t.crm_cust_info").count() == 1
    assert BRONZE_SCHEMAS["erp_loc_a101"].fieldNames() == ["cid", "cntry"]


def _extract_folder(scratch_dir, sales_line="SO1,P1,7,20240101,20240102,20240103,10,2,5"):
    # made-up extract files of the six tables, for this test
    folder = f"{scratch_dir}/files-{uuid.uuid4().hex[:8]}"
    _write(f"{folder}/source_crm", "cust_info.csv", "h\n7,CX1, Ann ,Lee,S,F,2020-01-01\n")
    _write(f"{folder}/source_crm", "prd_info.csv", "h\r\n1,AB-CD-P1,Bike,10,R ,2020-01-01 00:00:00,\r\n")
    _write(f"{folder}/source_crm", "sales_details.csv", f"h\n{sales_line}\n")
    _write(f"{folder}/source_erp", "LOC_A101.csv", "CID,CNTRY\r\nCX-1,DE\r\n")
    _write(f"{folder}/source_erp", "CUST_AZ12.csv", "CID,BDATE,GEN\r\nNASCX1,1980-05-05,F\r\n")
    _write(f"{folder}/source_erp", "PX_CAT_G1V2.csv", "ID,CAT,SUBCAT,MAINTENANCE\r\nAB_CD,Bikes,Road,Yes")
    return folder


def test_bronze_from_files_all_or_nothing(spark, scratch_dir):
    from tierhouse.plans import loads
    wh = Warehouse(spark, f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}",
                   namespaces={"bronze": f"bf_{uuid.uuid4().hex[:6]}"})
    counts = {t.table: t.row_count for t in loads.load_bronze_files(wh, _extract_folder(scratch_dir))}
    assert counts == {t: 1 for t in BRONZE_SCHEMAS}
    assert [tuple(r) for r in wh.read("bronze", "crm_cust_info").collect()] == [
        (7, "CX1", " Ann ", "Lee", "S", "F", dt.date(2020, 1, 1))]
    bad = _extract_folder(scratch_dir, sales_line="SO1,P1,x,20240101,20240102,20240103,10,2,5")
    with pytest.raises(LoadError) as err:
        loads.load_bronze_files(wh, bad)
    assert err.value.table == "crm_sales_details"
    assert wh.read("bronze", "crm_sales_details").count() == 1
