"""Bronze -> silver cleansing, one transform per table.

Each transform reads only its own bronze table, is a single ``select`` (so
sibling expressions see raw values, never each other's output), conforms to
the silver schema and stamps ``dwh_create_date``.  Only the customer table
changes the row count.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions import rules as R
from tierhouse.operators.history import dedup_latest, filter_null_keys, version_end_date
from tierhouse.params import PINNED, LoadParams
from tierhouse.schemas import SILVER_SCHEMAS, audit_stamp, conform


def _finish(df: DataFrame, table: str, loaded_at: _dt.datetime | None) -> DataFrame:
    return conform(audit_stamp(df, loaded_at), SILVER_SCHEMAS[table], table)


def silver_customers(bronze: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """One row per customer id: the latest record (a NULL date wins), with
    trimmed names and decoded marital status and gender."""
    latest = dedup_latest(filter_null_keys(bronze, "cst_id"), ["cst_id"], "cst_create_date")
    cleaned = latest.select(
        "cst_id",
        "cst_key",
        R.trim_names("cst_firstname").alias("cst_firstname"),
        R.trim_names("cst_lastname").alias("cst_lastname"),
        R.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        R.decode_gender_crm("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
    )
    return _finish(cleaned, "crm_cust_info", loaded_at)


def silver_products(bronze: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Product history with split keys, default costs, decoded lines, dates,
    and end dates derived from the next version of the raw key."""
    ended = version_end_date(bronze, ["prd_key"], "prd_start_dt", "_next_end",
                             tiebreak=[F.col("prd_id").asc_nulls_last(), F.col("prd_nm").asc_nulls_last(),
                                       F.col("prd_cost").asc_nulls_last(), F.col("prd_line").asc_nulls_last(),
                                       F.col("prd_end_dt").asc_nulls_last()])
    cleaned = ended.select(
        "prd_id",
        R.extract_category_id("prd_key").alias("cat_id"),
        R.extract_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        R.default_cost("prd_cost").alias("prd_cost"),
        R.decode_product_line("prd_line").alias("prd_line"),
        R.timestamp_to_date("prd_start_dt").alias("prd_start_dt"),
        F.col("_next_end").alias("prd_end_dt"),
    )
    return _finish(cleaned, "crm_prd_info", loaded_at)


def silver_sales(bronze: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Order lines with real dates and repaired amounts and prices; no
    shuffle, one row per input row."""
    cleaned = bronze.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        R.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        R.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        R.parse_int_date("sls_due_dt").alias("sls_due_dt"),
        R.repair_sales_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        R.repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )
    return _finish(cleaned, "crm_sales_details", loaded_at)


def silver_demographics(bronze: DataFrame, as_of: _dt.date | None = None,
                        loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Joinable customer numbers, no future birth dates, standard genders."""
    cleaned = bronze.select(
        R.strip_id_prefix("cid").alias("cid"),
        R.null_future_dates("bdate", as_of).alias("bdate"),
        R.decode_gender_erp("gen").alias("gen"),
    )
    return _finish(cleaned, "erp_cust_az12", loaded_at)


def silver_locations(bronze: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Joinable customer numbers and standard country names."""
    cleaned = bronze.select(
        R.remove_id_hyphens("cid").alias("cid"),
        R.normalize_country("cntry").alias("cntry"),
    )
    return _finish(cleaned, "erp_loc_a101", loaded_at)


def silver_categories(bronze: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """The category list, unchanged."""
    return _finish(bronze.select("id", "cat", "subcat", "maintenance"), "erp_px_cat_g1v2", loaded_at)


def transform(table: str, bronze: DataFrame, params: LoadParams = PINNED) -> DataFrame:
    """The silver transform of one bronze table."""
    if table == "crm_cust_info":
        return silver_customers(bronze, params.loaded_at)
    if table == "crm_prd_info":
        return silver_products(bronze, params.loaded_at)
    if table == "crm_sales_details":
        return silver_sales(bronze, params.loaded_at)
    if table == "erp_cust_az12":
        return silver_demographics(bronze, params.as_of, params.loaded_at)
    if table == "erp_loc_a101":
        return silver_locations(bronze, params.loaded_at)
    if table == "erp_px_cat_g1v2":
        return silver_categories(bronze, params.loaded_at)
    raise KeyError(f"no silver transform for {table}")
