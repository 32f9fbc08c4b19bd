"""Silver tables computed from a folder of typed raw tables, one job each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.params import PINNED, LoadParams
from tierhouse.plans.model import Model


def silver_customers(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """One clean row per CRM customer id."""
    return Model(spark, source_dir, params).silver("crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Clean CRM product history with derived end dates."""
    return Model(spark, source_dir, params).silver("crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Clean CRM order lines with real dates and repaired amounts."""
    return Model(spark, source_dir, params).silver("crm_sales_details")


def silver_demographics(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Clean ERP demographics."""
    return Model(spark, source_dir, params).silver("erp_cust_az12")


def silver_locations(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Clean ERP locations."""
    return Model(spark, source_dir, params).silver("erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """The ERP category list, stamped with the load time."""
    return Model(spark, source_dir, params).silver("erp_px_cat_g1v2")
