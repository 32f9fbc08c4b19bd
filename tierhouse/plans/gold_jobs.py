"""Gold outputs computed from a folder of typed raw tables, one job each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.params import PINNED, LoadParams
from tierhouse.plans.model import Model


def dim_customers(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Customer dimension with surrogate keys."""
    return Model(spark, source_dir, params).dim_customers


def dim_products(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Current-product dimension with surrogate keys."""
    return Model(spark, source_dir, params).dim_products


def fact_sales(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Sales fact at order-line grain with surrogate keys."""
    return Model(spark, source_dir, params).fact_sales
