"""The warehouse model over a folder of typed raw tables: bronze, silver and
gold DataFrames built on demand, each at most once per model."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tierhouse.params import PINNED, LoadParams
from tierhouse.plans import gold, silver
from tierhouse.sources.tables import read_typed


class Model:
    """Layers computed from ``<source_dir>/<table>.parquet``.

    Silver and unnumbered gold frames are lazy plans; numbered dimensions are
    pinned by a checkpoint when first used."""

    def __init__(self, spark: SparkSession, source_dir: str, params: LoadParams = PINNED):
        self.spark = spark
        self.source_dir = source_dir
        self.params = params

    def bronze(self, table: str) -> DataFrame:
        return read_typed(self.spark, self.source_dir, table)

    def silver(self, table: str) -> DataFrame:
        return silver.transform(table, self.bronze(table), self.params)

    @cached_property
    def customer_attributes(self) -> DataFrame:
        return gold.customer_attributes(self.silver("crm_cust_info"), self.silver("erp_cust_az12"),
                                        self.silver("erp_loc_a101"))

    @cached_property
    def product_attributes(self) -> DataFrame:
        return gold.product_attributes(self.silver("crm_prd_info"), self.silver("erp_px_cat_g1v2"))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.silver("crm_cust_info"), self.silver("erp_cust_az12"),
                                  self.silver("erp_loc_a101"))

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.silver("crm_prd_info"), self.silver("erp_px_cat_g1v2"))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.silver("crm_sales_details"), self.dim_products, self.dim_customers)

    @cached_property
    def sales_base(self) -> DataFrame:
        return gold.sales_base(self.silver("crm_sales_details"), self.product_attributes,
                               self.customer_attributes)

    def sales_with(self, *attributes: str, tasks: int | None = None) -> DataFrame:
        """``sales_base`` with only these columns of the dimensions, joined in at
        least ``tasks`` tasks where the lines are shuffled."""
        return gold.sales_base(self.silver("crm_sales_details"), self.product_attributes,
                               self.customer_attributes, attributes, tasks)

    @cached_property
    def sales_with_products(self) -> DataFrame:
        """Silver sales lines paired with every current product row of their
        product number (none: one pairing with NULLs): the fact before the
        customer lookup."""
        return gold.pair_products(self.silver("crm_sales_details"), self.product_attributes)

    @cached_property
    def sales_with_customers(self) -> DataFrame:
        """Silver sales lines paired with every customer dimension row of their
        customer id: the fact before the product lookup."""
        return gold.pair_customers(self.silver("crm_sales_details"), self.customer_attributes)


class StoredModel:
    """Layers read from a warehouse's committed runs: the way reports run in
    production, where silver and gold are computed once per load and every
    report reads the stored tables.

    ``sales_base`` joins the stored fact back to the stored dimensions on
    their surrogate keys (unique per dimension row), broadcasting a
    dimension behind a bounded count and salting hot keys otherwise."""

    def __init__(self, warehouse):
        self.wh = warehouse
        self.spark = warehouse.spark

    def silver(self, table: str) -> DataFrame:
        return self.wh.read("silver", table)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self.wh.read("snapshot", "dim_customers")

    @cached_property
    def dim_products(self) -> DataFrame:
        return self.wh.read("snapshot", "dim_products")

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.wh.read("snapshot", "fact_sales")

    @cached_property
    def customer_attributes(self) -> DataFrame:
        return self.dim_customers.drop("customer_key")

    @cached_property
    def product_attributes(self) -> DataFrame:
        return self.dim_products.drop("product_key")

    @cached_property
    def sales_base(self) -> DataFrame:
        from pyspark.sql import functions as F
        joined = gold.enrich_sales(
            self.fact_sales, self.dim_products, self.dim_customers,
            ["product_key", *gold.PRODUCT_ATTRIBUTES], ["customer_key", *gold.CUSTOMER_ATTRIBUTES],
            pinned=True, product_on=("product_key", "product_key"),
            customer_on=("customer_key", "customer_key"))
        return joined.select(
            "order_number", "order_date", "shipping_date", "due_date", "sales_amount", "quantity", "price",
            *[F.col(f"p_{c}").alias(c) for c in gold.PRODUCT_ATTRIBUTES],
            *[F.col(f"c_{c}").alias(c) for c in gold.CUSTOMER_ATTRIBUTES],
        )

    @cached_property
    def sales_with_products(self) -> DataFrame:
        return gold.pair_products(self.silver("crm_sales_details"), self.product_attributes)

    @cached_property
    def sales_with_customers(self) -> DataFrame:
        return gold.pair_customers(self.silver("crm_sales_details"), self.customer_attributes)
