"""Silver -> gold: the customer and product dimensions and the sales fact.

Dimensions are enriched by left joins (several ERP rows for one customer, or
several current products for one number, multiply rows, as the source
rules do) and numbered with consecutive surrogate keys in parallel.  The
fact swaps source ids for those keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.rules import resolve_gender
from tierhouse.operators.history import filter_current_version
from tierhouse.operators.joins import (
    SALTS,
    add_hash_salt,
    add_row_salt,
    fits_broadcast,
    hot_keys,
    left_join,
    pin,
    salted_left_join,
    skew_aware_left_join,
)
from tierhouse.operators.numbering import number_rows

CUSTOMER_ATTRIBUTES = ["customer_id", "customer_number", "first_name", "last_name", "country",
                       "marital_status", "gender", "birthdate", "create_date"]
PRODUCT_ATTRIBUTES = ["product_id", "product_number", "product_name", "category_id", "category",
                      "subcategory", "maintenance", "cost", "product_line", "start_date"]
# Largest category list broadcast to every task (checked by a bounded count).
CATEGORY_BROADCAST_ROWS = 1_000_000
# Largest stored dimension broadcast to a stream's micro-batches.
DIM_BROADCAST_ROWS = 5_000_000


def customer_attributes(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers with ERP birth date, fallback gender and country:
    the customer dimension before numbering."""
    demo = demographics.select(F.col("cid").alias("_demo_cid"), F.col("bdate").alias("_bdate"),
                               F.col("gen").alias("_erp_gen"))
    loc = locations.select(F.col("cid").alias("_loc_cid"), F.col("cntry").alias("_cntry"))
    # customer numbers are unique per customer, but one ERP id may hold many
    # rows: hot ERP ids are spread over several tasks (NULL numbers too).
    # Customers arrive shuffled (latest-version dedup), so the salt comes
    # from the customer id, which is unique per row.
    salted = add_hash_salt(customers, ["cst_id"], SALTS)
    joined = skew_aware_left_join(salted, demo, "cst_key", "_demo_cid", hot=[], salt_col="_row_salt")
    joined = skew_aware_left_join(joined, loc, "cst_key", "_loc_cid", hot=[], salt_col="_row_salt")
    joined = joined.drop("_row_salt")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        resolve_gender(F.col("cst_gndr"), F.col("_erp_gen")).alias("gender"),
        F.col("_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def product_attributes(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their ERP category: the product
    dimension before numbering."""
    current = filter_current_version(products, "prd_end_dt")
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("cat").alias("_cat"),
                             F.col("subcat").alias("_subcat"), F.col("maintenance").alias("_maint"))
    # the category list is a fixed-size reference table: broadcast it once
    # a bounded count proves it small
    joined = left_join(current, cats, "cat_id", "_cat_id", broadcast_max_rows=CATEGORY_BROADCAST_ROWS)
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("_cat").alias("category"),
        F.col("_subcat").alias("subcategory"),
        F.col("_maint").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def customer_order(df: DataFrame) -> list:
    """Key order of the customer dimension: customer id, then every other
    column (so numbering is repeatable; the rows of one id may come in any
    order)."""
    return [F.col("customer_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in CUSTOMER_ATTRIBUTES if c != "customer_id"]


def product_order(df: DataFrame) -> list:
    """Key order of the product dimension: start date, product number (NULLs
    last, binary order), then every other column."""
    first = ["start_date", "product_number"]
    return [F.col(c).asc_nulls_last() for c in first] + [
        F.col(c).asc_nulls_last() for c in PRODUCT_ATTRIBUTES if c not in first]


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    attrs = customer_attributes(customers, demographics, locations)
    numbered = number_rows(attrs, customer_order(attrs), "customer_key")
    return numbered.select("customer_key", *CUSTOMER_ATTRIBUTES)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    attrs = product_attributes(products, categories)
    numbered = number_rows(attrs, product_order(attrs), "product_key")
    return numbered.select("product_key", *PRODUCT_ATTRIBUTES)


def enrich_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
                 product_cols: list[str], customer_cols: list[str], pinned: bool = False,
                 product_on: tuple[str, str] = ("sls_prd_key", "product_number"),
                 customer_on: tuple[str, str] = ("sls_cust_id", "customer_id"),
                 tasks: int | None = None) -> DataFrame:
    """Pair each silver sales line with every dimension row of its product
    number and of its customer id (none: one pairing with NULLs).  The
    product is the current version whatever the order date.

    The dimension sides are pinned (unless ``pinned`` says they already
    are), so their size is cheap to check: a small dimension is broadcast
    and the sales lines are not shuffled at all; a larger one is joined by a salted shuffle, hot product
    numbers and customer ids found from a sample of the lines, each line's
    salt fixed once from its scan position, before either lookup.

    ``product_on`` and ``customer_on`` name the columns of the lines and of
    the dimension that pair them.  A salted join runs in at least ``tasks``
    tasks, if given."""
    (line_product, own_product), (line_customer, own_customer) = product_on, customer_on
    prod = products.select(*[F.col(c).alias(f"p_{c}") for c in product_cols])
    cust = customers.select(*[F.col(c).alias(f"c_{c}") for c in customer_cols])
    if not pinned:
        prod, cust = pin(prod), pin(cust)
    small_prod = fits_broadcast(prod)
    small_cust = fits_broadcast(cust)
    joined = sales.withColumn("_row_salt", F.lit(0)) if small_prod and small_cust else add_row_salt(sales, SALTS)
    if small_prod:
        joined = joined.join(F.broadcast(prod), F.col(line_product) == F.col(f"p_{own_product}"), "left")
    else:
        joined = salted_left_join(joined, prod, line_product, f"p_{own_product}",
                                  hot=hot_keys(sales, line_product), salt_col="_row_salt", tasks=tasks)
    if small_cust:
        joined = joined.join(F.broadcast(cust), F.col(line_customer) == F.col(f"c_{own_customer}"), "left")
    else:
        joined = salted_left_join(joined, cust, line_customer, f"c_{own_customer}",
                                  hot=hot_keys(sales, line_customer), salt_col="_row_salt", tasks=tasks)
    return joined.drop("_row_salt")


def dimension_join(sales: DataFrame, dim: DataFrame, probe_key: str, build_key: str) -> DataFrame:
    """One dimension lookup for sales lines: the dimension is pinned, then
    broadcast when a bounded count proves it small, else joined by a salted
    shuffle."""
    dim = pin(dim)
    if fits_broadcast(dim):
        return sales.join(F.broadcast(dim), F.col(probe_key) == F.col(build_key), "left")
    return salted_left_join(sales, dim, probe_key, build_key)


def pair_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines with the attributes (``p_`` prefixed) of every current
    product row of their product number."""
    prod = products.select(*[F.col(c).alias(f"p_{c}") for c in PRODUCT_ATTRIBUTES])
    return dimension_join(sales, prod, "sls_prd_key", "p_product_number")


def pair_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines with the attributes (``c_`` prefixed) of every customer
    dimension row of their customer id."""
    cust = customers.select(*[F.col(c).alias(f"c_{c}") for c in CUSTOMER_ATTRIBUTES])
    return dimension_join(sales, cust, "sls_cust_id", "c_customer_id")


def lookup_keys(sales: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame,
                salted: bool = True, hot_products: list | None = None,
                hot_customers: list | None = None) -> DataFrame:
    """Sales lines with the surrogate keys of every matching dimension row.

    ``salted=False`` is the form for streams, which cannot be sampled or
    numbered by position: a stored dimension is broadcast behind a bounded
    count; past the bound, the hot keys given (sampled by the caller from
    lines already present) are salted by a hash of each line's content and
    source file, which a replayed micro-batch computes again the same way."""
    if salted:
        return enrich_sales(sales, dim_prod, dim_cust, ["product_number", "product_key"],
                            ["customer_id", "customer_key"], pinned=True)
    prod = dim_prod.select(F.col("product_number").alias("p_product_number"),
                           F.col("product_key").alias("p_product_key"))
    cust = dim_cust.select(F.col("customer_id").alias("c_customer_id"),
                           F.col("customer_key").alias("c_customer_key"))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in sales.columns], F.input_file_name()), F.lit(SALTS)).cast("int")
    joined = sales.withColumn("_row_salt", salt)
    for probe_key, build, build_key, hot in (("sls_prd_key", prod, "p_product_number", hot_products),
                                             ("sls_cust_id", cust, "c_customer_id", hot_customers)):
        if fits_broadcast(build, DIM_BROADCAST_ROWS):
            joined = joined.join(F.broadcast(build), F.col(probe_key) == F.col(build_key), "left")
        else:
            joined = salted_left_join(joined, build, probe_key, build_key, hot=hot or [],
                                      salt_col="_row_salt", build_salt="content")
    return joined.drop("_row_salt")


def fact_sales(sales: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame, salted: bool = True,
               hot_products: list | None = None, hot_customers: list | None = None) -> DataFrame:
    """Sales fact at order-line grain with surrogate keys."""
    joined = lookup_keys(sales, dim_prod, dim_cust, salted, hot_products, hot_customers)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("p_product_key").alias("product_key"),
        F.col("c_customer_key").alias("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def sales_base(sales: DataFrame, prod_attrs: DataFrame, cust_attrs: DataFrame,
               attributes: Sequence[str] = (*PRODUCT_ATTRIBUTES, *CUSTOMER_ATTRIBUTES),
               tasks: int | None = None) -> DataFrame:
    """Fact rows with the attributes of their product and customer, without
    surrogate keys: the base of the sales reports.  Equal, row for row, to
    joining ``fact_sales`` back to both dimensions on their keys.

    Only the named ``attributes`` of the dimensions are stored and sent to
    the lines, beside the numbers that pair them.  ``tasks``: as in
    :func:`enrich_sales`."""
    product_cols = [c for c in PRODUCT_ATTRIBUTES if c in attributes]
    customer_cols = [c for c in CUSTOMER_ATTRIBUTES if c in attributes]
    joined = enrich_sales(sales, prod_attrs, cust_attrs,
                          list(dict.fromkeys(["product_number", *product_cols])),
                          list(dict.fromkeys(["customer_id", *customer_cols])), tasks=tasks)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *[F.col(f"p_{c}").alias(c) for c in product_cols],
        *[F.col(f"c_{c}").alias(c) for c in customer_cols],
    )
