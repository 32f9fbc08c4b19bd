"""Table declarations for the three layers, plus schema conformance and the
audit stamp every silver row carries.

Bronze tables keep the source systems' own column names.  Silver tables keep
the bronze names and add ``dwh_create_date``.  Gold outputs use business
names.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Longest text a stored string column may hold (VARCHAR(50) in the source).
MAX_TEXT = 50

BRONZE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_loc_a101",
    "erp_cust_az12",
    "erp_px_cat_g1v2",
)


BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": T.StructType([
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", T.StringType()),
        T.StructField("cst_firstname", T.StringType()),
        T.StructField("cst_lastname", T.StringType()),
        T.StructField("cst_marital_status", T.StringType()),
        T.StructField("cst_gndr", T.StringType()),
        T.StructField("cst_create_date", T.DateType()),
    ]),
    "crm_prd_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.TimestampNTZType()),
        T.StructField("prd_end_dt", T.TimestampNTZType()),
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.IntegerType()),
        T.StructField("sls_ship_dt", T.IntegerType()),
        T.StructField("sls_due_dt", T.IntegerType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
    ]),
    "erp_loc_a101": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("cntry", T.StringType()),
    ]),
    "erp_cust_az12": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("bdate", T.DateType()),
        T.StructField("gen", T.StringType()),
    ]),
    "erp_px_cat_g1v2": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("subcat", T.StringType()),
        T.StructField("maintenance", T.StringType()),
    ]),
}

AUDIT_COLUMN = "dwh_create_date"
_AUDIT_FIELD = T.StructField(AUDIT_COLUMN, T.TimestampNTZType())


def _with_audit(fields: list[T.StructField]) -> T.StructType:
    return T.StructType(fields + [_AUDIT_FIELD])


SILVER_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _with_audit(list(BRONZE_SCHEMAS["crm_cust_info"].fields)),
    "crm_prd_info": _with_audit([
        T.StructField("prd_id", T.LongType()),
        T.StructField("cat_id", T.StringType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.DateType()),
        T.StructField("prd_end_dt", T.DateType()),
    ]),
    "crm_sales_details": _with_audit([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.DateType()),
        T.StructField("sls_ship_dt", T.DateType()),
        T.StructField("sls_due_dt", T.DateType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
    ]),
    "erp_loc_a101": _with_audit(list(BRONZE_SCHEMAS["erp_loc_a101"].fields)),
    "erp_cust_az12": _with_audit(list(BRONZE_SCHEMAS["erp_cust_az12"].fields)),
    "erp_px_cat_g1v2": _with_audit(list(BRONZE_SCHEMAS["erp_px_cat_g1v2"].fields)),
}

GOLD_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": T.StructType([
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_number", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthdate", T.DateType()),
        T.StructField("create_date", T.DateType()),
    ]),
    "dim_products": T.StructType([
        T.StructField("product_key", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_number", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("maintenance", T.StringType()),
        T.StructField("cost", T.IntegerType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("start_date", T.DateType()),
    ]),
    "fact_sales": T.StructType([
        T.StructField("order_number", T.StringType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("shipping_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("sales_amount", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.IntegerType()),
    ]),
}


def checked_text(col: Column, name: str, table: str) -> Column:
    """Fail when a string is longer than ``MAX_TEXT`` characters, unless the
    excess is only U+0020 spaces; such trailing spaces are cut off, as a
    ``VARCHAR(50)`` column stores them."""
    kept = F.rtrim(col)
    return (
        F.when(col.isNull() | (F.length(col) <= MAX_TEXT), col)
        .when(F.length(kept) <= MAX_TEXT, F.substring(col, 1, MAX_TEXT))
        .otherwise(F.raise_error(F.concat(
            F.lit(f"value too long for {table}.{name} (over {MAX_TEXT} characters): "),
            F.substring(col, 1, 60),
        )).cast("string"))
    )


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Fit rows to a target's column list and types (by name, in the target's
    order).  Casts use Spark's ANSI rules, so an overflowing value fails the
    job; text columns are held to ``MAX_TEXT`` characters."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, T.StringType):
            c = checked_text(c, field.name, table)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def audit_stamp(df: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Stamp each row with ``dwh_create_date``: ``loaded_at`` when given, else
    the local time the query starts (one value per query)."""
    # from text, so the wall-clock value does not depend on any time zone
    stamp = (F.lit(loaded_at.isoformat(sep=" ")).cast(T.TimestampNTZType())
             if loaded_at is not None else F.localtimestamp())
    return df.withColumn(AUDIT_COLUMN, stamp)
