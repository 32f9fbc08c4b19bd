"""One job per warehouse operator, applying it to the table it serves, so
each operator can be run and checked on its own.  All read the typed raw
tables under ``source_dir`` and use the pinned run parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions import rules as R
from tierhouse.operators.history import dedup_latest, filter_current_version, filter_null_keys, version_end_date
from tierhouse.operators.joins import add_hash_salt, left_join, skew_aware_left_join
from tierhouse.operators.projection import project_rename
from tierhouse.params import PINNED, LoadParams
from tierhouse.plans import gold
from tierhouse.plans.loads import GOLD_TABLES, load_silver_layer, own_warehouse, publish_gold_layer
from tierhouse.plans.model import Model
from tierhouse.schemas import BRONZE_SCHEMAS, BRONZE_TABLES, SILVER_SCHEMAS, audit_stamp, conform
from tierhouse.warehouse import Warehouse


def _m(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> Model:
    return Model(spark, source_dir, params)


# ----------------------------------------------------------- tables, loads


def schema_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines turned to text, then conformed back to the typed bronze
    schema: the typed rows survive the round trip."""
    raw = _m(spark, source_dir).bronze("crm_sales_details")
    as_text = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    return conform(as_text, BRONZE_SCHEMAS["crm_sales_details"], "crm_sales_details")


def audit_timestamp(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """The category rows stamped with the run's ``loaded_at``."""
    return audit_stamp(_m(spark, source_dir, params).bronze("erp_px_cat_g1v2"), params.loaded_at)


def full_refresh(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Load the raw locations into a stored table, then load the cleaned
    locations into it: only the second load's rows remain."""
    m = _m(spark, source_dir, params)
    wh = own_warehouse(spark)
    wh.load_layer("bronze", {"erp_loc_a101": lambda: m.bronze("erp_loc_a101")})
    wh.load_layer("bronze", {"erp_loc_a101": lambda: m.silver("erp_loc_a101").select("cid", "cntry")})
    return wh.read("bronze", "erp_loc_a101")


def view_publish(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Publish the categories as a view, reload the table behind it, and read
    the view: it shows the reloaded rows."""
    m = _m(spark, source_dir, params)
    wh = own_warehouse(spark)
    wh.load_layer("silver", {"erp_px_cat_g1v2": lambda: m.bronze("erp_px_cat_g1v2")})
    view = wh.view_name("silver", "erp_px_cat_g1v2")
    wh.load_layer("silver", {"erp_px_cat_g1v2": lambda: m.silver("erp_px_cat_g1v2")})
    return spark.table(view)


def single_table_reload(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Load silver without any locations and publish gold, then reload the
    locations alone; rows of each silver table and gold view before and after."""
    m = _m(spark, source_dir, params)
    wh = own_warehouse(spark)
    late = "erp_loc_a101"
    views = [("silver", t) for t in BRONZE_TABLES] + [("gold", t) for t in GOLD_TABLES]

    def rows() -> list[int]:
        return [spark.table(wh.view_name(*view)).count() for view in views]

    load_silver_layer(wh, lambda t: m.bronze(t).limit(0) if t == late else m.bronze(t), params)
    publish_gold_layer(wh)
    before = rows()
    load_silver_layer(wh, m.bronze, params, tables=[late])
    return spark.createDataFrame([(*view, b, a) for view, b, a in zip(views, before, rows(), strict=True)],
                                 "layer string, table_name string, rows_before bigint, rows_after bigint")


def recreate_typed_tables(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Load the bronze and silver tables, then create all of them anew: empty,
    with their declared columns."""
    m = _m(spark, source_dir, params)
    wh = own_warehouse(spark)
    wh.load_layer("bronze", {t: (lambda t=t: m.bronze(t)) for t in BRONZE_TABLES}, parallel=3)
    load_silver_layer(wh, lambda t: wh.read("bronze", t), params)
    found = []
    for layer, schemas in (("bronze", BRONZE_SCHEMAS), ("silver", SILVER_SCHEMAS)):
        before = {t: spark.table(wh.view_name(layer, t)).count() for t in schemas}
        wh.recreate_tables(layer, schemas)
        for table, count in before.items():
            new = spark.table(wh.view_name(layer, table))
            found.append((layer, table, new.columns, [kind for _, kind in new.dtypes], count, new.count()))
    return spark.createDataFrame(found, "layer string, table_name string, column_names array<string>, "
                                 "column_types array<string>, rows_before bigint, rows_after bigint")


def load_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the six typed tables as a bronze run; rows of each table as
    counted during its write."""
    m = _m(spark, source_dir)
    loads = Warehouse(spark).load_layer("bronze", {t: (lambda t=t: m.bronze(t)) for t in BRONZE_TABLES},
                                        parallel=3)
    return spark.createDataFrame([(t.table, t.row_count) for t in loads], "table_name string, row_count bigint")


# ------------------------------------------------ projections and filters


def project_rename_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer columns renamed to business names."""
    return project_rename(_m(spark, source_dir).bronze("crm_cust_info"), {
        "cst_id": "customer_id", "cst_key": "customer_number", "cst_firstname": "first_name",
        "cst_lastname": "last_name", "cst_marital_status": "marital_status", "cst_gndr": "gender",
        "cst_create_date": "create_date"})


def filter_null_keys_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers with a customer id."""
    return filter_null_keys(_m(spark, source_dir).bronze("crm_cust_info"), "cst_id")


def filter_current_products(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Silver product versions that are current (no end date)."""
    return filter_current_version(_m(spark, source_dir, params).silver("crm_prd_info"), "prd_end_dt")


# ------------------------------------------------------------------ joins


def _with_erp_rows(customers: DataFrame, erp: DataFrame) -> DataFrame:
    """Customers with every row of ``erp`` that has their number as ``cid``.
    An ERP id with very many rows is spread over several tasks."""
    salted = add_hash_salt(customers, ["cst_id"])
    return skew_aware_left_join(salted, erp, "cst_key", "cid", hot=[],
                                salt_col="_row_salt").drop("cid", "_row_salt")


def join_customer_demographics(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Silver customers with the birth date and gender of every matching
    ERP demographics row (none: NULLs)."""
    m = _m(spark, source_dir, params)
    demo = m.silver("erp_cust_az12").select(F.col("cid"), "bdate", "gen")
    return _with_erp_rows(m.silver("crm_cust_info").select("cst_id", "cst_key"), demo)


def join_customer_location(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Silver customers with the country of every matching ERP location row."""
    m = _m(spark, source_dir, params)
    loc = m.silver("erp_loc_a101").select("cid", "cntry")
    return _with_erp_rows(m.silver("crm_cust_info").select("cst_id", "cst_key"), loc)


def join_product_category(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Silver product versions with their ERP category."""
    m = _m(spark, source_dir, params)
    cats = m.silver("erp_px_cat_g1v2").select("id", "cat", "subcat", "maintenance")
    return left_join(m.silver("crm_prd_info").select("prd_id", "cat_id"), cats, "cat_id", "id",
                     broadcast_max_rows=gold.CATEGORY_BROADCAST_ROWS).drop("id")


def lookup_product_key(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Sales lines with the product key of every current product row of
    their product number."""
    m = _m(spark, source_dir, params)
    joined = gold.lookup_keys(m.silver("crm_sales_details"), m.dim_products, m.dim_customers)
    return joined.select("sls_ord_num", "sls_prd_key", F.col("p_product_key").alias("product_key"))


def lookup_customer_key(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Sales lines with the customer key of every customer dimension row of
    their customer id (and one row per product match, as in the fact)."""
    m = _m(spark, source_dir, params)
    joined = gold.lookup_keys(m.silver("crm_sales_details"), m.dim_products, m.dim_customers)
    return joined.select("sls_ord_num", "sls_cust_id", F.col("c_customer_key").alias("customer_key"))


# ---------------------------------------------------------------- windows


def dedup_latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest raw record per customer id (a NULL date counts as latest)."""
    raw = filter_null_keys(_m(spark, source_dir).bronze("crm_cust_info"), "cst_id")
    return dedup_latest(raw, ["cst_id"], "cst_create_date")


def version_end_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product versions with the end date derived from the next version."""
    raw = _m(spark, source_dir).bronze("crm_prd_info")
    tiebreak = [F.col(c).asc_nulls_last() for c in ("prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")]
    ended = version_end_date(raw, ["prd_key"], "prd_start_dt", "version_end", tiebreak=tiebreak)
    return ended.select("prd_id", "prd_key", "prd_start_dt", "version_end")


def surrogate_key_customer(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Customer keys 1..N in customer id order."""
    return _m(spark, source_dir, params).dim_customers.select("customer_key", "customer_id")


def surrogate_key_product(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Product keys 1..N in (start date, product number) order."""
    return _m(spark, source_dir, params).dim_products.select("product_key", "start_date", "product_number")


# ----------------------------------------------------------- column rules


def _rule(spark, source_dir, table, *cols):
    return _m(spark, source_dir).bronze(table).select(*cols)


def trim_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw first names and last names with and without outer spaces."""
    return _rule(spark, source_dir, "crm_cust_info", "cst_firstname", "cst_lastname",
                 R.trim_names("cst_firstname").alias("first_name"), R.trim_names("cst_lastname").alias("last_name"))


def decode_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "crm_cust_info", "cst_marital_status",
                 R.decode_marital_status("cst_marital_status").alias("marital_status"))


def decode_gender_crm(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "crm_cust_info", "cst_gndr", R.decode_gender_crm("cst_gndr").alias("gender"))


def decode_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "crm_prd_info", "prd_line",
                 R.decode_product_line("prd_line").alias("product_line"))


def decode_gender_erp(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "erp_cust_az12", "gen", R.decode_gender_erp("gen").alias("gender"))


def normalize_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "erp_loc_a101", "cntry", R.normalize_country("cntry").alias("country"))


def extract_category_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "crm_prd_info", "prd_key", R.extract_category_id("prd_key").alias("cat_id"))


def extract_product_number(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "crm_prd_info", "prd_key",
                 R.extract_product_number("prd_key").alias("product_number"))


def strip_id_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "erp_cust_az12", "cid", R.strip_id_prefix("cid").alias("customer_number"))


def remove_id_hyphens(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "erp_loc_a101", "cid", R.remove_id_hyphens("cid").alias("customer_number"))


def default_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "crm_prd_info", "prd_cost", R.default_cost("prd_cost").alias("cost"))


def parse_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "crm_sales_details", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                 R.parse_int_date("sls_order_dt").alias("order_date"),
                 R.parse_int_date("sls_ship_dt").alias("shipping_date"),
                 R.parse_int_date("sls_due_dt").alias("due_date"))


def null_future_dates(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    return _rule(spark, source_dir, "erp_cust_az12", "bdate",
                 R.null_future_dates("bdate", params.as_of).alias("birthdate"))


def timestamp_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "crm_prd_info", "prd_start_dt",
                 R.timestamp_to_date("prd_start_dt").alias("start_date"))


def repair_sales_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "crm_sales_details", "sls_sales", "sls_quantity", "sls_price",
                 R.repair_sales_amount("sls_sales", "sls_quantity", "sls_price").alias("sales_amount"))


def repair_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "crm_sales_details", "sls_sales", "sls_quantity", "sls_price",
                 R.repair_price("sls_sales", "sls_quantity", "sls_price").alias("price"))


def resolve_gender(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """CRM gender, ERP gender and the resolved gender of each customer
    dimension pairing."""
    m = _m(spark, source_dir, params)
    demo = m.silver("erp_cust_az12").select(F.col("cid"), F.col("gen"))
    paired = _with_erp_rows(m.silver("crm_cust_info").select("cst_id", "cst_key", "cst_gndr"), demo)
    return paired.select("cst_id", "cst_gndr", "gen", R.resolve_gender("cst_gndr", "gen").alias("gender"))
