"""Data-quality reports: what the raw tables hold and what the cleansing
rules changed.  Each is one or two passes of built-in aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierhouse.functions import rules as R
from tierhouse.operators.joins import SALTS, add_row_salt, hot_keys, left_join, salted_left_join
from tierhouse.params import PINNED, LoadParams
from tierhouse.plans.model import Model
from tierhouse.schemas import BRONZE_TABLES

# Different rows that one task compares when it looks for copies.
ROWS_PER_TASK = 250_000


def _lines() -> Column:
    return F.count(F.lit(1))


def unpivot_counts(row: DataFrame, labels: list[tuple[str, ...]], label_names: list[str],
                   value_name: str) -> DataFrame:
    """Turn a one-row frame of counts (column ``c0``, ``c1``, ...) into one
    row per label tuple (Spark's ``stack``)."""
    n = len(labels)
    parts = []
    for i, lab in enumerate(labels):
        parts.extend([*(f"'{v}'" for v in lab), f"c{i}"])
    expr = f"stack({n}, {', '.join(parts)}) as ({', '.join(label_names)}, {value_name})"
    return row.selectExpr(expr)


def null_profile(table: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs and empty texts (only U+0020 spaces or nothing) per
    column, in one aggregation pass."""
    aggs = [_lines().alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.rtrim(F.col(f.name)) == "").alias(f"e_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"e_{f.name}"))
    one = df.agg(*aggs)
    stacked = ", ".join(f"'{f.name}', n_{f.name}, e_{f.name}" for f in df.schema.fields)
    return one.selectExpr(
        f"'{table}' as table_name", "_rows as rows",
        f"stack({len(df.schema.fields)}, {stacked}) as (column_name, null_values, empty_values)",
    ).select("table_name", "column_name", "rows", "null_values", "empty_values")


def column_null_profile(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Rows and NULL / empty values per column of each raw typed table."""
    m = Model(spark, source_dir, params)
    frames = [null_profile(t, m.bronze(t)) for t in BRONZE_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def date_problems(sales: DataFrame) -> DataFrame:
    cols = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    aggs, labels = [], []
    for c in cols:
        v = F.col(c)
        for reason, cond in (("null", v.isNull()), ("zero", v == 0),
                             ("length", (v != 0) & (F.length(v.cast("string")) != 8))):
            aggs.append(F.count_if(cond).alias(f"c{len(labels)}"))
            labels.append((c, reason))
    counts = unpivot_counts(sales.agg(*aggs), labels, ["column_name", "reason"], "rows")
    return counts.where(F.col("rows") > 0)


def invalid_sales_dates(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Raw sales date values that cannot become dates, per column and reason."""
    return date_problems(Model(spark, source_dir, params).bronze("crm_sales_details"))


def duplicates(df: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies
    (NULL equals NULL).

    Most rows have no copy, so they are dealt out by their content before they
    are counted: a task holds about ``ROWS_PER_TASK``, however large the table.
    Only rows that a sample finds very often are counted where they are read."""
    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*df.columns).agg(_lines().alias("copies")).where(F.col("copies") > 1)

    parts = df.count() // ROWS_PER_TASK + 1
    content = F.xxhash64(*df.columns)
    hot = hot_keys(df.select(content.alias("content")), "content")
    if not hot:
        return counted(df.repartition(parts, *df.columns))
    return counted(df.where(~content.isin(hot)).repartition(parts, *df.columns)).unionByName(
        counted(df.where(content.isin(hot))))


def duplicate_sales_lines(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Raw sales lines that occur more than once with identical values."""
    return duplicates(Model(spark, source_dir, params).bronze("crm_sales_details"))


def end_before_start(products: DataFrame) -> DataFrame:
    return products.where(F.col("prd_end_dt") < F.col("prd_start_dt")).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt",
        F.datediff(F.col("prd_start_dt").cast("date"), F.col("prd_end_dt").cast("date")).alias("days_before"))


def source_end_date_errors(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Raw product versions whose source end date lies before their start."""
    return end_before_start(Model(spark, source_dir, params).bronze("crm_prd_info"))


def unmatched(products: DataFrame, categories: DataFrame) -> DataFrame:
    ids = categories.where(F.col("id").isNotNull()).select(F.col("id").alias("_id")).distinct()
    flagged = left_join(products.where(F.col("cat_id").isNotNull()), ids, "cat_id", "_id")
    return flagged.where(F.col("_id").isNull()).groupBy("cat_id").agg(
        _lines().alias("versions"), F.count_if(F.col("prd_end_dt").isNull()).alias("current_versions"))


def unmatched_categories(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Category ids derived from product keys that the ERP list lacks."""
    m = Model(spark, source_dir, params)
    return unmatched(m.silver("crm_prd_info"), m.silver("erp_px_cat_g1v2"))


def reconciliation(model: Model) -> DataFrame:
    """Bronze versus silver row counts per table, with the drops explained.
    Silver rows are counted from the silver transforms themselves; the two
    single-row counts of a table are combined by a union and a sum."""
    zero = F.lit(0).cast("long")
    frames = []
    for t in BRONZE_TABLES:
        null_keys = F.count_if(F.col("cst_id").isNull()) if t == "crm_cust_info" else zero
        frames.append(model.bronze(t).agg(
            F.lit(t).alias("table_name"), _lines().alias("bronze_rows"),
            zero.alias("silver_rows"), null_keys.alias("null_key_rows")))
        frames.append(model.silver(t).agg(
            F.lit(t).alias("table_name"), zero.alias("bronze_rows"),
            _lines().alias("silver_rows"), zero.alias("null_key_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    summed = out.groupBy("table_name").agg(*[F.sum(c).alias(c) for c in
                                             ("bronze_rows", "silver_rows", "null_key_rows")])
    return summed.select(
        "table_name", "bronze_rows", "silver_rows", "null_key_rows",
        (F.col("bronze_rows") - F.col("silver_rows") - F.col("null_key_rows")).alias("superseded_rows"))


def layer_reconciliation(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Row counts of each raw table against its silver table."""
    return reconciliation(Model(spark, source_dir, params))


def repair_audit(raw: DataFrame) -> DataFrame:
    """How many lines each silver sales rule changed, compared row by row in
    one pass over the raw lines."""
    sales = R.repair_sales_amount("sls_sales", "sls_quantity", "sls_price")
    price = R.repair_price("sls_sales", "sls_quantity", "sls_price")
    checks = [
        ("sales_repaired", ~sales.eqNullSafe(F.col("sls_sales"))),
        ("price_repaired", ~price.eqNullSafe(F.col("sls_price"))),
        ("order_date_nulled", F.col("sls_order_dt").isNotNull() & R.parse_int_date("sls_order_dt").isNull()),
        ("ship_date_nulled", F.col("sls_ship_dt").isNotNull() & R.parse_int_date("sls_ship_dt").isNull()),
        ("due_date_nulled", F.col("sls_due_dt").isNotNull() & R.parse_int_date("sls_due_dt").isNull()),
    ]
    row = raw.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    return unpivot_counts(row, [(name,) for name, _ in checks], ["rule"], "rows")


def sales_repair_audit(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Per cleansing rule, how many sales lines the silver rules changed."""
    return repair_audit(Model(spark, source_dir, params).bronze("crm_sales_details"))


def conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    known = ["Female", "Male"]
    crm = customers.where(F.col("cst_gndr").isin(known)).select("cst_id", "cst_key", "cst_gndr")
    erp = demographics.where(F.col("gen").isin(known)).select(F.col("cid").alias("_cid"), F.col("gen"))
    joined = crm.join(erp, F.col("cst_key") == F.col("_cid"))
    return joined.where(F.col("cst_gndr") != F.col("gen")).select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender"))


def gender_conflicts(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Customers whose CRM and ERP genders are both known and disagree."""
    m = Model(spark, source_dir, params)
    return conflicts(m.silver("crm_cust_info"), m.silver("erp_cust_az12"))


def orphans(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    numbers = products.select(F.col("product_number").alias("_pn")).where(F.col("_pn").isNotNull()).distinct()
    ids = customers.select(F.col("customer_id").alias("_cid")).where(F.col("_cid").isNotNull()).distinct()
    hot_products, hot_customers = hot_keys(sales, "sls_prd_key"), hot_keys(sales, "sls_cust_id")
    salted = add_row_salt(sales, SALTS)
    flagged = salted_left_join(salted, numbers, "sls_prd_key", "_pn", hot=hot_products, hot_build=[],
                               salt_col="_row_salt")
    flagged = salted_left_join(flagged, ids, "sls_cust_id", "_cid", hot=hot_customers, hot_build=[],
                               salt_col="_row_salt")
    out = flagged.select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"),
        F.col("_pn").isNull().alias("missing_product"), F.col("_cid").isNull().alias("missing_customer"))
    return out.where(F.col("missing_product") | F.col("missing_customer"))


def orphan_sales(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Sales lines whose product number or customer id matches no dimension row."""
    m = Model(spark, source_dir, params)
    return orphans(m.silver("crm_sales_details"), m.product_attributes, m.customer_attributes)


def key_fanout(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
               dim_rows: DataFrame) -> DataFrame:
    per_id = dim_rows.groupBy("customer_id").agg(_lines().alias("dim_rows")).where(F.col("dim_rows") > 1)
    demo = demographics.where(F.col("cid").isNotNull()).groupBy(F.col("cid").alias("_dcid")).agg(
        _lines().alias("demographics_rows"))
    loc = locations.where(F.col("cid").isNotNull()).groupBy(F.col("cid").alias("_lcid")).agg(
        _lines().alias("location_rows"))
    keys = customers.select(F.col("cst_id").alias("_id"), "cst_key")
    out = per_id.join(keys, F.col("customer_id") == F.col("_id"))
    out = left_join(out, demo, "cst_key", "_dcid")
    out = left_join(out, loc, "cst_key", "_lcid")
    return out.select("customer_id", "dim_rows",
                      F.coalesce("demographics_rows", F.lit(0).cast("long")).alias("demographics_rows"),
                      F.coalesce("location_rows", F.lit(0).cast("long")).alias("location_rows"))


def customer_key_fanout(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Customers with several dimension rows, and the ERP rows that cause it."""
    m = Model(spark, source_dir, params)
    return key_fanout(m.silver("crm_cust_info"), m.silver("erp_cust_az12"), m.silver("erp_loc_a101"),
                      m.customer_attributes)


def number_fanout(products: DataFrame) -> DataFrame:
    return products.groupBy("product_number").agg(
        _lines().alias("dim_rows"), F.count_distinct("category_id").alias("category_ids")
    ).where(F.col("dim_rows") > 1)


def product_number_fanout(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Product numbers with more than one current product row."""
    return number_fanout(Model(spark, source_dir, params).product_attributes)


def inconsistent(sales: DataFrame) -> DataFrame:
    expected = F.col("sls_quantity").cast("long") * F.col("sls_price").cast("long")
    return sales.where(
        F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull() & F.col("sls_price").isNotNull()
        & (F.col("sls_sales").cast("long") != expected)
    ).select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"),
        F.col("sls_sales").alias("sales_amount"),
        (F.col("sls_sales").cast("long") - expected).alias("difference"))


def inconsistent_fact_amounts(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Cleaned lines whose amount still differs from quantity times price."""
    return inconsistent(Model(spark, source_dir, params).silver("crm_sales_details"))


def without_sales(customers: DataFrame, sales: DataFrame) -> DataFrame:
    ids = customers.select("customer_id", "customer_number").distinct()
    buyers = sales.select(F.col("sls_cust_id").alias("_buyer")).where(F.col("_buyer").isNotNull()).distinct()
    return ids.join(buyers, F.col("customer_id") == F.col("_buyer"), "left_anti")


def customers_without_sales(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Customers of the customer dimension who appear on no sales line."""
    m = Model(spark, source_dir, params)
    return without_sales(m.customer_attributes, m.silver("crm_sales_details"))


def never_sold(products: DataFrame, sales: DataFrame) -> DataFrame:
    sold = sales.select(F.col("sls_prd_key").alias("_sold")).where(F.col("_sold").isNotNull()).distinct()
    return products.join(sold, F.col("product_number") == F.col("_sold"), "left_anti").select(
        "product_id", "product_number", "product_name", "category")


def products_never_sold(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Current products that no sales line refers to."""
    m = Model(spark, source_dir, params)
    return never_sold(m.product_attributes, m.silver("crm_sales_details"))
