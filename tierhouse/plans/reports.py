"""Sales reports over the star schema.

Each report is a function of DataFrames (the testable core) plus a job of
``(spark, source_dir)`` that builds its inputs from the typed raw tables.
Aggregations use built-in functions, so Spark combines them map-side before
the shuffle and a hot group never reaches one task whole.  Windows run only
over already-aggregated rows (months, years or distinct values per group).

"The base" of a report is every fact row once, with the attributes of its
product and customer dimension rows (NULL when the key is NULL).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.functions import rules as R
from tierhouse.operators.history import previous_value
from tierhouse.operators.joins import left_join, pin
from tierhouse.operators.ranking import strictly_ahead_counts
from tierhouse.params import PINNED, LoadParams
from tierhouse.plans.model import Model

# Sales lines whose orders and customers one task of the sales cube sorts.
CUBE_LINES_PER_TASK = 500_000


def _sum(c: str) -> Column:
    return F.sum(F.col(c).cast("long"))


def _sum0(c: str) -> Column:
    return F.coalesce(_sum(c), F.lit(0).cast("long"))


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month").cast("date")


def _lines() -> Column:
    return F.count(F.lit(1))


# ---------------------------------------------------------------- base reports


def by_year_country_category(base: DataFrame) -> DataFrame:
    """Sales amount, quantity, orders and lines by order year, customer
    country and product category."""
    return base.groupBy(
        F.year("order_date").alias("order_year"), "country", "category"
    ).agg(
        _sum("sales_amount").alias("sales_amount"),
        _sum("quantity").alias("quantity"),
        F.count_distinct("order_number").alias("orders"),
        _lines().alias("lines"),
    )


def sales_by_year_country_category(spark: SparkSession, source_dir: str,
                                   params: LoadParams = PINNED) -> DataFrame:
    """The warehouse's flagship report: sales by order year, customer
    country and product category."""
    return by_year_country_category(Model(spark, source_dir, params).sales_with("country", "category"))


def cube_by_year_country_category(base: DataFrame, tasks: int | None = None) -> DataFrame:
    """The flagship report with every subtotal and the grand total.  A column
    is NULL where it is totalled; its ``..._total`` flag tells such rows from
    groups whose value is NULL.

    Each order and customer counts once at every level, so the first of its
    rows there is marked.  These marks add up like the amounts: lines are summed
    to the finest groups, and only these are few enough to be totalled eight times.

    The marks need three sorts in a row.  ``tasks`` says how many tasks share them
    (default: Spark's choice, by the bytes shuffled, which are far fewer than those sorted)."""
    levels, amounts = ["order_year", "country", "category"], ["sales_amount", "quantity", "lines"]
    nothing = F.lit(None).cast("long")
    rows = base.select(F.year("order_date").alias("order_year"), "country", "category", F.inline(F.array(
        F.struct(F.lit(0).alias("of"), F.col("order_number").alias("id"),
                 F.col("sales_amount").cast("long").alias("sales_amount"),
                 F.col("quantity").cast("long").alias("quantity"), F.lit(1).cast("long").alias("lines")),
        F.struct(F.lit(1).alias("of"), F.col("customer_id").cast("string").alias("id"),
                 nothing.alias("sales_amount"), nothing.alias("quantity"), nothing.alias("lines")))))
    per_id = rows.groupBy("of", "id", *levels).agg(*[F.sum(c).alias(c) for c in amounts])
    per_id = per_id.repartition(tasks, "of", "id") if tasks else per_id.repartition("of", "id")
    per_id = per_id.withColumn("hash", F.xxhash64("of", "id"))  # sorts faster than the texts
    first = _first_at_levels(["hash", "of", "id"], levels)
    marked = per_id.withColumns({f"first_{k}": mark for k, mark in enumerate(first)})
    groups = marked.groupBy("of", *levels).agg(
        *[F.sum(c).alias(c) for c in amounts],
        *[F.count_if(F.col("id").isNotNull() & F.col(f"first_{k}")).alias(f"first_{k}") for k in range(8)])
    names = [f"{c.removeprefix('order_')}_total" for c in levels]
    cube = groups.cube(*levels).agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in zip(levels, names, strict=True)],
        *[F.sum(c).alias(c) for c in amounts], (F.grouping_id() + 1).cast("int").alias("level"),
        *[F.array(*[F.sum(F.when(F.col("of") == of, F.col(f"first_{k}")).otherwise(0)) for k in range(8)]).alias(name)
          for of, name in enumerate(["orders", "customers"])])
    orders, customers = (F.element_at(name, F.col("level")) for name in ("orders", "customers"))
    # without rows, Spark still gives a grand total
    return cube.where(F.col("lines").isNotNull()).select(
        *levels, *names, "sales_amount", "quantity", orders.alias("orders"), "lines", customers.alias("customers"))


def _first_at_levels(ids: list[str], levels: list[str]) -> list[Column]:
    """Whether a row is the first of its ``ids`` with its values of some of the
    three ``levels``, for each choice of them, in the order of ``grouping_id``.
    Rows must differ in ``ids`` and ``levels``.  Equal values are neighbours in
    one of three sort orders."""
    marks = {frozenset(levels): F.lit(True)}
    for i in range(3):
        order = levels[i:] + levels[:i]
        window = Window.partitionBy(*ids).orderBy(*order[:2])
        new = marks[frozenset()] = F.row_number().over(window) == 1
        for n in (1, 2):
            column = F.col(order[n - 1])
            new = marks[frozenset(order[:n])] = new | ~column.eqNullSafe(F.lag(column).over(window))
    return [marks[frozenset(c for c, bit in zip(levels, (4, 2, 1), strict=True) if not k & bit)] for k in range(8)]


def sales_cube(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Sales by order year, country and category, with all subtotals.  The more
    lines there are, the more tasks share them, so that none has to spill."""
    m = Model(spark, source_dir, params)
    tasks = m.silver("crm_sales_details").count() // CUBE_LINES_PER_TASK + 1
    return cube_by_year_country_category(m.sales_with("country", "category", "customer_id", tasks=tasks), tasks)


def monthly(base: DataFrame) -> DataFrame:
    return base.groupBy(_month("order_date").alias("month")).agg(
        _sum("sales_amount").alias("sales_amount"),
        _sum("quantity").alias("quantity"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def monthly_sales(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Monthly sales amount, quantity, orders and buying customers."""
    return monthly(Model(spark, source_dir, params).sales_with("customer_id"))


def by_customer_segment(base: DataFrame) -> DataFrame:
    return base.groupBy("gender", "marital_status").agg(
        _sum("sales_amount").alias("sales_amount"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def sales_by_customer_segment(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Sales amount, orders and customers by customer gender and marital status."""
    return by_customer_segment(Model(spark, source_dir, params).sales_with("customer_id", "gender", "marital_status"))


def age_at(order_date: Column, birthdate: Column) -> Column:
    """Whole years from ``birthdate`` to ``order_date``."""
    before_birthday = (F.month(order_date) < F.month(birthdate)) | (
        (F.month(order_date) == F.month(birthdate)) & (F.dayofmonth(order_date) < F.dayofmonth(birthdate)))
    return F.year(order_date) - F.year(birthdate) - F.when(before_birthday, 1).otherwise(0)


def by_age_decade(base: DataFrame) -> DataFrame:
    age = age_at(F.col("order_date"), F.col("birthdate"))
    decade = F.when(age >= 0, (F.floor(age / 10) * 10).cast("int"))
    return base.groupBy(decade.alias("age_decade")).agg(
        _sum("sales_amount").alias("sales_amount"),
        _lines().alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
    )


def sales_by_age_decade(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Sales amount, lines and customers by the buyer's age in decades at the
    order date."""
    return by_age_decade(Model(spark, source_dir, params).sales_with("customer_id", "birthdate"))


def by_product_line(base: DataFrame) -> DataFrame:
    return base.groupBy("product_line", F.year("order_date").alias("order_year")).agg(
        _sum("sales_amount").alias("sales_amount"),
        _sum("quantity").alias("quantity"),
        _lines().alias("lines"),
    )


def sales_by_product_line(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Sales amount, quantity and lines by product line and order year."""
    return by_product_line(Model(spark, source_dir, params).sales_with("product_line"))


def country_share(base: DataFrame) -> DataFrame:
    """Per country: sales, orders, average order value and share of all
    sales.  The per-country rows are pinned and the grand total is summed
    from them (one small job), so no window gathers rows in one task."""
    per_country = pin(base.groupBy("country").agg(
        _sum0("sales_amount").alias("sales_amount"),
        F.count_distinct("order_number").alias("orders"),
    ))
    total = per_country.agg(F.sum("sales_amount").alias("t")).collect()[0]["t"]
    return per_country.select(
        "country", "sales_amount", "orders",
        F.when(F.col("orders") > 0, F.col("sales_amount") / F.col("orders")).alias("avg_order_value"),
        (F.col("sales_amount") / F.lit(total).cast("double")).alias("share") if total
        else F.lit(None).cast("double").alias("share"),
    )


def revenue_share_by_country(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Each customer country's sales amount, orders, average order value and
    share of all sales."""
    return country_share(Model(spark, source_dir, params).sales_with("country"))


def running_by_month(base: DataFrame) -> DataFrame:
    monthly_cat = base.where(F.col("order_date").isNotNull()).groupBy(
        "category", _month("order_date").alias("month")).agg(_sum0("sales_amount").alias("sales_amount"))
    w = Window.partitionBy("category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly_cat.withColumn("cumulative_sales", F.sum("sales_amount").over(w))


def running_sales_by_month(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Monthly sales per product category with the running total since the
    category's first month."""
    return running_by_month(Model(spark, source_dir, params).sales_with("category"))


def yoy_by_category(base: DataFrame) -> DataFrame:
    yearly = base.where(F.col("order_date").isNotNull()).groupBy(
        "category", F.year("order_date").alias("order_year")).agg(_sum0("sales_amount").alias("sales_amount"))
    w = Window.partitionBy("category").orderBy("order_year")
    prev_year = F.lag("order_year").over(w)
    prev_sales = F.when(prev_year == F.col("order_year") - 1, F.lag("sales_amount").over(w))
    with_prev = yearly.withColumn("previous_sales", prev_sales)
    return with_prev.withColumn(
        "growth",
        F.when(F.col("previous_sales") != 0,
               (F.col("sales_amount") - F.col("previous_sales")) / F.col("previous_sales")))


def yoy_growth_by_category(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Yearly sales per product category with the previous year's amount and
    the growth rate."""
    return yoy_by_category(Model(spark, source_dir, params).sales_with("category"))


def lifetime(sales_with_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per customer dimension row: the fact rows with its key are the lines
    of its customer id, each once per product match."""
    per_id = sales_with_products.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").agg(
        F.count_distinct("sls_ord_num").alias("_orders"),
        _lines().alias("_lines"),
        _sum("sls_sales").alias("_sales"),
        F.min("sls_order_dt").alias("_first"),
        F.max("sls_order_dt").alias("_last"),
    )
    joined = left_join(dim_customers.select("customer_key", "customer_id"), per_id, "customer_id", "sls_cust_id")
    return joined.select(
        "customer_key", "customer_id",
        F.coalesce("_orders", F.lit(0).cast("long")).alias("orders"),
        F.coalesce("_lines", F.lit(0).cast("long")).alias("lines"),
        F.coalesce("_sales", F.lit(0).cast("long")).alias("sales_amount"),
        F.col("_first").alias("first_order_date"),
        F.col("_last").alias("last_order_date"),
    )


def customer_lifetime_sales(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Lifetime orders, lines, sales amount and first and last order date for
    every customer dimension row, including customers without sales."""
    m = Model(spark, source_dir, params)
    return lifetime(m.sales_with_products, m.dim_customers)


def top_products(sales_with_customers: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling product rows per category, ties at ``k`` kept.

    Revenue of a product row is the sum over fact rows of its key: the lines
    of its product number, each once per customer match.  ``rank() <= k`` is
    planned with a group limit before the shuffle, so a category's rows do
    not all travel to one task."""
    revenue = sales_with_customers.where(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key").agg(
        _sum("sls_sales").alias("_rev"))
    joined = left_join(products.select("category", "product_id", "product_number", "product_name"),
                       revenue, "product_number", "sls_prd_key")
    scored = joined.select("category", "product_id", "product_number", "product_name",
                           F.coalesce("_rev", F.lit(0).cast("long")).alias("revenue"))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc())
    return scored.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def top_products_by_revenue(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """The ten best-selling current products by sales amount within each
    category, ties included."""
    m = Model(spark, source_dir, params)
    return top_products(m.sales_with_customers, m.product_attributes)


def products_per_category(dim_products: DataFrame) -> DataFrame:
    return dim_products.groupBy("category").agg(_lines().alias("products"), _sum("cost").alias("total_cost"))


def current_products_per_category(spark: SparkSession, source_dir: str,
                                  params: LoadParams = PINNED) -> DataFrame:
    """Current products per category and their total cost."""
    return products_per_category(Model(spark, source_dir, params).product_attributes)


# ------------------------------------------------------- silver sales reports


def by_order(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        _lines().alias("lines"),
        _sum("sls_quantity").alias("quantity"),
        _sum("sls_sales").alias("sales_amount"),
        F.count_distinct("sls_cust_id").alias("customers"),
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_ship_dt").alias("last_ship_date"),
    )


def order_summary(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """One summary row per order number: lines, units, sales amount,
    customers and dates."""
    return by_order(Model(spark, source_dir, params).silver("crm_sales_details"))


def new_by_month(customers: DataFrame) -> DataFrame:
    return customers.groupBy(_month("cst_create_date").alias("month")).agg(_lines().alias("new_customers"))


def new_customers_by_month(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Customers created per month, from the cleaned CRM customers."""
    return new_by_month(Model(spark, source_dir, params).silver("crm_cust_info"))


def cohorts(sales: DataFrame) -> DataFrame:
    """Retention by first-order month.  Each customer's activity is reduced
    to distinct (customer, month) pairs before anything is joined."""
    active = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()).select(
        "sls_cust_id", _month("sls_order_dt").alias("month")).distinct()
    first = active.groupBy("sls_cust_id").agg(F.min("month").alias("cohort_month"))
    paired = active.join(first, "sls_cust_id")
    months_since = ((F.year("month") - F.year("cohort_month")) * 12
                    + F.month("month") - F.month("cohort_month")).cast("int")
    activity = paired.groupBy("cohort_month", months_since.alias("months_since")).agg(
        _lines().alias("active_customers"))
    sizes = first.groupBy(F.col("cohort_month").alias("_cohort")).agg(_lines().alias("cohort_size"))
    return left_join(activity, sizes, "cohort_month", "_cohort").drop("_cohort")


def customer_cohorts(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """How many of each month's new buyers order again in each later month."""
    return cohorts(Model(spark, source_dir, params).silver("crm_sales_details"))


def repeat_rate(sales: DataFrame) -> DataFrame:
    valid = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_ord_num").isNotNull()
                        & F.col("sls_order_dt").isNotNull())
    per_customer = valid.groupBy(F.year("sls_order_dt").alias("order_year"), "sls_cust_id").agg(
        F.count_distinct("sls_ord_num").alias("_orders"))
    per_year = per_customer.groupBy("order_year").agg(
        _lines().alias("customers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_customers"))
    return per_year.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def repeat_purchase_rate(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Per order year, how many buying customers placed more than one order."""
    return repeat_rate(Model(spark, source_dir, params).silver("crm_sales_details"))


def shipping(sales: DataFrame) -> DataFrame:
    shipped = F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull()
    return sales.groupBy(_month("sls_order_dt").alias("month")).agg(
        _lines().alias("lines"),
        F.count_if(shipped).alias("shipped_lines"),
        F.avg(F.when(shipped, F.datediff("sls_ship_dt", "sls_order_dt"))).alias("avg_ship_days"),
        F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late_lines"),
    )


def shipping_performance(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Per order month: lines, shipped lines, average days to ship and lines
    shipped after their due date."""
    return shipping(Model(spark, source_dir, params).silver("crm_sales_details"))


def late(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("sls_ship_dt") > F.col("sls_due_dt")).select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.datediff("sls_ship_dt", "sls_due_dt").alias("days_late"),
    )


def late_shipments(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Every order line shipped after its due date, with the days late."""
    return late(Model(spark, source_dir, params).silver("crm_sales_details"))


def rfm(sales: DataFrame, as_of: _dt.date) -> DataFrame:
    """Recency, frequency and monetary scores 1..5.

    A score is ``1 + floor(5 * (r - 1) / n)`` where ``r - 1`` counts the
    customers with a strictly worse value: counted per distinct value with a
    distributed prefix sum, never a window over all customers."""
    buyers = sales.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").agg(
        F.max("sls_order_dt").alias("_last"),
        F.count_distinct("sls_ord_num").alias("frequency"),
        F.coalesce(_sum("sls_sales"), F.lit(0).cast("long")).alias("monetary"),
    ).where(F.col("_last").isNotNull())
    measures = pin(buyers.select(
        F.col("sls_cust_id").alias("customer_id"),
        F.datediff(F.lit(as_of), F.col("_last")).alias("recency_days"),
        "frequency", "monetary",
    ))
    n = measures.count()
    scored = measures
    for value, worse_is_larger, score in (("recency_days", True, "r_score"),
                                          ("frequency", False, "f_score"),
                                          ("monetary", False, "m_score")):
        worse = strictly_ahead_counts(measures, value, larger_first=worse_is_larger)
        scored = left_join(scored, worse.withColumnRenamed(value, f"_{value}"), value, f"_{value}")
        scored = scored.withColumn(score, (1 + F.floor(5 * F.col("_ahead") / F.lit(max(n, 1)))).cast("int")) \
            .drop("_ahead", f"_{value}")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def rfm_scores(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 for every buying
    customer, as of the run's ``as_of`` day."""
    return rfm(Model(spark, source_dir, params).silver("crm_sales_details"), params.as_of)


# ------------------------------------------------------------ product history


def cost_history(products: DataFrame) -> DataFrame:
    """Every raw product version with the cost of the version before it
    (versions of a raw key ordered by start, NULL starts last, as the end
    dates of silver products are derived)."""
    costed = products.select(
        "prd_id", "prd_key", "prd_start_dt", "prd_nm", "prd_line", "prd_end_dt",
        F.col("prd_cost").alias("_raw_cost"), R.default_cost("prd_cost").alias("cost"))
    order = [F.col("prd_start_dt").asc_nulls_last(), F.col("prd_id").asc_nulls_last(),
             F.col("prd_nm").asc_nulls_last(), F.col("_raw_cost").asc_nulls_last(),
             F.col("prd_line").asc_nulls_last(), F.col("prd_end_dt").asc_nulls_last()]
    with_prev = previous_value(costed, ["prd_key"], order, "cost", "previous_cost")
    return with_prev.select(
        "prd_id", "prd_key", F.col("prd_start_dt").cast("date").alias("start_date"), "cost",
        "previous_cost", (F.col("cost") - F.col("previous_cost")).alias("cost_change"))


def product_cost_history(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Every product version with the previous version's cost and the change."""
    return cost_history(Model(spark, source_dir, params).bronze("crm_prd_info"))


# ------------------------------------------------------------ approximations


def approx_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per order month, estimated with
    HyperLogLog++ (relative standard deviation ``rsd``): a fixed-size sketch
    per group instead of a shuffle of every (month, customer) pair."""
    return sales.where(F.col("sls_order_dt").isNotNull()).groupBy(_month("sls_order_dt").alias("month")).agg(
        F.approx_count_distinct("sls_cust_id", rsd).alias("customers"))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str,
                                       params: LoadParams = PINNED) -> DataFrame:
    """Estimated distinct buying customers per order month (within 5%)."""
    return approx_customers_by_month(Model(spark, source_dir, params).silver("crm_sales_details"))


def quantiles_by_category(base: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line sales amounts per category
    from a mergeable quantile summary (rank error about ``1/accuracy``)."""
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    agg = base.where(F.col("sales_amount").isNotNull()).groupBy("category").agg(
        F.count("sales_amount").alias("n"), q.alias("_q"))
    return agg.select("category", "n", *[F.col("_q")[i].cast("int").alias(name)
                                        for i, name in enumerate(["p50", "p90", "p99"])])


def sales_amount_quantiles_by_category(spark: SparkSession, source_dir: str,
                                       params: LoadParams = PINNED) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line sales amounts per
    product category."""
    return quantiles_by_category(Model(spark, source_dir, params).sales_with("category"))


def heavy_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Product numbers carrying at least ``share`` of all lines.  Counts are
    combined map-side per product, so the best seller's lines are summed in
    every task before one small row per product crosses the shuffle."""
    total = lines.count()
    counts = lines.where(F.col("sls_prd_key").isNotNull()).groupBy(
        F.col("sls_prd_key").alias("product_number")).agg(_lines().alias("lines"))
    return counts.where(F.col("lines") >= F.lit(share * total))


def approx_top_products(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Product numbers that carry at least 1% of all raw sales lines, with
    their line counts."""
    return heavy_products(Model(spark, source_dir, params).bronze("crm_sales_details"))
