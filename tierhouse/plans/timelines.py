"""Reports that follow customers, costs and open orders through time.

Rows are reduced to one per key and day before any window runs, so a window
sees at most as many rows per key as there are days, however many sales lines
or customer records the key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.functions import rules as R
from tierhouse.operators.history import filter_null_keys
from tierhouse.params import PINNED, LoadParams
from tierhouse.plans.model import Model


def backlog_by_day(sales: DataFrame) -> DataFrame:
    """Lines ordered, shipped, still open and open past their due date at the
    end of each day.  Each line adds itself on the day it becomes open (or
    overdue) and takes itself off on the day it ships; running sums over the
    calendar give the rest."""
    ordered, shipped = F.col("sls_order_dt"), F.col("sls_ship_dt")
    late_from = F.greatest(ordered, F.date_add("sls_due_dt", 1))
    was_late = F.col("sls_due_dt").isNotNull() & (late_from < shipped)

    def change(day, lines_ordered, lines_shipped, lines_late):
        return F.struct(day.alias("day"), F.lit(lines_ordered).alias("ordered"),
                        F.lit(lines_shipped).alias("shipped"), F.lit(lines_late).alias("late"))

    always = F.array(change(ordered, 1, 0, 0), change(shipped, 0, 1, 0))
    late = F.array(change(late_from, 0, 0, 1), change(shipped, 0, 0, -1))
    changes = sales.where(shipped >= ordered).select(
        F.inline(F.when(was_late, F.concat(always, late)).otherwise(always)))
    by_day = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("ordered", "shipped", "late")])
    calendar = by_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    days = calendar.join(by_day, "day", "left").na.fill(0)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "day", F.col("ordered").alias("ordered_lines"), F.col("shipped").alias("shipped_lines"),
        F.sum(F.col("ordered") - F.col("shipped")).over(so_far).alias("open_lines"),
        F.sum("late").over(so_far).alias("overdue_lines"))


def order_backlog_by_day(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Order lines waiting for shipment at the end of each day, and how many
    of them were overdue."""
    return backlog_by_day(Model(spark, source_dir, params).silver("crm_sales_details"))


def margin_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin per product number and order year, at the unit
    cost valid on each order date: that of the latest version started by then
    (the highest cost if several started that day)."""
    complete = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = sales.groupBy(F.col("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(complete).alias("complete"),
        F.sum(F.when(complete, F.col("sls_sales").cast("long"))).alias("sales"),
        F.sum(F.when(complete, F.col("sls_quantity").cast("long"))).alias("units"))
    costs = products.where("prd_key IS NOT NULL AND prd_start_dt IS NOT NULL").groupBy(
        F.col("prd_key").alias("product_number"), F.col("prd_start_dt").alias("day")).agg(
        F.max("prd_cost").cast("long").alias("new_cost"))
    # a day's new cost comes before its sales; sales without a date come first
    until_now = Window.partitionBy("product_number").orderBy("day", F.col("lines").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    costed = (daily.unionByName(costs, allowMissingColumns=True)
              .withColumn("unit_cost", F.last("new_cost", ignorenulls=True).over(until_now))
              .where(F.col("lines").isNotNull()))
    known = F.col("unit_cost").isNotNull()
    return costed.groupBy("product_number", F.year("day").alias("order_year")).agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(known, F.col("complete")).otherwise(0)).alias("costed_lines"),
        F.sum(F.when(known, F.col("sales"))).alias("sales_amount"),
        F.sum(F.col("units") * F.col("unit_cost")).alias("cost_amount"),
    ).withColumn("margin", F.col("sales_amount") - F.col("cost_amount"))


def product_margin_by_year(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Sales, cost and gross margin per product and order year, using the
    product cost that was valid on each order date."""
    m = Model(spark, source_dir, params)
    return margin_by_year(m.silver("crm_sales_details"), m.silver("crm_prd_info"))


def customer_versions(customers: DataFrame) -> DataFrame:
    """Every different version of each customer with its validity dates.  A
    version ends the day before the customer's next later date; one without a
    date is current and ends no other."""
    versions = filter_null_keys(customers, "cst_id").select(
        "cst_id", "cst_key",
        R.trim_names("cst_firstname").alias("cst_firstname"),
        R.trim_names("cst_lastname").alias("cst_lastname"),
        R.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        R.decode_gender_crm("cst_gndr").alias("cst_gndr"),
        F.col("cst_create_date").alias("valid_from")).distinct()
    dates = filter_null_keys(customers, "cst_id").select(
        F.col("cst_id").alias("_id"), F.col("cst_create_date").alias("_date")).distinct()
    in_order = Window.partitionBy("_id").orderBy(F.col("_date").asc_nulls_last())
    dates = dates.select("_id", "_date", F.date_sub(F.lead("_date").over(in_order), 1).alias("valid_to"),
                         F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"))
    same = (F.col("cst_id") == F.col("_id")) & F.col("valid_from").eqNullSafe(F.col("_date"))
    return versions.join(dates, same).drop("_id", "_date")


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each CRM customer with the dates it was valid."""
    return customer_versions(Model(spark, source_dir).bronze("crm_cust_info"))
