"""When customers buy: periods of buying, and active customers over any days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.operators.joins import pin
from tierhouse.params import PINNED, LoadParams
from tierhouse.plans.model import Model

GAP_DAYS = 90
#: 2**14 counters: a standard error of 0.8%.
SKETCH_SIZE = 14
ACTIVE_DAYS = (7, 30, 365)


def buying_periods(sales: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Each customer's runs of order dates at most ``gap_days`` apart.  Lines
    without a customer or order date belong to none.

    The window that cuts the runs sees one row per customer and day, however
    many lines a customer has; the lines find their run by both."""
    known = sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
    orders = pin(known.groupBy("sls_cust_id", "sls_order_dt", "sls_ord_num").agg(
        F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0).cast("long")).alias("amount")))
    by_day = Window.partitionBy("customer").orderBy("day")
    pause = F.datediff("day", F.lag("day").over(by_day))
    days = (orders.select(F.col("sls_cust_id").alias("customer"), F.col("sls_order_dt").alias("day")).distinct()
            .withColumn("pause", pause)
            .withColumn("period_number", 1 + F.count_if(F.col("pause") > gap_days).over(by_day))
            .withColumn("pause", F.when(F.col("pause") > gap_days, F.col("pause"))))
    lines = orders.join(days, (F.col("sls_cust_id") == F.col("customer")) & (F.col("sls_order_dt") == F.col("day")))
    return lines.groupBy(F.col("customer").alias("customer_id"), "period_number").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"),
        F.count_distinct("sls_ord_num").alias("orders"), F.sum("amount").alias("sales_amount"),
        F.max("pause").alias("pause_days"))


def customer_buying_periods(spark: SparkSession, source_dir: str, params: LoadParams = PINNED,
                            gap_days: int = GAP_DAYS) -> DataFrame:
    """Every customer's order history cut into periods at long pauses."""
    return buying_periods(Model(spark, source_dir, params).silver("crm_sales_details"), gap_days)


def daily_customers(sales: DataFrame) -> DataFrame:
    """``day`` and ``customers``, a mergeable summary of who ordered that day.
    New lines change only the rows of their own order dates."""
    return (sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
            .groupBy(F.col("sls_order_dt").alias("day"))
            .agg(F.hll_sketch_agg("sls_cust_id", SKETCH_SIZE).alias("customers")))


def customers_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """The estimated number of different customers from ``first`` to ``last``."""
    return summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0).cast("long")).alias("customers"))


def _either(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def active_customers(summaries: DataFrame, days: tuple[int, ...] = ACTIVE_DAYS) -> DataFrame:
    """For every day from the first to the last: the estimated number of
    different customers in the last ``days`` days, that day included.

    Summaries of 1, 2, 4, ... days are merged from two of half the length.  As
    a customer may count in both, two of these that overlap make up any number
    of days."""
    calendar = summaries.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    blocks = calendar.join(summaries.withColumnRenamed("customers", "last_1"), "day", "left")
    for length in (2**i for i in range(max(days).bit_length() - 1)):
        earlier = blocks.select(F.date_add("day", length).alias("day"), F.col(f"last_{length}").alias("earlier"))
        blocks = pin(blocks.join(earlier, "day", "left").withColumn(
            f"last_{2 * length}", _either(F.col(f"last_{length}"), F.col("earlier"))).drop(
            "earlier", *([] if any(length <= n < 2 * length for n in days) else [f"last_{length}"])))
    found = blocks
    for n in days:
        length = 1 << (n.bit_length() - 1)
        earlier = blocks.select(F.date_add("day", n - length).alias("day"), F.col(f"last_{length}").alias(f"before_{n}"))
        found = found.join(earlier, "day", "left")
    return found.select("day", *[F.coalesce(F.hll_sketch_estimate(
        _either(F.col(f"last_{1 << (n.bit_length() - 1)}"), F.col(f"before_{n}"))), F.lit(0).cast("long"))
        .alias(f"customers_{n}d") for n in days])


def active_customers_by_day(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Estimated customers of the last 7, 30 and 365 days, for every day, from
    stored summaries of each day."""
    return active_customers(pin(daily_customers(Model(spark, source_dir, params).silver("crm_sales_details"))))
