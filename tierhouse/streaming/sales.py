"""Sales lines read as a stream.

Progress lives in each query's checkpoint folder, so a restarted query
resumes after the last committed micro-batch: the file sink and the batch
ledgers commit each micro-batch once.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierhouse.params import PINNED, LoadParams
from tierhouse.plans import gold, silver
from tierhouse.plans.incremental import BatchLedger
from tierhouse.plans.model import Model
from tierhouse.schemas import BRONZE_SCHEMAS, GOLD_SCHEMAS
from tierhouse.session import warehouse_root
from tierhouse.sources.tables import stream_path

DAILY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("sales_amount", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("lines", T.LongType()),
])


def read_sales_stream(spark: SparkSession, folder: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw CRM sales lines arriving as Parquet files in ``folder`` (a folder,
    or a :func:`stream_path`)."""
    reader = spark.readStream.schema(BRONZE_SCHEMAS["crm_sales_details"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_fact_stream(lines: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                      sink: str, checkpoint: str, loaded_at: _dt.datetime | None,
                      available_now: bool = True, hot_products: list | None = None,
                      hot_customers: list | None = None) -> StreamingQuery:
    """Clean each arriving line as silver does and append its fact rows
    (keys looked up in the static, stored dimensions) to a Parquet sink.
    ``hot_products`` / ``hot_customers``: keys to salt when a dimension is
    too large to broadcast (see :func:`hot_keys_of_present_lines`)."""
    facts = gold.fact_sales(silver.silver_sales(lines, loaded_at), dim_products, dim_customers, salted=False,
                            hot_products=hot_products, hot_customers=hot_customers)
    writer = facts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def hot_keys_of_present_lines(spark: SparkSession, folder: str) -> tuple[list, list]:
    """Hot product numbers and customer ids in a sample of the sales lines
    already in ``folder`` (read as a batch): the keys a stream salts."""
    from tierhouse.operators.joins import hot_keys
    present = spark.read.schema(BRONZE_SCHEMAS["crm_sales_details"]).parquet(folder)
    return hot_keys(present, "sls_prd_key"), hot_keys(present, "sls_cust_id")


def sales_stream_to_fact(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Stream the CRM sales lines into the sales fact; the fact rows after
    the whole table has arrived."""
    m = Model(spark, source_dir, params)
    run = f"{warehouse_root(spark)}/streams/fact-{uuid.uuid4().hex[:12]}"
    # the dimensions are complete before the stream starts: store them once,
    # and every micro-batch joins the stored copies
    dims = {}
    for name, df in (("dim_products", m.dim_products), ("dim_customers", m.dim_customers)):
        df.write.mode("errorifexists").parquet(f"{run}/{name}")
        dims[name] = spark.read.schema(GOLD_SCHEMAS[name]).parquet(f"{run}/{name}")
    arriving = stream_path(source_dir, "crm_sales_details")
    hot_products, hot_customers = hot_keys_of_present_lines(spark, arriving)
    lines = read_sales_stream(spark, arriving)
    query = start_fact_stream(lines, dims["dim_products"], dims["dim_customers"], f"{run}/fact",
                              f"{run}/_checkpoint", params.loaded_at,
                              hot_products=hot_products, hot_customers=hot_customers)
    query.awaitTermination()
    return spark.read.schema(GOLD_SCHEMAS["fact_sales"]).parquet(f"{run}/fact")


def daily_totals(cleaned: DataFrame) -> DataFrame:
    """Running totals per order day.  No watermark: a late line updates its
    own day whenever it comes; the state holds one row per day."""
    return cleaned.where(F.col("sls_order_dt").isNotNull()).groupBy(
        F.col("sls_order_dt").alias("order_date")
    ).agg(
        F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0).cast("long")).alias("sales_amount"),
        F.sum(F.col("sls_quantity").cast("long")).alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def merge_days(ledger: BatchLedger):
    """foreachBatch handler: replace the stored rows of the days in the
    micro-batch (update mode emits each changed day's new totals).  An
    epoch already committed is skipped, so a replay changes nothing."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch_id = f"{epoch_id:012d}"
        if batch_id in ledger.applied():
            return
        current = ledger.read(DAILY_SCHEMA)
        updated = batch.select(*DAILY_SCHEMA.fieldNames())
        kept = current.join(updated.select("order_date"), "order_date", "left_anti")
        folder = ledger.new_folder(batch_id)
        kept.unionByName(updated).write.mode("errorifexists").parquet(folder)
        ledger.commit(batch_id, folder, "replace")
    return handle


def start_daily_revenue(lines: DataFrame, ledger: BatchLedger, checkpoint: str,
                        loaded_at: _dt.datetime | None, available_now: bool = True) -> StreamingQuery:
    totals = daily_totals(silver.silver_sales(lines, loaded_at))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(merge_days(ledger)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streaming_daily_revenue(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Daily sales totals kept current from the CRM sales lines read as a
    stream; the stored totals after the whole table has arrived."""
    run = f"{warehouse_root(spark)}/streams/daily-{uuid.uuid4().hex[:12]}"
    ledger = BatchLedger(spark, f"{run}/daily")
    lines = read_sales_stream(spark, stream_path(source_dir, "crm_sales_details"))
    start_daily_revenue(lines, ledger, f"{run}/_checkpoint", params.loaded_at).awaitTermination()
    return ledger.read(DAILY_SCHEMA)
