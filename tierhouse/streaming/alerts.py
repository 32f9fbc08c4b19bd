"""Alerts for orders with lines not shipped by their due date.

The stream drops lines that came before, for good: it keeps every different
line in its state, so sessions should keep state on disk (RocksDB), as
``build_session`` sets it.  Each micro-batch adds up its new lines per order and
commits these parts once; an order's alert is the sum of its parts.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierhouse.params import PINNED, LoadParams
from tierhouse.plans import silver
from tierhouse.plans.incremental import BatchLedger
from tierhouse.session import warehouse_root
from tierhouse.sources.tables import stream_path
from tierhouse.streaming.sales import read_sales_stream

PARTS_SCHEMA = T.StructType([
    T.StructField("order_number", T.StringType()),
    T.StructField("first_due_date", T.DateType()),
    T.StructField("overdue_lines", T.LongType()),
    T.StructField("order_lines", T.LongType()),
    T.StructField("settled_date", T.DateType()),
    T.StructField("unshipped_lines", T.LongType()),
])
#: Stored micro-batches after which their parts are added up and stored as one.
MERGE_AFTER = 100


def order_parts(lines: DataFrame, as_of: _dt.date) -> DataFrame:
    """Silver sales lines added up per order.  A line is overdue if it was due
    before ``as_of`` and has not shipped by its due date."""
    late = (F.col("sls_due_dt") < F.lit(as_of)) & (
        F.col("sls_ship_dt").isNull() | (F.col("sls_ship_dt") > F.col("sls_due_dt")))
    return lines.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        F.min(F.when(late, F.col("sls_due_dt"))).alias("first_due_date"),
        F.count_if(late).alias("overdue_lines"),
        F.count("*").alias("order_lines"),
        F.max(F.when(late, F.col("sls_ship_dt"))).alias("settled_date"),
        F.count_if(late & F.col("sls_ship_dt").isNull()).alias("unshipped_lines"))


def _added_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy("order_number").agg(
        F.min("first_due_date").alias("first_due_date"), F.sum("overdue_lines").alias("overdue_lines"),
        F.sum("order_lines").alias("order_lines"), F.max("settled_date").alias("settled_date"),
        F.sum("unshipped_lines").alias("unshipped_lines"))


def current_alerts(ledger: BatchLedger) -> DataFrame:
    """One row per order with overdue lines.  ``settled_date`` is the day the
    last of them shipped, NULL while one has not."""
    folders = ledger.folders()
    if len(folders) == 1:  # each stored part has an order once
        orders = ledger.spark.read.schema(PARTS_SCHEMA).parquet(*folders)
    else:
        orders = _added_up(ledger.read(PARTS_SCHEMA))
    return orders.where("overdue_lines > 0").select(
        "order_number", "first_due_date", "overdue_lines", "order_lines",
        F.when(F.col("unshipped_lines") == 0, F.col("settled_date")).alias("settled_date"))


def start_overdue_alerts(lines: DataFrame, ledger: BatchLedger, checkpoint: str, params: LoadParams,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the alerts in ``ledger`` current from a stream of raw sales lines.
    Lines equal in every column count once; lines without an order number don't."""
    def store(batch: DataFrame, epoch_id: int) -> None:
        batch_id = f"{epoch_id:012d}"
        if batch_id in ledger.applied():
            return
        parts, kind = order_parts(silver.silver_sales(batch, params.loaded_at), params.as_of), "append"
        if len(ledger.folders()) >= MERGE_AFTER:
            parts, kind = _added_up(ledger.read(PARTS_SCHEMA).unionByName(parts)), "replace"
        folder = ledger.new_folder(batch_id)
        parts.write.mode("errorifexists").parquet(folder)
        ledger.commit(batch_id, folder, kind)

    writer = (lines.where("sls_ord_num IS NOT NULL").dropDuplicates().writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(store))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def overdue_order_alerts(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """The alerts after all CRM sales lines have arrived as a stream."""
    run = f"{warehouse_root(spark)}/streams/alerts-{uuid.uuid4().hex[:12]}"
    ledger = BatchLedger(spark, f"{run}/orders")
    lines = read_sales_stream(spark, stream_path(source_dir, "crm_sales_details"))
    start_overdue_alerts(lines, ledger, f"{run}/_checkpoint", params).awaitTermination()
    return current_alerts(ledger)
