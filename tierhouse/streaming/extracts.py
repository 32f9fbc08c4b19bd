"""Extract files watched as a stream and loaded delivery by delivery.

Each micro-batch of arriving lines is parsed and staged (once per epoch).
A delivery is handled when all six of its files have been staged: accepted
when every data line parses, and then appended to the six bronze tables;
rejected otherwise, its failing lines kept in a quarantine table.  Until then
its files are reported as not accepted.  Each
table's ledger records the deliveries it holds, so a restart that handles a
delivery again adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierhouse.plans.incremental import BatchLedger
from tierhouse.schemas import BRONZE_SCHEMAS, BRONZE_TABLES
from tierhouse.session import warehouse_root
from tierhouse.sources import extracts
from tierhouse.sources.tables import stream_path
from tierhouse.warehouse import path_exists

# Hash buckets of staged lines, by delivery.
STAGE_BUCKETS = 64
_BUCKET = "_dbucket"


def _delivery_bucket(delivery):
    return F.pmod(F.xxhash64(delivery), F.lit(STAGE_BUCKETS)).cast("int")


LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("delivery", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("data_lines", T.LongType()),
])
_PARSED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("delivery", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("reason", T.StringType()),
])
REPORT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("data_lines", T.LongType()),
    T.StructField("loaded_rows", T.LongType()),
])
_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("reason", T.StringType()),
])


class ExtractIngest:
    """Staging, bronze tables and report of the streaming extract load,
    under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staged_files = BatchLedger(spark, f"{self.root}/staged_files")
        self.staged_lines = BatchLedger(spark, f"{self.root}/staged_lines")
        self.tables = {t: BatchLedger(spark, f"{self.root}/bronze/{t}") for t in BRONZE_TABLES}
        self.quarantine = BatchLedger(spark, f"{self.root}/quarantine")
        self.report = BatchLedger(spark, f"{self.root}/report")

    def stage(self, batch: DataFrame, epoch_id: int) -> None:
        """Stage one micro-batch of lines (files arrive whole)."""
        bid = f"{epoch_id:012d}"
        if bid not in self.staged_lines.applied():
            folder = self.staged_lines.new_folder(bid)
            # in hash buckets of the delivery, so handling a delivery reads
            # only its bucket's lines, not every line staged so far
            parsed = extracts.parse_lines(batch).withColumn(_BUCKET, _delivery_bucket(F.col("delivery")))
            parsed.write.mode("errorifexists").partitionBy(_BUCKET).parquet(folder)
            self.staged_lines.commit(bid, folder, "append")
        if bid not in self.staged_files.applied():
            folder = self.staged_files.new_folder(bid)
            extracts.file_stats(batch).write.mode("errorifexists").parquet(folder)
            self.staged_files.commit(bid, folder, "append")
        self.handle_complete()

    def handle_complete(self) -> None:
        """Load every delivery whose six files are staged and that the
        report does not hold yet."""
        files = self.staged_files.read(_FILES_SCHEMA).where(F.col("table_name").isNotNull())
        complete = files.groupBy("delivery").agg(F.count_distinct("table_name").alias("n")).where(
            F.col("n") == len(BRONZE_TABLES))
        done = self.report.applied()
        ready = [r["delivery"] for r in complete.collect() if r["delivery"] not in done]
        if not ready:
            return
        lines = self._staged_lines_of(ready)
        status = {r["delivery"]: r["accepted"] for r in extracts.delivery_status(
            lines, files.where(F.col("delivery").isin(ready))).collect()}
        for delivery in ready:
            accepted = status[delivery]
            mine = lines.where(F.col("delivery") == delivery)
            if accepted:
                for table, ledger in self.tables.items():
                    if delivery not in ledger.applied():
                        folder = ledger.new_folder(delivery)
                        extracts.typed_rows(mine, table).write.mode("errorifexists").parquet(folder)
                        ledger.commit(delivery, folder, "append")
            elif delivery not in self.quarantine.applied():
                folder = self.quarantine.new_folder(delivery)
                extracts.quarantine(mine).write.mode("errorifexists").parquet(folder)
                self.quarantine.commit(delivery, folder, "append")
            report = files.where(F.col("delivery") == delivery).select(
                "file_name", "table_name", F.lit(accepted).alias("accepted"), "data_lines",
                (F.col("data_lines") if accepted else F.lit(0).cast("long")).alias("loaded_rows"))
            folder = self.report.new_folder(delivery)
            report.write.mode("errorifexists").parquet(folder)
            self.report.commit(delivery, folder, "append")

    def _staged_lines_of(self, deliveries: list[str]) -> DataFrame:
        """Staged lines of ``deliveries``, read from their buckets only."""
        wanted = self.spark.createDataFrame([(d,) for d in deliveries], "d string")
        buckets = sorted({r["b"] for r in wanted.select(_delivery_bucket(F.col("d")).alias("b")).collect()})
        paths = [f"{folder}/{_BUCKET}={b}" for folder in self.staged_lines.folders() for b in buckets
                 if path_exists(self.spark, f"{folder}/{_BUCKET}={b}")]
        if not paths:
            return self.spark.createDataFrame([], _PARSED_SCHEMA)
        return self.spark.read.schema(_PARSED_SCHEMA).parquet(*paths).where(F.col("delivery").isin(deliveries))

    def read_report(self) -> DataFrame:
        """One row per file that has arrived.  Files of a delivery that still
        lacks others are not accepted (yet)."""
        handled = self.report.read(REPORT_SCHEMA)
        waiting = (self.staged_files.read(_FILES_SCHEMA).where(F.col("table_name").isNotNull())
                   .join(handled.select("file_name"), "file_name", "left_anti"))
        return handled.unionByName(waiting.select(
            "file_name", "table_name", F.lit(False).alias("accepted"), "data_lines",
            F.lit(0).cast("long").alias("loaded_rows")))

    def read_table(self, table: str) -> DataFrame:
        return self.tables[table].read(BRONZE_SCHEMAS[table])


def start_extract_stream(spark: SparkSession, folder: str, ingest: ExtractIngest, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Watch ``folder`` (or a ``stream_path``) for Parquet files of extract lines."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    writer = reader.parquet(folder).writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest.stage)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def extract_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the extract lines into bronze, delivery by delivery; one
    report row per file after all files have arrived."""
    run = f"{warehouse_root(spark)}/streams/extracts-{uuid.uuid4().hex[:12]}"
    ingest = ExtractIngest(spark, run)
    start_extract_stream(spark, stream_path(source_dir, "extract_lines"), ingest,
                         f"{run}/_checkpoint").awaitTermination()
    return ingest.read_report()
