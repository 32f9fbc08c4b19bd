"""Streams over files arriving in pieces end equal to the batch results,
and a restart from the saved progress neither loses nor repeats rows."""

from __future__ import annotations

import uuid
from tierhouse.plans.model import Model
from tierhouse.sources.tables import read_typed
from tierhouse.streaming import extracts as extract_stream
from tierhouse.streaming import sales as sales_stream
from tierhouse.plans import loads
from tierhouse.warehouse import Warehouse
from pyspark.sql import functions as F


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(df, folder, parts, key):
    """Write ``df`` as ``parts`` Parquet files, one at a time."""
    bucket = F.pmod(F.xxhash64(key), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/part-{i}")


def test_fact_stream_with_restart(spark, data_dir, scratch_dir):
    src = f"{data_dir}/odd"
    run = f"{scratch_dir}/fact-{uuid.uuid4().hex[:8]}"
    m = Model(spark, src)
    dims = {}
    for name, df in (("dim_products", m.dim_products), ("dim_customers", m.dim_customers)):
        df.write.parquet(f"{run}/{name}")
        dims[name] = spark.read.parquet(f"{run}/{name}")
    raw = read_typed(spark, src, "crm_sales_details")
    bucket = F.pmod(F.xxhash64("sls_ord_num", "sls_prd_key", "sls_sales"), F.lit(4))
    raw.where(bucket < 2).write.parquet(f"{run}/landing/a")
    lines = sales_stream.read_sales_stream(spark, f"{run}/landing/*", max_files_per_trigger=1)
    sales_stream.start_fact_stream(lines, dims["dim_products"], dims["dim_customers"], f"{run}/fact",
                                   f"{run}/ckpt", None).awaitTermination()
    raw.where(bucket >= 2).write.parquet(f"{run}/landing/b")
    lines = sales_stream.read_sales_stream(spark, f"{run}/landing/*", max_files_per_trigger=1)
    sales_stream.start_fact_stream(lines, dims["dim_products"], dims["dim_customers"], f"{run}/fact",
                                   f"{run}/ckpt", None).awaitTermination()
    got = spark.read.parquet(f"{run}/fact")
    want = m.fact_sales
    assert got.count() == want.count()
    key_cols = ["order_number", "order_date", "sales_amount", "quantity", "price"]
    assert _rows(got.select(*key_cols)) == _rows(want.select(*key_cols))


def test_extract_stream_matches_batch_load(spark, data_dir, scratch_dir):
    src = f"{data_dir}/sf0.001"
    run = f"{scratch_dir}/extracts-{uuid.uuid4().hex[:8]}"
    lines = spark.read.parquet(f"{src}/extract_lines.parquet").where("file_name != 'd00000/source_crm/prd_info.csv'")
    files = [r["file_name"] for r in lines.select("file_name").distinct().orderBy(F.desc("file_name")).collect()]
    ingest = extract_stream.ExtractIngest(spark, f"{run}/ingest")
    half = len(files) // 2
    for n, group in enumerate((files[:half], files[half:])):
        for f in group:
            lines.where(F.col("file_name") == f).coalesce(1).write.parquet(
                f"{run}/landing/{n}-{f.replace('/', '_')}")
        extract_stream.start_extract_stream(spark, f"{run}/landing/*", ingest,
                                            f"{run}/ckpt").awaitTermination()
    wh = Warehouse(spark)
    loads.load_bronze_layer(wh, lines)
    assert _rows(ingest.read_report()) == _rows(loads.bronze_file_report(wh))
    for t in ("crm_cust_info", "crm_sales_details"):
        assert _rows(ingest.read_table(t)) == _rows(wh.read("bronze", t))


def test_fact_stream_salted_path(spark, data_dir, scratch_dir, monkeypatch):
    """With the broadcast bound at zero rows, the stream takes the salted
    shuffle path and still gives the fact rows."""
    from tierhouse.plans import gold
    monkeypatch.setattr(gold, "DIM_BROADCAST_ROWS", 0)
    src = f"{data_dir}/odd"
    run = f"{scratch_dir}/fact-salted-{uuid.uuid4().hex[:8]}"
    m = Model(spark, src)
    dims = {}
    for name, df in (("dim_products", m.dim_products), ("dim_customers", m.dim_customers)):
        df.write.parquet(f"{run}/{name}")
        dims[name] = spark.read.parquet(f"{run}/{name}")
    read_typed(spark, src, "crm_sales_details").write.parquet(f"{run}/landing/a")
    hot_p, hot_c = sales_stream.hot_keys_of_present_lines(spark, f"{run}/landing/a")
    lines = sales_stream.read_sales_stream(spark, f"{run}/landing/*")
    sales_stream.start_fact_stream(lines, dims["dim_products"], dims["dim_customers"], f"{run}/fact",
                                   f"{run}/ckpt", None, hot_products=hot_p + ["NOT-A-KEY"],
                                   hot_customers=hot_c).awaitTermination()
    got = spark.read.parquet(f"{run}/fact")
    assert _rows(got.drop("product_key", "customer_key")) == _rows(m.fact_sales.drop("product_key", "customer_key"))
    assert got.count() == m.fact_sales.count()


def test_tables_may_be_files_or_folders(spark, data_dir, scratch_dir):
    run = f"{scratch_dir}/folders-{uuid.uuid4().hex[:8]}"
    src = f"{data_dir}/sf0.001"
    for table in ("crm_sales_details", "extract_lines"):
        spark.read.parquet(f"{src}/{table}.parquet").repartition(3).write.parquet(f"{run}/{table}.parquet")
    daily = sales_stream.streaming_daily_revenue
    assert _rows(daily(spark, run)) == _rows(daily(spark, src)) != []
    ingest = extract_stream.extract_stream_ingest
    assert _rows(ingest(spark, run)) == _rows(ingest(spark, src)) != []
