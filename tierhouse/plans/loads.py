"""Layer loads: raw extracts -> bronze -> silver -> gold.

Each load writes a whole layer into a new run of the :class:`Warehouse` and
publishes it only when every table succeeded (all or nothing per layer; for
bronze, additionally all or nothing per delivery of extracts).  Row counts
are observed during the writes, never by reading a table back.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierhouse.params import PINNED, LoadParams
from tierhouse.plans import gold, silver
from tierhouse.plans.gold_views import GOLD_STATEMENTS
from tierhouse.schemas import BRONZE_TABLES
from tierhouse.session import new_run_id, warehouse_root
from tierhouse.sources import extracts
from tierhouse.sources.tables import read_typed
from tierhouse.warehouse import LAYERS, TableLoad, Warehouse

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
# Tables of one layer written at the same time (independent Spark jobs).
LAYER_PARALLELISM = 3
QUARANTINE_TABLE = "extract_quarantine"
FILE_REPORT_TABLE = "extract_files"

_FILE_REPORT_SCHEMA = "file_name string, table_name string, accepted boolean, data_lines bigint, loaded_rows bigint"


@dataclass
class RefreshResult:
    """Table loads of a whole-warehouse run, layer by layer."""

    loads: list[TableLoad] = field(default_factory=list)

    def rows(self) -> list[tuple[str, str, int]]:
        return [(t.layer, t.table, t.row_count) for t in self.loads]


# ------------------------------------------------------------------- bronze


def load_bronze_layer(wh: Warehouse, lines: DataFrame, run_id: str | None = None) -> list[TableLoad]:
    """Parse every delivery of extract lines into the six bronze tables.

    The parsed lines and each file's verdict are written once into the run; the
    quarantine of failing lines and the six typed tables are derived from them.
    The rows each file loads are counted while its table is written.  A table's
    seconds include its lines' share of the parsing."""
    run_id = run_id or new_run_id()
    start = time.perf_counter()
    staged, files = stage_lines(wh, lines, run_id)
    parsing = time.perf_counter() - start
    lines_of = {r["table_name"]: r["n"] for r in
                files.groupBy("table_name").agg(F.sum("data_lines").alias("n")).collect()}
    all_lines = sum(lines_of.values())

    loads, loaded = write_bronze_tables(wh, staged, files, run_id)
    report = (files.join(loaded, "file_no", "left")
              .select("file_name", "table_name", "accepted", "data_lines",
                      F.coalesce("loaded_rows", F.lit(0).cast("long")).alias("loaded_rows")))
    others = wh.write_tables("bronze", run_id, {QUARANTINE_TABLE: lambda: extracts.quarantine(staged),
                                                FILE_REPORT_TABLE: lambda: report})
    wh.commit("bronze", run_id, [*BRONZE_TABLES, QUARANTINE_TABLE, FILE_REPORT_TABLE])
    shares = {t: lines_of.get(t, 0) / all_lines if all_lines else 0 for t in BRONZE_TABLES}
    return [replace(t, seconds=t.seconds + parsing * shares[t.table]) for t in loads] + others


def stage_lines(wh: Warehouse, lines: DataFrame, run_id: str) -> tuple[DataFrame, DataFrame]:
    """The parsed lines, and one row per known file with its number and its
    delivery's verdict, both stored in the run."""
    base = wh.run_dir("bronze", run_id)
    extracts.parse_lines(lines).write.mode("errorifexists").partitionBy("table_name").parquet(f"{base}/_parsed")
    staged = wh.spark.read.schema(extracts.PARSED_SCHEMA).parquet(f"{base}/_parsed")
    files = extracts.file_stats(lines).where(F.col("table_name").isNotNull())
    files = files.join(extracts.delivery_status(staged, files), "delivery")
    files.withColumn("file_no", F.monotonically_increasing_id()).write.mode("errorifexists").parquet(f"{base}/_files")
    return staged, wh.spark.read.parquet(f"{base}/_files")


def write_bronze_tables(wh: Warehouse, staged: DataFrame, files: DataFrame,
                        run_id: str) -> tuple[list[TableLoad], DataFrame]:
    """Write the typed rows of accepted files; also ``file_no`` and
    ``loaded_rows`` of each file, as counted during the writes."""
    accepted = files.where("accepted").select(F.col("file_name").alias("_accepted"), "file_no", "table_name")
    numbers = {r["table_name"]: r["n"] for r in accepted.groupBy("table_name").agg(F.count("*").alias("n")).collect()}
    counts = {t: Observation(f"files.{t}.{run_id}") for t in BRONZE_TABLES}

    def table_rows(table: str) -> Callable[[], DataFrame]:
        def build() -> DataFrame:
            own = accepted.where(F.col("table_name") == table).drop("table_name")
            part = staged.where(F.col("table_name") == table).join(own, F.col("file_name") == F.col("_accepted"))
            # with as many bars as files, no bar mixes files; a file may have several
            per_file = F.histogram_numeric(F.col("file_no").cast("double"), F.lit(max(2, numbers.get(table, 0))))
            return extracts.typed_rows(part.observe(counts[table], per_file.alias("files")), table)
        return build

    loads = wh.write_tables("bronze", run_id, {t: table_rows(t) for t in BRONZE_TABLES}, LAYER_PARALLELISM)
    loaded: Counter[int] = Counter()
    for table in BRONZE_TABLES:
        for bar in counts[table].get["files"] or []:
            loaded[round(bar["x"])] += int(bar["y"])  # merged bars may lie a little beside the file's number
    return loads, wh.spark.createDataFrame([*loaded.items()], "file_no long, loaded_rows long")


# Default extract files of the two source systems, relative to a source
# folder, in load order: customers, products, sales, locations,
# demographics, categories.
SOURCE_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}


def load_bronze_files(wh: Warehouse, source_dir: str,
                      files: dict[str, str] | None = None) -> list[TableLoad]:
    """Reload the six bronze tables from CSV extract files under
    ``source_dir`` (paths relative to it; see ``SOURCE_FILES``).  A missing
    file, a malformed line or a value that cannot be typed stops the load
    with a :class:`LoadError` naming the table; nothing is published then."""
    from tierhouse.sources.csv_files import read_csv_extract
    files = {**SOURCE_FILES, **(files or {})}
    root = source_dir.rstrip("/")
    builders = {t: (lambda t=t: read_csv_extract(wh.spark, f"{root}/{files[t]}", t)) for t in BRONZE_TABLES}
    return wh.load_layer("bronze", builders, parallel=LAYER_PARALLELISM)


def _loaded_bronze(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Load the extracts into bronze; what this load wrote to ``table``."""
    wh, run_id = Warehouse(spark), new_run_id()
    load_bronze_layer(wh, _lines(spark, source_dir), run_id)
    return wh.read_run("bronze", run_id, table)


def bronze_file_report(wh: Warehouse) -> DataFrame:
    """The per-file report of the current bronze run."""
    return wh.read("bronze", FILE_REPORT_TABLE)


# ------------------------------------------------------------------- silver


def load_silver_layer(wh: Warehouse, bronze: Callable[[str], DataFrame],
                      params: LoadParams = PINNED, parallel: int = LAYER_PARALLELISM,
                      run_id: str | None = None,
                      tables: Sequence[str] = BRONZE_TABLES) -> list[TableLoad]:
    """Rebuild the silver ``tables`` (default: all six) from
    ``bronze(table)``; the others keep their rows.  Each table reads only its
    own bronze table.  Published gold views show the new rows from then on."""
    builders = {t: (lambda t=t: silver.transform(t, bronze(t), params)) for t in tables}
    return wh.load_layer("silver", builders, run_id=run_id, parallel=parallel)


# --------------------------------------------------------------------- gold


def publish_gold_layer(wh: Warehouse) -> list[TableLoad]:
    """Publish the three gold views over silver, and read how many rows each
    has now."""
    if not set(BRONZE_TABLES) <= set(wh.folders("silver")):
        raise RuntimeError("silver has not been loaded")
    wh.define_views("gold", GOLD_STATEMENTS)
    loads = []
    for view in GOLD_TABLES:
        start = time.perf_counter()
        rows = wh.spark.table(wh.view_name("gold", view)).count()
        loads.append(TableLoad("gold", view, rows, time.perf_counter() - start))
    return loads


def materialize_gold(wh: Warehouse, parallel: int = 2) -> list[TableLoad]:
    """Store the three gold outputs of the current silver tables in the
    ``snapshot`` layer, for readers that come often.  The two dimensions are
    numbered and written (concurrently), then the fact looks up its keys in
    those stored rows, so every fact key names a stored dimension row."""
    silver_tables = {t: wh.read("silver", t) for t in BRONZE_TABLES}
    run_id = new_run_id()
    dims = wh.write_tables("snapshot", run_id, {
        "dim_customers": lambda: gold.dim_customers(silver_tables["crm_cust_info"], silver_tables["erp_cust_az12"],
                                                    silver_tables["erp_loc_a101"]),
        "dim_products": lambda: gold.dim_products(silver_tables["crm_prd_info"], silver_tables["erp_px_cat_g1v2"]),
    }, parallel=parallel)
    fact = wh.write_tables("snapshot", run_id, {
        "fact_sales": lambda: gold.fact_sales(silver_tables["crm_sales_details"],
                                              *[wh.read_run("snapshot", run_id, t)
                                                for t in ("dim_products", "dim_customers")]),
    })
    wh.commit("snapshot", run_id, list(GOLD_TABLES))
    return dims + fact


# -------------------------------------------------------------- whole runs


def refresh_warehouse(wh: Warehouse, lines: DataFrame, params: LoadParams = PINNED) -> RefreshResult:
    """Bronze from the extracts, then silver from that bronze, then gold.  A
    layer starts only after the one before succeeded."""
    wh.create_namespaces()
    result = RefreshResult()
    run_id = new_run_id()
    bronze_loads = load_bronze_layer(wh, lines, run_id)
    result.loads += [t for t in bronze_loads if t.table in BRONZE_TABLES]
    result.loads += load_silver_layer(wh, lambda t: wh.read_run("bronze", run_id, t), params, run_id=run_id)
    result.loads += publish_gold_layer(wh)
    return result


def _rows_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------ jobs over a folder


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/extract_lines.parquet")


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every delivery of the extracts into the bronze tables; one row
    per file with its delivery's verdict and the rows it loaded."""
    return _loaded_bronze(spark, source_dir, FILE_REPORT_TABLE)


def _bronze_table_job(table: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _loaded_bronze(spark, source_dir, table)
    job.__name__ = f"bronze_{table}"
    job.__doc__ = f"Load the extracts and return the typed rows of bronze {table}."
    return job


bronze_customers = _bronze_table_job("crm_cust_info")
bronze_products = _bronze_table_job("crm_prd_info")
bronze_sales = _bronze_table_job("crm_sales_details")
bronze_locations = _bronze_table_job("erp_loc_a101")
bronze_demographics = _bronze_table_job("erp_cust_az12")
bronze_categories = _bronze_table_job("erp_px_cat_g1v2")


def extract_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every extract data line that cannot load into its bronze table, with
    the first reason found (also kept as a table of the bronze run)."""
    return _loaded_bronze(spark, source_dir, QUARANTINE_TABLE)


def delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery of extracts: files, data lines, failing lines per reason
    and whether the delivery loads."""
    return extracts.delivery_summary(_lines(spark, source_dir))


def load_silver(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Rebuild silver from the typed raw tables; rows written per table."""
    wh = Warehouse(spark)
    loads = load_silver_layer(wh, lambda t: read_typed(spark, source_dir, t), params)
    return _rows_frame(spark, [(t.table, t.row_count) for t in loads], "table_name string, row_count bigint")


def own_warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse for this call alone, which no other load can change."""
    own = new_run_id().replace("-", "_")
    return Warehouse(spark, f"{warehouse_root(spark)}/single/{own}",
                     {layer: f"{layer}_{own}" for layer in LAYERS})


def publish_gold(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Load silver from the typed raw tables, publish the gold views and
    report their rows as read through the views."""
    wh = own_warehouse(spark)
    load_silver_layer(wh, lambda t: read_typed(spark, source_dir, t), params)
    rows = [(t.table, t.row_count) for t in publish_gold_layer(wh)]
    return _rows_frame(spark, rows, "view_name string, row_count bigint")


def gold_materialize(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Store the three gold tables from one silver state; rows per table."""
    wh = own_warehouse(spark)
    load_silver_layer(wh, lambda t: read_typed(spark, source_dir, t), params)
    return _rows_frame(spark, [(t.table, t.row_count) for t in materialize_gold(wh)],
                       "table_name string, row_count bigint")


def warehouse_refresh(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Run the whole warehouse from the raw extracts; rows of every table of
    every layer."""
    result = refresh_warehouse(own_warehouse(spark), _lines(spark, source_dir), params)
    return _rows_frame(spark, result.rows(), "layer string, table_name string, row_count bigint")


def load_report(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """Rows and seconds of every bronze and silver table load of a whole
    warehouse run."""
    result = refresh_warehouse(own_warehouse(spark), _lines(spark, source_dir), params)
    rows = [(t.layer, t.table, t.row_count, float(t.seconds)) for t in result.loads if t.layer != "gold"]
    return _rows_frame(spark, rows, "layer string, table_name string, row_count bigint, seconds double")
