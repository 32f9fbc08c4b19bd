"""A warehouse of layers stored as Parquet under one root folder.

Every load of a layer writes all of its tables into a fresh run folder
(``<root>/<layer>/runs/<run_id>/<table>``) and only then publishes the run:
a commit record is added to ``<root>/<layer>/_commits`` and the catalog
views ``<layer>.<table>`` are pointed at the run's tables.  A reader
therefore never sees a partly written table, a failed or stopped load leaves
the layer exactly as the last committed run left it, and a new session
finds the current tables again from the commit log (``attach``).

A table is one folder after a full load.  Incremental loads add folders to it,
or replace some of them; each commit lists all folders that make up the table.
The gold layer holds views defined by SQL over silver; ``snapshot`` holds
stored copies of them.

Repointing the six views of a layer is not one atomic catalog step; a reader
that resolves two views during a publish may see one old and one new table.
The commit log, which decides what a new session reads, gets one new file
per commit, so loads that run at once don't touch each other's.  A table's
current run is the latest commit that names it: loading one table leaves the
others of its layer as they are.
"""

from __future__ import annotations

import datetime as _dt
import json
import threading
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierhouse.session import new_run_id, warehouse_root

LAYERS = ("bronze", "silver", "gold", "snapshot")
_SPARK_ERRORS = (PySparkException, Py4JError)

_COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("committed_at", T.TimestampNTZType()),
    # of tables that aren't just this run's: folders below the layer's
    T.StructField("folders", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("delivery", T.StringType()),
])
_VIEW_SCHEMA = "seq bigint, view string, statement string"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all: it gets its
    name (which must be new) after it is complete."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    part = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(part, False)
    out.write(text.encode())
    out.close()
    if not fs.rename(part, target):
        raise OSError(f"cannot write {path}")


# Views of one session are replaced by one load at a time.
_VIEWS = threading.Lock()


class LoadError(RuntimeError):
    """A table load failed; the layer keeps its previous rows."""

    def __init__(self, layer: str, table: str, message: str, condition: str | None = None):
        self.layer, self.table, self.condition = layer, table, condition
        super().__init__(f"{layer} load failed at table {table}"
                         + (f" [{condition}]" if condition else "") + f": {message}")


@dataclass(frozen=True)
class TableLoad:
    """What one table write did: rows written (counted during the write)
    and the wall-clock seconds it took."""

    layer: str
    table: str
    row_count: int
    seconds: float


class Warehouse:
    """Layers under ``root``, published as catalog views ``<layer>.<table>``."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 namespaces: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.namespaces = {layer: layer for layer in LAYERS} | dict(namespaces or {})

    # ---------------------------------------------------------------- layout

    def layer_dir(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def run_dir(self, layer: str, run_id: str) -> str:
        return f"{self.layer_dir(layer)}/runs/{run_id}"

    def table_path(self, layer: str, run_id: str, table: str) -> str:
        return f"{self.run_dir(layer, run_id)}/{table}"

    def view_name(self, layer: str, table: str) -> str:
        return f"{self.namespaces[layer]}.{table}"

    # --------------------------------------------------------------- catalog

    def create_namespaces(self) -> None:
        """Create each layer's namespace if missing."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.namespaces[layer]}")

    def _point_views(self, layer: str, tables: Mapping[str, list[str]]) -> None:
        """Point the catalog views at the folders that hold each table."""
        with _VIEWS:
            self.create_namespaces()
            for table, folders in tables.items():
                base = self.layer_dir(layer)
                path = f"{base}/{folders[0]}" if len(folders) == 1 else f"{base}/{{{','.join(folders)}}}"
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.view_name(layer, table)} AS "
                               f"SELECT * FROM parquet.`{path}`")

    def define_views(self, layer: str, statements: Mapping[str, str]) -> None:
        """Publish views by their SQL, in the given order, and remember them for
        new sessions.  They show what the tables they name hold when read;
        ``{silver}`` and the like stand for the layers' schemas."""
        self._create_defined(layer, statements)
        log, seq = f"{self.layer_dir(layer)}/_views", 0
        if path_exists(self.spark, log):
            seq = self.spark.read.schema(_VIEW_SCHEMA).json(log).agg(F.max("seq") + 1).first()[0] or 0
        records = [json.dumps({"seq": seq, "view": view, "statement": text}) for view, text in statements.items()]
        write_new_file(self.spark, f"{log}/{seq:012d}-{new_run_id()}.json", "\n".join(records) + "\n")

    def _create_defined(self, layer: str, statements: Mapping[str, str]) -> None:
        with _VIEWS:
            self.create_namespaces()
            for view, text in statements.items():
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.view_name(layer, view)} AS {text.format(**self.namespaces)}")

    def defined_views(self, layer: str) -> dict[str, str]:
        """The latest SQL of each view of the layer, in their order."""
        log = f"{self.layer_dir(layer)}/_views"
        if not path_exists(self.spark, log):
            return {}
        rows = self.spark.read.schema(_VIEW_SCHEMA).json(log).collect()
        last = max(r["seq"] for r in rows)
        return {r["view"]: r["statement"] for r in rows if r["seq"] == last}

    # ---------------------------------------------------------------- commits

    def _commits_path(self, layer: str) -> str:
        return f"{self.layer_dir(layer)}/_commits"

    def _log(self, layer: str) -> DataFrame:
        if not path_exists(self.spark, self._commits_path(layer)):
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)
        return self.spark.read.schema(_COMMIT_SCHEMA).json(self._commits_path(layer))

    def current(self, layer: str) -> dict[str, str]:
        """The run that holds each published table of the layer."""
        runs = self._log(layer).select(F.explode("tables").alias("table"), "seq", "committed_at", "run_id")
        latest = runs.groupBy("table").agg(F.max(F.struct("seq", "committed_at", "run_id")).alias("c"))
        return {r["table"]: r["c"]["run_id"] for r in latest.collect()}

    def folders(self, layer: str) -> dict[str, list[str]]:
        """The folders that make up each published table, below the layer's."""
        commits = self._log(layer).select(F.explode("tables").alias("table"), "seq", "committed_at", "run_id", "folders")
        latest = commits.groupBy("table").agg(
            F.max_by(F.struct("run_id", F.col("folders")[F.col("table")].alias("parts")),
                     F.struct("seq", "committed_at", "run_id")).alias("c"))
        return {r["table"]: r["c"]["parts"] or [f"runs/{r['c']['run_id']}/{r['table']}"] for r in latest.collect()}

    def deliveries(self, layer: str) -> dict[str, str]:
        """The run of each delivery that the layer's tables hold."""
        return {r["delivery"]: r["run_id"] for r in
                self._log(layer).where(F.col("delivery").isNotNull()).select("delivery", "run_id").collect()}

    def commit(self, layer: str, run_id: str, tables: list[str],
               folders: Mapping[str, list[str]] | None = None, delivery: str | None = None) -> None:
        """Publish fully written tables of a run: one new file in the commit
        log, numbered after the commits before it, then the catalog views.
        ``folders`` lists all parts of tables that hold more than this run's rows."""
        seq = self._log(layer).agg(F.coalesce(F.max("seq") + 1, F.lit(0))).first()[0]
        record = {"seq": seq, "run_id": run_id, "tables": tables,
                  "committed_at": _dt.datetime.now().isoformat(), "folders": folders, "delivery": delivery}
        write_new_file(self.spark, f"{self._commits_path(layer)}/{seq:012d}-{run_id}.json",
                       json.dumps(record) + "\n")
        self._point_views(layer, {t: (folders or {}).get(t) or [f"runs/{run_id}/{t}"] for t in tables})

    def attach(self) -> None:
        """Point the catalog views at every layer's committed tables, and create
        the defined views (for a new session, or after a stop)."""
        for layer in LAYERS:
            self._point_views(layer, self.folders(layer))
        for layer in LAYERS:
            self._create_defined(layer, self.defined_views(layer))

    def recreate_tables(self, layer: str, schemas: Mapping[str, T.StructType]) -> list[TableLoad]:
        """Publish empty tables with the given schemas as the layer's current
        run (the typed tables exist, hold nothing, and can be reloaded)."""
        builders = {name: (lambda s=schema: self.spark.createDataFrame([], s)) for name, schema in schemas.items()}
        return self.load_layer(layer, builders)

    # ---------------------------------------------------------------- reading

    def read(self, layer: str, table: str) -> DataFrame:
        """The current rows of a published table or defined view."""
        parts = self.folders(layer).get(table)
        if parts is not None:
            return self.spark.read.parquet(*[f"{self.layer_dir(layer)}/{part}" for part in parts])
        if table in self.defined_views(layer):
            return self.spark.table(self.view_name(layer, table))
        raise KeyError(f"{layer}.{table} has not been published")

    def read_run(self, layer: str, run_id: str, table: str) -> DataFrame:
        """The rows that one run wrote, whatever was published since."""
        return self.spark.read.parquet(self.table_path(layer, run_id, table))

    # ---------------------------------------------------------------- loading

    def write_table(self, layer: str, run_id: str, table: str, build: Callable[[], DataFrame]) -> TableLoad:
        """Build and write one table of a run, counting its rows during the
        write.  The time includes what ``build`` runs itself."""
        obs = Observation(f"{layer}.{table}.{run_id}")
        start = time.perf_counter()
        build().observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
            self.table_path(layer, run_id, table))
        seconds = time.perf_counter() - start
        return TableLoad(layer, table, int(obs.get["rows"]), seconds)

    def write_tables(self, layer: str, run_id: str, builders: Mapping[str, Callable[[], DataFrame]],
                     parallel: int = 1) -> list[TableLoad]:
        """Write tables of a run, up to ``parallel`` at a time (independent
        Spark jobs share the cluster).  If any table fails, a
        :class:`LoadError` names the first failing table in ``builders``
        order; the run is then left uncommitted."""
        def one(table: str) -> TableLoad:
            return self.write_table(layer, run_id, table, builders[table])

        tables = list(builders)
        outcomes: dict[str, TableLoad | BaseException] = {}
        if parallel <= 1:
            for table in tables:
                try:
                    outcomes[table] = one(table)
                except _SPARK_ERRORS as exc:
                    outcomes[table] = exc
                    break
        else:
            from concurrent.futures import ThreadPoolExecutor
            with ThreadPoolExecutor(max_workers=parallel) as pool:
                futures = {t: pool.submit(one, t) for t in tables}
                for table, future in futures.items():
                    try:
                        outcomes[table] = future.result()
                    except _SPARK_ERRORS as exc:
                        outcomes[table] = exc
        for table in tables:
            outcome = outcomes.get(table)
            if isinstance(outcome, _SPARK_ERRORS):
                condition = outcome.getCondition() if hasattr(outcome, "getCondition") else None
                raise LoadError(layer, table, str(outcome).splitlines()[0], condition) from outcome
        return [outcomes[t] for t in tables]

    def load_layer(self, layer: str, builders: Mapping[str, Callable[[], DataFrame]],
                   run_id: str | None = None,
                   check: Callable[["Warehouse", str, list[TableLoad]], None] | None = None,
                   parallel: int = 1) -> list[TableLoad]:
        """Write every table of a layer into a new run and publish it only
        when all succeeded.  A failure stops the load with a
        :class:`LoadError` naming the table; nothing is published."""
        run_id = run_id or new_run_id()
        loads = self.write_tables(layer, run_id, builders, parallel)
        if check is not None:
            check(self, run_id, loads)
        self.commit(layer, run_id, list(builders))
        return loads
