"""Typed raw (bronze) tables stored as Parquet, one file or folder per table
under a source folder: ``<source_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.schemas import BRONZE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_typed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one typed table and cast it to its declared bronze schema, so
    downstream code sees the same types whatever wrote the file."""
    schema = BRONZE_SCHEMAS[name]
    df = spark.read.parquet(table_path(source_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_path(source_dir: str, table: str) -> str:
    """Path that a stream reads a table from, be it one file or a folder of
    files.  A stream takes a single file only by a pattern."""
    return f"{source_dir.rstrip('/')}/{table}.parque[t]"
