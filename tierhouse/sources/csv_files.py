"""Typed bronze rows read from CSV extract files on shared storage.

The files have one header line, comma separators and double quotes (a
doubled quote inside quotes is one quote).  An unquoted empty field is NULL,
a quoted empty field the empty string; strings keep their spaces.  Values
are typed with the same rules as extract lines; a malformed row (wrong
number of fields) or a value that cannot be typed fails the read, as a
typed bulk load does.  Files are split and read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierhouse.schemas import BRONZE_SCHEMAS
from tierhouse.sources.extracts import type_field

# Stands for a quoted empty field while reading (never appears in text data).
_QUOTED_EMPTY = "\u0001"


def read_csv_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed rows of bronze ``table`` from the CSV file(s) at ``path``."""
    schema = BRONZE_SCHEMAS[table]
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.schema(text_schema)
           .option("header", True)
           .option("escape", '"')
           .option("emptyValue", _QUOTED_EMPTY)
           .option("mode", "FAILFAST")
           .csv(path))
    cols, reasons = [], []
    for f in schema.fields:
        value = F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name))
        typed, bad = type_field(value, f.dataType)
        cols.append((f, typed))
        reasons.append(F.when(bad.isNotNull(), F.concat(F.lit(f"{f.name}: "), bad, F.lit(" '"),
                                                         F.coalesce(value, F.lit("")), F.lit("'"))))
    reason = F.coalesce(*reasons)
    failure = F.raise_error(F.concat(F.lit(f"cannot load {table} from {path}: "), reason))
    return raw.select(*[F.when(reason.isNull(), typed.cast(f.dataType)).otherwise(failure.cast(f.dataType))
                        .alias(f.name) for f, typed in cols])
