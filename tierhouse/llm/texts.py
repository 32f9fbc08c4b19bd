"""Helpers that the text operators share: reading tables, row keys, words."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.session import checkpoint_root

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BLOCK_BYTES = 1 << 22
_LEAST_PARTITIONS = "spark.sql.files.minPartitionNum"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder of ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps and retried tasks read the same rows without computing them again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """Adds a unique number per row.  Two reads of one stored table number its
    rows alike, so the key joins what was derived from a row back to it even
    where ids repeat or are NULL.

    Spark cuts files by the number of cores unless told otherwise, and cores
    come and go with executors.  So the session's least number of scan
    partitions is fixed here, if it isn't yet."""
    session = df.sparkSession
    if session.conf.get(_LEAST_PARTITIONS, None) is None:
        session.conf.set(_LEAST_PARTITIONS, str(session.sparkContext.defaultParallelism))
    return df.withColumn(name, F.monotonically_increasing_id())


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use``
    names it inside a function over array elements."""
    return F.transform(F.array(value), use)[0]


def byte_values(column: pa.Array) -> list[bytes]:
    """The column's strings as UTF-8; NULL is the empty text."""
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words between ASCII white space, in lists of a few megabytes, so
    that a very long text never becomes one list of small objects."""
    start = 0
    while len(text) - start > _BLOCK_BYTES:
        cut = _SPACE.search(text, start + _BLOCK_BYTES)
        if cut is None:
            break
        yield text[start:cut.start()].split()
        start = cut.end()
    yield text[start:].split()
