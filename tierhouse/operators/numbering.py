"""Consecutive surrogate keys 1..N in a global sort order, computed in
parallel.

A ``row_number()`` over an unpartitioned window sorts every row in one task.
Instead the rows are range-partitioned and sorted by the order columns,
pinned with a reliable checkpoint (range bounds come from sampling, so the
counting pass and the numbering pass must read the same partitions), then
numbered as ``rows in earlier partitions + position in the partition``.  The
per-partition row counts form a table with one row per partition, so it is
small by construction and safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.session import checkpoint_root

_PID = "_nr_pid"
_POS = "_nr_pos"


# Rows of one group of identical copies expanded in one task at most.
COPY_CHUNK = 100_000


def number_rows(df: DataFrame, order: Sequence[Column], name: str, check_copies: bool = True) -> DataFrame:
    """Append ``name``: 1..N following ``order`` (give a total order for a
    repeatable numbering).  Keeps ``df``'s columns and adds ``name`` last.

    The input is pinned first, so its plan runs once however many passes
    follow (a sample, the range bounds, the sort).  Range partitioning cannot
    split identical rows, so when a sample shows a group of copies holding a
    large share of the rows, :func:`number_rows_with_copies` is used
    instead."""
    if not check_copies:
        return number_sorted_rows(df, order, name)
    checkpoint_root(df.sparkSession)
    base = df.checkpoint(eager=True)
    if has_hot_copies(base):
        return number_rows_with_copies(base, order, name)
    return number_sorted_rows(base, order, name)


def has_hot_copies(df: DataFrame) -> bool:
    """Whether a sample finds one whole row repeated in a large share of the
    rows."""
    from tierhouse.operators.joins import hot_keys
    hashed = df.select(F.xxhash64(*[F.col(c) for c in df.columns]).alias("_row_hash"))
    return bool(hot_keys(hashed, "_row_hash"))


def number_rows_with_copies(df: DataFrame, order: Sequence[Column], name: str,
                            chunk: int = COPY_CHUNK) -> DataFrame:
    """Numbering that stays balanced when identical rows are many.

    Copies are counted map-side (one row per distinct row with its count),
    the distinct rows get the first key of their range from a weighted
    prefix sum, and ranges longer than ``chunk`` are cut into chunks that a
    shuffle spreads over tasks before each chunk is expanded to its rows."""
    from tierhouse.operators.ranking import exclusive_prefix_sum
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    total_order = [*order, *(F.col(c).asc_nulls_last() for c in cols)]
    starts = exclusive_prefix_sum(counted, total_order, "_copies", "_start")
    few = starts.where(F.col("_copies") <= chunk).select(
        *cols, F.explode(F.sequence(F.col("_start") + 1, F.col("_start") + F.col("_copies"))).alias(name))
    many = starts.where(F.col("_copies") > chunk).select(
        *cols, "_start", "_copies",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.ceil(F.col("_copies") / chunk).cast("long") - 1)).alias("_chunk"))
    spread = many.repartition("_start", "_chunk")
    first = F.col("_start") + F.col("_chunk") * chunk + 1
    last = F.least(F.col("_start") + (F.col("_chunk") + 1) * chunk, F.col("_start") + F.col("_copies"))
    expanded = spread.select(*cols, F.explode(F.sequence(first, last)).alias(name))
    return few.unionByName(expanded)


def number_sorted_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """The range-sorted numbering described in the module docstring."""
    spark = df.sparkSession
    checkpoint_root(spark)
    columns = df.columns
    pinned = df.orderBy(*order).checkpoint(eager=True)
    positioned = pinned.select(
        "*",
        F.spark_partition_id().alias(_PID),
        # monotonically_increasing_id = partition index << 33 | row position
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_POS),
    )
    counts = positioned.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PID,
        (F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_offset"),
    )
    return positioned.join(F.broadcast(offsets), _PID).select(
        *columns, (F.col("_offset") + F.col(_POS) + 1).cast("long").alias(name)
    )
