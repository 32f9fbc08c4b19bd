"""Global ranks without a window over the whole table.

The rank of a value is the number of rows ahead of it.  Rows are first
reduced to one row per distinct value with its count; the counts are then
summed in value order with a distributed prefix sum (range-sorted, pinned by
a checkpoint, summed inside each partition, offset by the totals of earlier
partitions - a table with one row per partition)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.session import checkpoint_root

_PID = "_ps_pid"
_POS = "_ps_pos"


def exclusive_prefix_sum(df: DataFrame, order: Sequence[Column], weight: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows before this one in
    ``order`` (a total order)."""
    checkpoint_root(df.sparkSession)
    columns = df.columns
    pinned = df.orderBy(*order).checkpoint(eager=True)
    positioned = pinned.select(
        "*", F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_POS))
    within = Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    local = positioned.withColumn("_local", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    totals = positioned.groupBy(_PID).agg(F.sum(weight).alias("_total"))
    offsets = totals.select(
        _PID, F.coalesce(F.sum("_total").over(
            Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), _PID).select(
        *columns, (F.col("_offset") + F.col("_local")).cast("long").alias(name))


def strictly_ahead_counts(df: DataFrame, value: str, larger_first: bool) -> DataFrame:
    """One row per distinct non-NULL ``value`` with ``_ahead``: how many rows
    of ``df`` have a value strictly ahead of it (larger when
    ``larger_first``, else smaller)."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(value).desc() if larger_first else F.col(value).asc()]
    return exclusive_prefix_sum(counts, order, "_n", "_ahead").select(value, "_ahead")
