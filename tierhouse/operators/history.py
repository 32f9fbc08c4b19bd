"""Key filters, latest-version dedup and version end dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is NULL (the filter reaches the Parquet scan)."""
    return df.where(F.col(key).isNotNull())


def filter_current_version(df: DataFrame, end_col: str) -> DataFrame:
    """Keep versions whose end date is NULL, i.e. the open, current ones."""
    return df.where(F.col(end_col).isNull())


def tiebreak_columns(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Every other column ascending with NULLs last: makes an ordering total,
    so repeated runs pick the same row among ties."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in set(exclude)]


def dedup_latest(df: DataFrame, keys: Sequence[str], order_col: str,
                 tiebreak: Sequence[Column] | None = None) -> DataFrame:
    """Keep the whole row with the latest ``order_col`` per key; a NULL
    ``order_col`` counts as later than every value.

    ``row_number() = 1`` is planned with a group limit on both sides of the
    shuffle, so each map task sends at most one row per key: a key holding a
    large share of the rows does not land whole in one task.
    """
    if tiebreak is None:
        tiebreak = tiebreak_columns(df, [*keys, order_col])
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_first(), *tiebreak)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def next_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column) -> Column:
    """``value`` of the next row of the same group under ``order``."""
    return F.lead(value).over(Window.partitionBy(*keys).orderBy(*order))


def version_end_date(df: DataFrame, keys: Sequence[str], start_col: str, out_col: str,
                     tiebreak: Sequence[Column] | None = None, skew_safe: bool = True) -> DataFrame:
    """Each version ends the day before the next version of its key starts
    (starts ascending, NULL starts last); the last version, or one followed
    by a NULL start, stays open (NULL).

    A ``lead`` window puts every version of a key in one task.  With
    ``skew_safe``, a sample of the keys is checked first; when some key
    (or NULL) holds a large share of the rows, :func:`next_by_sorted_order` is used
    instead, which spreads one key's versions over many tasks."""
    if tiebreak is None:
        tiebreak = tiebreak_columns(df, [*keys, start_col])
    order = [F.col(start_col).asc_nulls_last(), *tiebreak]
    if skew_safe and len(keys) == 1:
        from tierhouse.operators.joins import has_hot_group
        if has_hot_group(df, keys[0]):
            nxt = next_by_sorted_order(df, keys, order, start_col, "_next_start")
            return nxt.withColumn(out_col, F.date_sub(F.col("_next_start").cast("date"), 1)).drop("_next_start")
    nxt = next_in_group(df, keys, order, F.col(start_col))
    return df.withColumn(out_col, F.date_sub(nxt.cast("date"), 1))


def next_by_sorted_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                         out_col: str, step: int = 1) -> DataFrame:
    """``value`` of the row ``step`` places later (``-1``: earlier) in the
    same key group, without a per-group window: all rows are numbered in
    (keys, order) with the parallel numbering, and row ``i`` is paired with
    row ``i + step`` by an equi-join on that unique number (no key can be
    hot)."""
    from tierhouse.operators.numbering import number_rows
    full_order = [*(F.col(k).asc_nulls_last() for k in keys), *order]
    numbered = number_rows(df, full_order, "_seq")
    other = numbered.select(
        *[F.col(k).alias(f"_nx_{k}") for k in keys],
        F.col(value).alias("_nx_value"),
        (F.col("_seq") - step).alias("_nx_seq"),
    )
    joined = numbered.join(other, F.col("_seq") == F.col("_nx_seq"), "left")
    same_group = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"_nx_{k}"))
        same_group = cond if same_group is None else same_group & cond
    return joined.withColumn(out_col, F.when(same_group, F.col("_nx_value"))).select(*df.columns, out_col)


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                   out_col: str, skew_safe: bool = True) -> DataFrame:
    """``value`` of the previous row of the same key group under ``order``
    (NULL for the first): a ``lag`` window, or the sorted pairing when a
    sample finds a hot key."""
    if skew_safe and len(keys) == 1:
        from tierhouse.operators.joins import has_hot_group
        if has_hot_group(df, keys[0]):
            return next_by_sorted_order(df, keys, order, value, out_col, step=-1)
    return df.withColumn(out_col, F.lag(F.col(value)).over(Window.partitionBy(*keys).orderBy(*order)))
