"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Links every neighbour of a node to the smallest node around it: only
    the larger neighbours (``upward``), or the smaller ones and the node."""
    both = links if not upward else links.unionByName(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("least"))
    least = least.select(F.col("src").alias("hub"), F.least("src", "least").alias("least"))
    near = both.join(least, both.src == least.hub)
    if upward:
        moved = near.filter(F.col("dst") > F.col("src")).select(
            F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        moved = near.select(F.explode(F.array("src", "dst")).alias("src"),
                            F.col("least").alias("dst"))
    return moved.filter("src != dst").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node that
    ``links`` (``src``, ``dst``: long) names.  Each round halves long chains;
    every round is cut from its lineage by a checkpoint."""
    current = links.select(F.greatest("src", "dst").alias("src"),
                           F.least("src", "dst").alias("dst")).filter("src != dst").distinct()
    current = current.checkpoint()
    state = None
    while True:
        row = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
        current = _to_smallest(_to_smallest(current, upward=True), upward=False).checkpoint()
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
