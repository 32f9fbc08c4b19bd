"""Selects documents so that sources reach target weights.

A token budget flows down a tree of domains, languages and sources, split by
weight.  A node that can't use its share, even by repeating its documents for
several epochs, passes the rest to its siblings; only what a whole branch
can't use goes on to the branches beside it.  Each source then takes whole
epochs of its documents, and of one more epoch the documents first in a seeded
order, up to its budget.

Each level of the tree is shared out by one window per parent, so that any
number of sources will do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierhouse.llm.texts import stored

ANY = ...
Path = tuple[str | None, ...]  # may hold ANY
LEVELS = ("domain", "lang", "source")


def _total(value: Column, parent: Sequence[str]) -> Column:
    return F.coalesce(F.sum(value).over(Window.partitionBy(*parent)), F.lit(0.0))


def share_out(nodes: DataFrame, parent: Sequence[str], name: str) -> DataFrame:
    """Splits each parent's ``budget`` among its ``nodes`` by ``weight``; what
    exceeds a node's ``limit`` goes to its siblings.  ``name`` orders nodes that
    tie.  The result replaces ``budget``; nodes without weight get nothing.

    In the order of limit per weight, nodes fill up one after another until the
    rest of the budget, split by weight, is within the limits of all others."""
    useful = (F.col("weight") > 0) & (F.col("limit") > 0)
    nodes = nodes.withColumns({"_weight": F.when(useful, F.col("weight").cast("double")).otherwise(0.0),
                               "_limit": F.when(useful, F.col("limit").cast("double")).otherwise(0.0)})
    per_weight = F.when(F.col("_weight") > 0, F.col("_limit") / F.nullif("_weight", F.lit(0.0)))
    nodes = nodes.withColumns({"_ratio": per_weight, "_left": F.least(F.col("budget"), _total(F.col("_limit"), parent)),
                               "_weights": _total(F.col("_weight"), parent)})
    before = Window.partitionBy(*parent).orderBy(F.col("_ratio").asc_nulls_last(), name).rowsBetween(
        Window.unboundedPreceding, -1)

    def earlier(column: str) -> Column:
        return F.coalesce(F.sum(column).over(before), F.lit(0.0))

    nodes = nodes.withColumn("_full", F.coalesce(
        F.col("_left") - earlier("_limit") >= F.col("_ratio") * (F.col("_weights") - earlier("_weight")), F.lit(False)))
    rest = F.col("_left") - _total(F.when(F.col("_full"), F.col("_limit")), parent)
    others = _total(F.when(~F.col("_full"), F.col("_weight")), parent)
    given = F.when(F.col("_full"), F.col("_limit")).otherwise(
        F.coalesce(F.greatest(rest, F.lit(0.0)) * F.col("_weight") / F.nullif(others, F.lit(0.0)), F.lit(0.0)))
    return nodes.withColumn("_given", given).drop(
        "budget", "_weight", "_limit", "_ratio", "_left", "_weights", "_full").withColumnRenamed("_given", "budget")


def _weights(nodes: DataFrame, path: Sequence[str], targets: Mapping[Path, float]) -> DataFrame:
    """Adds ``weight``: the target share of named nodes; others split what
    those leave by the square root of their tokens."""
    target = F.lit(None).cast("double")
    for named, value in targets.items():
        if len(named) == len(path):
            same = [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(path, named, strict=True) if v is not ANY]
            target = F.when(_all(same), F.lit(float(value))).otherwise(target)
    nodes = nodes.withColumn("_target", target)
    parent = path[:-1]
    left = F.greatest(1 - _total(F.col("_target"), parent), F.lit(0.0))
    root = F.sqrt("tokens")
    roots = F.nullif(_total(F.when(F.col("_target").isNull(), root), parent), F.lit(0.0))
    return nodes.withColumn("weight", F.coalesce("_target", left * root / roots, F.lit(0.0))).drop("_target")


def _all(conditions: list[Column]) -> Column:
    found = conditions[0]
    for condition in conditions[1:]:
        found = found & condition
    return found


def budgets(leaves: DataFrame, budget_share: float, max_epochs: float,
            targets: Mapping[Path, float] | None = None) -> DataFrame:
    """``leaves`` (one row per ``domain``, ``lang`` and ``source``, with its
    ``tokens``) with ``budget``, the tokens to take from each: in all,
    ``budget_share`` of the corpus's.  ``targets`` names nodes by their path
    from the root, with their share among siblings; ``ANY`` stands for each
    parent, and the last of several that fit counts."""
    for depth in range(1, len(LEVELS) + 1):
        path, parent = LEVELS[:depth], LEVELS[:depth - 1]
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
        if depth == 1:
            nodes = nodes.withColumn("budget", budget_share * _total(F.col("tokens"), []))
        else:
            above = given.select(*[F.col(c).alias(f"_{c}") for c in parent], "budget")
            nodes = nodes.join(above, _all([F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parent])).drop(
                *[f"_{c}" for c in parent])
        nodes = _weights(nodes, path, targets or {}).withColumn("limit", F.col("tokens") * max_epochs)
        given = stored(share_out(nodes, parent, path[-1]).drop("weight", "limit"), f"budgets-{path[-1]}")
    return given


def family(source: Column) -> Column:
    """The domain of a source that names none: its name without the number at its end."""
    return F.regexp_replace(source, r"[-_.]?[0-9]+$", "")


def mix(docs: DataFrame, budget_share: float = 1.0, max_epochs: int = 4, seed: int = 5,
        targets: Mapping[Path, float] | None = None) -> DataFrame:
    """``docs`` with ``_tokens`` (words), ``_domain`` and ``_epochs``: how often
    each document is taken, 0 if not at all.

    The budget is ``budget_share`` of the corpus's tokens.  The tree's levels
    are the domain (column ``domain``, or the :func:`family` of the source),
    ``lang`` and ``source``; NULL is a value like any other.  For ``targets``
    see :func:`budgets`.  Rows that repeat a document are taken together.
    """
    own_domain = "domain" in docs.columns
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    source = F.col("source").cast("string")
    levels = {"domain": F.col("domain").cast("string") if own_domain else family(source),
              "lang": F.col("lang").cast("string"), "source": source}
    leaf = F.to_json(F.struct(*[c.alias(name) for name, c in levels.items()]))
    counted = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"\S+"))
    noted = stored(docs.select(leaf.alias("leaf"), order.alias("place"), counted.alias("tokens"),
                               *[c.alias(name) for name, c in levels.items()]), "mixture")
    leaves = stored(noted.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), "leaves")
    given = budgets(leaves, budget_share, max_epochs, targets)
    epochs = F.coalesce(F.floor(F.col("budget") / F.nullif("tokens", F.lit(0))), F.lit(1)).cast("int")
    plan = given.select(F.to_json(F.struct(*LEVELS)).alias("leaf"), F.col("domain").alias("_domain"),
                        epochs.alias("whole"), F.floor(F.col("budget") - epochs * F.col("tokens")).alias("rest"))

    # the last place that fits: first among coarse cells, then within one cell
    cell = F.shiftright("place", 48)
    by_leaf = Window.partitionBy("leaf")
    cells = noted.groupBy("leaf", cell.alias("cell")).agg(F.sum("tokens").alias("tokens"))
    cells = cells.withColumn("upto", F.sum("tokens").over(by_leaf.orderBy("cell")))
    cut = (cells.join(plan.select("leaf", "rest"), "leaf").filter("upto > rest")
           .groupBy("leaf", "rest").agg(F.min(F.struct("cell", "upto", "tokens")).alias("cut"))
           .select("leaf", F.col("cut.cell").alias("cell"),
                   (F.col("rest") - F.col("cut.upto") + F.col("cut.tokens")).alias("room")))
    edge = (noted.withColumn("cell", cell).join(cut, ["leaf", "cell"])
            .withColumn("upto", F.sum("tokens").over(by_leaf.orderBy("place")))
            .filter("upto > room").groupBy("leaf").agg(F.min("place").alias("stop")))
    # stored, so that Spark knows whether it is small enough to send to all tasks
    plan = stored(plan.join(edge, "leaf", "left").select(
        F.col("leaf").alias("_leaf"), "_domain", F.col("whole").alias("_whole"), F.col("stop").alias("_stop")), "plan")
    marked = docs.withColumns({"_own_leaf": leaf, "_place": order, "_tokens": counted})
    extra = F.coalesce((F.col("_place") < F.col("_stop")).cast("int"), F.lit(0))
    return marked.join(plan, marked["_own_leaf"] == plan["_leaf"]).select(
        *[marked[f"`{c}`"] for c in docs.columns], "_tokens", "_domain",
        (F.col("_whole") + extra).alias("_epochs"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The taken documents, one row per epoch, with the columns of ``docs``,
    whatever their names."""
    read = {"doc_id", "text", "lang", "source", "domain"}
    own = docs.toDF(*[c if c in read else f"column{i}" for i, c in enumerate(docs.columns)])
    taken = mix(own, **settings).filter("_epochs > 0")
    times = taken.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_epochs"))))
    return times.select(*[times[c].alias(name) for c, name in zip(own.columns, docs.columns, strict=True)])
