"""Shows how the filters of a corpus overlap, whatever order they run in.

Each filter is stored as a table of the ids it fails, one folder per filter.
What a filter removes depends only on the set of filters before it, so every
such set is looked at once, not every order:

* a left-anti join with the id tables of a set leaves the set's survivors;
* a left-semi join of those with another filter's ids gives what that filter
  removes next, and which labelled rows go with it.

Both joins meet on the row's key, which is spread evenly, and only counts go on.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.texts import byte_values, scratch_path, stored, with_row_key, word_blocks

MAX_FILTERS = 7
MIN_WORDS = 100
_NO_CAPITALS = bytes(set(range(256)) - set(range(ord("A"), ord("Z") + 1)))
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes that don't start a code point
_SYMBOLS = re.compile(rb"[#$%&*|]")


def few_words(text: bytes) -> bool:
    """Fewer than ``MIN_WORDS`` words."""
    return len(text.split(None, MIN_WORDS - 1)) < MIN_WORDS


def repeated_words(text: bytes) -> bool:
    """Fewer than 80% of the words differ."""
    total, different = 0, set()
    for block in word_blocks(text):
        total += len(block)
        different.update(block)
    return 100 * len(different) < 80 * total


def many_capitals(text: bytes) -> bool:
    """More than 10% of the code points are A to Z."""
    capitals = len(text.translate(None, _NO_CAPITALS))
    return 100 * capitals > 10 * len(text.translate(None, _CONTINUED))


def odd_symbols(text: bytes) -> bool:
    """Holds one of ``# $ % & * |``."""
    return _SYMBOLS.search(text) is not None


TEXT_CHECKS = {"few words": few_words, "repeated words": repeated_words,
               "many capitals": many_capitals, "odd symbols": odd_symbols}
COPIES = "copies"


def check_texts(rows: DataFrame, checks: Mapping[str, Callable[[bytes], bool]]) -> DataFrame:
    """The columns of ``rows`` but ``text``, with ``failed`` (names of the
    checks that the text fails) and ``digest`` (of the text; NULL: empty)."""
    others = [c for c in rows.columns if c != "text"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = byte_values(batch.column(0))
            failed = [[name for name, fails in checks.items() if fails(t)] for t in texts]
            digests = [hashlib.blake2b(t, digest_size=16).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(failed, pa.list_(pa.string())), pa.array(digests)],
                names=[*others, "failed", "digest"])

    kept = rows.select("text", *others)
    return kept.mapInArrow(check, ", ".join(f"`{n}` {t}" for n, t in kept.dtypes[1:])
                           + ", failed array<string>, digest binary")


def later_copies(checked: DataFrame) -> DataFrame:
    """``row_key`` of rows whose text a smaller ``doc_id`` has too.  A row
    without an id is neither smaller nor larger than another.

    Digests are only grouped, never joined on their own: a text with very many
    copies stays spread by id."""
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return checked.filter("doc_id IS NOT NULL").join(first, ["digest", "doc_id"], "left_anti").select("row_key")


def store_failures(failing: DataFrame) -> DataFrame:
    """``filter`` and ``row_key`` written once, one table of ids per filter."""
    session = failing.sparkSession
    path = scratch_path(session, "failing-ids")
    failing.select("row_key", "filter").write.partitionBy("filter").parquet(path)
    return session.read.schema("row_key long, filter string").parquet(path)


def _sets_before(orders: Sequence[Sequence[int]], everything: int) -> list[int]:
    """Sets of filters (sums of their bits) that stand before some step of an
    order, and those of all filters but one."""
    last = {everything - bit for order in orders for bit in order}
    return sorted(last | {sum(order[:step]) for order in orders for step in range(len(order))})


def _literal(value: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def _lookup(table: dict, key: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in table.items() for x in pair])[key]


def interactions(rows: DataFrame, failing: DataFrame, filters: Sequence[str],
                 losses: Sequence[str] = (), orders: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """What each filter removes at each step of each order, per part.

    ``rows`` holds ``row_key`` (no value twice), ``part`` and a boolean column
    for each of ``losses``; ``failing`` holds ``filter`` and ``row_key``.
    ``orders`` defaults to every order of ``filters``; their number limits
    filters to ``MAX_FILTERS``.  Ids that ``rows`` lacks, repeated failures and
    other filters count for nothing.  Without rows there are no parts.

    Returns ``part``, ``order`` (array), ``step`` (from 1), ``kept`` (after the
    step), ``removed``, ``redundant`` (failing, but removed before),
    ``unique_fails`` (failing no other filter), ``<loss>_lost`` for each loss
    (removed where it is true) and ``over_orders`` (what the step's filter
    removes, summed over all orders).
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"1 to {MAX_FILTERS} filters can be compared, not {len(filters)}")
    bits = {name: 2**i for i, name in enumerate(filters)}
    everything = sum(bits.values())
    turns = [[bits[f] for f in order] for order in (orders or permutations(filters))]
    ids = failing.filter(F.col("filter").isin(list(filters))).select(
        F.col("row_key").alias("failing_key"), _lookup(bits, F.col("filter")).alias("failed"))

    sets = F.explode(_literal(_sets_before(turns, everything), "array<int>"))
    survivors = (rows.select("row_key", "part", *losses).repartition("row_key")
                 .select("*", sets.alias("before"))
                 .join(ids, (F.col("row_key") == F.col("failing_key"))
                       & (F.col("before").bitwiseAND(F.col("failed")) != 0), "left_anti"))
    following = F.explode(F.filter(_literal(list(bits.values()), "array<int>"),
                                   lambda bit: F.col("before").bitwiseAND(bit) == 0))
    removed = (survivors.select("*", following.alias("bit"))
               .join(ids, (F.col("row_key") == F.col("failing_key"))
                     & (F.col("bit").bitwiseAND(F.col("failed")) != 0), "left_semi")
               .groupBy("part", "before", "bit")
               .agg(F.count("*").alias("removed"), *[F.count_if(loss).alias(f"{loss}_lost") for loss in losses]))
    removed = stored(removed, "removed-per-set")

    totals = removed.groupBy("part", "bit").agg(
        F.sum(F.when(F.col("before") == 0, F.col("removed"))).alias("failing"),
        F.sum(F.when(F.col("before") + F.col("bit") == everything, F.col("removed"))).alias("unique_fails"))
    steps = (rows.groupBy("part").agg(F.count("*").alias("in_part"))
             .select("*", F.posexplode(_literal(turns, "array<array<int>>")).alias("turn", "order"))
             .select("*", F.posexplode("order").alias("at", "bit"))
             .withColumn("before", F.aggregate(F.slice("order", 1, F.col("at")), F.lit(0),
                                               lambda a, b: a + b)))
    zero = F.lit(0).cast("long")
    counts = ["removed", "failing", "unique_fails", *[f"{loss}_lost" for loss in losses]]
    table = (steps.join(removed, ["part", "before", "bit"], "left").join(totals, ["part", "bit"], "left")
             .withColumns({c: F.coalesce(F.col(c), zero) for c in counts}))
    names = {bit: name for name, bit in bits.items()}
    return table.select(
        "part", F.transform("order", lambda bit: _lookup(names, bit)).alias("order"), (F.col("at") + 1).alias("step"),
        (F.col("in_part") - F.expr("sum(removed) OVER (PARTITION BY part, turn ORDER BY at)")).alias("kept"),
        "removed", (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails",
        *[f"{loss}_lost" for loss in losses],
        F.expr("sum(removed) OVER (PARTITION BY part, bit)").alias("over_orders"))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`interactions` of ``TEXT_CHECKS`` and ``COPIES`` (texts that a
    smaller id has too) over documents, per language, with the losses ``good``
    (labelled quality 1) and ``toxic``.

    NULL languages are the part of the empty string, NULL texts are empty.  A
    document counts as labelled if any of its labels says so.  ``docs`` must be
    a stored table (see ``with_row_key``).
    """
    rows = with_row_key(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                                    F.col("text").cast("string").alias("text")), "row_key")
    checked = stored(check_texts(rows, TEXT_CHECKS), "text-checks")
    failing = store_failures(
        checked.select("row_key", F.explode("failed").alias("filter"))
        .unionByName(later_copies(checked).withColumn("filter", F.lit(COPIES))))
    marked = labels.groupBy("doc_id").agg(
        *[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name)
          for c, name in (("quality", "good"), ("toxic", "toxic"))])
    known = checked.join(marked, "doc_id", "left").select(
        "row_key", "part", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    return interactions(known, failing, [*TEXT_CHECKS, COPIES], ["good", "toxic"])
