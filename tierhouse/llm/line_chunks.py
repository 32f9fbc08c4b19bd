"""Removes blocks of lines that stand in the corpus more than once.

Documents are cut into chunks of lines where a rolling hash over the hashes of
neighbouring lines says so.  A cut depends on two lines only, so a repeated
block is cut alike wherever it stands, and most of it is found as whole chunks.
What is left of a block at its ends, and blocks too short to fill a chunk, are
found as pairs of neighbouring lines.  Chunks and pairs are looked up in the
whole corpus by a digest, and removed only where their bytes equal those of the
first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.texts import bound, stored, with_row_key

_DIGEST_HEX = 32
#: A cut falls where these bits of the rolling hash are zero: every fourth line.
_CUT_BITS = 3


def _content(own: Column, first: Column, last: Column) -> Column:
    return F.array_join(F.slice(own, first + 1, last - first + 1), "\n")


def _piece(own: Column, first: Column, last: Column, *more: Column) -> Column:
    mark = F.unhex(F.substring(F.sha2(_content(own, first, last), 256), 1, _DIGEST_HEX))
    return F.struct(first.alias("first"), last.alias("last"), mark.alias("mark"), *more)


def _chunks(lines: Column) -> Column:
    """Structs of ``first`` and ``last`` line, ``mark`` and ``pairs``: a piece
    for each line of the chunk with text and the next such line, which may be
    that of the next chunk.  Blank lines between belong to the piece."""

    def starts(at: Column, hashes: Column) -> Column:
        def cut(i: Column) -> Column:
            rolled = F.shiftleft(F.get(hashes, i - 2), 1).bitwiseXOR(F.get(hashes, i - 1))
            return (i == 0) | F.coalesce(rolled.bitwiseAND(F.lit(_CUT_BITS)) == 0, F.lit(False))
        return F.filter(F.transform(at, lambda _, i: i), cut)

    def of_lines(own: Column) -> Column:
        with_text = F.filter(F.sequence(F.lit(0), F.size(own) - 1),
                             lambda i: F.get(own, i).rlike(r"\S"))

        def of_places(at: Column) -> Column:
            hashes = F.transform(at, lambda i: F.xxhash64(F.get(own, i)))
            pairs = F.filter(F.transform(at, lambda first, i: _piece(own, first, F.get(at, i + 1))),
                             lambda pair: pair["last"].isNotNull())

            def chunk(begin: Column, pairs: Column, start: Column, i: Column) -> Column:
                end = F.coalesce(F.get(begin, i + 1), F.size(at))
                return _piece(own, F.get(at, start), F.get(at, end - 1),
                              F.slice(pairs, start + 1, end - start).alias("pairs"))

            return bound(pairs, lambda pairs: bound(
                bound(hashes, lambda hashes: starts(at, hashes)),
                lambda begin: F.transform(begin, lambda start, i: chunk(begin, pairs, start, i))))

        return bound(with_text, of_places)

    return bound(lines, of_lines)


def _with_first(pieces: DataFrame, name: str) -> DataFrame:
    """``pieces`` with the place of the first piece of the same mark, and
    ``again``: whether the piece is a later one.  One that shares a line with
    the first is not."""
    # stored, so that Spark can split the rows of a very common piece in the join
    known = stored(pieces.groupBy("mark")
                   .agg(F.count("*").alias("n"),
                        F.min(F.struct("doc_id", "row_key", "first", "last")).alias("kept"))
                   .filter("n > 1").select("mark", F.struct("kept.row_key", "kept.first", "kept.last")
                                           .alias("kept")), name)
    again = (F.col("row_key") != F.col("kept.row_key")) | (F.col("first") > F.col("kept.last"))
    return pieces.join(known, "mark", "left").withColumn("again", F.coalesce(again, F.lit(False)))


def _equal_in_bytes(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The places of ``found`` whose text is that of their first occurrence."""
    later = found.select("row_key", F.struct("first", "last", "kept", F.lit(False).alias("is_first")).alias("place"))
    firsts = found.select("kept").distinct().select("kept.row_key", F.struct(
        "kept.first", "kept.last", "kept", F.lit(True).alias("is_first")).alias("place"))
    places = later.unionByName(firsts).groupBy(F.col("row_key").alias("owner")).agg(
        F.collect_list("place").alias("places"))
    texts = stored(rows.join(places, rows.row_key == places.owner).select("row_key", F.inline(bound(
        F.split("text", "\n"), lambda own: F.transform("places", lambda place: F.struct(
            *[place[name].alias(name) for name in ("first", "last", "kept", "is_first")],
            _content(own, place["first"], place["last"]).alias("content")))))), "repeated-texts")
    originals = texts.filter("is_first").select("kept", F.col("content").alias("original"))
    return texts.filter("NOT is_first").join(originals, "kept").filter("content = original")


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_removed`` and ``text`` (what is left) per row.

    The first occurrence is that of the smallest id (NULL first), then of the
    first row and line; each line stays where the corpus has it first.  Of a
    long run of one line, the first two stay.  Single lines are never removed,
    also not with blank lines beside them.  NULL texts count as empty.
    ``docs`` must be a stored table (see ``with_row_key``).
    """
    rows = with_row_key(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit(""))
                                    .alias("text")), "row_key")
    lines = F.split("text", "\n")
    chunks = stored(rows.select("row_key", "doc_id", F.inline(_chunks(lines))), "line-chunks")
    several = F.col("last") > F.col("first")
    judged = stored(_with_first(chunks.withColumn("mark", F.when(several, F.col("mark"))), "repeated-chunks"),
                    "judged-chunks")
    # no pair inside a removed chunk is the first of its kind, so the others find
    # their first occurrence without it
    outside = F.filter("pairs", lambda pair: ~F.col("again") | (pair["last"] > F.col("last")))
    pairs = stored(judged.select("row_key", "doc_id", F.inline(outside)), "line-pairs")
    place = ["row_key", "first", "last", "kept"]
    found = stored(judged.filter("again").select(place).unionByName(
        _with_first(pairs, "repeated-pairs").filter("again").select(place)), "repeated-places")
    removed = (_equal_in_bytes(rows, found).groupBy(F.col("row_key").alias("owner"))
               .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))).alias("gone")))
    joined = rows.join(removed, rows.row_key == removed.owner, "left")
    left = bound(lines, lambda own: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(own) - 1), "gone"),
        lambda at: F.get(own, at)), "\n"))
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(left)
    return joined.select("doc_id", F.size(lines).alias("n_lines"),
                         F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"), kept.alias("text"))
