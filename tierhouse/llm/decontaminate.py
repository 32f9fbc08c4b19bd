"""Finds passages of benchmark items in training documents.

Spaced seeds find candidates: a mask lays over a few consecutive words and
hashes only the words at its marked places, so a changed word at another place
doesn't hide the match.  Hashes of all positions of the items and of the
documents are joined.  Around each hit, item and document are laid side by
side and compared word by word, tolerating substitutions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.texts import bound, with_row_key

# Together they find any 11 or more words of which two are changed, and any 8 or 9 with one.
MASKS = ("111111", "11011011", "11100111", "110101011")
OVERLAP_WORDS = 13
SIMILARITY = 0.8
BROADCAST_SEEDS = 1_000_000  # 32 bytes each
STRETCH = 20_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))),
                                  r"[^\p{L}\p{N}]+"), "")


def _seeds(texts: DataFrame, own_words: Column) -> DataFrame:
    """The other columns of ``texts``, ``at`` and ``seed`` for each mask at each
    position of the words; a text shorter than a mask has none.

    Each position gets a row with the hashes of the words that follow, so that
    seeds are hashed from plain columns."""
    width = max(map(len, MASKS))
    marks = texts.select("*", F.transform(own_words, lambda word: F.xxhash64(word)).alias("_marks"))
    following = F.arrays_zip(*[F.slice("_marks", i + 1, F.size("_marks")).alias(f"_w{i}") for i in range(width)])
    near = marks.select(*texts.columns, F.posexplode(following).alias("at", "_near")).select(
        *texts.columns, "at", "_near.*")
    seeds = [F.when(F.col(f"_w{len(mask) - 1}").isNotNull(), F.xxhash64(
        F.lit(number), *[F.col(f"_w{i}") for i, mark in enumerate(mask) if mark == "1"]))
        for number, mask in enumerate(MASKS)]
    return near.select(*texts.columns, "at", F.explode(F.array(*seeds)).alias("seed")).filter("seed IS NOT NULL")


def overlaps(docs: DataFrame, items: DataFrame, overlap_words: int = OVERLAP_WORDS,
             similarity: float = SIMILARITY) -> DataFrame:
    """``row_key``, ``doc_id``, ``item_id`` and ``overlap`` (the largest share
    of equal words) for each document that holds a passage of an item.

    A passage is a run of ``overlap_words`` aligned words (all of a shorter
    item) of which at least ``similarity`` are equal.  Items of under six words
    match nothing.  With the default settings, only changed copies of items of
    six, seven or ten words can be missed.  NULL texts have no words; items
    without an id are found as item NULL.  ``docs`` must be a stored table (see ``with_row_key``).
    """
    rows = with_row_key(docs.select(F.col("doc_id"), F.col("text")), "row_key")
    theirs = (items.select("item_id", words(F.col("text")).alias("item_words"))
              .filter(F.size("item_words") > 0).distinct()
              .withColumn("item", F.xxhash64("item_id", "item_words")))
    lengths = theirs.select("item", "item_words", F.size("item_words").alias("length"))
    seeds = _seeds(lengths, F.col("item_words")).select(
        "item", "length", "seed", F.col("at").alias("item_at"))
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    hits = (_seeds(rows.select("row_key", "text"), words(F.col("text"))).select("row_key", "at", "seed")
            .join(seeds, "seed")
            .select("row_key", "item", "length", (F.col("at") - F.col("item_at")).alias("shift"))
            .distinct())
    # a long text's hits are gathered by stretches of it, so that no row holds too many
    held = hits.groupBy(F.col("row_key").alias("owner"), F.floor(F.col("shift") / STRETCH)).agg(
        F.collect_set(F.struct("item", "length", "shift")).alias("hits"))
    # only the words beside the item go on, not the whole text for each hit
    beside = F.transform("hits", lambda hit: F.struct(hit["item"].alias("item"), F.transform(
        F.sequence(F.lit(0), hit["length"] - 1),
        lambda i: F.get("own", hit["shift"] + i)).alias("beside")))
    aligned = (rows.join(held, rows.row_key == held.owner)
               .select("row_key", "doc_id", words(F.col("text")).alias("own"), "hits")
               .select("row_key", "doc_id", F.inline(beside)).join(theirs, "item"))
    size = F.least(F.lit(overlap_words), F.size("item_words"))
    equal = F.zip_with("beside", "item_words", lambda own, word: F.when(own == word, 1).otherwise(0))
    share = F.array_max(F.transform(
        F.sequence(F.lit(0), F.size("equal") - size),
        lambda at: F.aggregate(F.slice("equal", at + 1, size), F.lit(0), lambda a, b: a + b))) / size
    return (aligned.withColumn("equal", equal).withColumn("overlap", share)
            .filter(F.col("overlap") >= similarity)
            .groupBy("row_key", "doc_id", "item_id").agg(F.max("overlap").alias("overlap")))


def without_overlaps(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """``docs`` without the documents that hold a passage of an item."""
    found = overlaps(docs, items, **settings).select(F.col("row_key").alias("_leaking_row")).distinct()
    keyed = with_row_key(docs, "_document_row")
    return keyed.join(found, keyed["_document_row"] == found["_leaking_row"], "left_anti").select(
        *[keyed[f"`{c}`"] for c in docs.columns])
