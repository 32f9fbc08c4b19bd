"""Benchmark passages in documents, with and without changed words."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm.rows import documents, stored, words
from tierhouse.llm.decontaminate import overlaps, without_overlaps

ITEM = words(30, 1)


def changed(own: list[str], every: int) -> list[str]:
    return ["changed" if i % every == every - 1 else w for i, w in enumerate(own)]


def test_overlaps(spark, scratch_dir):
    lead, tail = words(40, 2), words(40, 3)
    texts = {
        1: " ".join(lead + ITEM + tail),
        2: " ".join(lead + changed(ITEM, 6) + tail),          # one word in six differs
        3: " ".join(lead + ["x".join(p) for p in zip(ITEM[::2], ITEM[1::2])] + tail),
        4: ", ".join(ITEM[5:25]).upper(),                     # part of it, other punctuation
        5: " ".join(lead + ITEM[:7] + tail),                  # too short a passage
        6: " ".join(lead * 20), 7: None, 8: "", 9: " ".join(ITEM * 50),
    }
    items = spark.createDataFrame(
        [(1, " ".join(ITEM)), (1, " ".join(ITEM)), (2, None), (3, "two words"), (None, "a b c")],
        "item_id long, text string")
    docs = stored(spark, documents(spark, [*texts.items(), (1, texts[1])]).selectExpr("*", "1 AS item_id"),
                  scratch_dir, "docs")
    rows = overlaps(docs, items).collect()
    assert sorted(r.doc_id for r in rows) == [1, 1, 2, 4, 9]
    assert {r.item_id for r in rows} == {1}
    assert {r.doc_id: r.overlap < 1 for r in rows} == {1: False, 2: True, 4: False, 9: False}
    kept = without_overlaps(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5, 6, 7, 8]
    nothing = stored(spark, documents(spark, []), scratch_dir, "docs")
    assert overlaps(nothing, items).count() == 0 == overlaps(docs, items.limit(0)).count()


def test_items_without_an_id_or_with_a_repeated_one(spark, scratch_dir):
    other = words(25, 5)
    docs = stored(spark, documents(spark, {1: " ".join(ITEM), 2: " ".join(other), 3: "clean"}),
                  scratch_dir, "docs")
    items = spark.createDataFrame([(None, " ".join(ITEM)), (7, " ".join(other)), (7, " ".join(words(9, 6)))],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.overlap) for r in overlaps(docs, items).collect()}
    assert found == {(1, None, 1.0), (2, 7, 1.0)}


def test_any_two_changed_words_of_a_passage(spark, scratch_dir):
    texts, item_rows = {}, []
    for size in (11, 12, 13):
        own = words(size, size)
        item_rows.append((size, " ".join(own)))
        for pair in combinations(range(size), 2):
            texts[len(texts)] = " ".join("changed" if i in pair else w for i, w in enumerate(own))
    docs = stored(spark, documents(spark, texts), scratch_dir, "docs")
    items = spark.createDataFrame(item_rows, "item_id long, text string")
    assert {r.doc_id for r in overlaps(docs, items).collect()} == set(texts)


def test_equals_a_plain_comparison(spark, scratch_dir):
    """Made-up items of 13 words and more, copied with up to four words changed."""
    pick = random.Random(8)
    items = {i: words(pick.randint(13, 30), 100 + i) for i in range(12)}
    texts = {}
    for i in range(150):
        own = words(40, 1_000 + i)
        copied = list(items[i % 12])
        for at in pick.sample(range(len(copied)), pick.randint(0, 4)):
            copied[at] = "changed"
        begin = pick.randint(0, 40)
        texts[i] = own[:begin] + copied[:pick.randint(10, 30)] + own[begin:]
    expected = {}
    for i, own in texts.items():
        for item, theirs in items.items():
            best = 0
            for shift in range(-len(theirs), len(own)):
                equal = [0 <= shift + k < len(own) and own[shift + k] == w for k, w in enumerate(theirs)]
                best = max(best, *(sum(equal[k:k + 13]) for k in range(len(theirs) - 12)))
            if best / 13 >= 0.8:
                expected[i, item] = best / 13
    docs = stored(spark, documents(spark, {i: " ".join(t) for i, t in texts.items()}), scratch_dir, "docs")
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.overlap for r in overlaps(docs, table).collect()}
    assert found == pytest.approx(expected) and 30 < len(found) < 150
