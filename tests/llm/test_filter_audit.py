"""Counts of the filter audit equal a plain run of every order.  All texts,
languages and labels are made up here."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from tests.llm.rows import documents, stored, words
from tierhouse.llm.filter_audit import COPIES, TEXT_CHECKS, audit_documents, interactions

LABELS = "doc_id long, quality int, toxic int"


def plain_counts(rows, labels):
    """``rows``: id, text, language.  Every order is applied as it stands."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, _ in rows]
    least = {}
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    fails = []
    for (i, text, _), own in zip(rows, split, strict=True):
        text = text or ""
        fails.append({
            "few words": len(own) < 100,
            "repeated words": 100 * len(set(own)) < 80 * len(own),
            "many capitals": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "odd symbols": re.search("[#$%&*|]", text) is not None,
            COPIES: i is not None and least[text] < i})
    names = list(fails[0]) if fails else []
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    found, over_orders = {}, {}
    for part in {lang or "" for _, _, lang in rows}:
        own = [n for n, row in enumerate(rows) if (row[2] or "") == part]
        for order in permutations(names):
            left = set(own)
            for step, name in enumerate(order, 1):
                failing = {n for n in own if fails[n][name]}
                gone = left & failing
                alone = sum(sum(fails[n].values()) == 1 for n in failing)
                lost = [sum(rows[n][0] in ids for n in gone) for ids in (good, toxic)]
                redundant = len(failing - left)
                left -= gone
                found[part, order, step] = (len(left), len(gone), redundant, alone, *lost)
                over_orders[part, name] = over_orders.get((part, name), 0) + len(gone)
    return {key: (*value, over_orders[key[0], key[1][key[2] - 1]]) for key, value in found.items()}


def counts(found):
    return {(r.part, tuple(r.order), r.step): (r.kept, r.removed, r.redundant, r.unique_fails,
                                              r.good_lost, r.toxic_lost, r.over_orders)
            for r in found.collect()}


def test_every_order_of_odd_rows(spark, scratch_dir):
    pick = random.Random(5)
    rows = []
    for i in range(120):
        own = words(pick.choice([3, 99, 100, 150]), i % 50, "abcdefghijklmnop")
        if pick.random() < 0.3:
            own = own[:20] * (len(own) // 20 + 1)
        text = " ".join(own)
        text = text.upper() if pick.random() < 0.3 else text
        text += pick.choice(["", "", " 50%", " a|b", "  \x0b"])
        rows.append((pick.choice([i, i, i, i // 2]), text, pick.choice(["en", "de", None, ""])))
    rows += [(None, rows[0][1], "en"), (None, rows[0][1], "en"), (500, None, "en"), (501, "", None),
             (502, "É" * 10 + "A", "en"), (503, " \t\n", "fr"), (504, "word " * 300_000, "en")]
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1, None])) for i in range(0, 130, 2)]
    labels += [(4, 1, 1), (4, 0, 0), (None, 1, 1), (9_999, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr(
        "*", "1 AS part", "2 AS failed", "3 AS digest", "4 AS row_key")
    found = audit_documents(stored(spark, docs, scratch_dir, "docs"), spark.createDataFrame(labels, LABELS))
    assert counts(found) == plain_counts(rows, labels)


def test_no_rows(spark, scratch_dir):
    docs = stored(spark, documents(spark, []), scratch_dir, "docs")
    assert audit_documents(docs, spark.createDataFrame([], LABELS)).count() == 0


def test_chosen_orders(spark):
    """Failures of unknown rows and filters, and repeated ones, don't count."""
    rows = spark.createDataFrame([(i, "all") for i in range(10)], "row_key long, part string")
    failing = spark.createDataFrame(
        [("x", i) for i in (1, 2, 3, 3, 77)] + [("y", i) for i in (3, 4)] + [("z", 5)],
        "filter string, row_key long")
    found = interactions(rows, failing, ["x", "y"], orders=[["y", "x"]]).orderBy("step").collect()
    assert [tuple(r)[3:] for r in found] == [(8, 2, 0, 1, 2), (6, 2, 1, 2, 2)]
    with pytest.raises(ValueError, match="filters can be compared"):
        interactions(rows, failing, list("abcdefgh"))
    assert len(TEXT_CHECKS) == 4
