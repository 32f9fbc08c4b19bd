"""Source budgets, and the documents taken for them."""

from __future__ import annotations

from collections import Counter
from math import sqrt

import pytest

from tests.llm.rows import documents, words
from tierhouse.llm.mixture import ANY, budgets, family, mix, mixed_documents, share_out


def share(budget, weights, limits):
    """A plain version: fill nodes up until the rest fits all others."""
    given = [0.0] * len(weights)
    open_ones = [i for i in range(len(weights)) if weights[i] > 0 and limits[i] > 0]
    left = min(budget, sum(limits[i] for i in open_ones))
    while open_ones and left > 0:
        total = sum(weights[i] for i in open_ones)
        full = [i for i in open_ones if left * weights[i] / total >= limits[i]]
        for i in full or open_ones:
            given[i] = limits[i] if full else left * weights[i] / total
        if not full:
            break
        left -= sum(limits[i] for i in full)
        open_ones = [i for i in open_ones if i not in full]
    return given


def plain_budgets(tokens, budget, max_epochs, targets=None):
    targets = targets or {}

    def spread(prefix, leaves, amount):
        if list(leaves) == [prefix]:
            return {prefix: amount}
        children = {}
        for leaf, count in leaves.items():
            children.setdefault(leaf[:len(prefix) + 1], {})[leaf] = count
        sizes = {path: sum(c.values()) for path, c in children.items()}
        left = max(0, 1 - sum(targets.get(p, 0) for p in sizes))
        roots = sum(sqrt(n) for p, n in sizes.items() if p not in targets)
        weights = [targets[p] if p in targets else left * sqrt(n) / (roots or 1) for p, n in sizes.items()]
        parts = share(amount, weights, [n * max_epochs for n in sizes.values()])
        return {leaf: b for (path, own), part in zip(children.items(), parts, strict=True)
                for leaf, b in spread(path, own, part).items()}

    return spread((), dict(tokens), budget)


def found_budgets(spark, tokens, part, epochs, targets=None):
    leaves = spark.createDataFrame([(*k, n) for k, n in tokens.items()],
                                   "domain string, lang string, source string, tokens long")
    return {(r.domain, r.lang, r.source): r.budget for r in budgets(leaves, part, epochs, targets).collect()}


def test_share(spark):
    cases = [(10, [1, 1], [100, 100], [5, 5]), (10, [1, 1, 2], [1, 100, 100], [1, 3, 6]), (10, [1, 1], [2, 3], [2, 3]),
             (10, [0, 1], [100, 4], [0, 4]), (0, [1, 1], [5, 5], [0, 0]), (9, [1, 2, 3, 4], [1, 1, 1, 0], [1, 1, 1, 0]),
             (100, [5, 1, 1, 1], [10, 50, 20, 90], [10, 35, 20, 35])]
    rows = [(n, i, float(budget), float(w), float(limit)) for n, (budget, weights, limits, _) in enumerate(cases)
            for i, (w, limit) in enumerate(zip(weights, limits, strict=True))]
    nodes = spark.createDataFrame(rows, "parent int, node int, budget double, weight double, limit double")
    found = {(r.parent, r.node): r.budget for r in share_out(nodes, ["parent"], "node").collect()}
    for n, (budget, weights, limits, expected) in enumerate(cases):
        assert [found[n, i] for i in range(len(weights))] == pytest.approx(expected)
        assert share(budget, weights, limits) == pytest.approx(expected)


def test_shortages_go_to_siblings_first(spark):
    tokens = {("a", "en", "x"): 10, ("a", "en", "y"): 1_000, ("b", "en", "z"): 1_000}
    even = dict.fromkeys([("a",), ("b",), *[k[:2] for k in tokens], *tokens], 1.0)
    got = found_budgets(spark, tokens, 400 / 2_010, 1, even)
    assert got == pytest.approx({("a", "en", "x"): 10, ("a", "en", "y"): 190, ("b", "en", "z"): 200})
    # only what a whole branch can't use leaves it
    got = found_budgets(spark, tokens | {("a", "en", "y"): 100}, 400 / 1_110, 1, even)
    assert got == pytest.approx({("a", "en", "x"): 10, ("a", "en", "y"): 100, ("b", "en", "z"): 290})


def test_named_nodes_get_their_share(spark):
    tokens = {(d, lang, f"{d}{s}"): 100 * (s + 1) for d in "ab" for lang in ("en", None) for s in range(4)}
    targets = {("a",): 0.3, ("b", None): 0.5, ("a", "en", "a1"): 0.25, ("a", "en", "zz"): 0.5}
    total = sum(tokens.values())
    got = found_budgets(spark, tokens, 0.2, 1, targets)
    assert got == pytest.approx(plain_budgets(tokens, 0.2 * total, 1, {k: v for k, v in targets.items() if k[-1] != "zz"}))
    assert sum(b for (d, *_), b in got.items() if d == "a") == pytest.approx(0.3 * 0.2 * total)
    assert found_budgets(spark, tokens, 0.2, 1, {(ANY, "en"): 0.9}) == pytest.approx(
        found_budgets(spark, tokens, 0.2, 1, {("a", "en"): 0.9, ("b", "en"): 0.9}))
    names = [("src12", "src"), ("wiki-en-3", "wiki-en"), ("7", ""), ("web", "web"), (None, None)]
    assert [tuple(r) for r in spark.createDataFrame(names, "s string, f string").select("s", family("s")).collect()] == names


def corpus(spark):
    rows = [(i, " ".join(words(i % 20 + 1, i)), "en" if i % 3 else None, f"s{min(i % 8, 4)}", 1)
            for i in range(600)] + [(600, None, "en", None, 0), (600, "", "en", None, 0)]
    return spark.createDataFrame(rows, documents(spark, []).schema).selectExpr("*", "1 AS leaf", "2 AS place")


@pytest.mark.parametrize("epochs, part", [(1, 0.5), (4, 1.0)])
def test_documents_fill_their_budgets(spark, epochs, part):
    docs = corpus(spark)
    rows = mix(docs, part, epochs).collect()
    assert len(rows) == 602 and {r._epochs for r in rows} <= set(range(epochs + 1))
    size, taken = Counter(), Counter()
    for r in rows:
        path = (r._domain, r.lang, r.source)
        size[path] += len((r.text or "").split())
        taken[path] += r._epochs * r._tokens
    want = plain_budgets(size, part * sum(size.values()), epochs)
    for path, budget in want.items():
        assert budget - 20 <= taken[path] <= budget + 1e-6, path
    assert [r._epochs for r in mix(docs, part, epochs).orderBy("doc_id", "text").collect()] == [
        r._epochs for r in sorted(rows, key=lambda r: (r.doc_id, r.text is not None, r.text or ""))]
    chosen = mixed_documents(docs, budget_share=part, max_epochs=epochs)
    assert chosen.columns == docs.columns and chosen.count() == sum(r._epochs for r in rows)


def test_one_very_long_text(spark):
    docs = documents(spark, {1: "word " * 1_000_000, 2: "few words"})
    assert {r.doc_id: r._epochs for r in mix(docs).collect()} == {1: 1, 2: 1}


def test_empty_table(spark):
    assert mix(documents(spark, [])).count() == 0
