"""Removal of repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import documents, stored, words
from tierhouse.llm import repeated_spans
from tierhouse.llm.repeated_spans import without_repeated_passages


def expected(pairs, window: int) -> list[tuple]:
    own = [(i, (t or "").encode().split()) for i, t in pairs]
    seen = Counter(tuple(w[k:k + window]) for _, w in own for k in range(len(w) - window + 1))
    out = []
    for i, w in own:
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1
                for j in range(window)}
        kept = [x for k, x in enumerate(w) if k not in gone]
        out.append((i, len(w), len(gone), b" ".join(kept).decode()))
    return sorted(out, key=str)


def corpus() -> list[tuple]:
    pick = random.Random(4)
    passages = [words(n, n) for n in (9, 10, 11, 25, 60)]
    pairs = []
    for i in range(120):
        parts = [words(pick.randint(0, 40), 1000 * i + k) for k in range(3)]
        for passage in pick.sample(passages, pick.randint(0, 2)):
            cut = pick.randint(0, 3)
            parts.insert(pick.randint(0, 3), passage[cut:])
        pairs.append((i, pick.choice(" \n\t").join(w for p in parts for w in p)))
    pairs += [(200, None), (201, ""), (202, "x " * 400), (203, "a b c " * 90), (204, pairs[3][1]),
              (205, " ".join(words(10, 1))), (5, pairs[5][1]), (None, pairs[7][1]),
              (206, "é ü " * 12), (207, "one\x0btwo\x1cthree " * 4)]
    return pairs


@pytest.mark.parametrize("segment", [1 << 20, 16])
def test_spans_cover_each_window_once(monkeypatch, segment):
    monkeypatch.setattr(repeated_spans, "_SEGMENT", segment)
    monkeypatch.setattr(repeated_spans, "_PLACE", np.uint64(segment * 2 - 1))
    hashes = np.random.default_rng(1).integers(0, 50, 300, dtype=np.uint64) << np.uint64(40)
    first, count, least = repeated_spans.spans(hashes, 10, 3)
    covered = [w for a, n in zip(first, count, strict=True) for w in range(a, a + n)]
    assert covered == list(range(291)) and len(least) == len(first)


@pytest.mark.parametrize("limit", [20_000, 2])
def test_matches_plain_count(spark, scratch_dir, limit):
    pairs = corpus()
    docs = stored(spark, documents(spark, pairs).selectExpr("*", "1 AS row_key", "2 AS first"),
                  scratch_dir, "docs")
    got = without_repeated_passages(docs, window=10, anchor=3, bucket_limit=limit).collect()
    rows = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got), key=str)
    assert rows == expected(pairs, 10)


def test_empty_table(spark, scratch_dir):
    docs = stored(spark, documents(spark, []), scratch_dir, "docs")
    assert without_repeated_passages(docs).count() == 0
