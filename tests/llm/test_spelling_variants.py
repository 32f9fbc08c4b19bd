"""Near words equal a comparison of all pairs.  All words are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import documents, stored
from tierhouse.llm.spelling_variants import letter_runs, one_letter_apart, spelling_variants, variants


def edits(a, b):
    row = np.arange(len(b) + 1)
    for i, x in enumerate(a):
        last, row = row, np.zeros_like(row)
        row[0] = i + 1
        for j, y in enumerate(b):
            row[j + 1] = min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1)
    return row[-1]


def plain_variants(words, times=10):
    near = {w: [v for v in words if abs(len(v) - len(w)) <= 1 and edits(w, v) == 1] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= times * words[w] else None
    found = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (words[w], len(near[w]), form[w], form[w] and words[form[w]], root)
    return found


def as_dict(df):
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}


def changed(word, pick, letters):
    at = pick.randrange(len(word))
    return word[:at] + pick.choice(["", pick.choice(letters), pick.choice(letters) + word[at]]) + word[at + 1:]


@pytest.mark.parametrize("subtree_words", [5, 20_000])
def test_equals_all_pairs(spark, scratch_dir, subtree_words):
    """Words of few letters, so that many share all counts and subtrees need slices."""
    pick, letters = random.Random(3), "enabé"
    words = {}
    for _ in range(60):
        word, n = "".join(pick.choices(letters, k=pick.randint(7, 9))), 10 ** pick.randint(0, 4)
        for _ in range(6):
            if len(word) >= 7:
                words[word] = n
            word, n = changed(word, pick, letters), max(1, n // pick.choice([1, 10, 100]))
    words |= {"e" * 40: 5, "e" * 41: 50, "e" * 39: 50, "n" * 200_000: 7, "n" * 199_999: 70}
    table = stored(spark, spark.createDataFrame(list(words.items()), "word string, n long"), scratch_dir, "words")
    found = as_dict(variants(table, subtree_words=subtree_words))
    long = {w: found.pop(w) for w in list(words) if len(w) > 100}
    assert long == {"n" * 200_000: (7, 1, "n" * 199_999, 70, "n" * 199_999),
                    "n" * 199_999: (70, 1, None, None, "n" * 199_999)}
    assert found == plain_variants({w: n for w, n in words.items() if len(w) < 100})
    assert any(root not in (form, w) for w, (*_, form, _, root) in found.items())


def test_words_of_texts(spark, scratch_dir):
    texts = {1: "Elephant elephant, ELEPHANT!" * 10, 2: "elefant elephan elephan", 3: None, 4: "", 5: "Él÷phant1elephant",
             6: "日本elephan\nshort shor", 7: "word " * 1_500_000 + "Éléphant éléphant éléphant"}
    docs = stored(spark, documents(spark, texts).selectExpr("*", "1 AS word", "2 AS n"), scratch_dir, "docs")
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts.values()
                    for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    kept = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    assert as_dict(spelling_variants(docs)) == plain_variants(kept)
    assert spelling_variants(stored(spark, documents(spark, []), scratch_dir, "none")).count() == 0


def test_small_steps():
    assert [one_letter_apart("abc", w) for w in ("abc", "ab", "abcd", "xabc", "axc", "a", "acb")] == [
        False, True, True, True, True, False, False]
    runs = [r for part in letter_runs("AÀz a-b " * 1_000_000) for r in part]
    assert len(runs) == 3_000_000 and runs[:3] == [b"a\xc0z", b"a", b"b"]
