"""Order-independent fingerprints against plain recomputation."""

from __future__ import annotations

import hashlib

import numpy as np

from tests.llm.rows import documents, words
from tierhouse.llm import multiset_hash as mh


def test_order_and_increments():
    lines = [" ".join(words(12, i)) for i in range(6)]
    whole = mh.vector("\n".join(lines).encode())
    assert np.array_equal(whole, mh.vector("\n\n".join(reversed(lines)).encode()))
    part = mh.delete(whole, mh.vector(lines[2].encode()))
    assert np.array_equal(part, mh.vector("\n".join(lines[:2] + lines[3:]).encode()))
    assert np.array_equal(mh.insert(part, mh.vector(lines[2].encode())), whole)
    assert not np.array_equal(whole, part)
    # a repeated paragraph counts each time
    assert not np.array_equal(mh.vector(lines[0].encode()),
                              mh.vector(f"{lines[0]}\n{lines[0]}".encode()))
    assert np.array_equal(mh.decode(mh.encode(whole)), whole)


def test_likeness_follows_shared_wording():
    a, b = words(400, 1), words(400, 2)
    whole, other = mh.vector(" ".join(a).encode()), mh.vector(" ".join(b).encode())
    half = mh.vector(" ".join(a[:200] + b[:200]).encode())
    assert 0.3 < mh.likeness(whole, half) < 0.7
    assert mh.likeness(whole, other) < 0.25
    assert mh.likeness(whole, whole) == 1
    empty = mh.vector(b"")
    assert mh.likeness(empty, empty) == 1 and mh.likeness(empty, whole) == 0


def expected(pairs):
    rows = sorted(((i, t or "") for i, t in pairs), key=lambda r: -r[0])
    for k, (i, text) in enumerate(rows):
        following = rows[(k + 1) % len(rows)][1]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        yield (i, len(text), hashlib.sha256(edited.encode()).hexdigest(),
               mh.encode(mh.vector(text.encode())), mh.encode(mh.vector(edited.encode())))


def test_compare_with_edits(spark):
    texts = {i: "\n".join(" ".join(words(i % 7 + 1, i * 10 + k)) for k in range(i % 5))
             for i in range(0, 90, 3)}
    texts |= {100: None, 101: "", 102: "é ü 😀 ñ\n\nx", 103: "one " * 30_000, 7: "\n\n"}
    docs = documents(spark, texts)
    for rows_per_bucket in (1, 5, 1_000):
        got = mh.compare_with_edits(docs, rows_per_bucket=rows_per_bucket).collect()
        assert sorted(tuple(r)[:5] for r in got) == sorted(expected(texts.items()))
        assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_compare_with_edits_odd_tables(spark):
    assert mh.compare_with_edits(documents(spark, [])).count() == 0
    one = mh.compare_with_edits(documents(spark, {5: "abcd"})).collect()
    assert one[0].edited_sha256 == hashlib.sha256(b"abab").hexdigest()
    repeated = documents(spark, [(1, "a b"), (1, "a b"), (None, "c d"), (None, None), (2, "e f")])
    assert mh.compare_with_edits(repeated, rows_per_bucket=1).count() == 5
    clashing = repeated.selectExpr("*", "1 AS place", "2 AS rank", "3 AS fingerprint")
    assert mh.compare_with_edits(clashing).count() == 5


def test_fingerprints(spark):
    rows = mh.fingerprints(documents(spark, {1: "a b\nc", 2: "c\na b", 3: None})).collect()
    marks = {r.doc_id: r.fingerprint for r in rows}
    assert marks[1] == marks[2] != marks[3]


def test_likeness_of_long_repetitive_texts():
    text = b"again and " * 32_760
    assert mh.likeness(mh.vector(text), mh.vector(text + b"again and " * 20)) > 0.99
