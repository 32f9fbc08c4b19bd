"""Repeated blocks of lines: only later copies go, and single lines stay."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm.rows import documents, stored, words
from tierhouse.llm.line_chunks import without_repeated_chunks


def test_repeated_blocks(spark, scratch_dir):
    block = [" ".join(words(5, i)) for i in range(30)]
    texts = {i: "\n".join([*[" ".join(words(4, 100 * i + k)) for k in range(i % 9)], *block,
                           *[" ".join(words(4, 100 * i + 50 + k)) for k in range(i % 4)]])
             for i in range(10, 20)}
    texts |= {1: None, 2: "", 3: block[3], 4: "\n\n\n", 5: "lone line\nother line"}
    docs = stored(spark, documents(spark, texts).selectExpr("*", "1 AS gone"), scratch_dir, "docs")
    rows = {r.doc_id: r for r in without_repeated_chunks(docs).collect()}
    assert len(rows) == len(texts)
    assert rows[10].text == texts[10] and rows[10].n_removed == 0
    for i in range(11, 20):
        left, own = Counter(rows[i].text.split("\n")), texts[i].split("\n")
        assert rows[i].n_lines == len(own) and rows[i].n_removed > 15
        assert set(own) - set(left) <= set(block)             # nothing else was touched
        assert sum(left.values()) + rows[i].n_removed == len(own)
    assert all(rows[i].text == (texts[i] or "") for i in (1, 2, 3, 5))


def test_repeated_rows_keep_one_copy(spark, scratch_dir):
    pick = random.Random(1)
    text = "\n".join(" ".join(words(3, pick.randint(0, 10**6))) for _ in range(40))
    docs = stored(spark, documents(spark, [(1, text), (1, text), (None, text)]), scratch_dir, "docs")
    rows = without_repeated_chunks(docs).collect()
    assert sorted(r.n_removed > 0 for r in rows) == [False, True, True]
    assert without_repeated_chunks(stored(spark, documents(spark, []), scratch_dir, "d")).count() == 0


def test_a_text_of_very_many_lines(spark, scratch_dir):
    long = "\n".join(f"line {i}" for i in range(60_000))
    docs = stored(spark, documents(spark, {1: long, 2: "before\n" + long}), scratch_dir, "docs")
    rows = {r.doc_id: r for r in without_repeated_chunks(docs).collect()}
    assert rows[1].n_removed == 0 and rows[1].text == long
    assert rows[2].n_lines == 60_001 and rows[2].n_removed > 40_000


def test_every_line_of_a_repeated_block_goes(spark, scratch_dir):
    own = iter(" ".join(words(4, 7_000 + i)) for i in range(1_000))
    blocks = {i: [next(own) for _ in range(2 + i % 4)] for i in range(40)}
    texts, left = {0: "\n".join(line for block in blocks.values() for line in block)}, {}
    for i, block in blocks.items():
        before, after = next(own), next(own)
        texts[i + 1] = "\n".join([before, *block, after])
        left[i + 1] = f"{before}\n{after}"
    texts |= {50: "\n".join(["again"] * 500), 51: "a\n\nb\n\nc", 52: "b\n\n\nd\na\n\ne", 53: "x\na\n\nb\ny"}
    left |= {0: texts[0], 50: "again\nagain", 51: texts[51], 52: texts[52], 53: "x\ny"}
    docs = stored(spark, documents(spark, texts), scratch_dir, "docs")
    assert {r.doc_id: r.text for r in without_repeated_chunks(docs).collect()} == left


def plainly_removed(texts: dict) -> dict:
    """What is left when each pair of neighbouring lines is looked up among all
    pairs before it."""
    first, left = {}, {}
    for i, text in sorted(texts.items()):
        own, gone = text.split("\n"), set()
        at = [k for k, line in enumerate(own) if line.strip()]
        for a, b in zip(at, at[1:], strict=False):
            row, end = first.setdefault("\n".join(own[a:b + 1]), (i, b))
            if row != i or a > end:
                gone.update(range(a, b + 1))
        left[i] = "\n".join(line for k, line in enumerate(own) if k not in gone)
    return left


def shuffled_blocks(seed: int) -> dict:
    """Made-up texts that share blocks of all lengths, few different lines and blank ones."""
    pick = random.Random(seed)
    blocks = [[pick.choice(["", "a", "b", f"line {pick.randint(0, 60)}", f"own {pick.random()}"])
               for _ in range(pick.randint(1, 25))] for _ in range(30)]
    return {i: "\n".join(line for _ in range(pick.randint(0, 6)) for line in pick.choice(blocks))
            for i in range(120)}


def test_equals_a_plain_search(spark, scratch_dir):
    texts = shuffled_blocks(3)
    docs = stored(spark, documents(spark, texts), scratch_dir, "docs")
    found = {r.doc_id: r.text for r in without_repeated_chunks(docs).collect()}
    assert found == plainly_removed(texts)


def test_equal_digests_of_different_lines_remove_nothing(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("tierhouse.llm.line_chunks._DIGEST_HEX", 2)   # nearly all digests meet others
    texts = {i: "\n".join(f"{i} {k}" for k in range(30)) for i in range(60)}
    docs = stored(spark, documents(spark, texts), scratch_dir, "docs")
    assert {r.doc_id: r.text for r in without_repeated_chunks(docs).collect()} == texts
