"""Token files: an exact round trip against the tokenizer itself."""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, words
from tierhouse.llm import token_files as tf

ODD_TEXTS = ["", " ", "  a  b ", "a\n b", "a \n\n b\t", "it's  don't", "x <|endoftext|> y",
             "é ü  z \u0085", "\x1c a \x1d", "1234 5 !? ...", "😀 😀😀 ᠎ x", "\r\n a \r\n"]


@pytest.fixture(scope="module")
def contents():
    return tf.vocabulary()


@pytest.mark.parametrize("known, part", [(600_000, 1 << 20), (5, 40)])
def test_pieces_give_the_same_ids(contents, monkeypatch, known, part):
    monkeypatch.setattr(tf, "_KNOWN_PIECES", known)
    monkeypatch.setattr(tf, "_PART_CHARS", part)
    plain, encoder = Tokenizer.from_str(contents), tf.Encoder(contents)
    punctuated = "One, two. three?! (four) five) it's. né| x**** 7, ж. 漢, a.b c,, \u0250. é,\n\nB. "
    for text in [*ODD_TEXTS, " ".join(words(300, 1)), "\n".join(words(50, 2)), punctuated * 3]:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], dtype="<u4").tolist() == ids, repr(text)


def test_round_trip(spark, scratch_dir, contents):
    texts = dict(enumerate(ODD_TEXTS * 3, start=10)) | {3: None, 4: "long text " * 20_000}
    path = f"{scratch_dir}/tokens-{uuid.uuid4().hex}"
    tf.write_token_files(documents(spark, texts), path, contents, rows_per_file=5)
    got = tf.read_token_files(spark, path)
    rows = {r.doc_id: r for r in got.collect()}
    sums = {r.doc_id: r for r in tf.token_checksums(got).collect()}
    plain = Tokenizer.from_str(contents)
    start = 0
    for doc_id in sorted(texts):
        ids = [*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, tf.END_ID]
        row = rows[doc_id]
        assert (row.start, row.n_tokens, row.tokens) == (start, len(ids), ids)
        assert sums[doc_id].ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    assert len(rows) == len(texts)


def test_empty_and_repeated_rows(spark, scratch_dir, contents):
    for pairs in ([], [(1, "a"), (1, "a"), (None, "b"), (None, None)]):
        path = f"{scratch_dir}/tokens-{uuid.uuid4().hex}"
        extra = documents(spark, pairs).selectExpr("*", "1 AS first", "2 AS tokens")
        tf.write_token_files(extra, path, contents)
        rows = tf.token_checksums(tf.read_token_files(spark, path)).collect()
        assert len(rows) == len(pairs)
        if pairs:
            ends = sorted((r.start, r.start + r.n_tokens) for r in rows)
            assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))


def test_counts_are_read_without_tokens(spark, scratch_dir, contents):
    path = f"{scratch_dir}/tokens-{uuid.uuid4().hex}"
    tf.write_token_files(documents(spark, {1: "a b c"}), path, contents)
    plan = tf.read_token_files(spark, path).select("doc_id", "n_tokens")._jdf.queryExecution()
    assert "tokens:array" not in plan.executedPlan().toString()


def test_offsets_follow_part_numbers_of_any_length(spark, tmp_path):
    for part, doc_id, size in ((99_999, 1, 2), (10_001, 0, 3), (100_000, 2, 4)):
        row = {"doc_id": doc_id, "first": 0, "n_tokens": size, "tokens": [5] * size}
        pq.write_table(pa.Table.from_pylist([row]), tmp_path / f"part-{part:05}-x.parquet")
    rows = tf.read_token_files(spark, str(tmp_path)).select("doc_id", "start").collect()
    assert {r.doc_id: r.start for r in rows} == {0: 0, 1: 3, 2: 5}
