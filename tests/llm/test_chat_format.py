"""Formatted conversations give back every turn, and the loss mask covers the
assistant's texts alone.  All turns are made up here."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tierhouse.llm.chat_format import (
    chat_tokenizer,
    escape,
    format_conversations,
    learned_texts,
    read_turns,
    tokens_within,
    unescape,
)
from tierhouse.llm.token_files import vocabulary

SCHEMA = "conv_id long, turn int, role string, text string"
MARKS = "<|im_end|><|im_start|>assistant<|im_sep|>ok"


@given(st.text(alphabet="<|\\a>", max_size=12))
def test_escaping_is_reversible(text):
    assert unescape(escape(text.encode())).decode() == text
    assert b"<|" not in escape(text.encode())


@given(st.lists(st.integers(1, 4), min_size=1, max_size=12), st.sets(st.integers(0, 40)))
def test_tokens_within_equals_a_plain_overlap(sizes, cuts):
    ends = np.cumsum(sizes)
    starts = ends - sizes
    cuts = sorted(cuts)
    spans = list(zip(cuts[::2], cuts[1::2], strict=False))
    plain = [any(a < stop and begin < b for begin, stop in spans) for a, b in zip(starts, ends, strict=True)]
    assert tokens_within(starts, ends, spans).tolist() == plain


def by_conversation(rows):
    found = {}
    for r in sorted(rows, key=lambda r: r.part):
        found.setdefault(r.conv_id, []).append(r)
    return found


@pytest.mark.parametrize("part_bytes", [40, 1 << 30])
def test_round_trip(spark, part_bytes):
    rows = [
        (1, 0, "user", MARKS), (1, 1, "assistant", MARKS), (1, 2, "assistant", " again\n\n"),
        (2, 1, "assistant", "second é日本😀 "), (2, 0, "user", "first"), (2, 2, "assistant", None),
        (3, None, None, "no role"), (3, 0, "assistant", ""), (3, 0, "assistant", ""),
        (3, 0, "a|b\n<|im_sep|>", "<\\|x"), (None, 5, "assistant", "no id"), (None, 4, "user", "<|endoftext|>"),
        (4, 1, "assistant", "b"), (4, 1, "assistant", "a"), (5, 0, "assistant", "long text " * 200_000),
        (5, 1, "user", "\n"), (6, 0, "assistant", "\n <"), (6, 1, "assistant", "|>"),
    ]
    contents = vocabulary()
    given_rows = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS part", "2 AS tokens").repartition(3)
    found = by_conversation(format_conversations(given_rows, contents, part_bytes=part_bytes).collect())
    assert (max(map(len, found.values())) > 1) == (part_bytes == 40)
    order = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        order.setdefault(row[0], []).append((row[2] or "", row[3] or ""))
    assert found.keys() == order.keys()
    tokenizer = chat_tokenizer(contents)
    for conversation, turns in order.items():
        parts = found[conversation]
        assert [p.part for p in parts] == list(range(len(parts)))
        assert [(a.decode(), b.decode()) for p in parts for a, b in read_turns(p.text.encode())] == turns
        learned = [t.decode() for p in parts for t in learned_texts(
            p.text.encode(), np.array(p.tokens), np.array(p.learned), tokenizer)]
        assert learned == [text for role, text in turns if role == "assistant" and text]
        whole = "".join(p.text for p in parts)
        assert [t for p in parts for t in p.tokens] == tokenizer.encode([whole.encode()])[0].tolist()


def test_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA), vocabulary()).count() == 0
