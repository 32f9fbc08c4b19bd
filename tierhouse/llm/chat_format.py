"""Formats conversations as token ids with a loss mask.

Each turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  A whole
conversation is encoded once.  Sorted spans of the texts to learn are then laid
over the sorted spans of the tokens, by binary search, to find the tokens that
count towards the loss.

The marks are tokens of their own, which no text can hold: in texts and roles,
``<|`` becomes ``<\\|``, and one more backslash joins those already between the
two characters, so that taking one away gives the text back.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.texts import byte_values

START, MIDDLE, END = b"<|im_start|>", b"<|im_sep|>", b"<|im_end|>"
LEARNED_ROLES = ("assistant",)
PART_BYTES = 1 << 20
_FORMATTED = "conv_id long, part int, text string, tokens array<int>, learned array<boolean>"
_TO_ESCAPE = re.compile(rb"<(\\*)\|")
_ESCAPED = re.compile(rb"<\\(\\*)\|")


def escape(text: bytes) -> bytes:
    return _TO_ESCAPE.sub(rb"<\\\1|", text) if b"|" in text else text


def unescape(text: bytes) -> bytes:
    return _ESCAPED.sub(rb"<\1|", text) if b"|" in text else text


class ChatTokenizer:
    """A byte-level BPE tokenizer that knows the marks of turns.

    Every character of such a tokenizer's entries stands for one byte, so the
    ids alone tell where each token begins and ends in the UTF-8 text."""

    def __init__(self, contents: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import AddedToken, Tokenizer
        self.tokenizer = Tokenizer.from_str(contents)
        self.tokenizer.add_special_tokens(
            [AddedToken(mark.decode(), normalized=False) for mark in (START, MIDDLE, END)])
        entries = self.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(entries.values()) + 1, np.int64)
        for entry, number in entries.items():
            self.sizes[number] = len(entry)
        for number, token in self.tokenizer.get_added_tokens_decoder().items():
            self.sizes[number] = len(token.content.encode())

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, np.int32) for e in found]

    def spans(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte of each token, and the byte after it."""
        ends = np.cumsum(self.sizes[tokens])
        return ends - self.sizes[tokens], ends


@functools.cache
def chat_tokenizer(contents: str) -> ChatTokenizer:
    """One tokenizer for all tasks of a Python process."""
    return ChatTokenizer(contents)


def tokens_within(starts: np.ndarray, ends: np.ndarray, spans: Sequence[tuple[int, int]]) -> np.ndarray:
    """Whether each token shares a byte with one of ``spans``; both are sorted."""
    change = np.zeros(len(starts) + 1, np.int64)
    if spans:
        begin, stop = np.array(spans, np.int64).T
        first = np.searchsorted(ends, begin, side="right")
        last = np.maximum(np.searchsorted(starts, stop, side="left"), first)
        np.add.at(change, first, 1)
        np.add.at(change, last, -1)
    return np.cumsum(change[:-1]) > 0


class _Part:
    """Turns of one conversation, written one after another."""

    def __init__(self, conversation: int | None, number: int) -> None:
        self.conversation, self.number, self.size = conversation, number, 0
        self.pieces: list[bytes] = []
        self.spans: list[tuple[int, int]] = []

    def add(self, role: bytes, text: bytes, learned: bool) -> None:
        head, text = START + escape(role) + MIDDLE, escape(text)
        begin = self.size + len(head)
        if learned and text:
            self.spans.append((begin, begin + len(text)))
        self.pieces += head, text, END
        self.size = begin + len(text) + len(END)


def format_conversations(conversations: DataFrame, contents: str,
                         learned_roles: Sequence[str] = LEARNED_ROLES,
                         part_bytes: int = PART_BYTES) -> DataFrame:
    """``conv_id``, ``part``, ``text`` (formatted), ``tokens`` and ``learned``
    (whether each token counts towards the loss) of ``conversations``
    (``conv_id``, ``turn``, ``role``, ``text``); ``contents`` is a tokenizer file's.

    Turns stand in ascending order, NULL first; turns that tie, by role and
    text; repeated rows are repeated turns.  NULL roles and texts are empty, and
    rows without an id are one conversation.  A conversation is one row, unless it has more than
    ``part_bytes``: a new part then begins at the next turn, with the same
    tokens as in one piece.  Rows of a conversation are together, in order.
    """
    learned = {role.encode() for role in learned_roles}

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Part]:
        part = None
        for batch in batches:
            for conversation, role, text in zip(
                    batch.column(0).to_pylist(), *map(byte_values, batch.columns[1:]), strict=True):
                if part is None or part.conversation != conversation:
                    if part:
                        yield part
                    part = _Part(conversation, 0)
                elif part.size > part_bytes:
                    yield part
                    part = _Part(conversation, part.number + 1)
                part.add(role, text, role in learned)
        if part:
            yield part

    def encode(group: list[_Part]) -> pa.RecordBatch:
        tokenizer = chat_tokenizer(contents)
        texts = [b"".join(part.pieces) for part in group]
        tokens = tokenizer.encode(texts)
        masks = [tokens_within(*tokenizer.spans(own), part.spans)
                 for own, part in zip(tokens, group, strict=True)]
        places = pa.array(np.cumsum([0, *map(len, tokens)]).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array([p.conversation for p in group], pa.int64()),
             pa.array([p.number for p in group], pa.int32()), pa.array(texts).cast(pa.string()),
             pa.ListArray.from_arrays(places, pa.array(np.concatenate(tokens))),
             pa.ListArray.from_arrays(places, pa.array(np.concatenate(masks)))],
            names=["conv_id", "part", "text", "tokens", "learned"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size = [], 0
        for part in parts(batches):
            group.append(part)
            size += part.size
            if size > part_bytes:
                yield encode(group)
                group, size = [], 0
        if group:
            yield encode(group)

    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                                *[F.col(c).cast("string").alias(c) for c in ("role", "text")])
    return (rows.repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "role", "text").mapInArrow(write, _FORMATTED))


def read_turns(text: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Role and text of each turn of a formatted text, as they were given."""
    for turn in text.split(START)[1:]:
        role, _, rest = turn.partition(MIDDLE)
        yield unescape(role), unescape(rest.removesuffix(END))


def learned_texts(text: bytes, tokens: np.ndarray, learned: np.ndarray,
                  tokenizer: ChatTokenizer) -> Iterator[bytes]:
    """The text under each run of tokens that count towards the loss."""
    starts, ends = tokenizer.spans(tokens)
    change = np.flatnonzero(np.diff(np.concatenate(([False], learned, [False])))).reshape(-1, 2)
    for first, last in change:
        yield unescape(text[starts[first]:ends[last - 1]])
