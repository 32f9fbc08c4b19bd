"""Removes passages that occur more than once anywhere in a corpus.

A window is a run of ``WINDOW`` consecutive words of one document.  A word is
removed when some window over it has the same words as a window that starts
at another place, in this document or any other.

Windows are not compared one by one.  Each window's minimiser is its run of
``ANCHOR`` words with the smallest hash (the leftmost, on a tie); equal
windows have equal minimisers.  Consecutive windows that share one occurrence
of a minimiser form a span, which stays one packed string of words.

1. Every span is noted by minimiser, content hash and place, without its text.
   A minimiser met once cannot belong to a repeated window: its span is done.
2. Spans whose whole content occurs more than once are repeated throughout.
3. The remaining spans, mostly at the edges of repeated passages, travel as
   packed strings to their minimiser's bucket, with one copy of each other span
   of that minimiser.  Sorting the windows of a bucket finds equal ones exactly.
4. Minimisers with very many different spans would overfill a bucket: their
   windows are counted singly, by two independent 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.texts import byte_values, stored, with_row_key, word_blocks

WINDOW = 35
ANCHOR = 8
BUCKET_LIMIT = 20_000
_SEGMENT = 1 << 20
_PLACE = np.uint64(_SEGMENT * 2 - 1)
_FACTORS = np.random.default_rng(6).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Words:
    """A text's words joined by one space, where each starts, and their hashes."""

    def __init__(self, text: bytes) -> None:
        digest = xxhash.xxh3_64_digest
        joined, sizes, marks = [], [np.zeros(1, np.int64)], []
        for block in word_blocks(text):
            if block:
                joined.append(b" ".join(block))
                sizes.append(np.fromiter(map(len, block), np.int64, len(block)) + 1)
                marks.append(b"".join([digest(w) for w in block]))
        self.text = b" ".join(joined)
        self.starts = np.cumsum(np.concatenate(sizes))
        self.hashes = np.frombuffer(b"".join(marks), np.uint64)

    def __len__(self) -> int:
        return len(self.hashes)

    def cut(self, first: np.ndarray, count: np.ndarray) -> Iterator[bytes]:
        """The packed strings of ``count`` words from ``first`` on."""
        text = self.text
        ends = self.starts[first + count] - 1
        return (text[a:b] for a, b in zip(self.starts[first].tolist(), ends.tolist(), strict=True))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def spans(hashes: np.ndarray, window: int = WINDOW,
          anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of each span."""
    windows = len(hashes) - window + 1
    if windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = len(hashes) - anchor + 1
    mixed = np.zeros(runs, np.uint64)
    for i in range(anchor):
        mixed += (hashes[i:i + runs] >> np.uint64(1)) * _FACTORS[i]
    mixed ^= mixed >> np.uint64(29)
    mixed *= _FACTORS[-1]
    width = window - anchor + 1
    found = []
    for at in range(0, windows, _SEGMENT):
        part = mixed[at:min(at + _SEGMENT, windows) + width - 1]
        ranked = (part & ~_PLACE) | np.arange(len(part), dtype=np.uint64)
        place = (_sliding_least(ranked, width) & _PLACE).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
        found.append((first + at, np.diff(np.append(first, len(place))),
                      part[place[first]].view(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _table(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _note_spans(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """``minimiser``, ``content`` hash, ``row_key``, ``first`` and ``windows``."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row_key, text in zip(batch.column(0).to_pylist(), byte_values(batch.column(1)),
                                     strict=True):
                words = _Words(text)
                first, count, least = spans(words.hashes, window, anchor)
                if len(first):
                    content = np.fromiter(
                        map(xxhash.xxh3_64_intdigest, words.cut(first, count + window - 1)),
                        np.uint64, len(first)).view(np.int64)
                    found.append((least, content, np.full(len(first), row_key), first, count))
            if found:
                least, content, keys, first, count = (
                    np.concatenate(c) for c in zip(*found, strict=True))
                yield _table(minimiser=least, content=content, row_key=keys,
                             first=first, windows=count.astype(np.int32))

    return docs.select("row_key", "text").mapInArrow(
        note, "minimiser long, content long, row_key long, first long, windows int")


_PACKED = "bucket long, packed binary, row_key long, first long, windows int, copies long"


def _pack(docs: DataFrame, chosen: DataFrame, window: int, singly: bool) -> DataFrame:
    """The packed strings of ``chosen`` spans; ``singly``: one row per window,
    with its hash as bucket and a second hash as string."""
    per_row = chosen.groupBy(F.col("row_key").alias("owner")).agg(
        F.collect_list(F.struct("minimiser", "first", "windows", "copies")).alias("chosen"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            flat = lists.flatten()
            least, first, count, copies = (
                flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4))
            ends = np.cumsum(lists.value_lengths().to_numpy())
            for row_key, text, a, b in zip(
                    batch.column(0).to_pylist(), byte_values(batch.column(1)),
                    [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                at, size, bucket, many = first[a:b], count[a:b], least[a:b], copies[a:b]
                if singly:
                    many, at = np.repeat(many, size), np.concatenate(
                        [np.arange(x, x + n) for x, n in zip(at, size, strict=True)])
                    size = np.ones(len(at), np.int64)
                packed = list(_Words(text).cut(at, size + window - 1))
                if singly:
                    bucket = np.fromiter((xxhash.xxh64_intdigest(p, 1) for p in packed),
                                         np.uint64, len(packed)).view(np.int64)
                    packed = [xxhash.xxh3_64_digest(p) for p in packed]
                yield _table(bucket=bucket, packed=packed, row_key=np.full(len(at), row_key),
                             first=at, windows=size.astype(np.int32), copies=many)

    rows = docs.join(per_row, docs.row_key == per_row.owner)
    return rows.select("row_key", "text", "chosen").mapInArrow(pack, _PACKED)


def repeated_windows(packed: list[bytes], copies: list[int], window: int) -> list[list[int]]:
    """For each packed string, the windows that another string holds too, or
    that this one stands for several times."""
    windows, owner = [], []
    for i, string in enumerate(packed):
        starts = np.cumsum([0, *[len(w) + 1 for w in string.split(b" ")]]).tolist()
        for at, end in zip(starts, starts[window:], strict=False):
            windows.append(string[at:end - 1])
            owner.append(i)
    begins = {}
    for position, i in enumerate(owner):
        begins.setdefault(i, position)
    order = sorted(range(len(windows)), key=windows.__getitem__)
    found: list[list[int]] = [[] for _ in packed]
    at = 0
    while at < len(order):
        end = at + 1
        while end < len(order) and windows[order[end]] == windows[order[at]]:
            end += 1
        if end - at > 1 or copies[owner[order[at]]] > 1:
            for position in order[at:end]:
                found[owner[position]].append(position - begins[owner[position]])
        at = end
    return found


def _count_in_buckets(packed: DataFrame, window: int) -> DataFrame:
    """``row_key``, ``first``, ``windows`` of runs of repeated windows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for rows in (zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches):
            out = []
            for row in rows:
                if row[0] != bucket:
                    out += compare(held)
                    bucket, held = row[0], []
                held.append(row)
            if out:
                yield as_table(out)
        if out := compare(held):
            yield as_table(out)

    def compare(held: list[tuple]) -> list[tuple[int, int, int]]:
        if len(held) < 2:
            return []
        found = repeated_windows([r[1] for r in held], [r[5] for r in held], window)
        return [(row[2], row[3] + i, 1) for row, own in zip(held, found, strict=True)
                if row[5] == 1 for i in own]

    def as_table(out: list[tuple[int, int, int]]) -> pa.RecordBatch:
        keys, first, size = np.array(out, np.int64).T
        joined = np.lexsort((first, keys))
        keys, first = keys[joined], first[joined]
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (first[1:] != first[:-1] + 1)))
        begin = np.flatnonzero(new)
        return _table(row_key=keys[begin], first=first[begin],
                      windows=np.diff(np.append(begin, len(keys))).astype(np.int32))

    return (packed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(count, "row_key long, first long, windows int"))


def _repeated_runs(docs: DataFrame, noted: DataFrame, window: int, bucket_limit: int) -> DataFrame:
    # stored, so that the join doesn't keep the grouping's shuffle and Spark can split a common minimiser
    met_again = stored(noted.groupBy("minimiser").count().filter("count > 1").select("minimiser"), "met-again")
    noted = stored(noted.join(met_again, "minimiser"), "repeated-minimisers")
    # all first() of one aggregate take the same row
    contents = noted.groupBy("minimiser", "content").agg(
        F.count("*").alias("copies"), F.first("row_key").alias("row_key"),
        F.first("first").alias("first"), F.first("windows").alias("windows"))
    contents = stored(contents, "span-contents")
    whole = noted.join(contents.filter("copies > 1").select("minimiser", "content"),
                       ["minimiser", "content"]).select("row_key", "first", "windows")
    open_ones = stored(contents.groupBy("minimiser").agg(
        F.count("*").alias("different"), F.min("copies").alias("least"),
    ).filter("different > 1 AND least = 1"), "open-minimisers")
    chosen = contents.join(open_ones, "minimiser")
    in_buckets = _count_in_buckets(
        _pack(docs, chosen.filter(F.col("different") <= bucket_limit), window, singly=False), window)
    crowded = chosen.filter(F.col("different") > bucket_limit)
    found = whole.unionByName(in_buckets)
    if crowded.isEmpty():
        return found
    single = _pack(docs, crowded, window, singly=True)
    again = single.groupBy("bucket", "packed").agg(F.sum("copies").alias("all_copies"))
    singly = single.filter("copies = 1").join(again.filter("all_copies > 1"), ["bucket", "packed"])
    return found.unionByName(singly.select("row_key", "first", "windows"))


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                              window: int = WINDOW, anchor: int = ANCHOR,
                              bucket_limit: int = BUCKET_LIMIT,
                              keep_text: bool = True) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and, unless
    ``keep_text`` is off, ``kept_text``: the kept words joined by one space.

    Words are what stands between ASCII white space, unchanged.  NULL texts
    have none.  ``docs`` must be a stored table (see ``with_row_key``).
    """
    rows = with_row_key(docs.select(F.col(doc_id).alias("doc_id"),
                                    F.col(text).cast("string").alias("text")), "row_key")
    noted = stored(_note_spans(rows, window, anchor), "spans")
    runs = _repeated_runs(rows.select("row_key", "text"), noted, window, bucket_limit)
    per_row = runs.groupBy(F.col("row_key").alias("owner")).agg(
        F.collect_list(F.struct("first", "windows")).alias("runs"))
    joined = rows.join(per_row, rows.row_key == per_row.owner, "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for content, own in zip(byte_values(batch.column(1)), batch.column(2), strict=True):
                words = [w for block in word_blocks(content) for w in block]
                total = len(words)
                if own.is_valid:
                    first, count = (own.values.field(i).to_numpy().astype(np.int64)
                                    for i in range(2))
                    change = np.zeros(total + 1, np.int64)
                    np.add.at(change, first, 1)
                    np.add.at(change, first + count + window - 1, -1)
                    words = list(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))
                kept = b" ".join(words)
                out.append((total, total - len(words), hashlib.sha256(kept).hexdigest(),
                            kept.decode() if keep_text else None))
            columns = [pa.array(c, t) for c, t in zip(
                zip(*out, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string()),
                strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    result = joined.select("doc_id", "text", "runs").mapInArrow(
        remove, f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, n_removed long, "
                "kept_sha256 string, kept_text string")
    return result if keep_text else result.drop("kept_text")
