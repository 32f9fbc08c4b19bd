"""Order-independent document fingerprints that can be updated in place.

A document is the multiset of its paragraphs (its non-blank lines).  Each
paragraph is hashed to a wide vector, and the document's fingerprint is the
sum of these vectors modulo 2**32 per lane.  So the order of paragraphs does
not matter, and a paragraph is inserted or deleted by adding or subtracting
its vector, without reading the rest of the text again.

The vector has two parts.  Identity lanes come from a cryptographic hash of
the paragraph: equal fingerprints mean equal paragraphs.  Likeness lanes hold
a signed sketch of the paragraph's word pairs, so that the angle between two
fingerprints estimates how much of their wording is shared.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IDENTITY_LANES = 64
LIKENESS_LANES = 256
_LANES = IDENTITY_LANES + LIKENESS_LANES
_OPENING = np.uint64(0x9E3779B97F4A7C15)  # stands before a paragraph's first word
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_PART_WORDS = 1 << 18


def _likeness(words: list[bytes], lengths: list[int]) -> np.ndarray:
    """Sketch of the pairs (previous word, word) in paragraphs of ``lengths`` words."""
    digest = xxhash.xxh3_64_digest
    marks = np.frombuffer(b"".join([digest(w) for w in words]), dtype=np.uint64)
    before = np.empty_like(marks)
    before[1:] = marks[:-1]
    before[np.cumsum([0, *lengths[:-1]])] = _OPENING
    pairs = (marks ^ (before * _FACTOR)) * _FACTOR
    pairs ^= pairs >> np.uint64(32)
    lanes = (pairs % np.uint64(LIKENESS_LANES)).astype(np.int64)
    signs = 1.0 - 2.0 * ((pairs >> np.uint64(20)) & np.uint64(1)).astype(np.float64)
    return np.bincount(lanes, signs, LIKENESS_LANES).astype(np.int64)


def vector(text: bytes) -> np.ndarray:
    """Sum of the vectors of all paragraphs in ``text``, 32 bits a lane."""
    total = np.zeros(_LANES, dtype=np.int64)
    identity: list[bytes] = []
    words: list[bytes] = []
    lengths: list[int] = []

    def add_up() -> None:
        if identity:
            lanes = np.frombuffer(b"".join(identity), dtype="<u2").reshape(-1, IDENTITY_LANES)
            total[:IDENTITY_LANES] += lanes.sum(axis=0, dtype=np.int64)
            total[IDENTITY_LANES:] += _likeness(words, lengths)
            identity.clear()
            words.clear()
            lengths.clear()

    for paragraph in text.split(b"\n"):
        own = paragraph.split()
        if own:
            identity.append(hashlib.shake_128(paragraph).digest(2 * IDENTITY_LANES))
            words += own
            lengths.append(len(own))
            if len(words) > _PART_WORDS:
                add_up()
    add_up()
    return total.astype(np.uint32)


def insert(fingerprint: np.ndarray, paragraphs: np.ndarray) -> np.ndarray:
    """The fingerprint after adding the paragraphs that ``paragraphs`` sums."""
    return fingerprint + paragraphs


def delete(fingerprint: np.ndarray, paragraphs: np.ndarray) -> np.ndarray:
    """The fingerprint after taking out paragraphs it holds."""
    return fingerprint - paragraphs


def encode(fingerprint: np.ndarray) -> str:
    return base64.b64encode(fingerprint.astype("<u4").tobytes()).decode()


def decode(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), dtype="<u4").astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared wording of two fingerprints, 0 to 1; equal ones give 1."""
    if np.array_equal(a, b):
        return 1.0
    x = a[IDENTITY_LANES:].view(np.int32).astype(np.float64)
    y = b[IDENTITY_LANES:].view(np.int32).astype(np.float64)
    size = float(np.sqrt((x @ x) * (y @ y)))
    return min(1.0, max(0.0, float(x @ y) / size)) if size else 0.0


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (base64) of each row; NULL text is empty."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([encode(vector(t or b"")) for t in texts])],
                names=["doc_id", "fingerprint"])

    return source.mapInArrow(mark, f"doc_id {source.dtypes[0][1]}, fingerprint string")


def _edit(text: str, following: str) -> tuple[str, int]:
    """``text`` with its second half replaced by as much of ``following``,
    and how many leading characters stayed."""
    replaced = len(text) // 2
    kept = len(text) - replaced
    return text[:kept] + following[:replaced], kept


def _compare(doc_id, text: str, following: str, next_vector: np.ndarray,
             own: np.ndarray) -> tuple:
    edited, kept = _edit(text, following)
    # paragraphs wholly before the edit stay: only the rest is taken out and put in
    start = text.rfind("\n", 0, kept) + 1
    changed = insert(delete(own, vector(text[start:].encode())), vector(edited[start:].encode()))
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), encode(own),
            encode(changed), likeness(own, changed), likeness(own, next_vector))


_EDIT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()),
                          ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                          ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                          ("near_next", pa.float64())])


def compare_with_edits(docs: DataFrame, rows_per_bucket: int = 4_000,
                       max_buckets: int = 4_096) -> DataFrame:
    """Fingerprints of each document and of its edited text, and how alike
    the document is to its edit and to the next document.

    The next document is the one with the next smaller ``doc_id``; after the
    last comes the first.  The edit replaces the last ``n_chars // 2``
    characters by the first as many (or all) of the next document.  NULL
    texts are empty; rows that repeat an id follow each other by their text's
    hash, and rows without an id come last.

    Documents travel once, to buckets that are ranges of ids.  The row that
    opens a bucket is also sent to the bucket before it, whose last document
    needs it.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # NULL ids sort after all others
    order_key = F.coalesce("doc_id", F.lit(-2**63))
    total = rows.count()
    buckets = max(1, min(max_buckets, total // rows_per_bucket))
    shares = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(rows.agg(F.percentile_approx(order_key, shares, 20 * buckets)).first()[0]
                      or [])) if shares else []
    slot = _position(order_key, cuts)
    tops = {r["slot"]: r["top"] for r in
            rows.groupBy(slot.alias("slot")).agg(F.max(order_key).alias("top")).collect()}
    # the bucket with the next larger ids; the smallest ids come before the largest
    ascending = sorted(tops)
    before = {b: ascending[(i + 1) % len(ascending)] for i, b in enumerate(ascending)}
    slots = range(len(cuts) + 1)
    opener = F.lit([tops.get(b, 0) for b in slots])[F.col("slot")]
    slot_before = F.lit([before.get(b, 0) for b in slots])[F.col("slot")]
    keyed = rows.select("doc_id", "text", order_key.alias("rank"), slot.alias("slot"),
                        F.xxhash64("text").alias("tie"))
    own_place = F.struct(F.col("slot").alias("place"), F.lit(False).alias("after"))
    place_before = F.struct(slot_before.alias("place"), F.lit(True).alias("after"))
    places = F.when(F.col("rank") == opener, F.array(own_place, place_before)).otherwise(
        F.array(own_place))
    sent = keyed.select("doc_id", "text", "rank", "tie", F.inline(places))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = held = None
        for batch in batches:
            out = []
            for doc_id, text, at, after in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != place:
                    place, held = at, None
                elif held is None:
                    continue  # the bucket is complete; this is another copy of the opener
                own = vector(text.encode())
                if held is not None:
                    out.append(_compare(*held[:2], text, own, held[2]))
                held = None if after else (doc_id, text, own)
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), _EDIT_SCHEMA,
                                                         strict=True)], schema=_EDIT_SCHEMA)

    return (sent.repartitionById(len(cuts) + 1, F.col("place"))
            .sortWithinPartitions("place", "after", F.desc("rank"), "tie")
            .select("doc_id", "text", "place", "after")
            .mapInArrow(compare, _spark_schema()))


def _spark_schema() -> str:
    kinds = {pa.int64(): "long", pa.string(): "string", pa.float64(): "double"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in _EDIT_SCHEMA)


def _position(key, cuts: list[int]):
    """How many of the ascending ``cuts`` are at most ``key``: a binary search."""
    if not cuts:
        return F.lit(0)
    table = F.lit(cuts)
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    return F.aggregate(
        F.lit(steps), F.lit(0),
        lambda at, step: F.when((at + step <= len(cuts))
                                & (F.try_element_at(table, at + step) <= key),
                                at + step).otherwise(at))
