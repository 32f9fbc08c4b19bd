"""SimHash fingerprints and near-duplicate groups.

A document's fingerprint is the bitwise majority of its shingles' 64-bit
hashes.  Fingerprints that differ in few bits are linked, and documents are
grouped by following links.

Links are found among distinct fingerprints.  Two fingerprints within
``max_bits`` differing bits agree on at least ``blocks - max_bits`` of
``blocks`` bit blocks, so each combination of that many blocks gives a bucket
in which every linked pair meets at least once.  Within a bucket, a table of
Hamming distances to reference fingerprints (pivots) discards pairs: by the
triangle inequality, two fingerprints whose distances to any pivot differ by
more than ``max_bits`` cannot be linked.  Survivors are verified bit by bit.
A bucket reports only a spanning forest of its links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.components import connected_components
from tierhouse.llm.texts import byte_values, stored, with_row_key, word_blocks

SHINGLE_WORDS = 4
MAX_BITS = 4
PIVOTS = np.random.default_rng(20).integers(0, 2**64, 24, dtype=np.uint64)
# Buckets above this many distinct fingerprints are dealt out by a finer cut.
BUCKET_LIMIT = 20_000
FINE_BLOCKS = 12
# Up to this size, buckets are compared together, above it one by one.
SMALL_BUCKET = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the shingles' XXH64 (seed 42) bits; A-Z are lower-cased.
    Fewer words than a shingle give one shingle, no word gives zero."""
    ones = np.zeros(64, dtype=np.int64)
    total = 0
    held: list[bytes] = []
    for block in word_blocks(text.lower()):
        words = held + block
        if len(words) >= shingle_words:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = np.concatenate(([0], ends[:-1]))[:len(words) - shingle_words + 1]
            digest = xxhash.xxh64_digest
            hashes = b"".join([digest(joined[a:b], 42) for a, b in
                               zip(starts.tolist(), (ends[shingle_words - 1:] - 1).tolist(),
                                   strict=True)])
            bits = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
            for at in range(0, len(bits), 1 << 16):
                ones += np.unpackbits(bits[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
            total += len(bits)
            words = words[len(words) - shingle_words + 1:]
        held = words
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(held), 42) if held else 0
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``keys`` and ``fingerprint`` (the 64 bits as a signed long) per row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, shingle_words) for t in byte_values(batch.column(len(keys)))]
            marks = pa.array(np.array(values, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keys)], marks],
                                             names=[*keys, "fingerprint"])

    source = docs.select(*keys, F.col(text).cast("string").alias("_text"))
    schema = ", ".join(f"`{c}` {t}" for c, t in source.dtypes[:-1]) + ", fingerprint long"
    return source.mapInArrow(score, schema.removeprefix(", "))


def _block_masks(blocks: int, agreeing: int) -> list[int]:
    """Bit masks of every choice of ``agreeing`` among ``blocks`` blocks."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, agreeing)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _bucketed(nodes: DataFrame, blocks: int, max_bits: int) -> DataFrame:
    """Each fingerprint once per block choice, with that bucket's key."""
    masks = [_signed(m) for m in _block_masks(blocks, blocks - max_bits)]
    keys = F.array(*[F.struct(F.lit(i).alias("choice"),
                              F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)])
    return nodes.select("fingerprint", F.inline(keys))


class _Forest:
    """Union-find over positions of one array."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(self, x: int, y: int) -> bool:
        a, b = self.root(x), self.root(y)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def _near(marks: np.ndarray, table: np.ndarray, at: np.ndarray | int, others: np.ndarray,
          max_bits: int) -> np.ndarray:
    """Which of ``others`` are within ``max_bits`` of their counterpart in
    ``at`` (or of the one position ``at``), as places in ``others``."""
    places = np.arange(len(others))
    for distances in table:
        mine = distances[at] if np.isscalar(at) else distances[at[places]]
        places = places[np.abs(distances[others[places]] - mine) <= max_bits]
    mine = marks[at] if np.isscalar(at) else marks[at[places]]
    return places[np.bitwise_count(marks[others[places]] ^ mine) <= max_bits]


def _links_of_small(group: np.ndarray, marks: np.ndarray, table: np.ndarray, left: np.ndarray,
                    max_bits: int) -> list[tuple[int, int]]:
    """Compares the rows ``left`` with the rows of their group at growing
    distance, all groups at once."""
    forest = _Forest(len(marks))
    links = []
    step = 0
    while len(left):
        step += 1
        left = left[left + step < len(marks)]
        left = left[group[left] == group[left + step]]
        found = left[_near(marks, table, left, left + step, max_bits)]
        links += [(i, i + step) for i in found.tolist() if forest.join(i, i + step)]
    return links


def _links_of_large(marks: np.ndarray, table: np.ndarray, rest: np.ndarray,
                    max_bits: int) -> list[tuple[int, int]]:
    """Walks from row to row of one group.  A row that was reached leaves
    ``rest``, so many near copies cost little more than one look at each."""
    links = []
    reached: list[int] = []
    while len(rest):
        if reached:
            at = reached.pop()
        else:
            at, rest = int(rest[0]), rest[1:]
        places = _near(marks, table, at, rest, max_bits)
        if len(places):
            found = rest[places].tolist()
            links += [(at, other) for other in found]
            reached += found
            rest = np.delete(rest, places)
    return links


def _bucket_links(group: np.ndarray, marks: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions of linked rows in equal groups (``group`` is sorted): a
    spanning forest per group."""
    table = np.bitwise_count(marks[None, :] ^ PIVOTS[:, None]).astype(np.int16)
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.append(starts, len(group)))
    small = np.flatnonzero(np.repeat(sizes <= SMALL_BUCKET, sizes))
    links = _links_of_small(group, marks, table, small, max_bits)
    for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        if size > SMALL_BUCKET:
            links += _links_of_large(marks, table, np.arange(start, start + size), max_bits)
    return links


def _links_in_buckets(rows: DataFrame, max_bits: int) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), dtype=np.int64)
        for batch in _and_end(batches):
            if batch is not None:
                fresh = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64)
                                  for c in batch.columns])
                held = np.concatenate((held, fresh), axis=1)
            if not held.shape[1]:
                continue
            change = np.any(held[1:, 1:] != held[1:, :-1], axis=0)
            group = np.concatenate(([0], np.cumsum(change)))
            # the last bucket may go on in the next batch
            ready = len(group) if batch is None else int(np.searchsorted(group, group[-1]))
            marks = held[0, :ready]
            links = _bucket_links(group[:ready], marks.view(np.uint64), max_bits)
            held = held[:, ready:]
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(marks[a]), pa.array(marks[b])],
                                                 names=["src", "dst"])

    return (rows.select("fingerprint", "choice", "bits")
            .repartition("choice", "bits").sortWithinPartitions("choice", "bits")
            .mapInArrow(compare, "src long, dst long"))


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def links(nodes: DataFrame, max_bits: int = MAX_BITS,
          bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct ``fingerprint``
    values of ``nodes`` within ``max_bits`` bits of each other.

    The number of blocks follows the number of fingerprints, to keep chance
    meetings in a bucket rare.  Fingerprints in a bucket above
    ``bucket_limit`` leave it and meet again in buckets of a finer cut, whose
    size the bits left free bound.
    """
    count = nodes.count()
    blocks = max_bits + (2 if count < 1 << 23 else 3 if count < 1 << 28 else 4)
    buckets = _bucketed(nodes, blocks, max_bits)
    large = (buckets.groupBy("choice", "bits").count()
             .filter(F.col("count") > bucket_limit).select("choice", "bits"))
    large = large.checkpoint()
    if large.isEmpty():
        return _links_in_buckets(buckets, max_bits)
    crowded = buckets.join(large, ["choice", "bits"], "left_semi").select("fingerprint").distinct()
    fine = _bucketed(crowded, max(FINE_BLOCKS, blocks + 1), max_bits)
    return (_links_in_buckets(buckets.join(large, ["choice", "bits"], "left_anti"), max_bits)
            .unionByName(_links_in_buckets(fine, max_bits)))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """One row per document: ``row_key``, ``doc_id``, ``fingerprint`` (long),
    ``component`` (the group's smallest fingerprint, never NULL) and
    ``component_id``, the smallest id reachable over links.

    NULL texts count as empty; all documents without words share fingerprint
    zero.  NULL ids never become a component's id unless it has no other.
    """
    base = with_row_key(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                        "row_key")
    marked = stored(fingerprints(base, ["row_key", "doc_id"], "text", shingle_words),
                    "fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(links(nodes.select("fingerprint"), max_bits, bucket_limit))
    placed = nodes.join(members, nodes.fingerprint == members.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_mark = placed.join(smallest, "component").select("fingerprint", "component", "component_id")
    return marked.join(by_mark, "fingerprint").select(
        "row_key", "doc_id", "fingerprint", "component", "component_id")


def fingerprint_hex(mark: str = "fingerprint"):
    return F.lpad(F.lower(F.hex(F.col(mark))), 16, "0")


def keep_one_per_group(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the first row of
    the smallest id.  ``docs`` must be a stored table (see ``with_row_key``)."""
    groups = near_duplicate_groups(docs, **settings)
    kept = groups.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    kept = kept.select(F.col("first.row_key").alias("_kept_row"))
    keyed = with_row_key(docs, "_document_row")
    return keyed.join(kept, keyed["_document_row"] == kept["_kept_row"], "left_semi").select(
        *[keyed[f"`{c}`"] for c in docs.columns])
