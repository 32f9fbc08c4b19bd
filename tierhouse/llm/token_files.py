"""Token-id files: Parquet with one list of ids per document.

Ids are dictionary-encoded and packed to as few bits as the vocabulary needs;
ids, offsets and counts of documents are delta-encoded.  Row groups are small
and pages carry an index, so a reader can fetch counts alone, or the tokens of
a few documents, without reading the rest.  Documents stand in ascending id
order over all files.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END_ID = 2
ROW_GROUP_BYTES = 16 << 20
PAGE_ROWS = 2_000
_KNOWN_PIECES = 1_000_000
_PART_CHARS = 1 << 20
_PUNCTUATION = ".,;:!?|*$%&#()"
_GAP = re.compile(r"(?<=\S) (?=\S)")


def vocabulary(path: str | None = None) -> str:
    """Contents of a tokenizer file (default: ``byte_bpe_50k.json`` in the
    folder ``$TOKENIZER_DIR``), to send to the tasks."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering pieces.

    Such a tokenizer never merges across a single space between two visible
    characters, so a text's ids are those of its pieces, cut there, in a row.
    Texts that name an added token go through the tokenizer whole.  The pieces
    met first stay remembered, up to a fixed number.
    """

    def __init__(self, contents: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(contents)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.known: dict[str, bytes] = {}  # by piece, with the space before it
        self.tails: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        out = []
        for text in texts:
            if self.added and self.added.search(text):
                out += self._ids([text])
            else:
                out.append(b"".join(self._encode_part(p) for p in _parts(text)))
        return out

    def _encode_part(self, text: str) -> bytes:
        first, *pieces = text.split(" ")
        ids = list(map(self.known.get, pieces))
        missing = [i for i, known in enumerate(ids) if known is None] if None in ids else []
        last: list[str] = []
        if _uneven(first) or any(_uneven(pieces[i]) for i in missing):
            # white space beside a space stays with it, and is not remembered
            first, *pieces = _GAP.split(text)
            last = [" " + piece for piece in pieces[-1:]]
            pieces = pieces[:-1]
            ids = list(map(self.known.get, pieces))
            missing = [i for i, known in enumerate(ids) if known is None]
        if missing:
            found = self._learn({pieces[i] for i in missing})
            for i in missing:
                ids[i] = found[pieces[i]]
        return b"".join([*self._ids([first]), *ids, *self._ids(last)])

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of pieces that follow a space.  Punctuation after a Latin letter
        is encoded apart, so that each word is encoded once for all of it."""
        parts = []
        for piece in pieces:
            word = piece.rstrip(_PUNCTUATION)
            whole = not word or not ("A" <= word[-1] < "\u0250" and word[-1].isalpha())
            parts.append((piece, piece, "") if whole else (piece, word, piece[len(word):]))
        known, tails = self.known, self.tails
        fresh = list({word for _, word, _ in parts if word not in known})
        own = dict(zip(fresh, self._ids([" " + w for w in fresh]), strict=True))
        new = list({tail for _, _, tail in parts if tail not in tails})
        tails.update(zip(new, self._ids(new), strict=True))
        found = {piece: (own.get(word) or known[word]) + tails[tail]
                 for piece, word, tail in parts}
        if len(known) < _KNOWN_PIECES:
            known.update(own)
            known.update(found)
        if len(tails) > _KNOWN_PIECES:
            tails.clear()
        return found


def _uneven(piece: str) -> bool:
    return not piece or piece[0].isspace() or piece[-1].isspace()


def _parts(text: str) -> Iterator[str]:
    """A long text in parts of about a million characters, cut between words."""
    start = 0
    while len(text) - start > _PART_CHARS and (gap := _GAP.search(text, start + _PART_CHARS)):
        yield text[start:gap.start()]
        start = gap.start()
    if start < len(text):
        yield text[start:]


@functools.cache
def _encoder(contents: str) -> Encoder:
    """One encoder for all tasks of a Python process."""
    return Encoder(contents)


_SCHEMA = "doc_id long, first long, n_tokens long, tokens array<int>"


def write_token_files(docs: DataFrame, path: str, contents: str, end_id: int = END_ID,
                      rows_per_file: int = 10_000) -> None:
    """Writes ``doc_id``, ``first`` (ids before the document in its file),
    ``n_tokens`` and ``tokens`` to ``path``, which must not exist yet.

    Each document ends with ``end_id``; NULL and empty texts hold only it.
    Rows without an id come first, rows that repeat an id follow each other
    by their text's hash.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(contents)
        end = np.array([end_id], dtype="<u4").tobytes()
        before = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = [i + end for i in encoder.encode(texts)]
                sizes = np.array([len(i) // 4 for i in ids], dtype=np.int64)
                ends = np.cumsum(sizes)
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], ends)).astype(np.int32)),
                    pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(before + ends - sizes), pa.array(sizes), tokens],
                    names=["doc_id", "first", "n_tokens", "tokens"])
                before += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    files = max(rows.sparkSession.sparkContext.defaultParallelism,
                -(-rows.count() // rows_per_file))
    (rows.repartitionByRange(files, F.asc_nulls_first("doc_id"), F.xxhash64("text"))
     .sortWithinPartitions(F.asc_nulls_first("doc_id"), F.xxhash64("text"))
     .mapInArrow(encode, _SCHEMA)
     .write.option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.row.count.limit", PAGE_ROWS)
     .option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary#doc_id", "false")
     .option("parquet.enable.dictionary#first", "false")
     .option("parquet.enable.dictionary#n_tokens", "false")
     .option("compression", "zstd").option("maxRecordsPerFile", 0)
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``tokens``.  Only the columns a caller selects are read.  Offsets of
    files come from their counts: one number per file."""
    rows = spark.read.schema(_SCHEMA).parquet(path).withColumn(
        "file", F.col("_metadata.file_name"))
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    # names pad part numbers to five digits only, so they don't sort as text
    part = F.regexp_extract("file", r"^part-(\d+)", 1).try_cast("long")
    before = sizes.select("file", (F.sum("size").over(
        Window.orderBy(part, "file").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .alias("before"))
    # one row per file, and write_token_files bounds the number of files
    return rows.join(F.broadcast(before), "file").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "tokens")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the crc32 of the ids (as
    little-endian unsigned 32-bit integers) of rows from token files."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids = memoryview(np.ascontiguousarray(lists.values.to_numpy(), dtype="<i4")).cast("B")
            cuts = (lists.offsets.to_numpy().astype(np.int64) * 4).tolist()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")
