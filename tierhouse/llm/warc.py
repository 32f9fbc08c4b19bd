"""Web archives (WARC 1.1, one gzip member per record) with an index.

Tasks write archives of their rows and return an index row per record: file,
offset, length, URL and payload digest.  The index is what makes an archive
part of the result: files of lost or repeated tasks are in no index.  Readers
start from the index, sort the chosen records by place, and fetch neighbouring
ones in a single read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.texts import stored, with_row_key

REVISIT_BYTES = 1_000
READ_GAP = 64 << 10
TASK_BYTES = 128 << 20
READ_BYTES = 8 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_INDEX = ("file string, offset long, length long, url string, payload_digest string, "
          "page_id long, record_type string, refers_to long")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a Spark path (``file:/x``, ``hdfs://...``, ``/x``)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def _name(page_id: int | None, row_key: int) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{row_key}>"


def _page(name: str) -> int | None:
    page_id = name.split(":")[2]
    return int(page_id) if page_id else None


def record(page_id: int | None, row_key: int, url: str | None, payload: bytes, digest: str,
           first: tuple[int | None, int] | None, date: str) -> bytes:
    """One record as a gzip member; ``first`` names the page whose response a
    revisit stands for.  A revisit keeps the response's headers only."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if first else http + payload
    fields = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": _name(page_id, row_key),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first:
        fields |= {"WARC-Refers-To": _name(*first), "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z",
                   revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Archives ``page_id``, ``url``, ``html`` under ``path`` (shared storage)
    and returns the index, stored.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest id is a response and the others revisit it; of rows that
    repeat that id, one is the response.  A NULL payload is empty; a NULL id
    is smaller than any other.  ``pages`` must be a stored table (see
    ``with_row_key``).
    """
    rows = with_row_key(pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")), "row_key")
    rows = rows.withColumn("digest", F.sha1("html"))
    repeated = (rows.filter(F.octet_length("html") >= revisit_bytes).groupBy("digest")
                .agg(F.count("*").alias("n"), F.max(F.struct("page_id", "row_key")).alias("first"))
                .filter("n > 1").select(F.col("digest").alias("again"), "first"))
    typed = rows.join(repeated, rows.digest == repeated.again, "left").select(
        "page_id", "url", "html", "row_key", "digest", F.col("first.page_id").alias("first_id"),
        F.when(F.col("first.row_key") != F.col("row_key"), F.col("first.row_key"))
        .alias("first_key"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(path)
        store.create_dir(folder)
        file = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/{file}", compression=None) as out:
            for batch in batches:
                index = []
                for page_id, url, html, key, digest, first_id, first_key in zip(
                        *(c.to_pylist() for c in batch.columns), strict=True):
                    first = None if first_key is None else (first_id, first_key)
                    member = record(page_id, key, url, html.encode(), digest, first, date)
                    index.append((file, out.tell(), len(member), url, digest, page_id,
                                  "revisit" if first else "response", first and first_id))
                    out.write(member)
                yield _batch(index, _INDEX)

    return stored(typed.mapInArrow(write, _INDEX), "warc-index")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)],
        names=[name for name, _ in fields])


def joint_reads(places: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Offset, length and members of reads that cover the sorted ``places``:
    neighbours less than ``READ_GAP`` apart share one of up to ``READ_BYTES``."""
    held: list[tuple[int, int]] = []
    end = 0
    for offset, length in places:
        if held and (offset - end > READ_GAP or offset + length - held[0][0] > READ_BYTES):
            yield held[0][0], end - held[0][0], held
            held = []
        held.append((offset, length))
        end = offset + length
    if held:
        yield held[0][0], end - held[0][0], held


def read_records(index: DataFrame, path: str, payload: bool = True) -> DataFrame:
    """The records that ``index`` rows name: ``page_id``, ``url``,
    ``payload_bytes``, ``payload_digest`` (hex), ``record_type``, ``refers_to``
    and, if asked for, ``payload`` (NULL for revisits).  Length and digest are
    those of the full payload; a response that doesn't match its digest fails.
    """
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long") + (", payload binary" if payload else "")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(path)
        for batch in batches:
            by_file: dict[str, list[tuple[int, int]]] = {}
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_file.setdefault(file, []).append((offset, length))
            for file, places in by_file.items():
                with store.open_input_file(f"{folder}/{file}") as source:
                    for start, size, members in joint_reads(places):
                        data = source.read_at(size, start)
                        yield _batch([row(data[o - start:o - start + n]) for o, n in members], schema)

    def row(member: bytes) -> tuple:
        fields, http, content = parse(member)
        kind = fields["WARC-Type"]
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        if kind == "response" and hashlib.sha1(content).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        other = fields.get("WARC-Refers-To")
        return (_page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"],
                int(http["Content-Length"]), digest, kind, other and _page(other),
                content if kind == "response" else None)

    # the index says little of how much there is to read, so Spark can't tell how many tasks that takes
    size = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    return (index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(read, schema))
