"""Web archives: an exact round trip, and joint reads."""

from __future__ import annotations

import gzip
import hashlib
import uuid

from tests.llm.rows import stored
from tierhouse.llm import warc

LONG, OTHER = "<p>" + "long page " * 200, "<p>é" + "other page " * 200
PAGES = [(1, "http://a/1", LONG), (2, "http://a/2 x\r\ny", LONG), (9, None, LONG), (3, "u", "short"),
         (4, "u", "short"), (5, "u", None), (6, "u", ""), (7, "v", OTHER), (7, "v", OTHER),
         (None, "w", OTHER), (None, "w", "\r\n\r\n"), (8, "w", "😀" * 100_000)]


def write(spark, scratch_dir, rows):
    pages = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                  "page_id long, url string, html string, row_key int, digest string")
    path = f"{scratch_dir}/archives-{uuid.uuid4().hex}"
    return warc.write_archives(stored(spark, pages, scratch_dir, "pages"), path), path


def test_round_trip(spark, scratch_dir):
    index, path = write(spark, scratch_dir, PAGES)
    rows = warc.read_records(index, path).collect()
    got = sorted(((r.page_id, r.payload_bytes, r.payload_digest) for r in rows), key=str)
    payloads = [(i, (h or "").encode()) for i, _, h in PAGES]
    assert got == sorted(((i, len(h), hashlib.sha1(h).hexdigest()) for i, h in payloads), key=str)
    by_id = {r.page_id: r for r in rows}
    assert (by_id[9].record_type, by_id[9].refers_to) == ("response", None)
    assert bytes(by_id[9].payload).decode() == LONG
    assert {(by_id[i].record_type, by_id[i].refers_to) for i in (1, 2)} == {("revisit", 9)}
    assert {by_id[i].record_type for i in (3, 4, 5, 6, 8)} == {"response"}
    others = [(r.record_type, r.refers_to) for r in rows
              if r.payload_digest == hashlib.sha1(OTHER.encode()).hexdigest()]
    assert sorted(others, key=str) == [("response", None), ("revisit", 7), ("revisit", 7)]


def test_selected_records_and_plain_gzip(spark, scratch_dir):
    index, path = write(spark, scratch_dir, PAGES)
    one = warc.read_records(index.filter("page_id = 8"), path).collect()
    assert len(one) == 1 and bytes(one[0].payload).decode() == PAGES[-1][2]
    row = index.filter("page_id = 3").first()
    with open(f"{path}/{row.file}", "rb") as file:
        whole = gzip.decompress(file.read())
    assert whole.startswith(b"WARC/1.1\r\n") and whole.endswith(b"\r\n\r\n")


def test_joint_reads():
    places = [(0, 10), (10, 5), (warc.READ_GAP + 16, 4), (warc.READ_GAP + 20, warc.READ_BYTES)]
    reads = list(warc.joint_reads(places))
    assert [r[2] for r in reads] == [places[:2], places[2:3], places[3:]]
    assert [r[:2] for r in reads] == [(0, 15), places[2], places[3]]
    assert list(warc.joint_reads([])) == []


def test_empty_table(spark, scratch_dir):
    index, path = write(spark, scratch_dir, [])
    assert warc.read_records(index, path).count() == 0
