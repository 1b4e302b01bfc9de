"""WARC archives read back, and archives that must be refused."""

from __future__ import annotations

import hashlib
import io
import struct

import pytest
import zstandard

from nightledger.llm import warc

PAGES = "id long, target string, payload binary, digest string"


def test_records_come_back_and_equal_payloads_refer_to_the_first(spark, tmp_path):
    shared, short = b"<p>" + "é中".encode() * 40, b"short"
    rows = [(i, f"http://a.example/{i}", b"<html>%d</html>" % i * 20) for i in range(300)]
    rows += [(500 - i, "http://copy.example/", shared) for i in range(90)]
    rows += [(600, None, None), (601, "http://x.example/\r\nWARC-Type: made-up", b""), (602, "", short), (603, "", short)]
    rows += [(604, "u", b"WARC/1.1\r\n\r\n" * 20), (605, "u", b"x" * 3_000_000), (None, "u", shared), (None, "u", b"y" * 200)]
    rows += [(700, "twice", b"z" * 150), (700, "twice", b"z" * 150)]
    pages = spark.createDataFrame([(*r, "clashing name") for r in rows], PAGES).repartition(3)
    folder = f"file://{tmp_path}/archives"
    warc.write_archives(warc.with_revisits(pages), folder)
    got = [(r.id, r.payload_bytes, r.digest, r.type, r.refers_to, None if r.payload is None else bytes(r.payload))
           for r in warc.read_archives(spark, folder).collect()]
    want = []
    for page_id, _, payload in rows:
        data = payload or b""
        first = 411 if data == shared and page_id != 411 else None
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if first else "response",
                     first, None if first else data))
    assert sorted(got, key=str) == sorted(want, key=str)
    targets = {r.id: r.target for r in warc.read_archives(spark, folder).collect()}
    assert targets[600] is None and targets[601] == "http://x.example/%0D%0AWARC-Type: made-up" and targets[602] == ""


def test_an_empty_table_gives_no_records(spark, tmp_path):
    folder = f"file://{tmp_path}/none"
    warc.write_archives(warc.with_revisits(spark.createDataFrame([], PAGES)), folder)
    assert warc.read_archives(spark, folder).count() == 0


def record(i: int, payload: bytes = b"some text") -> bytes:
    row = {"id": i, "target": "u", "payload": payload, "digest": hashlib.sha256(payload).hexdigest(), "refers_to": None}
    return warc.record_bytes(row, "2025-01-01T00:00:00Z")


def test_the_dictionary_comes_from_the_leading_frame():
    records = [record(i, b"<html><body>page %d</body></html>" % (i * i) * 5) for i in range(2000)]
    data = b"".join(warc.archived(iter(records)))
    assert struct.unpack_from("<I", data)[0] == warc.DICTIONARY_FRAME
    assert list(warc.unarchived(io.BytesIO(data))) == records
    size = struct.unpack_from("<I", data, 4)[0]
    with pytest.raises(warc.BadArchive):  # without its dictionary
        list(warc.unarchived(io.BytesIO(data[8 + size :])))
    packed = zstandard.compress(data[8 : 8 + size])
    other = struct.pack("<II", warc.DICTIONARY_FRAME, len(packed)) + packed + data[8 + size :]
    assert list(warc.unarchived(io.BytesIO(other))) == records


def test_cut_and_foreign_files_are_refused():
    data = b"".join(warc.archived(iter([record(1), record(2)])))
    for bad in (data[:-5], data + b"tail of something else", data[:3]):
        with pytest.raises(warc.BadArchive):
            list(warc.unarchived(io.BytesIO(bad)))


# Deliberately corrupted records.
@pytest.mark.parametrize("old, new", [
    (b"WARC/1.1", b"HTTP/1.1"), (b"WARC-Date: ", b"Date: "), (b"\r\n\r\n", b"\r\n"), (b"some text", b"same text"),
    (b"some text", b"some longer text"), (b"Content-Length: 9\r\n", b"Content-Length: 8\r\n"),
])
def test_records_that_contradict_their_headers_are_refused(old, new):
    good = record(1)
    assert warc.parsed(good)["payload"] == b"some text"
    with pytest.raises(warc.BadArchive):
        warc.parsed(good.replace(old, new))
