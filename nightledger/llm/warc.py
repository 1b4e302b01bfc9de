"""WARC archives in Zstandard, one frame for each record, with a shared dictionary.

An archive begins with a skippable frame that holds the dictionary its records were
compressed with.  The reader takes the dictionary from there, decodes one frame at a
time, and refuses an archive whose frames, headers, lengths or digests do not agree;
it never holds more than one record and a small piece of the file.  Archives of other
writers can be read too: with a compressed dictionary, or without one.

Every writing task trains the dictionary on the first payloads it gets, a bounded
sample, and writes an archive under a name of its own.  The task reports the name when
it finishes, so a repeated or lost attempt leaves at most a file that no index names.

Of records with equal payloads, the one with the smallest id is stored whole, and the
others refer to it (``revisit``).  A revisit still states the length and digest of its
full payload.

Defined results for odd rows: a null payload is an empty one; a missing target stays
missing; line breaks in a target are percent-encoded; rows without an id are stored
whole, unless an equal payload has an id; rows that repeat an id and payload are stored
alike; an empty table gives an index without archives; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that holds a dictionary
FRAME_MAGIC = 0xFD2FB528
#: Payload bytes on which a task trains its dictionary, and the dictionary's size.
SAMPLE_BYTES, DICTIONARY_BYTES = 4_000_000, 64_000
#: Bytes read from an archive at a time, and payload bytes handed over at a time.
PIECE, BATCH_BYTES = 1 << 16, 8_000_000
#: Copies of a record's id kept apart, so that no task gets all pages with one payload.
SPREAD = 16

RECORDS = "id long, type string, target string, date string, refers_to long, payload_bytes long, digest string, payload binary"
_FIELDS = [
    ("id", pa.int64()), ("type", pa.string()), ("target", pa.string()), ("date", pa.string()),
    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("digest", pa.string()), ("payload", pa.binary()),
]
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")


class BadArchive(ValueError):
    """An archive that does not hold what its headers say."""


# ---------------------------------------------------------------- which records to store whole

def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``id``, ``target`` and ``payload`` with ``digest`` and ``refers_to``, the record to refer to.

    Only payloads of at least ``least_bytes`` bytes are stored as revisits.  Digests that
    occur once never meet the pages again, and one that very many pages share is dealt over
    several tasks.
    """
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    pages = pages.select("id", "target", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    long_enough = pages.where(F.octet_length("payload") >= least_bytes)
    groups = long_enough.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    firsts = groups.where("n > 1 AND first IS NOT NULL").select(
        "digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    )
    dealt = pages.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int"))
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    return dealt.join(firsts, ["digest", "part"], "left").select(
        "id", "target", "payload", "digest", refers_to.alias("refers_to")
    )


# ---------------------------------------------------------------- one record

def record_bytes(row: dict, date: str) -> bytes:
    """A record as it stands in an archive, before compression."""
    payload, refers_to = row["payload"], row["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>" if row["id"] is None else _urn(row["id"])),
        ("WARC-Date", date),
        ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Payload-Digest", f"sha256:{row['digest']}"),
        ("Content-Length", len(block)),
    ]
    if row["target"] is not None:
        headers.append(("WARC-Target-URI", row["target"].replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        headers.append(("WARC-Refers-To", _urn(refers_to)))
        headers.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers)
    return b"".join([head.encode(), b"\r\n", block, b"\r\n\r\n"])


def _urn(record_id: int) -> str:
    return f"<urn:record:{record_id}>"


def _id_of(value: str | None) -> int | None:
    return int(value[12:-1]) if value and value.startswith("<urn:record:") else None


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split("\r\n"))
    return {name: value.strip() for name, _, value in pairs}


def parsed(record: bytes) -> dict:
    """The parts of a decompressed record; raises ``BadArchive`` where they do not agree."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not found or not version.startswith(b"WARC/"):
        raise BadArchive("a frame does not begin with a record's headers")
    headers = _headers(lines)
    if missing := [name for name in REQUIRED if name not in headers]:
        raise BadArchive(f"a record lacks {', '.join(missing)}")
    length = headers["Content-Length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise BadArchive(f"{headers['WARC-Record-ID']} is not {length} bytes long")
    block = rest[:-4]
    kind, digest, size = headers["WARC-Type"], headers.get("WARC-Payload-Digest"), len(block)
    if kind in ("response", "revisit"):
        http, found, block = block.partition(b"\r\n\r\n")
        stated = _headers(http).get("Content-Length") if found else None
        size = len(block) if stated is None else int(stated)
        if kind == "response" and size != len(block):
            raise BadArchive(f"the payload of {headers['WARC-Record-ID']} is not {size} bytes long")
    if digest and digest.startswith("sha256:"):
        digest = digest[7:]
        if kind != "revisit" and hashlib.sha256(block).hexdigest() != digest:
            raise BadArchive(f"the payload of {headers['WARC-Record-ID']} has another digest")
    return {
        "id": _id_of(headers["WARC-Record-ID"]), "type": kind, "target": headers.get("WARC-Target-URI"),
        "date": headers["WARC-Date"], "refers_to": _id_of(headers.get("WARC-Refers-To")),
        "payload_bytes": size, "digest": digest, "payload": None if kind == "revisit" else block,
    }


# ---------------------------------------------------------------- archives

def trained_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like the samples, or none where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [s for s in samples if len(s) >= 8], level=3)
    except zstandard.ZstdError:
        return None


def archived(records: Iterator[bytes]) -> Iterator[bytes]:
    """The bytes of an archive with the given records, piece by piece."""
    first, held = [], 0
    for record in records:
        first.append(record)
        held += len(record)
        if held >= SAMPLE_BYTES:
            break
    dictionary = trained_dictionary([r[:DICTIONARY_BYTES] for r in first])
    if dictionary:
        content = dictionary.as_bytes()
        yield struct.pack("<II", DICTIONARY_FRAME, len(content)) + content
    compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True).compress
    yield from map(compress, first)
    yield from map(compress, records)


def unarchived(file) -> Iterator[bytes]:
    """The decompressed records of an archive, given as a readable binary file."""
    data, dictionary, begun = b"", None, False

    def more(size: int) -> None:
        nonlocal data
        while len(data) < size:
            piece = file.read(max(PIECE, size - len(data)))
            if not piece:
                raise BadArchive("the archive ends within a frame")
            data += piece

    while data or (data := file.read(PIECE)):
        more(8)
        magic, size = struct.unpack_from("<II", data)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            more(8 + size)
            if magic == DICTIONARY_FRAME and not begun:
                content = data[8 : 8 + size]
                if struct.unpack_from("<I", content.ljust(4))[0] == FRAME_MAGIC:
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            data = data[8 + size :]
        elif magic == FRAME_MAGIC:
            frame = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
            try:
                parts = [frame.decompress(data)]
                while not frame.eof:
                    if not (piece := file.read(PIECE)):
                        raise BadArchive("the archive ends within a frame")
                    parts.append(frame.decompress(piece))
            except zstandard.ZstdError as error:
                raise BadArchive("a frame can't be decompressed") from error
            data = frame.unused_data
            yield b"".join(parts)
        else:
            raise BadArchive("the archive holds something other than Zstandard frames")
        begun = True


def write_archives(records: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write the rows of ``with_revisits`` as archives and return their index.

    ``folder`` is a new folder, named by a URI, in storage that all executors reach.
    ``date`` is the time of capture, by default now.  The index has ``name`` and ``n_records``.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.warc.zst"
        n_records = 0

        def rows() -> Iterator[bytes]:
            nonlocal n_records
            for batch in batches:
                for i in range(batch.num_rows):
                    n_records += 1
                    yield record_bytes({c: v[0].as_py() for c, v in zip(batch.schema.names, batch.slice(i, 1))}, stamp)

        pieces = archived(rows())
        if (piece := next(pieces, None)) is not None:
            with store.open_output_stream(f"{path}/{name}") as out:
                while piece is not None:
                    out.write(piece)
                    piece = next(pieces, None)
            yield pa.RecordBatch.from_pylist([{"name": name, "n_records": n_records}])

    records.mapInArrow(run, "name string, n_records long").write.parquet(f"{folder}/index")
    return records.sparkSession.read.parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives that the folder's index names.

    ``id``, ``type``, ``target``, ``date``, ``refers_to``, ``payload_bytes``, ``digest`` and
    ``payload``, which is null for revisits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for archive in (row for batch in batches for row in batch.to_pylist()):
            rows, held, n_records = [], 0, 0
            with store.open_input_stream(f"{path}/{archive['name']}") as file:
                for record in unarchived(file):
                    rows.append(parsed(record))
                    held += len(record)
                    n_records += 1
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(_FIELDS))
                        rows, held = [], 0
            if n_records != archive["n_records"]:
                raise BadArchive(f"{archive['name']} holds {n_records} records, not {archive['n_records']}")
            if rows:
                yield pa.RecordBatch.from_pylist(rows, pa.schema(_FIELDS))

    index = spark.read.parquet(f"{folder}/index")
    spread = index.repartition(max(1, spark.sparkContext.defaultParallelism * 4), "name")
    return spread.mapInArrow(run, RECORDS)
