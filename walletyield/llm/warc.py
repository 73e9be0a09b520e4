"""WARC archives of web pages, compressed record by record with Zstandard.

An archive begins with a skippable frame that holds a compression dictionary;
each record follows as a frame of its own, so that a reader can start at any
of them.  Pages with equal contents are stored once: the others become
revisit records that name the stored one.

Tasks write archives straight into a shared folder under names of their own.
Only the names that Spark's commit of the listing keeps are read, so a task
that is lost and run again leaves no page out and none twice.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletyield.llm.common import with_group_totals
from walletyield.session import scratch_path

#: Payloads below this size are stored again rather than referred to.
LEAST_SHARED_BYTES = 100

#: Magic number of the skippable frame that holds the dictionary, and of a Zstandard frame.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"

#: The dictionary is trained on this many payloads of at most this size.
DICTIONARY_PAGES = 300
DICTIONARY_PAGE_BYTES = 1 << 15
DICTIONARY_BYTES = 1 << 15
#: An archive is closed, and the next one begun, once it has this many compressed bytes.
ARCHIVE_BYTES = 1 << 30

CHUNK = 1 << 20


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a fixed number of payloads of ``pages``; empty if they are too few to learn from."""
    some = pages.select("payload").where(F.length("payload").between(1, DICTIONARY_PAGE_BYTES)).limit(DICTIONARY_PAGES).collect()
    samples = [bytes(r["payload"]) for r in some]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    if size < 1024:
        return b""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # payloads too alike or too short to learn from
        return b""


def record(kind: str, page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit has the HTTP headers of its page but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if kind == "revisit" else None,
        "WARC-Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode().split("\r\n"))
    return {name.lower(): value.strip() for name, value in pairs}


def parse_record(data: bytes) -> dict:
    """The page of one record; raises ValueError where headers, lengths or the digest don't agree."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, _, fields = head.partition(b"\r\n")
    if not found or version != b"WARC/1.1":
        raise ValueError(f"no WARC/1.1 record: {data[:40]!r}")
    warc = _headers(fields)
    size = int(warc["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"a record of {len(rest) - 4} bytes says {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    told = int(_headers(http.partition(b"\r\n")[2])["content-length"])
    digest = warc["warc-payload-digest"].removeprefix("sha256:")
    if warc["warc-type"] == "response" and (len(payload) != told or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of page {warc.get('warc-page-id')} is not what its headers say")
    number = lambda name: int(warc[name]) if name in warc else None
    return {
        "page_id": number("warc-page-id"), "payload_bytes": told, "payload_digest": digest, "record_type": warc["warc-type"],
        "refers_to": number("warc-refers-to-page-id"), "payload": payload if warc["warc-type"] == "response" else None,
    }


def _exactly(source, size: int) -> bytes:
    data = source.read(size)
    if len(data) != size:
        raise ValueError("the archive ends inside a frame")
    return data


def read_records(source) -> Iterator[bytes]:
    """The records of an open archive, one from each frame; memory holds one record at a time."""
    start, dictionary = source.read(4), None
    if start == struct.pack("<I", DICTIONARY_FRAME):
        stored = _exactly(source, struct.unpack("<I", _exactly(source, 4))[0])
        if stored.startswith(ZSTD_FRAME):
            stored = zstandard.ZstdDecompressor().decompress(stored)
        dictionary, start = zstandard.ZstdCompressionDict(stored), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    data = start + source.read(CHUNK)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            data = source.read(CHUNK)
            if not data:
                raise ValueError("the archive ends inside a record")
        yield b"".join(parts)
        data = frame.unused_data or source.read(CHUNK)


def _writer(folder: str, dictionary: bytes, date: str):
    """Writes (page_id, url, payload, digest, record_type, refers_to) to archives; yields their names and sizes."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        packed = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=packed)
        out, name, records = None, "", 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_type", "page_id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.zst", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                out.write(compressor.compress(record(*(x.as_py() for x in row), date)))
                records += 1
                if out.tell() > ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.record_batch([[name], pa.array([records], pa.int64())], ["archive", "records"])
        if out is not None:
            out.close()
            yield pa.record_batch([[name], pa.array([records], pa.int64())], ["archive", "records"])

    return write


def write_archives(spark: SparkSession, pages: DataFrame) -> tuple[str, DataFrame]:
    """Write ``pages`` (page_id, url, html; other columns are ignored) to archives; returns their folder and listing.

    The payload is the html in UTF-8, empty for null.  Of pages with equal payloads of LEAST_SHARED_BYTES or more, the
    one with the smallest page_id becomes the response record and the others revisit it; a null page_id is the last
    choice, and a page that is repeated whole is stored once.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    grouped = with_group_totals(rows, ["digest"], F.col("page_id"), {"first_id": (F.min("page_id"), F.min)})
    copy = F.row_number().over(Window.partitionBy("digest", "part", "page_id").orderBy("url"))  # where the join put them
    first = F.col("page_id").eqNullSafe(F.col("first_id")) & (F.col("copy") == 1)
    response = first | (F.length("payload") < LEAST_SHARED_BYTES)
    marked = grouped.withColumn("copy", copy).select(
        "page_id", "url", "payload", "digest", F.when(response, "response").otherwise("revisit").alias("record_type"),
        F.when(~response, F.col("first_id")).alias("refers_to"),
    )
    folder = scratch_path(spark, "warc")
    store = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(store)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = marked.mapInArrow(_writer(folder, train_dictionary(rows), date), "archive string, records long")
    written.write.parquet(f"{folder}/listing")
    return folder, spark.read.parquet(f"{folder}/listing")


def read_archives(folder: str, listing: DataFrame) -> DataFrame:
    """The pages in the archives of ``listing`` (archive, records): page_id, payload_bytes, payload_digest,
    record_type, refers_to and payload, which is null for revisits.

    Raises when a record is damaged or an archive has another number of records than listed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        types = pa.schema([
            ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
        ])
        for archive, records in ((a.as_py(), n.as_py()) for b in batches for a, n in zip(b.column("archive"), b.column("records"))):
            with store.open_input_stream(f"{root}/{archive}", compression=None) as source:
                held, size, seen = [], 0, 0
                for data in read_records(source):
                    held.append(parse_record(data))
                    size, seen = size + len(data), seen + 1
                    if size > 8 * CHUNK:
                        yield pa.RecordBatch.from_pylist(held, types)
                        held, size = [], 0
                if seen != records:
                    raise ValueError(f"{archive} has {seen} records, not {records}")
                yield pa.RecordBatch.from_pylist(held, types)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return listing.repartition(max(1, listing.count())).mapInArrow(read, schema)  # archives are read side by side
