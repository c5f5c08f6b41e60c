"""Legacy ARC archives converted to WARC.

An ARC file begins with a ``filedesc`` record that names its version.  Each
record has one header line, whose fields depend on the version, and a declared
length.  From these the converter makes what WARC asks for: record ids,
timestamps, types and digests.  Records whose payload was captured before become
revisits, which keep the HTTP headers and refer to the first capture.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.session import ship_code

#: Header fields of an ARC record by the file's version; the declared length is the last.
FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
#: Payloads shorter than this are stored each time: a revisit record would save nothing.
REVISIT_BYTES = 100
RECORDS_PER_FILE = 10_000

CAPTURE = "record_id string, uri string, ip string, date string, type string, head binary, payload binary, payload_digest string"
RECORD = (
    "record_id string, record_type string, uri string, date string, payload_digest string, "
    "payload_bytes long, refers_to_uri string"
)


def parse_arc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and body of each record of an ARC file, the ``filedesc`` record left out."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at, fields = 0, FIELDS[b"1"]
    while at < len(data):
        if data[at : at + 1] in b"\r\n":  # records are set apart by empty lines
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at:end].rstrip(b"\r")
        # The first record's header has the fields of version 1 whatever the version is.
        values = line.rsplit(b" ", len(fields) - 1)  # an address may hold spaces
        if end < 0 or len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"no ARC record begins at byte {at}")
        length = int(values[-1])
        body = data[end + 1 : end + 1 + length]
        if len(body) < length:
            raise ValueError(f"the ARC record at byte {at} is cut short")
        if line.startswith(b"filedesc:"):
            fields = FIELDS[body.split(None, 1)[0]]
        else:
            yield dict(zip(fields, (v.decode("utf-8", "replace") for v in values))), body
        at = end + 1 + length


def warc_date(digits: str) -> str:
    """An ARC date, whose last parts may be missing, as a WARC timestamp."""
    d = digits + "00000101000000"[len(digits) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """HTTP headers, with the empty line that ends them, and payload; no headers if it isn't HTTP."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    end = re.search(rb"\r?\n\r?\n", body)
    return (body[: end.end()], body[end.end() :]) if end else (body, b"")


def read_captures(archives: DataFrame) -> DataFrame:
    """All records of ARC files given as ``path, content``, with ids, dates and digests made."""
    ship_code(archives.sparkSession)
    names = [c.split()[0] for c in CAPTURE.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.binary() if n in ("head", "payload") else pa.string()) for n in names])
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for number, (fields, body) in enumerate(parse_arc(content.as_py())):
                    head, payload = split_http(body)
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{number}")
                    digest = hashlib.sha256(payload).hexdigest()
                    date = warc_date(fields["date"])
                    rows.append((f"<urn:uuid:{name}>", fields["url"], fields["ip"], date, fields["type"], head, payload, digest))
                    size += len(body)
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return archives.where("content is not null").select("path", "content").mapInArrow(parse, CAPTURE)


def warc_record(capture: dict, first: dict | None) -> bytes:
    """A WARC record of a capture: a revisit of ``first``, or else the whole response or resource."""
    head, payload = capture["head"], capture["payload"]
    kind = "revisit" if first else "response" if head else "resource"
    block = head if first else head + payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": capture["uri"],
        "WARC-IP-Address": capture["ip"],
        "WARC-Payload-Digest": f"sha256:{capture['payload_digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Payload-Length": str(len(payload)),
    }
    if first:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": first["record_id"],
            "WARC-Refers-To-Target-URI": first["uri"],
            "WARC-Refers-To-Date": first["date"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response" if head else capture["type"],
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_warc(archives: DataFrame, path: str) -> None:
    """Convert ARC files, given as ``path, content``, to gzipped WARC files under ``path``.

    Of captures with equal payloads of ``REVISIT_BYTES`` or more, the earliest is
    kept whole (then the one with the smallest address) and the others become
    revisits of it.  Empty payloads are records like any other; an archive
    without records, or without content (null), adds none.  A broken archive raises an error that names the
    byte.
    """
    captures = read_captures(archives)
    first = (
        captures.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min(F.struct("date", "uri", "record_id")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("payload_digest", "first")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for row in range(batch.num_rows):
                capture = {n: batch.column(n)[row].as_py() for n in batch.schema.names}
                original = capture.pop("first")
                again = original and original["record_id"] != capture["record_id"]
                # The writer ends each record with the last newline.
                records.append(warc_record(capture, original if again else None)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    records = captures.join(first, "payload_digest", "left").mapInArrow(write, "record binary")
    # Text files hold the bytes of a string as they are.
    as_text = records.select(F.col("record").cast("string").alias("value"))
    as_text.write.option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped WARC files under ``path``.

    Payload length and digest of whole records are taken from the payload itself,
    those of revisits from their headers.
    """
    ship_code(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    for fields, block in parse_warc(stream):
                        if fields["warc-type"] == "revisit":
                            digest = fields["warc-payload-digest"].removeprefix("sha256:")
                            size = int(fields["warc-payload-length"])
                        else:
                            _, payload = split_http(block)
                            digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
                        rows.append((
                            fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"],
                            fields["warc-date"], digest, size, fields.get("warc-refers-to-target-uri"),
                        ))
                if rows:
                    types = [pa.int64() if " long" in c else pa.string() for c in RECORD.split(", ")]
                    names = [c.split()[0] for c in RECORD.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(read, RECORD)
