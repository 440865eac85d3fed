"""Write page captures as WARC files and assemble them again.

A capture is a transaction of three records: the request, the response (or a
revisit, if an earlier page had the same payload) and metadata.  Request and
metadata name the response they belong to in WARC-Concurrent-To.  Reading
turns archives into rows of single records and joins them by these
identifiers into one nested row per capture.

Every record is a gzip member of its own.  Each writing task makes a file
under a name of its own, and a Parquet manifest, which Spark commits as a
whole, lists the files that count.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.storage import open_folder, stored
from martworks.session import scratch_root

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
READ = 1 << 20


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, identifier: str, fields: dict[str, str], block: bytes) -> bytes:
    """One compressed record."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{identifier}>", "WARC-Date": DATE} | fields
    head = "".join(f"{k}: {v}\r\n" for k, v in (lines | {"Content-Length": str(len(block))}).items())
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def transaction(page_id: int | None, url: str | None, payload: bytes, first: dict | None) -> list[bytes]:
    """Request, response or revisit, and metadata of one page.

    ``first`` has the page_id and url whose payload this one repeats, if any.
    """
    own = str(uuid.uuid4())
    target = {"WARC-Target-URI": _line(url)}
    beside = target | {"WARC-Concurrent-To": f"<urn:uuid:{own}>"}
    http = target | {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    notes = {"page-id": page_id, "payload-length": len(payload), "refers-to-page": first and first["page_id"]}
    if first:
        middle = record("revisit", own, http | {
            "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To-Target-URI": _line(first["url"])}, head)
    else:
        middle = record("response", own, http, head + payload)
    return [record("request", str(uuid.uuid4()), beside | {"Content-Type": "application/http; msgtype=request"}, b"GET / HTTP/1.1\r\n\r\n"),
            middle,
            record("metadata", str(uuid.uuid4()), beside | {"Content-Type": "application/warc-fields"},
                   "".join(f"{k}: {v}\r\n" for k, v in notes.items() if v is not None).encode())]


def _line(url: str | None) -> str:
    return " ".join((url or "").split())


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id long, url, html) as WARC files below ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest page_id is written in full and the others revisit it.
    A null html is an empty payload.  Each row is a capture of its own, also
    if it repeats another or its page_id is null; rows that repeat the
    smallest page_id are all written in full.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("same"))
    firsts = stored(rows.filter(F.octet_length("payload") >= least_bytes).groupBy("same").agg(
        F.min_by(F.struct("page_id", "url"), "page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "first-pages")
    target = f"{folder}/data"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(target)
        files.create_dir(path)
        name, n = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for values in zip(*batch.columns):
                    page, url, body, first = (v.as_py() for v in values)
                    out.write(b"".join(transaction(page, url, body, first if first and first["page_id"] != page else None)))
                    n += 1
        yield pa.RecordBatch.from_arrays([pa.array([name] if n else [], pa.string()), pa.array([n] if n else [], pa.int64())],
                                         ["file", "captures"])

    (rows.join(firsts, "same", "left").select("page_id", "url", "payload", "first")
     .mapInArrow(run, "file string, captures bigint").write.parquet(f"{folder}/manifest"))


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of every record of a file of gzip members."""
    data = file.read(READ)
    while data:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not data:
                raise ValueError("archive ends within a record")
            parts.append(unpack.decompress(data))
            data = unpack.unused_data if unpack.eof else file.read(READ)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[: int(fields["Content-Length"])]
        data = data or file.read(READ)


def parse_record(fields: dict[str, str], block: bytes, payloads: bool) -> dict:
    """The columns of one record; raises ValueError if a payload is damaged."""
    row = {"kind": fields["WARC-Type"], "capture": fields.get("WARC-Concurrent-To", fields["WARC-Record-ID"]),
           "url": fields.get("WARC-Target-URI"), "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None}
    if row["kind"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        if payload_digest(payload) != row["payload_digest"]:
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
        row |= {"payload": payload if payloads else None}
    elif row["kind"] == "metadata":
        notes = dict(line.split(": ", 1) for line in block.decode().split("\r\n") if line)
        row |= {name: int(notes[key]) if key in notes else None for name, key in (
            ("page_id", "page-id"), ("payload_bytes", "payload-length"), ("refers_to", "refers-to-page"))}
    return row


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per capture: structs request, response and metadata.

    ``response`` covers revisits too; its ``kind`` tells them apart.  Without
    ``payloads`` the payload column is null, though each was read and checked.
    """
    source = f"{folder}/data"
    columns = {"kind": pa.string(), "capture": pa.string(), "url": pa.string(), "payload_digest": pa.string(), "payload": pa.binary(),
               "page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(source)
        schema = pa.schema(list(columns.items()))
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            rows, size = [], 0
            with files.open_input_stream(f"{path}/{name}") as file:
                for fields, block in read_records(file):
                    rows.append(parse_record(fields, block, payloads))
                    size += len(block) if payloads else 200
                    if size > READ:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    records = manifest.repartitionByRange(max(1, manifest.count()), "file").mapInArrow(
        run, "kind string, capture string, url string, payload_digest string, payload binary, page_id bigint, "
             "payload_bytes bigint, refers_to bigint")
    part = lambda test, *names: F.max(F.when(F.expr(test), F.struct(*names)))
    return records.groupBy("capture").agg(
        part("kind = 'request'", "url").alias("request"),
        part("kind IN ('response', 'revisit')", "kind", "url", "payload_digest", "payload").alias("response"),
        part("kind = 'metadata'", "page_id", "payload_bytes", "refers_to").alias("metadata"))


def archived_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` table, read it back and describe each page's payload."""
    folder = scratch_root(spark, "web-archive")
    write_archive(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return read_archive(spark, folder, payloads=False).select(
        "metadata.page_id", "metadata.payload_bytes", "response.payload_digest", F.col("response.kind").alias("record_type"),
        "metadata.refers_to", "request.url")
