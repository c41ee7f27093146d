"""Web captures as WARC files: written as request, response and metadata records, read back one row per capture."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.files import read_files, write_blocks
from ledgerstar.llm.groups import written
from ledgerstar.llm.tables import binaries, read_table, shuffle_width
from ledgerstar.session import run_workspace

#: Every archived record ends with this sign: the top byte of its length in the gzip trailer.
END = "\0"
#: Bytes of an archive given to the decompressor at a time.
_PIECE = 1 << 12
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page: int, kind: str) -> str:
    """The same id for the same page and kind of record, so that a repeated task writes the same bytes."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}:{kind}')}>"


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packed = gzip.compress(head + block + b"\r\n\r\n", 4, mtime=0)
    # A record of 16 MB or more ends otherwise; an empty member after it restores the sign.
    return packed if packed.endswith(b"\0") else packed + gzip.compress(b"", mtime=0)


def capture_records(page: int, url: str | None, payload: bytes, date: str, same_as: int | None) -> bytes:
    """The records of one capture; request and metadata name the response they belong to."""
    address = "".join(c for c in url or "" if c not in "\r\n") or f"urn:page:{page}"
    answer = record_id(page, "response")
    common = {"WARC-Date": date, "WARC-Target-URI": address}
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = {"WARC-Type": "response"} if same_as is None else {
        "WARC-Type": "revisit", "WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": record_id(same_as, "response")}
    return b"".join([
        _record({"WARC-Type": "request", "WARC-Record-ID": record_id(page, "request"), "WARC-Concurrent-To": answer, **common,
                 "Content-Type": "application/http; msgtype=request"}, f"GET {address} HTTP/1.1\r\n\r\n".encode()),
        _record({**kind, "WARC-Record-ID": answer, **common, "WARC-Payload-Digest": digest,
                 "Content-Type": "application/http; msgtype=response"}, http + (payload if same_as is None else b"")),
        _record({"WARC-Type": "metadata", "WARC-Record-ID": record_id(page, "metadata"), "WARC-Concurrent-To": answer, **common,
                 "Content-Type": "application/warc-fields"}, f"pageId: {page}\r\n".encode())])


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` as WARC files under ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest id keeps it; the others become revisits of that one.  A null page
    has an empty payload.  Rows without an id are left out.  Ids must be unique:
    pages that share one become a single capture when read back.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    content = pages.where("page_id is not null").select("page_id", "url", payload.alias("payload"))
    digests = written(content.where(F.length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("digest")), "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("same_as"), F.count("*").alias("n")).where("n > 1")
    repeated = written(digests.join(first, "digest").where("page_id > same_as").select("page_id", "same_as"), "revisits")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = zip(*(batch.slice(at, 200).column(c).to_pylist() for c in ("page_id", "url", "payload", "same_as")))
                yield pa.RecordBatch.from_arrays([binaries(capture_records(p, u, body, date, s) for p, u, body, s in rows)], ["block"])

    write_blocks(content.join(repeated, "page_id", "left").mapInArrow(work, "block binary"), path, END)


def _members(data: memoryview) -> Iterator[bytes]:
    """The records of an archive, one gzip member each, read in small pieces so that the work grows with the size."""
    at = 0
    while at < len(data):
        reader, parts = zlib.decompressobj(wbits=31), []
        while not reader.eof and at < len(data):
            piece = data[at:at + _PIECE]
            parts.append(reader.decompress(piece))
            at += len(piece) - len(reader.unused_data)
        if record := b"".join(parts):
            yield record


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "belongs_to", "kind", "url", "digest", "refers_to", "http_length", "page_id", "payload"]
    schema = pa.schema([(n, pa.int64() if n in ("http_length", "page_id") else pa.binary() if n == "payload" else pa.string()) for n in names])
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for record in _members(memoryview(content.as_buffer())):
                head, _, block = record.partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                block = block[:int(fields["Content-Length"])]
                row = {"id": fields["WARC-Record-ID"], "kind": fields["WARC-Type"], "url": fields["WARC-Target-URI"],
                       "belongs_to": fields.get("WARC-Concurrent-To", fields["WARC-Record-ID"]),
                       "digest": fields.get("WARC-Payload-Digest"), "refers_to": fields.get("WARC-Refers-To")}
                if row["kind"] in ("response", "revisit"):
                    http, _, row["payload"] = block.partition(b"\r\n\r\n")
                    row["http_length"] = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                elif row["kind"] == "metadata":
                    row["page_id"] = int(block.split(b":")[1])
                rows.append(row)
                size += len(block)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture: its records, joined through the ids they name.

    Columns: ``page_id``, ``url``, and the structs ``request`` (id), ``response``
    (id, kind, digest, length, refers_to, payload) and ``metadata`` (id).
    ``refers_to`` is the page whose payload a revisit shares.
    """
    records = read_files(spark, path).mapInArrow(
        _parse, "id string, belongs_to string, kind string, url string, digest string, refers_to string, "
                "http_length long, page_id long, payload binary")

    def of(column: str, *kinds: str):
        return F.max(F.when(F.col("kind").isin(*kinds), F.col(column)))

    answer = ("response", "revisit")
    captures = records.groupBy("belongs_to").agg(
        F.max("page_id").alias("page_id"), of("url", *answer).alias("url"), of("id", "request").alias("request_id"),
        of("id", "metadata").alias("metadata_id"), of("kind", *answer).alias("kind"), of("digest", *answer).alias("digest"),
        of("http_length", *answer).alias("length"), of("refers_to", *answer).alias("target"), of("payload", *answer).alias("payload"))
    return captures.select(
        "page_id", "url", F.struct(F.col("request_id").alias("id")).alias("request"),
        F.struct(F.col("belongs_to").alias("id"), "kind", "digest", "length", F.col("target").alias("refers_to"), "payload").alias("response"),
        F.struct(F.col("metadata_id").alias("id")).alias("metadata"))


def archived_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and report how each page is held."""
    path = run_workspace(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    captures = read_captures(spark, path).select(
        "page_id", F.col("response.id").alias("id"), F.col("response.length").alias("payload_bytes"),
        F.regexp_replace("response.digest", "^sha1:", "").alias("payload_digest"), F.col("response.kind").alias("record_type"),
        F.col("response.refers_to").alias("target"))
    captures = written(captures, "captures")
    named = captures.where("record_type = 'response'").select(F.col("id").alias("target"), F.col("page_id").alias("refers_to"))
    return captures.join(named, "target", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
