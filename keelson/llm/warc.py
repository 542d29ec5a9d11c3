"""Write pages to WARC archives and read archives back.

Every record is a gzip member of its own, so an archive is a plain
concatenation that any WARC reader understands.  Pages with the payload of
another page become revisit records that name it.  The reader goes through an
archive from front to back: it inflates one member at a time, frames the
record by its Content-Length and checks the payload against its digest.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.texts import free_name

#: Payloads shorter than this are always stored whole.
LEAST_REVISIT_BYTES = 1000

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Bytes after which a task starts its next archive file.
ARCHIVE_BYTES = 256 << 20

#: Payload bytes after which the reader hands on the records it has.
BATCH_BYTES = 8 << 20

RECORDS = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
           "payload_bytes long, payload_digest string, payload binary")


def find_revisits(pages: DataFrame, key: str = "page_id", payload: str = "html") -> DataFrame:
    """Mark the pages whose payload another page stores.

    Adds ``refers_to``.  Of the pages with equal payloads of at least
    ``LEAST_REVISIT_BYTES`` bytes, the one with the largest key is stored and
    the others refer to it; for all other pages it is NULL.
    """
    digest, stored = free_name(pages, "payload_digest"), free_name(pages, "stored_page")
    body = F.coalesce(F.col(f"`{payload}`"), F.lit("")).cast("binary")
    marked = pages.withColumn(digest, F.when(F.length(body) >= LEAST_REVISIT_BYTES, F.sha2(body, 256)))
    largest = marked.where(F.col(digest).isNotNull()).groupBy(digest).agg(
        F.max(key).alias(stored), F.count(F.lit(1)).alias("n")).where("n > 1").select(digest, stored)
    return marked.join(largest, digest, "left").withColumn(
        "refers_to", F.when(~F.col(key).eqNullSafe(F.col(stored)), F.col(stored))).drop(digest, stored)


def _line(value: str | None) -> str:
    """A header value: line breaks would end the header."""
    return " ".join((value or "").split())


def make_record(key: str, uri: str | None, payload: bytes, refers_to: str | None, date: str, level: int = 3) -> bytes:
    """One response record, or a revisit record if ``refers_to`` is given, as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{key}>",
            f"WARC-Target-URI: {_line(uri)}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(level, wbits=31)
    return b"".join((packer.compress("\r\n".join(head).encode() + b"\r\n\r\n"), packer.compress(block),
                     packer.compress(b"\r\n\r\n"), packer.flush()))


def write_archives(pages: DataFrame, path: str, date: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per page to archive files in the new folder ``path``.

    A file takes records until the next one would carry it past
    ``archive_bytes``; only a single record larger than that makes a larger file.

    ``pages`` has ``refers_to`` from ``find_revisits``; NULL payloads are
    empty and ``date`` is the capture time for the headers
    (``2026-01-31T00:00:00Z``).  Spark's text writer puts the bytes into
    files: it ends each row with the byte 0, which is also the last byte of a
    gzip member of less than 16 MB.  A longer one is followed by an empty
    member, which adds nothing to the archive's content.
    """
    empty = zlib.compressobj(wbits=31).flush()
    given = pages.select(F.col(key).cast("string"), F.col(url).cast("string"), F.col(payload).cast("binary"),
                         F.col("refers_to").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = filled = 0
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                members, archives = [], []
                for k, uri, body, to in zip(*(c.to_pylist() for c in batch.slice(i, 256).columns)):
                    member = make_record(_line(k), uri, body or b"", to, date)
                    member = member if member[-1] == 0 else member + empty
                    if filled and filled + len(member) > archive_bytes:
                        archive, filled = archive + 1, 0
                    filled += len(member)
                    members.append(member[:-1])
                    archives.append(archive)
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary()), pa.array(archives, pa.int32())],
                                                 names=["value", "archive"])

    members = given.mapInArrow(run, "value binary, archive int")
    members.select(F.col("value").cast("string"), "archive").write.partitionBy("archive").option("lineSep", "\0").text(path)


def inflate_members(archive: memoryview, step: int = 1 << 16) -> Iterator[bytes]:
    """The content of each gzip member, inflated piece by piece; an archive that breaks off is an error."""
    at = 0
    while at < len(archive):
        inflater, parts = zlib.decompressobj(wbits=31), []
        while not inflater.eof:
            if at >= len(archive):
                raise ValueError("the archive ends inside a record")
            piece = archive[at : at + step]
            parts.append(inflater.decompress(piece))
            at += len(piece)
        at -= len(inflater.unused_data)
        yield b"".join(parts)


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(member: bytes) -> tuple | None:
    """One row of ``RECORDS`` from an inflated member (None if it is empty).

    A block that is shorter than its Content-Length, or a payload that
    doesn't have its digest, is an error.
    """
    if not member:
        return None
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _headers(head)
    length = int(fields["content-length"])
    block = rest[:length]
    if len(block) < length:
        raise ValueError(f"record {fields.get('warc-record-id')} is shorter than it says")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {fields.get('warc-record-id')} doesn't match its digest")
    size = int(_headers(http)["content-length"]) if revisit else len(payload)
    return (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-date"),
            fields.get("warc-refers-to", "").strip("<>") or None, size, digest, None if revisit else payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, with the columns ``RECORDS``.

    ``payload_bytes`` and the hexadecimal ``payload_digest`` are those of the
    full payload; ``payload`` is NULL for revisits.  Each archive file is one
    row for Spark's file reader, which is why the writer bounds their size.
    """
    names = [part.split()[0] for part in RECORDS.split(", ")]
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for member in inflate_members(memoryview(content.as_buffer())):
                    row = read_record(member)
                    if row is not None:
                        rows.append(row)
                        held += len(member)
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORDS)


def archive_pages(pages: DataFrame, path: str, date: str) -> DataFrame:
    """Archive ``(page_id, url, html)`` in the new folder ``path`` and report what the archives hold, per page."""
    write_archives(find_revisits(pages), path, date)
    of_page = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    return read_archives(pages.sparkSession, path).select(
        of_page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        of_page("refers_to").alias("refers_to"))
