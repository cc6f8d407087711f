"""Web archives in WARC form with an index for selective reading.

Records are written as gzip members, one after another, and an index row keeps
each record's archive, offset, length, URL and payload digest.  Readers select
records in the index first, then fetch only their bytes: neighbouring ranges of
an archive are joined into one read.  Repeated payloads are stored once; the
other records revisit the one that holds it.

Archives are reached from the executors through Arrow's file systems (shared
folders, HDFS and the usual object stores).
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import rows_of

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "archive string, offset bigint, length bigint, page_id bigint, url string, digest string"
RECORD_SCHEMA = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
                 "payload_bytes bigint, payload binary")


def digest_text(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def header_value(text: str) -> str:
    """A header ends with its line; control characters in a URL are written as %XX."""
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in text)


def record(page_id: int, url: str | None, payload: bytes, digest: str, response_id: int, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, which tells the payload's size, but no payload."""
    revisit = response_id != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {header_value(url)}")
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{response_id}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def parse_record(raw: bytes) -> tuple:
    """``RECORD_SCHEMA`` values of one record.  The digest of a stored payload is computed from its bytes."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(warc[name].removeprefix("<urn:page:").removesuffix(">"))
    if warc["WARC-Type"] == "revisit":
        return (page("WARC-Record-ID"), warc.get("WARC-Target-URI"), "revisit", page("WARC-Refers-To"),
                warc["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers(http)["Content-Length"]), None)
    return (page("WARC-Record-ID"), warc.get("WARC-Target-URI"), "response", None,
            digest_text(sha1(payload).hexdigest()), len(payload), payload)


def write_archives(pages: DataFrame, folder: str, revisit_from_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` rows as archives below ``folder`` and return their stored index.

    Of pages with equal payloads of at least ``revisit_from_bytes`` bytes the
    one with the largest id is the response and the others revisit it.  A null
    html is an empty payload, a null URL leaves its header out, and other
    columns are ignored.  Page ids must be unique; rows without one cannot be
    addressed and are left out.  A task that is repeated writes a new archive,
    and only archives of completed tasks are in the index.
    """
    payloads = pages.where("page_id is not null").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    payloads = payloads.withColumn("sha1", F.sha1("payload"))
    # Copies are found by digests alone.  Payloads then meet their verdict by page, so copies stay spread over all tasks.
    digests = payloads.where(F.octet_length("payload") >= revisit_from_bytes).select("page_id", "sha1")
    responses = digests.groupBy("sha1").agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(responses, "sha1").where("page_id < response_id").select("page_id", "sha1", "response_id").distinct()
    rows = payloads.join(revisits, ["page_id", "sha1"], "left").select(
        "page_id", "url", "payload", "sha1", F.coalesce("response_id", "page_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        try:
            for columns in rows_of(batches):
                index = []
                for page_id, url, payload, digest, response_id in zip(*columns):
                    if out is None or offset > ARCHIVE_BYTES:
                        if out:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    digest = digest_text(digest)
                    packer = zlib.compressobj(6, wbits=31)
                    packed = packer.compress(record(page_id, url, payload, digest, response_id, date)) + packer.flush()
                    out.write(packed)
                    index.append((name, offset, len(packed), page_id, url, digest))
                    offset += len(packed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*index), [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()])],
                    ["archive", "offset", "length", "page_id", "url", "digest"])
        finally:
            if out:
                out.close()

    rows.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def joined_ranges(ranges: Iterable[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Reads for ranges sorted by archive and offset: ``archive, start, end`` and the ranges within.

    Ranges with a small gap between them share a read up to a bounded size.
    """
    held: tuple[str, int, int, list[tuple[int, int]]] | None = None
    for archive, offset, length in ranges:
        end = offset + length
        if held and held[0] == archive and offset - held[2] <= GAP_BYTES and end - held[1] <= READ_BYTES:
            held[3].append((offset, length))
            held = (archive, held[1], max(end, held[2]), held[3])
        else:
            if held:
                yield held
            held = (archive, offset, end, [(offset, length)])
    if held:
        yield held


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` selects, read by byte range from the archives below ``folder``."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        ranges = (r for columns in rows_of(batches) for r in zip(*columns))
        name, source = None, None
        for archive, start, end, parts in joined_ranges(ranges):
            if archive != name:
                if source:
                    source.close()
                name, source = archive, store.open_input_file(f"{root}/{archive}")
            data = source.read_at(end - start, start)
            rows = [parse_record(zlib.decompress(data[a - start:a - start + n], wbits=31)) for a, n in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()])],
                ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"])
        if source:
            source.close()

    # Tasks are sized by the bytes they fetch, not by their few index rows.
    total = index.agg(F.sum("length")).first()[0] or 0
    stretch = F.floor(F.col("offset") / (2 * READ_BYTES))
    return (index.select("archive", "offset", "length").repartition(1 + total // (2 * READ_BYTES), "archive", stretch)
            .sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD_SCHEMA))
