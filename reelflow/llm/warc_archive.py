"""Web archives (WARC) with an index of their records.

Every page becomes a record; each record is a gzip member of its own, so any of them
can be read alone.  While a task writes its archives it notes where each record lies,
and the notes become the index: file, offset, length, URL and payload digest.  An
archive is only ever found through the index, and each attempt of a task writes files
of its own, so what a lost executor leaves behind is never read.

Readers select records from the index, sort them by place and fetch neighbours with
one read.

Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one with the
largest id holds the payload; the others are ``revisit`` records that refer to it.  If
that id occurs repeatedly, so does the payload.  A null payload is empty, and a page
without an id is never referred to.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.stored import stored

MIN_REVISIT_BYTES = 1000

# A new archive is begun beyond this size.
ARCHIVE_BYTES = 1 << 30

# Records no further apart than the gap are fetched together, up to the size of a read.
READ_GAP, READ_BYTES = 64 << 10, 8 << 20

# Bytes of records that one task reads, one read after the other.
TASK_BYTES = 256 << 20

# Names that Spark's readers use for stores which pyarrow knows by another.
SCHEMES = {"s3a": "s3", "s3n": "s3"}

INDEX = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
INDEX_DDL = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, file string, offset long, length long"
)
RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)
RECORD_DDL = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, payload binary"
)


def _uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record_bytes(page: dict, date: str) -> bytes:
    """The WARC record of a page: its headers, then the HTTP response it was."""
    revisit = page["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if revisit else page["payload"])
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _uri(page["page_id"]),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["url"] is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = _uri(page["refers_to"])
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and what follows them."""
    head, _, rest = block.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(data: bytes) -> dict:
    """What a record says of its page; a revisit has no payload, but its length."""
    warc, block = _headers(data)
    http, body = _headers(block[: int(warc["content-length"])])
    revisit = warc["warc-type"] == "revisit"
    return {
        "page_id": _page_id(warc["warc-record-id"]),
        "url": warc.get("warc-target-uri"),
        "record_type": warc["warc-type"],
        "refers_to": _page_id(warc.get("warc-refers-to")),
        "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:"),
        "payload_bytes": int(http["content-length"]),
        "payload": None if revisit else body,
    }


def with_record_types(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages ready to be written: ``page_id, url, payload`` with the payload's digest and
    length, ``record_type`` and ``refers_to``.

    Only digests are shuffled to find equal payloads.  The payloads themselves move only
    if the table of repeated digests is too large to be sent to all tasks.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes")
    ).withColumn("payload_digest", F.sha1("payload"))
    keys = ["payload_digest", "payload_bytes"]
    large = rows.where(F.col("payload_bytes") >= min_bytes).groupBy(*keys)
    repeated = large.agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1 and holder is not null")
    typed = rows.join(stored(repeated.drop("n"), "repeated-payloads"), keys, "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("holder")) & F.col("holder").isNotNull(), F.lit(False))
    return typed.select(
        "page_id",
        "url",
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")).alias("record_type"),
        F.when(revisit, F.col("holder")).alias("refers_to"),
        *keys,
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archive_uri(folder: str) -> str:
    """A path or URI as pyarrow wants it, from one that Spark's writers take."""
    scheme, colon, rest = folder.partition("://")
    return SCHEMES.get(scheme, scheme) + colon + rest


def write_archives(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives under ``folder``, a path or URI
    that all executors reach, and return the index of their records."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(archive_uri(folder))
        archive, name, offset = None, "", 0
        for batch in batches:
            notes = []
            for page in batch.to_pylist():
                if archive is None or offset >= archive_bytes:
                    if archive is not None:
                        archive.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    system.create_dir(root, recursive=True)
                    archive = system.open_output_stream(f"{root}/{name}", compression=None)
                member = gzip.compress(record_bytes(page, date), compresslevel=3, mtime=0)
                archive.write(member)
                del page["payload"]
                notes.append(page | {"file": name, "offset": offset, "length": len(member)})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(notes, INDEX)
        if archive is not None:
            archive.close()

    return stored(with_record_types(pages).mapInArrow(write, INDEX_DDL), "archive-index")


def coalesce_reads(
    places: Iterable[tuple[str, int, int]], gap: int = READ_GAP, most: int = READ_BYTES
) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Group sorted (file, offset, length) into reads: (file, start, end, members)."""
    read = None
    for file, offset, length in places:
        end = offset + length
        if read and read[0] == file and offset - read[2] <= gap and end - read[1] <= most:
            read = (file, read[1], max(end, read[2]), [*read[3], (offset, length)])
        else:
            if read:
                yield read
            read = (file, offset, end, [(offset, length)])
    if read:
        yield read


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (or any selection of it) lists, read from ``folder``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(archive_uri(folder))
        name, archive = None, None
        for batch in batches:
            places = zip(*(column.to_pylist() for column in batch.columns))
            for file, start, end, members in coalesce_reads(places):
                if file != name:
                    if archive is not None:
                        archive.close()
                    name, archive = file, system.open_input_file(f"{root}/{file}")
                data = archive.read_at(end - start, start)
                records = [parse_record(gzip.decompress(data[o - start : o - start + n])) for o, n in members]
                yield pa.RecordBatch.from_pylist(records, RECORD)
        if archive is not None:
            archive.close()

    places = index.select("file", "offset", "length")
    # The index is small, the records are not: tasks are cut by what they will read.
    size = places.agg(F.sum("length")).first()[0] or 0
    ordered = places.repartitionByRange(size // TASK_BYTES + 1, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, RECORD_DDL)
