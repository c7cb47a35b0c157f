"""Web pages as WARC records inside ZIP packages, written and range-read in parallel.

A package holds the stored members ``archive/data.warc.gz`` (one gzip member
per record) and ``indexes/index.cdxj`` (one line per record with its place).
A reader finds both through the ZIP directory and reads single records by
their byte range; nothing is extracted.

Pages with equal payloads of at least ``MIN_REVISIT_BYTES`` share one
``response`` record, that of the smallest page id.  The others are
``revisit`` records, which carry the digest and length of the payload and the
id of the record that holds it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachdesk.llm.storage import new_folder, saved
from reachdesk.llm.zip_reader import data_place, members

MIN_REVISIT_BYTES = 100
PACKAGE_BYTES = 32 << 20
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Index lines read by one task at a time.
INDEX_LINES = 2_000
_RECORD_ID = "<urn:page:{}>"
_DATE = "1970-01-01T00:00:00Z"
_RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
    " payload_digest string, payload binary"
)


def record_bytes(
    page_id: int, url: str | None, payload: bytes, digest: str, length: int, refers_to: int | None
) -> bytes:
    """One gzip-compressed WARC record; a revisit has HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    target = " ".join((url or "").split())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_RECORD_ID.format(page_id)}",
        f"WARC-Date: {_DATE}",
        *([f"WARC-Target-URI: {target}"] if target else []),
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_RECORD_ID.format(refers_to)}",
        ]
    return gzip.compress("\r\n".join([*lines, "", ""]).encode() + body + b"\r\n\r\n", 5, mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields of one gzip-compressed record; a response's digest is taken from its payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda value: int(value.removeprefix("<urn:page:").removesuffix(">"))
    stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != stated:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    length = next(x for x in http.decode().split("\r\n") if x.startswith("Content-Length: "))
    return {
        "page_id": page(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page(fields["WARC-Refers-To"]) if revisit else None,
        "payload_bytes": int(length.removeprefix("Content-Length: ")),
        "payload_digest": stated,
        "payload": None if revisit else payload,
    }


def package_bytes(records: list[tuple[int, bytes]]) -> bytes:
    """A ZIP package with these (page id, record) pairs and their index."""
    place, index = 0, []
    for page_id, record in records:
        index.append(f"page:{page_id} " + json.dumps({"offset": place, "length": len(record)}))
        place += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as member:
            for _, record in records:
                member.write(record)
        package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
    return out.getvalue()


def write_packages(pages: DataFrame) -> DataFrame:
    """Write a record for every page and return the packages, a row each.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  A null html is an empty payload, a null url is left out of the
    record.  Rows without a ``page_id`` are left out.
    """
    folder = new_folder(pages.sparkSession, "packages")
    html = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        html.alias("payload"),
        F.sha2(html, 256).alias("digest"),
    )
    repeated = (
        rows.where(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    typed = rows.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        records, size = [], 0

        def flushed() -> pa.RecordBatch:
            name = f"{root}/{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(name) as out:
                out.write(package_bytes(records))
            return pa.RecordBatch.from_pydict({"package": [name], "records": [len(records)]})

        for batch in batches:
            for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                record = record_bytes(page_id, url, payload, digest, len(payload), refers_to)
                records.append((page_id, record))
                size += len(record)
                if size >= PACKAGE_BYTES:
                    yield flushed()
                    records, size = [], 0
        if records:
            yield flushed()

    columns = typed.select("page_id", "url", "payload", "digest", "refers_to")
    written = saved(columns.mapInArrow(write, "package string, records long"), "package-list")
    return written.withColumn("folder", F.lit(folder))


def read_packages(packages: DataFrame) -> DataFrame:
    """A row for every record of the packages that ``write_packages`` listed."""

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, _ = fs.FileSystem.from_uri(row["folder"])
                with store.open_input_file(row["package"]) as source:
                    found = {member.name: member for member in members(source)}
                    start = data_place(source, found[DATA])
                    index = source.read_at(found[INDEX].size, data_place(source, found[INDEX]))
                lines = [json.loads(line.partition(b" ")[2]) for line in index.splitlines()]
                parts = [lines[i : i + INDEX_LINES] for i in range(0, len(lines), INDEX_LINES)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "folder": [row["folder"]] * len(parts),
                        "package": [row["package"]] * len(parts),
                        "places": [[start + x["offset"] for x in part] for part in parts],
                        "lengths": [[x["length"] for x in part] for part in parts],
                    }
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
             ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
             ("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        for batch in batches:
            for part in batch.to_pylist():
                store, _ = fs.FileSystem.from_uri(part["folder"])
                with store.open_input_file(part["package"]) as source:
                    ranges = zip(part["places"], part["lengths"])
                    records = [parse_record(source.read_at(n, at)) for at, n in ranges]
                yield pa.RecordBatch.from_pylist(records, schema)

    ranges = packages.select("folder", "package").mapInArrow(
        list_ranges, "folder string, package string, places array<long>, lengths array<long>"
    )
    # The rows are small, but what they point to is not: as many tasks as packages read the records.
    tasks = max(packages.count(), 1)
    return ranges.repartition(tasks, "package", F.element_at("places", 1)).mapInArrow(read, _RECORDS)
