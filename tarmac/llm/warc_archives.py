"""Web archives (WARC 1.1, one gzip member per record) written and read in parallel.

Archives are read in byte ranges. A task looks for the gzip signature in its
range, takes a place as a record's start only if the bytes there decode to a
WARC header, and reads every record that starts inside the range, to its end.
So each record is read once, whatever the size of the ranges.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import shared_folder, written

MIN_REVISIT_BYTES = 100
RANGE_BYTES = 16 * 1024 * 1024
SIGNATURE = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_STEP = 64 * 1024
_BATCH_BYTES = 8 * 1024 * 1024

MANIFEST = "path string, bytes long, records long"
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The store and the place in it; Arrow knows the stores that Hadoop calls s3a and s3n as s3."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def _record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = [
        ("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date),
        *([("WARC-Target-URI", urllib.parse.quote(url, safe=":/?#[]@!$&'()*+,;=%~"))] if url else []),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        *([("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<{refers_to}>")] if refers_to else []),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    member = zlib.compressobj(wbits=31)
    return member.compress(head.encode() + block + b"\r\n\r\n") + member.flush()


def write_archives(pages: DataFrame, folder: str | None = None, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for every page and return the archives' `path`, `bytes` and `records`.

    Of pages with equal payloads of at least `MIN_REVISIT_BYTES` bytes, the one
    with the smallest id is a response and the others are revisits that refer to
    it. A null payload is empty; rows that repeat a page's id and payload are
    written like it. Record ids are `urn:page:` and the page's id.

    Each task writes one archive of its own name, so a task that runs again
    leaves no half archive in the returned list. Without a `folder`, a new one in
    the shared folder is used.
    """
    folder = folder or f"{shared_folder(pages.sparkSession)}/archives-{uuid.uuid4().hex}"
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long_rows = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    first = long_rows.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = (
        long_rows.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("first_id"))).distinct()
        .select(F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "first_id")
    )
    linked = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("revisit_id")) & (F.col("digest") == F.col("revisit_digest")), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, size, records, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0, None
        for batch in batches:
            for row in zip(*batch.columns):
                page, url, payload, digest, first = (value.as_py() for value in row)
                if out is None:
                    store, place = _open(path)
                    store.create_dir(place.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(place, compression=None)
                record = _record(_page_urn(page), url, payload, digest, None if first is None else _page_urn(first), date)
                out.write(record)
                size, records = size + len(record), records + 1
        if out is not None:
            out.close()
            yield pa.record_batch({"path": [path], "bytes": [size], "records": [records]})

    return written(linked.select("page_id", "url", "payload", "digest", "first_id").mapInArrow(write, MANIFEST), "archive-list")


def _page_urn(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


class _Reader:
    """Records of one archive that start in a range of its bytes."""

    def __init__(self, file, size: int) -> None:
        self.file, self.size = file, size

    def _member(self, start: int, known: memoryview) -> tuple[bytes, int] | None:
        """The record's bytes and where it ends, or None if no record starts here."""
        inflate, parts, at, is_record = zlib.decompressobj(31), [], start, False
        while not inflate.eof:
            chunk = known[at - start : at - start + _STEP] if at - start < len(known) else self.file.read_at(_STEP, at)
            if not len(chunk):
                return None
            try:
                parts.append(inflate.decompress(chunk))
            except zlib.error:
                return None
            at += len(chunk)
            if not is_record and sum(map(len, parts)) >= 5:
                if not b"".join(parts).startswith(b"WARC/"):
                    return None
                is_record = True
        data = b"".join(parts)
        return (data, at - len(inflate.unused_data)) if re.match(rb"WARC/\d\.\d\r\n(?:[^\r\n]+\r\n)+\r\n", data) else None

    def records(self, start: int, end: int) -> Iterator[bytes]:
        data = self.file.read_at(min(end + len(SIGNATURE) - 1, self.size) - start, start)
        view, at = memoryview(data), data.find(SIGNATURE)
        while 0 <= at < end - start:
            member = self._member(start + at, view[at:])
            if member:
                yield member[0]
            at = data.find(SIGNATURE, member[1] - start if member else at + 1)


def _parsed(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {name: value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"), "record_type": fields["WARC-Type"], "target_uri": fields.get("WARC-Target-URI"),
        "refers_to": fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
        "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload_bytes": int(length[1]) if revisit and length else len(payload), "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of the archives listed by `path` and `bytes`, as `RECORDS`.

    A response's digest is that of the payload read. A revisit has no payload;
    its digest and length are those that its headers give for the full payload.
    """
    ranges = archives.where("bytes > 0").select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    # One task for each range; without a number Spark would put the short list of ranges into a single task.
    tasks = archives.agg(F.sum(F.ceil(F.col("bytes") / range_bytes))).first()[0] or 1
    names = [part.split(" ")[0] for part in RECORDS.split(", ")]
    schema = pa.schema(list(zip(names, [pa.string()] * 5 + [pa.int64(), pa.binary()])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(column.to_pylist() for column in batch.columns)):
                store, place = _open(path)
                with store.open_input_file(place) as file:
                    rows, held = [], 0
                    for record in _Reader(file, size).records(start, min(start + range_bytes, size)):
                        rows.append(_parsed(record))
                        held += len(record)
                        if held > _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(int(tasks)).mapInArrow(read, RECORDS)


def archived_pages(records: DataFrame) -> DataFrame:
    """Page id, payload facts, record type and the page that a revisit refers to."""
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1)
    number = lambda column: F.when(page(column) != "", page(column).cast("long"))
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
