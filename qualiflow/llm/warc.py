"""Write pages as sharded WARC archives, the same ones for the same pages, and read them.

Records are compressed one by one, range-sorted by page id, and dealt to files by the
compressed bytes before them; so neither Spark's partitions nor a repeated task change what
a file holds. A file is written under a temporary name, renamed when whole, and counts only
once the manifest lists it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import filesystem, kept, running_totals

#: Payloads from this size on are stored once.
DEDUPLICATED_BYTES = 1000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 20
#: Where pages without an id are sorted.
NO_PAGE = -(2**63)


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    name = (record_id or "").rpartition(":")[2].rstrip(">")
    return int(name) if name.lstrip("-").isdigit() else None


def _sha1(hexadecimal: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A record as one gzip member; a revisit if ``refers_to`` names the page with the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", "".join((url or "about:blank").split())),
        ("WARC-Payload-Digest", _sha1(digest)),
        ("WARC-Block-Digest", _sha1(hashlib.sha1(block).hexdigest())),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        headers[3:3] = [("WARC-Profile", REVISIT), ("WARC-Refers-To", _record_id(refers_to))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _records(date: str, firsts: list[tuple[int, int]] | None = None):
    """Make the records; with the first key of each file, also say which file each is for."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, names = batch.column("page_id"), batch.column("name")
            columns = [batch.column(c).to_pylist() for c in ("url", "payload", "digest", "refers_to")]
            packed = [record(i, url, payload, digest, refers, date) for i, url, payload, digest, refers in zip(ids.to_pylist(), *columns, strict=True)]
            if firsts is None:
                yield pa.record_batch([ids, names, pa.array([len(x) for x in packed], pa.int64())], names=["page_id", "name", "size"])
                continue
            keys = zip(ids.fill_null(NO_PAGE).to_pylist(), names.to_pylist(), strict=True)
            files = pa.array([max(0, bisect_right(firsts, key) - 1) for key in keys], pa.int64())
            yield pa.record_batch([files, ids, pa.array(packed, pa.binary())], names=["file", "page_id", "record"])

    return make


def _write(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        fs.create_dir(root, recursive=True)
        number, stream, draft, count, size = None, None, "", 0, 0

        def close() -> pa.RecordBatch:
            stream.close()
            name = f"pages-{number:06d}.warc.gz"
            fs.move(draft, f"{root}/{name}")
            return pa.record_batch([[number], [name], [count], [size]], names=["number", "file", "n_records", "n_bytes"])

        for batch in batches:
            for file, data in zip(batch.column("file").to_pylist(), batch.column("record").to_pylist(), strict=True):
                if file != number:
                    if stream is not None:
                        yield close()
                    number, count, size = file, 0, 0
                    draft = f"{root}/.{file:06d}-{uuid.uuid4().hex}.tmp"
                    stream = fs.open_output_stream(draft, compression=None)
                stream.write(data)
                count, size = count + 1, size + len(data)
        if stream is not None:
            yield close()

    return write


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 1 << 30, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html); return the manifest.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest id is
    stored as a response and the others as revisits of it. Files begin anew once the
    records before have filled ``file_bytes``. The manifest (number, file, n_records,
    n_bytes) is also in the folder, as the Parquet table ``manifest``, written last.

    A null html is an empty payload and a null url ``about:blank``. Repeated rows of the
    largest id are all responses. Pages without an id come first and are never referred to
    unless all that share the payload have none. Equal rows share a file. Other columns are
    not carried.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    stored = rows.where(F.octet_length("payload") >= DEDUPLICATED_BYTES).groupBy("digest").agg(F.max("page_id").alias("largest"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest"))
    stored = kept(stored, "stored-payloads")  # its size is known then, and a small one is not shuffled for
    planned = rows.join(stored, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"), F.xxhash64("url", "digest").alias("name"))
    # Records are made twice, first for their sizes alone: that costs less than to store them in between.
    sizes = kept(planned.mapInArrow(_records(date), "page_id long, name long, size long"), "record-sizes")
    placed = running_totals(sizes, ["page_id", "name"], "size", "before")
    key = F.struct(F.coalesce("page_id", F.lit(NO_PAGE)).alias("page_id"), "name")
    starts = placed.groupBy(F.expr(f"before div {file_bytes}").alias("file")).agg(F.min(key).alias("first"))
    firsts = sorted(tuple(row["first"]) for row in starts.collect())  # one short row for each file
    files = planned.mapInArrow(_records(date, firsts), "file long, page_id long, record binary")
    manifest = files.repartition("file").sortWithinPartitions("file", "page_id", "record").mapInArrow(_write(folder), "number long, file string, n_records long, n_bytes long")
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def members(stream) -> Iterator[bytes]:
    """The gzip members of a file, one at a time."""
    unpack, parts, data = zlib.decompressobj(31), [], stream.read(_READ_BYTES)
    while data:
        parts.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
        data = data or stream.read(_READ_BYTES)
    if any(parts):
        raise ValueError("the archive ends within a record")


def parse(data: bytes) -> dict:
    """Type, page, payload and what a record says of it; digests are checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    if _sha1(hashlib.sha1(block).hexdigest()) != fields["WARC-Block-Digest"]:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    said = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": _page_id(fields.get("WARC-Refers-To")),
        "payload_bytes": len(payload) if response else int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": hashlib.sha1(payload).hexdigest() if response else said,
        "payload": payload if response else None,
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the files that the manifest lists: page_id, url, record_type,
    refers_to, payload_bytes and payload_digest (of the whole payload, also for revisits)
    and payload (null for revisits)."""
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows, size = [], 0
                with fs.open_input_stream(f"{root}/{file}", compression=None) as stream:
                    for data in members(stream):
                        rows.append(parse(data))
                        size += len(data)
                        if size > _READ_BYTES:
                            yield pa.record_batch([pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True)], names=names)
                            rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True)], names=names)

    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, schema)
