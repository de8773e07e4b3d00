"""Web archives (WARC 1.1, one gzip member per record): a parallel writer and a splittable reader.

Compressed archives carry no index, so a reading task looks for the gzip magic from its first byte on, and takes
a place for a record only if it decompresses to a WARC header. Each task owns the records that start in its
byte range and reads on past its end for the last one. Archives can lie in any store that pyarrow opens by URI.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.spread import join_spread

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 64 << 20
READ_BYTES = 1 << 20
LEAST_SHARED = 1000
DATE = "1970-01-01T00:00:00Z"
RECORD = "record_id string, uri string, type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (pafs.LocalFileSystem(), uri)


def _header_value(value: str) -> str:
    """Printable ASCII only: anything else is percent-encoded."""
    return re.sub(rb"[^!-~]", lambda m: b"%%%02X" % m.group()[0], value.encode("utf-8", "replace")).decode()


def record(record_id: str | None, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One compressed record; with ``refers_to`` a revisit, which keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {DATE}"]
    head += [f"WARC-Record-ID: <urn:page:{'' if record_id is None else _header_value(record_id)}>"]
    head += [f"WARC-Target-URI: {_header_value(uri)}"] if uri is not None else []
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{_header_value(refers_to)}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    data = "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def with_revisits(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """Add ``refers_to`` to rows of ``(id, uri, payload)``: the largest id of those with an equal payload, null for that one itself.

    Payloads under ``least`` bytes never refer to another. Equality is that of SHA-256.
    """
    rows = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    first = rows.where((F.octet_length("payload") >= least) & F.col("id").isNotNull()).groupBy("content").agg(
        F.max("id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    ).where("copies > 1").checkpoint()
    return join_spread(rows, first, ["content"], "copies", by="id", how="left").select(
        "id", "uri", "payload", F.sha1("payload").alias("digest"), F.when(F.col("first_id") != F.col("id"), F.col("first_id")).alias("refers_to")
    )


def write_archives(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``(id, uri, payload, digest, refers_to)`` as archives in ``folder``, one per task; their ``(path, size)``.

    A task writes under a name of its own, and only the names of finished tasks are returned, so what a lost
    or repeated task left behind is never read.
    """
    slim = rows.select(F.col("id").cast("string"), "uri", F.col("payload").cast("binary"), "digest", F.col("refers_to").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, size, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for values in zip(*batch.columns):
                if out is None:
                    fs, local = _open(path)
                    fs.create_dir(local.rpartition("/")[0], recursive=True)
                    out = fs.open_output_stream(local, compression=None)
                rid, uri, payload, digest, refers = (v.as_py() for v in values)
                size += out.write(record(rid, uri, payload or b"", digest, refers))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], ["path", "size"])

    return slim.mapInArrow(run, "path string, size bigint").checkpoint()


def parse(data: bytes) -> tuple | None:
    """The fields of ``RECORD`` from a decompressed record; null payload for a revisit."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[: int(fields["content-length"])]
    kind = fields.get("warc-type")
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    full = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)

    def name(field: str) -> str | None:
        return (fields.get(field) or "").removeprefix("<urn:page:").strip("<>") or None

    return (name("warc-record-id"), fields.get("warc-target-uri"), kind, name("warc-refers-to"),
            (fields.get("warc-payload-digest") or "").removeprefix("sha1:") or None,
            int(full[1]) if full else len(payload), None if kind == "revisit" else payload)


def read_range(source, start: int, stop: int) -> Iterator[bytes]:
    """Decompressed records that begin in ``[start, stop)`` of an open file."""
    at, data = start, b""  # data: what has been read from position at on

    def more() -> bool:
        nonlocal data
        source.seek(at + len(data))
        new = source.read(READ_BYTES)
        data += new
        return bool(new)

    while at < stop:  # find the first record
        k = data.find(MAGIC)
        if k < 0:
            keep = min(len(data), 2)
            at, data = at + len(data) - keep, data[len(data) - keep :]
            if not more():
                return
            continue
        at, data = at + k, data[k:]
        if at >= stop:
            return
        if len(data) < 4096:
            more()
        try:
            begins = zlib.decompressobj(31).decompress(data[:65536], 16)
        except zlib.error:
            begins = b""
        if begins.startswith(b"WARC/1."):
            break
        at, data = at + 1, data[1:]
    while at < stop:  # the others follow without a gap
        if not data and not more():
            return
        unpack, parts = zlib.decompressobj(31), []
        while True:
            parts.append(unpack.decompress(data))
            at, data = at + len(data) - len(unpack.unused_data), unpack.unused_data
            if unpack.eof:
                break
            if not more():
                raise EOFError("the archive ends within a record")
        yield b"".join(parts)


def read_archives(spark: SparkSession, archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives ``(path, size)``, read in ranges of ``split_bytes`` by as many tasks; no archives give no rows."""
    ranges = archives.select("path", F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes))).alias("start"))
    names = [f.split()[0] for f in RECORD.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                fs, local = _open(path)
                with fs.open_input_file(local) as source:
                    held, size = [], 0
                    for data in read_range(source, start, start + split_bytes):
                        held.append(parse(data))
                        size += len(data)
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

    tasks = archives.agg(F.sum(F.ceil(F.col("size") / split_bytes))).first()[0]
    return ranges.repartition(max(1, int(tasks or 0))).mapInArrow(run, RECORD)  # a fixed number, or the few small rows would share a task
