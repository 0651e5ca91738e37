"""Writing web pages into WARC archives, and reading them back.

Pages are dealt into shards by fixed ranges of their ids, and each task writes
its shards in id order, rolling to a new file whenever the compressed size
reaches a limit.  Headers, digests and record ids follow from the pages alone,
so a repeated run or task writes the same bytes.  A file is written under a
temporary name and renamed when complete; the manifest lists the files of a
finished run, and readers open only those.

Of pages with equal payloads, one is stored and the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Compressed size at which a file is closed.
FILE_BYTES = 32 << 20
# Pages whose ids share one range, on average.
SHARD_PAGES = 1_000
# Date written into every record; the pages carry none.
DATE = "2020-01-01T00:00:00Z"
# Profile of a record whose payload equals that of another record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:x-page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One record: WARC headers, HTTP headers and, unless it refers to another page, the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<{_ID}{refers_to}>" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _compressed(record: bytes) -> bytes:
    """A gzip member without a time stamp."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


class _RollingFiles:
    """Archive files of one shard after the other, each complete before it gets its name."""

    def __init__(self, folder: str, limit: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.limit, self.out, self.shard, self.done = limit, None, None, []

    def add(self, shard: int | None, member: bytes) -> None:
        if self.out and (shard != self.shard or self.size >= self.limit):
            self.close()
        if not self.out:
            self.number = self.number + 1 if shard == self.shard and self.done else 0
            self.shard, self.size, self.records = shard, 0, 0
            self.temporary = f"{self.folder}/unfinished/{uuid.uuid4().hex}"
            self.out = self.store.open_output_stream(self.temporary)
        self.out.write(member)
        self.size += len(member)
        self.records += 1

    def close(self) -> None:
        if self.out:
            self.out.close()
            name = f"pages-{'none' if self.shard is None else self.shard}-{self.number:05d}.warc.gz"
            self.store.move(self.temporary, f"{self.folder}/files/{name}")
            self.done.append((name, self.records, self.size))
            self.out = None


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES, shard_pages: int = SHARD_PAGES
) -> DataFrame:
    """Write ``pages(page_id, url, html)`` under the new folder ``folder`` and return the manifest.

    ``folder`` is a path or URI that every executor can write to.  Of pages
    with equal payloads of at least ``min_revisit_bytes`` bytes, the one with
    the largest id is stored as a response and the others as revisits to it;
    rows that repeat that id are responses too.  NULL html is an empty
    payload.  The manifest has ``file``, ``records`` and ``bytes``.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.unhex(F.sha1(payload))
    store, path = fs.FileSystem.from_uri(folder)
    for part in ("files", "unfinished"):
        store.create_dir(f"{path}/{part}")

    # Only payloads that occur more than once need a look-up.
    keepers = pages.where(F.length(payload) >= min_revisit_bytes).groupBy(digest.alias("_digest")).agg(
        F.max("page_id").alias("_keeper"), F.count(F.lit(1)).alias("_n")
    ).where("_n > 1").drop("_n")
    low, high, n = pages.agg(F.min("page_id"), F.max("page_id"), F.count(F.lit(1))).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * shard_pages // max(n, 1))
    shard = F.expr(f"(page_id - {low or 0}) div {width}").alias("shard")
    # A mark tells which page a revisit refers to.  Marks are sorted in before their pages, so payloads move only once.
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("_keeper")), F.col("_keeper"))
    marks = pages.select("page_id", digest.alias("_digest")).join(keepers, "_digest").select(
        shard, "page_id", F.col("_digest").alias("digest"), refers.alias("refers_to"),
    ).where(F.col("refers_to").isNotNull()).distinct()
    rows = pages.select(shard, "page_id", digest.alias("digest"), "url", payload.alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _RollingFiles(folder, file_bytes)
        marked, target = None, None
        for batch in batches:
            for at in range(len(batch)):
                shard, page_id, digest, refers_to, url, content = (c[at].as_py() for c in batch.columns)
                if refers_to is not None:
                    marked, target = (page_id, digest), refers_to
                    continue
                known = target if marked == (page_id, digest) else None
                text = base64.b32encode(digest).decode()
                files.add(shard, _compressed(_record(page_id, url, content, text, len(content), known)))
        files.close()
        yield pa.record_batch([pa.array([f[i] for f in files.done], t) for i, t in enumerate(
            (pa.string(), pa.int64(), pa.int64())
        )], ["file", "records", "bytes"])

    shards = max(1, -(-n // shard_pages))
    ordered = marks.unionByName(rows, allowMissingColumns=True).repartition(shards, "shard").sortWithinPartitions(
        "shard", "page_id", "digest", F.col("refers_to").asc_nulls_last()
    )
    ordered.mapInArrow(write, "file string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _members(data: bytes) -> Iterator[bytes]:
    """The records of an archive, each a gzip member of its own."""
    at = 0
    while at < len(data):
        reader, parts = zlib.decompressobj(31), []
        while not reader.eof:
            if at >= len(data):
                raise ValueError("an archive ends within a record")
            parts.append(reader.decompress(data[at : at + 65536]))
            at = min(at + 65536, len(data))
        at -= len(reader.unused_data)
        yield b"".join(parts)


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:] if ": " in line)


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[: int(warc["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = warc["WARC-Type"] == "revisit"
    page = re.sub(rf"<{_ID}(.*)>", r"\1", warc["WARC-Record-ID"])
    return (
        int(page) if page else None, warc.get("WARC-Target-URI"), warc["WARC-Type"],
        int(_headers(http)["Content-Length"]) if revisit else len(payload),
        warc["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        int(warc["WARC-Refers-To"][len(_ID) + 1 : -1]) if revisit else None,
        None if revisit else payload.decode(),
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of a finished run in ``folder``.

    ``page_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest`` (computed from the payload, or for a revisit as
    stated), ``refers_to`` and ``html`` (NULL for a revisit).
    """
    files = spark.read.format("binaryFile").load(f"{folder}/files").select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "content"
    ).join(F.broadcast(spark.read.parquet(f"{folder}/manifest").select("file")), "file", "left_semi")
    fields = [
        pa.field("page_id", pa.int64()), pa.field("url", pa.string()), pa.field("record_type", pa.string()),
        pa.field("payload_bytes", pa.int64()), pa.field("payload_digest", pa.string()),
        pa.field("refers_to", pa.int64()), pa.field("html", pa.string()),
    ]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in _members(content.as_py()):
                    rows.append(_parse(record))
                    if len(rows) == 500:
                        yield pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(fields)], schema=pa.schema(fields))
                        rows = []
                yield pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(fields)], schema=pa.schema(fields))

    return files.select("content").mapInArrow(
        read,
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, html string",
    )
