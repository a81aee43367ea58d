"""Web pages as WARC archives: written in parallel, and read back by byte ranges.

Each record is a gzip member of its own. Of pages with equal payloads the one with the least id is written as
a ``response`` with its payload, and the others as ``revisit`` records that refer to it; payloads under
``least_bytes`` are always written whole.

An archive can be read in parts. A task looks for the first bytes of a gzip member in its byte range, takes a
place for a record only if it decodes to a WARC header, and reads on from record to record. It owns the
records that start in its range, and reads past the end of it to finish the last one. So each record is read
once, wherever the ranges are cut.

A null payload counts as empty. Rows that repeat a page id with the same payload are all written. A page
without id or address has a record without that part.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.sources.tables import checkpoint_folder

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "path string, start long, type string, id string, url string, refers_to string, digest string, payload_bytes long, payload binary"


def _record(id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A WARC record with the page as the body of an HTTP response, or only its head if it is a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if first is not None else http + payload
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if id is None else id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if first is None else f"<urn:page:{first}>",
        "WARC-Profile": None if first is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 100
) -> DataFrame:
    """Write the pages below ``folder`` and return the archives, as ``(path, size)``.

    Each task writes one archive under a new name. One that a lost task has left behind is not in the result.
    """
    checkpoint_folder(pages.sparkSession)
    rows = pages.select(
        F.col(id).cast("long").alias("id"), F.col(url).alias("url"), F.encode(F.coalesce(payload, F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    repeated = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("id").alias("n")
    ).where("n > 1").select("digest", "first").checkpoint()
    marked = rows.join(repeated, "digest", "left").withColumn("first", F.when(F.col("first") != F.col("id"), F.col("first")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    pack = zlib.compressobj(level=4, wbits=31)
                    data = pack.compress(_record(*row, date)) + pack.flush()
                    out.write(data)
                    size += len(data)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "size": [size]})

    return marked.select("id", "url", "payload", "digest", "first").mapInArrow(write, "path string, size long").checkpoint()


class _Range:
    """The part of a file from some place on, read as needed."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        got = self.file.read(READ_BYTES)
        self.data += got
        return bool(got)

    def drop(self, size: int) -> None:
        self.data, self.start = self.data[size:], self.start + size

    def find(self) -> bool:
        """Move on to the next bytes that look like a gzip member."""
        while (at := self.data.find(MAGIC)) < 0:
            self.drop(max(0, len(self.data) - len(MAGIC) + 1))
            if not self.more():
                return False
        self.drop(at)
        return True

    def member(self) -> tuple[bytes, int] | None:
        """The content and size of the member here, or nothing if it is none of a WARC record."""
        unpack, parts, fed = zlib.decompressobj(wbits=31), [], 0
        try:
            while not unpack.eof:
                if fed == len(self.data) and not self.more():
                    return None
                parts.append(unpack.decompress(self.data[fed:]))
                fed = len(self.data)
                if len(head := b"".join(parts[:8])[:5]) == 5 and head != b"WARC/":
                    return None
        except zlib.error:
            return None
        content = b"".join(parts)
        return (content, fed - len(unpack.unused_data)) if content.startswith(b"WARC/") else None


def records(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """The place and content of each record that starts in ``start:end``."""
    part = _Range(file, start)
    while part.find() and part.start < end:
        found = part.member()
        if found:
            yield part.start, found[0]
        part.drop(found[1] if found else 1)


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _parsed(content: bytes) -> tuple:
    head, _, rest = content.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"
    size = int(_headers(http).get("content-length", 0)) if revisit else len(payload)
    return (
        warc["warc-type"], warc.get("warc-record-id"), warc.get("warc-target-uri"), warc.get("warc-refers-to"),
        warc.get("warc-payload-digest"), size, None if revisit else payload,
    )


def read_archives(spark: SparkSession, archives: DataFrame, range_bytes: int = 16 << 20) -> DataFrame:
    """All records of archives given as ``(path, size)``; see ``RECORD`` for the columns.

    The payload of a revisit is null; ``payload_bytes`` is the size of the full payload all the same.
    """
    ranges = archives.where("size > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split(" ")[0] for f in RECORD.split(", ")]
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                files, name = FileSystem.from_uri(path)
                rows, held = [], 0
                with files.open_input_file(name) as file:
                    for at, content in records(file, start, start + range_bytes):
                        rows.append((path, at, *_parsed(content)))
                        held += len(content)
                        if held > READ_BYTES:
                            yield _batch(rows, names)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows, names)

    spread = ranges.repartition(spark.sparkContext.defaultParallelism * 2, "path", "start")
    return spread.mapInArrow(read, RECORD)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
