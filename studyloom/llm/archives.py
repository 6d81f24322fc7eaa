"""Web archives (WARC files) written from and read back as tables of chunks.

A payload is a run of rows (record, chunk number, bytes), so no step holds a whole
oversized record, and each row carries the size and SHA-1 digest of the payload so far.
A payload that an earlier record has is written as a revisit of that record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.workfolder import WorkFolder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:record:"
FILE_BYTES = 1 << 30
CHUNKS = "record_id long, record_type string, refers_to long, chunk int, data binary, bytes long, digest string, last boolean"
CHUNK_SCHEMA = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int32()),
                          ("data", pa.binary()), ("bytes", pa.int64()), ("digest", pa.string()), ("last", pa.bool_())])


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record_head(row: dict, written: str) -> bytes:
    """The WARC and HTTP headers of a record; the HTTP length is that of the payload,
    also for a revisit, which holds none."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None or row["record_type"] == "revisit"
    name = lambda key: f"<{RECORD_URN}{'' if key is None else key}>"
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {name(row['record_id'])}", f"WARC-Date: {written}"]
    if row["url"]:
        lines.append(f"WARC-Target-URI: {quote(row['url'], safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        lines += [f"WARC-Refers-To: {name(row['refers_to'])}", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{base32_digest(bytes.fromhex(row['sha1']))}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that Spark names by a Hadoop URL.

    Tasks read and write archives without the JVM, so names that only Hadoop knows are
    translated. Buckets are opened with the credentials of the task's environment."""
    return fs.FileSystem.from_uri(arrow_url(folder))


def arrow_url(folder: str) -> str:
    """``folder`` as pyarrow writes it: s3a and s3n are s3, dbfs is mounted at /dbfs."""
    scheme, colon, rest = folder.partition(":")
    if colon and scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    if colon and scheme == "dbfs":
        return f"/dbfs/{rest.lstrip('/')}"
    return folder


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write the rows' records to WARC files in ``folder``; gives (path, records).

    Each record is a gzip member of its own, so a reader can start at any of them.
    The chunks of a record must follow each other. Each attempt of a task writes files
    of its own, and only those of the attempt that ends well are returned."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        done, out, records = [], None, 0
        for batch in batches:
            heads = batch.drop_columns(["data"]).to_pylist()
            for row, data in zip(heads, batch.column("data"), strict=True):
                if row["chunk"] == 0:
                    if out and out.tell() > FILE_BYTES:
                        out.close()
                        done.append((path, records))
                        out, records = None, 0
                    if not out:
                        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(path, compression=None)
                    packer = zlib.compressobj(wbits=31)
                    out.write(packer.compress(record_head(row, written)))
                    records += 1
                if data.is_valid:
                    out.write(packer.compress(data.as_buffer()))
                if row["last"]:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        if out:
            out.close()
            done.append((path, records))
        yield pa.record_batch([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], ["path", "records"])

    return chunks.mapInArrow(write, "path string, records long")


def header_lines(stream: gzip.GzipFile) -> dict[str, str]:
    """Header fields up to the blank line, names in lower case."""
    fields = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def record_chunks(stream: gzip.GzipFile, chunk_bytes: int) -> Iterator[tuple]:
    """The rows of :data:`CHUNKS` for every record of an open archive."""
    key = lambda value: int(k) if (k := value.strip("<>").removeprefix(RECORD_URN)) else None
    while stream.peek(1):
        fields = header_lines(stream)
        start = stream.tell()
        http = header_lines(stream)
        left = int(fields["content-length"]) - (stream.tell() - start)
        kind = fields["warc-type"]
        who = (key(fields["warc-record-id"]), kind, key(fields["warc-refers-to"]) if kind == "revisit" else None)
        if kind == "revisit":
            yield (*who, 0, None, int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:"), True)
        else:
            digest, size, chunk = hashlib.sha1(), 0, 0
            while left or not chunk:
                data = stream.read(min(left, chunk_bytes))
                if left and not data:
                    raise ValueError("the archive ends within a record")
                left, size = left - len(data), size + len(data)
                digest.update(data)
                yield (*who, chunk, data, size, base32_digest(digest.digest()), not left)
                chunk += 1
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its header says")


def read_archives(files: DataFrame, folder: str, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives in column ``path``; without data if only sizes
    and digests are wanted."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as packed, gzip.open(packed) as stream:
                    for row in record_chunks(stream, chunk_bytes):
                        held += len(row[4] or b"") if with_data else 0
                        rows.append(row if with_data else (*row[:4], None, *row[5:]))
                        if held > 8 * chunk_bytes or len(rows) >= 5000:
                            yield as_batch(rows)
                            rows, held = [], 0
                yield as_batch(rows)

    return files.select("path").mapInArrow(read, CHUNKS)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(CHUNK_SCHEMA)], schema=CHUNK_SCHEMA)


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  revisit_from: int = 0, chunk_bytes: int = 1 << 20) -> DataFrame:
    """Write one record per row and return (path, records) of the finished archives.

    Among equal payloads of at least ``revisit_from`` bytes, the row with the smallest
    id is the response and the others revisit it; null ids come last, and of repeated
    ids one row is the response. A null payload is empty. Other columns are ignored."""
    work = WorkFolder(pages.sparkSession, "archives")
    payload = F.encode(F.coalesce(F.col(payload_col).cast("string"), F.lit("")), "UTF-8")
    rows = work.stage(pages.select(F.col(id_col).cast("long").alias("record_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
                      .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
                      .withColumn("sha1", F.sha1("payload")).withColumn("row", F.monotonically_increasing_id()))
    order = F.struct(F.col("record_id").isNull().alias("none"), "record_id", "row")
    firsts = work.stage(rows.where(F.col("payload_bytes") >= revisit_from).groupBy("sha1")
                        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("sha1", "first"))
    again = F.col("first").isNotNull() & (F.col("first.row") != F.col("row"))
    records = rows.join(firsts, "sha1", "left").select(
        "record_id", "url", "payload_bytes", "sha1", F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("first.record_id")).alias("refers_to"), F.when(~again, F.col("payload")).alias("payload"))
    starts = F.sequence(F.lit(0), F.greatest(F.coalesce(F.octet_length("payload"), F.lit(0)) - 1, F.lit(0)), F.lit(chunk_bytes))
    chunks = records.select("*", F.posexplode(starts).alias("chunk", "start")).select(
        "record_id", "url", "payload_bytes", "sha1", "record_type", "refers_to", "chunk",
        F.substring("payload", F.col("start") + 1, F.lit(chunk_bytes)).alias("data"),
        (F.col("start") + chunk_bytes >= F.coalesce(F.octet_length("payload"), F.lit(0))).alias("last"))
    files = work.stage(write_archives(chunks, f"{work.path}/warc"))
    work.drop(rows)
    return files
