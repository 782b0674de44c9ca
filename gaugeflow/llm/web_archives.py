"""Write pages to web archives (WARC files) and read them back, in chunks.

Between Spark and the files, a page travels as rows of a record and a chunk number. A
digest is carried from chunk to chunk, so a payload of any size is written, read and
verified without holding it whole. Each record is a gzip member of its own; stretches
of records are listed with their place in the file, so that one file is read by many tasks.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.plans.common import write_and_reload
from gaugeflow.session import new_run_dir

RESPONSE, REVISIT = "response", "revisit"
#: Equal payloads from this size on are stored once.
LEAST_BYTES = 100
#: Characters of a chunk written, and bytes of a chunk read.
CHUNK = 1 << 20
#: Compressed bytes after which a new stretch, or a new file, begins.
STRETCH_BYTES, FILE_BYTES = 16 << 20, 1 << 30
GZIP, GZIP_LEVEL = 31, 3
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
STRETCH_SCHEMA = "path string, start long, n_records long"
CHUNK_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                "payload_digest string, chunk_no long, data binary, digest_so_far string, is_last boolean")


def record_uri(page_id: int | None) -> str:
    """The record's name: a UUID of the kind for own use (version 8) that holds the page's id."""
    value = (page_id or 0) % 2**64
    return uuid.UUID(int=(page_id is None) << 80 | 8 << 76 | value >> 62 << 64 | 2 << 62 | value % 2**62).urn


def page_of(uri: str) -> int | None:
    """The page id in a record's name."""
    name = uuid.UUID(uri.strip("<>")).int
    value = (name >> 64) % 4 << 62 | name % 2**62
    return None if name >> 80 else value - (value >> 63 << 64)


def _shared_files(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _heads(row: dict, date: str) -> bytes:
    """WARC header and HTTP header of a page's record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    again = row["record_type"] == REVISIT
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{record_uri(row['page_id'])}>",
        "WARC-Date": date,
        # White space and control characters would end the field.
        "WARC-Target-URI": row["url"] and re.sub(r"[\x00-\x20\x7f-\xa0]", lambda c: f"%{ord(c[0]):02X}", row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Profile": SAME_PAYLOAD if again else None,
        "WARC-Refers-To": f"<{record_uri(row['refers_to'])}>" if again else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if again else row["payload_bytes"]),
    }
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + http


def _write_records(batches: Iterable[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write chunk rows, those of a page in order, to files of this task; list their stretches."""
    files, root = _shared_files(folder)
    files.create_dir(root, recursive=True)
    out, name, start, n_records = None, "", 0, 0

    def stretch() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "start": start, "n_records": n_records}],
                                          pa.schema([("path", pa.string()), ("start", pa.int64()), ("n_records", pa.int64())]))

    for batch in batches:
        data = batch.column("data")
        for i, row in enumerate(batch.drop_columns(["data"]).to_pylist()):
            if out is None:
                # A new name for each attempt: only files of finished tasks get listed.
                name, start, n_records = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            if row["chunk_no"] == 0:
                member = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, GZIP)
                out.write(member.compress(_heads(row, date)))
            out.write(member.compress(data[i].as_buffer()))
            if row["is_last"]:
                out.write(member.compress(b"\r\n\r\n") + member.flush())
                n_records += 1
                if out.tell() - start >= STRETCH_BYTES:
                    yield stretch()
                    start, n_records = out.tell(), 0
                    if start >= FILE_BYTES:
                        out.close()
                        out = None
    if out is not None:
        out.close()
        if n_records:
            yield stretch()


def page_chunks(pages: DataFrame, least_bytes: int = LEAST_BYTES, chunk: int = CHUNK) -> DataFrame:
    """Rows of ``pages`` cut into chunks, with what their records say; a page that repeats a payload has no data."""
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("payload_digest"),
                         F.octet_length(html).cast("long").alias("payload_bytes"))
    first = (known.where(F.col("payload_bytes") >= least_bytes).groupBy(F.col("payload_digest").alias("digest"))
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    # Written first, so that Spark plans the join from its size.
    first = write_and_reload(pages.sparkSession, first.select("digest", "first_id"), "repeated-payloads")
    again = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull(), F.lit(False))
    pieces = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.length("html") - 1, F.lit(0)) / chunk)),
                         lambda k: F.substr("html", k * chunk + 1, F.lit(chunk)).cast("binary"))
    records = (known.join(first, F.col("payload_digest") == F.col("digest"), "left")
               .select("page_id", "url", F.when(again, REVISIT).otherwise(RESPONSE).alias("record_type"),
                       F.when(again, F.col("first_id")).alias("refers_to"), "payload_bytes", "payload_digest",
                       F.when(again, F.array(F.lit(b""))).otherwise(pieces).alias("pieces")))
    return records.select("*", F.size("pieces").alias("n_chunks"), F.posexplode("pieces").alias("chunk_no", "data")).select(
        *records.columns[:-1], "chunk_no", (F.col("chunk_no") == F.col("n_chunks") - 1).alias("is_last"), "data")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Write each row of ``pages`` (page_id, url, html) as a record to archives in ``folder``, which all executors share.

    Of the pages with equal payloads of ``least_bytes`` or more, that with the smallest
    id is stored; the others become revisit records that refer to it. Null html is an
    empty payload, a null url is left out, repeated rows are kept; ids that are null
    never stand for other pages. Returns the stretches written (path, start, n_records),
    which name every finished file; what an interrupted task wrote is in no stretch.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    stretches = page_chunks(pages, least_bytes).mapInArrow(
        lambda batches: _write_records(batches, folder, date), STRETCH_SCHEMA)
    return write_and_reload(pages.sparkSession, stretches, "archive-stretches")


def _fields(stream: gzip.GzipFile) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, by lower-case name, and the bytes read."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        name, colon, value = line.decode().strip().partition(":")
        if not name:
            break
        if colon:
            fields[name.lower()] = value.strip()
    return fields, size


def read_record(stream: gzip.GzipFile, chunk: int = CHUNK) -> Iterator[dict]:
    """Chunks of the next record; an error if the payload is cut short or doesn't match its digest."""
    warc, _ = _fields(stream)
    http, size = _fields(stream)
    left, digest, chunk_no = int(warc["content-length"]) - size, hashlib.sha256(), 0
    stated = warc["warc-payload-digest"].removeprefix("sha256:")
    while chunk_no == 0 or left:
        data = stream.read(min(left, chunk))
        left -= len(data)
        digest.update(data)
        if left and not data or not left and warc["warc-type"] == RESPONSE and digest.hexdigest() != stated:
            raise ValueError(f"damaged record {warc['warc-record-id']}")
        yield {"page_id": page_of(warc["warc-record-id"]), "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"],
               "refers_to": page_of(warc["warc-refers-to"]) if "warc-refers-to" in warc else None,
               "payload_bytes": int(http["content-length"]), "payload_digest": stated, "chunk_no": chunk_no,
               "data": data, "digest_so_far": digest.hexdigest(), "is_last": not left}
        chunk_no += 1
    stream.read(4)


def _read_stretches(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            files, path = _shared_files(row["path"])
            with files.open_input_file(path) as file:
                file.seek(row["start"])
                stream, rows, size = gzip.GzipFile(fileobj=file), [], 0
                for _ in range(row["n_records"]):
                    for piece in read_record(stream):
                        rows.append(piece)
                        size += len(piece["data"])
                        if size >= 4 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(stretches: DataFrame) -> DataFrame:
    """Chunk table of all records in the ``stretches`` that :func:`write_archives` returned.

    One row per record and chunk: page_id, url, record_type, refers_to, payload_bytes and
    payload_digest as the record states them, chunk_no, data, the digest of the data so
    far, and is_last. An empty payload and a revisit have one chunk without data.
    """
    schema = pa.schema([(f.name, {"long": pa.int64(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(),
                                  "boolean": pa.bool_()}[f.dataType.simpleString()])
                        for f in stretches.sparkSession.createDataFrame([], CHUNK_SCHEMA).schema])
    # The list of stretches is short, but each stands for much data: one task each.
    dealt = stretches.repartition(max(1, stretches.count()))
    return dealt.mapInArrow(lambda batches: _read_stretches(batches, schema), CHUNK_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell how each page is stored."""
    stretches = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), new_run_dir(spark, "web-archives"))
    digest = F.when(F.col("record_type") == RESPONSE, F.col("digest_so_far")).otherwise(F.col("payload_digest"))
    return read_archives(stretches).where("is_last").select(
        "page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
