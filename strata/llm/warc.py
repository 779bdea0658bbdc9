"""Write web pages as WARC archives and read archives as a table of chunks.

Neither side holds a whole record: payloads travel as rows of one chunk each,
numbered within their record, with the digest of everything up to that chunk. The
last chunk of a record therefore carries the digest and length of all of it.

Archives are gzip files with one member per record. A task writes files under
names of its own and returns them; only files listed in the stored manifest
belong to the archive, so retried or duplicated tasks leave nothing that counts.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stages import sized, stored
from strata.session import new_workspace, read_table

CHUNK_BYTES = 1 << 20
FILE_BYTES = 256 << 20
#: Payloads of this many bytes or more are stored once; further copies refer to the first.
REVISIT_BYTES = 0
#: Capture time of pages that come without one.
CAPTURED = "1970-01-01T00:00:00Z"
_ID = "urn:page:"

CHUNKS = ("record_id string, record_type string, refers_to string, target_uri string, chunk_no int, "
          "data binary, bytes_so_far long, digest string, last boolean")


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``(page_id, sha, refers_to)`` of pages whose payload a page with a greater id has too."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    own = pages.select("page_id", F.sha1(payload).alias("sha"), F.octet_length(payload).alias("size"))
    own = own.where(F.col("size") >= least_bytes)
    kept = own.groupBy("sha").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return own.join(kept, "sha").where("page_id < refers_to").select("page_id", "sha", "refers_to")


def payload_chunks(pages: DataFrame, workspace: str, chunk_bytes: int, least_bytes: int) -> DataFrame:
    """One row per chunk of a page to be written; revisits have a single empty chunk."""
    copies = stored(revisits(pages, least_bytes), workspace, "revisits")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = (pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha"))
               .join(sized(copies), ["page_id", "sha"], "left"))
    size = F.octet_length("payload")
    chunks = F.when(F.col("refers_to").isNull(), F.greatest(F.ceil(size / chunk_bytes), F.lit(1))).otherwise(1)
    each = records.select("*", F.explode(F.sequence(F.lit(0), (chunks - 1).cast("int"))).alias("chunk_no"))
    data = F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk_no") * chunk_bytes + 1,
                                                           F.lit(chunk_bytes)))
    return each.select("page_id", "url", "sha", "refers_to", size.cast("long").alias("size"), "chunk_no",
                       data.alias("data"))


def _digest(sha: bytes) -> str:
    return base64.b32encode(sha).decode()


def _headers(row: dict) -> bytes:
    """The WARC header and the HTTP header of a record, up to its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
            ).encode()
    revisit = row["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{_ID}{'' if row['page_id'] is None else row['page_id']}>", f"WARC-Date: {CAPTURED}",
             f"WARC-Target-URI: {' '.join((row['url'] or '').split())}",
             f"WARC-Payload-Digest: sha1:{_digest(bytes.fromhex(row['sha']))}",
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else row['size'])}"]
    if revisit:
        lines += [f"WARC-Refers-To: <{_ID}{row['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write(pages: DataFrame, path: str, *, chunk_bytes: int = CHUNK_BYTES, file_bytes: int = FILE_BYTES,
          revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives below ``path``; returns the manifest ``(file, records)``.

    ``path`` is any location that pyarrow's file systems open. A null page is an
    empty payload; a null id is written as an empty one. Of pages with equal
    payloads the one with the greatest id is the response, the others revisit it.
    """
    chunks = payload_chunks(pages.select("page_id", "url", "html"), path, chunk_bytes, revisit_bytes)

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        out = packer = None
        name, records, written = "", 0, 0

        def done() -> pa.RecordBatch:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
            return pa.record_batch({"file": [name], "records": pa.array([records], pa.int64())})

        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["chunk_no"] == 0:
                    if out is not None and written >= file_bytes:
                        yield done()
                        out = None
                    elif out is not None:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    if out is None:
                        name, records, written = f"{path}/{uuid.uuid4().hex}.warc.gz", 0, 0
                        out = store.open_output_stream(f"{folder}/{name.rpartition('/')[2]}", compression=None)
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    out.write(packer.compress(_headers(row)))
                    records += 1
                out.write(packer.compress(row["data"] or b""))
                written += len(row["data"] or b"")
        if out is not None:
            yield done()

    return stored(chunks.mapInArrow(save, "file string, records long"), path, "manifest")


def _fields(stream) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case."""
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def records(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The chunks of every response and revisit in an uncompressed archive stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _fields(stream)
        left = int(head["content-length"])
        kind = head.get("warc-type")
        if kind not in ("response", "revisit"):
            while left:
                left -= len(stream.read(min(left, chunk_bytes))) or left
            continue
        start = stream.tell()
        stream.readline()
        http = _fields(stream)
        left -= stream.tell() - start
        known = (head.get("warc-record-id", "").strip("<>"), kind, head.get("warc-refers-to", "").strip("<>") or None,
                 head.get("warc-target-uri"))
        if kind == "revisit":
            yield (*known, 0, b"", int(http.get("content-length", 0)),
                   head.get("warc-payload-digest", "").removeprefix("sha1:"), True)
            continue
        sha, number, so_far = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"archive ends within record {known[0]}")
            left -= len(data)
            so_far += len(data)
            sha.update(data)
            yield (*known, number, data, so_far, _digest(sha.digest()), left == 0)
            number += 1
            if not left:
                break


def read(manifest: DataFrame, *, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The chunk table of all archives that ``manifest(file)`` lists."""
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(),
             pa.bool_()]
    names = [c.split()[0] for c in CHUNKS.split(", ")]

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                   names=names)

        for batch in batches:
            for uri in batch.column("file").to_pylist():
                store, file = fs.FileSystem.from_uri(uri)
                with store.open_input_stream(file, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in records(stream, chunk_bytes):
                        held += len(row[5]) + 300
                        rows.append(row if with_data else (*row[:5], None, *row[6:]))
                        if held >= 4 * chunk_bytes:
                            yield table(rows)
                            rows, held = [], 0
                    if rows:
                        yield table(rows)

    # A fixed number of partitions: adaptive execution would join the few rows, and one task read all archives.
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(load, CHUNKS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and report each record as read back from them."""
    manifest = write(read_table(spark, tables_dir, "pages"), new_workspace(spark, "warc"))
    number = lambda c: F.expr(f"try_cast(substring({c}, {len(_ID) + 1}) as bigint)")
    return read(manifest, with_data=False).where("last").select(
        number("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))
