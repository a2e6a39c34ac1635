"""Web archives (WARC 1.1), written and read as streams of payload chunks.

Writing gives one record per page.  A payload that another record already
holds is not stored again: the record is a revisit that names the first one.

Reading yields a table of chunks: record id, chunk number, the bytes, and the
length and SHA-256 digest of the payload so far.  No payload is ever held as a
whole; the last chunk of a record carries the digest of all of it, which is
compared with the one in the record's header.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.shared_files import new_part, opened
from claimlake.operators.joins import attach_by_key
from claimlake.sources.files import checkpoint_table
from claimlake.sources.tables import read_table
from claimlake.workdir import new_work_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "record_id string, record_type string, refers_to string, chunk_no int, data binary, "
    "bytes_so_far bigint, digest_so_far string, is_last boolean, payload_bytes bigint, payload_digest string, intact boolean"
)


def mark_revisits(records: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Adds ``digest``, ``size`` and ``refers_to`` to rows with (``record_id``, ``order``, ``payload``).

    Of the records with equal payloads of at least ``least_bytes``, the one
    with the smallest ``order`` is stored and the others refer to it.  A record
    without ``order`` comes after all others.  Rows that repeat that smallest
    ``order`` are all stored.
    """
    hashed = records.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("bigint")})
    first = (
        hashed.where(F.col("size") >= least_bytes)
        .groupBy("digest")
        .agg(F.min(F.struct(F.col("order").isNull().alias("none"), "order", "record_id")).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .select("digest", "_first")
    )
    known = attach_by_key(hashed, first, ["digest"])
    return known.withColumn(
        "refers_to", F.when(~F.col("order").eqNullSafe(F.col("_first.order")), F.col("_first.record_id"))
    ).drop("_first")


def _head(record: dict, date: str) -> bytes:
    """Header lines of a record and of the HTTP response in it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['size']}\r\n\r\n"
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in record["url"] or "about:blank")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if record['refers_to'] else 'response'}",
        f"WARC-Record-ID: <{record['record_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{record['digest']}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + (0 if record['refers_to'] else record['size'])}",
    ]
    if record["refers_to"]:
        lines += [f"WARC-Refers-To: <{record['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join([*lines, "", http]).encode()


def write_archives(records: DataFrame, folder: str, written: datetime, chunk: int = 1 << 20) -> DataFrame:
    """Writes the rows of ``mark_revisits`` with their ``url``, and returns the table of archives (``path``).

    Each task writes one archive, with every record as a gzip member of its
    own, so that single records can be read from their offset.
    """
    date = written.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with new_part(folder, ".warc.gz") as (path, stream):
            for batch in batches:
                payloads = batch["payload"]
                for row, record in enumerate(batch.drop_columns(["payload"]).to_pylist()):
                    packer = zlib.compressobj(level=4, wbits=31)
                    stream.write(packer.compress(_head(record, date)))
                    if not record["refers_to"]:
                        body = memoryview(payloads[row].as_buffer())
                        for at in range(0, len(body), chunk):
                            stream.write(packer.compress(body[at : at + chunk]))
                    stream.write(packer.compress(b"\r\n\r\n") + packer.flush())
        yield pa.RecordBatch.from_pydict({"path": [path]})

    columns = records.select("record_id", "url", "refers_to", "digest", "size", "payload")
    return checkpoint_table(columns.mapInArrow(write, "path string"))


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case."""
    fields = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_chunks(stream: BinaryIO, chunk: int) -> Iterator[tuple]:
    """The rows of the chunk table, in the archive's order; an empty payload has one empty chunk."""
    while first := stream.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {first[:40]!r}")
        fields = _fields(stream)
        left, kind = int(fields["content-length"]), fields["warc-type"]
        size, http_size = left, None
        if fields.get("content-type", "").startswith("application/http"):
            before = stream.tell()
            stream.readline()
            http_size = _fields(stream).get("content-length")
            size = left - (stream.tell() - before)
        name, target = (fields.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to"))
        stated = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
        digest, done, number = hashlib.sha256(), 0, 0
        while True:
            data = stream.read(min(chunk, size - done))
            if not data and done < size:
                raise ValueError(f"record {name} ends after {done} of {size} bytes")
            digest.update(data)
            done += len(data)
            last = done >= size
            so_far = digest.hexdigest()
            whole = (done, so_far, stated in (None, so_far)) if kind != "revisit" else (int(http_size or 0), stated, True)
            yield (name, kind, target, number, data, done, so_far, last, *(whole if last else (None, None, None)))
            number += 1
            if last:
                break
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {name} is longer than its header says")


def chunk_table(archives: DataFrame, chunk: int = 1 << 16, batch_bytes: int = 8 << 20) -> DataFrame:
    """The payloads in the archives as rows of at most ``chunk`` bytes.

    ``digest_so_far`` and ``bytes_so_far`` cover the record's chunks up to
    this one.  The last chunk has ``payload_bytes``, ``payload_digest`` and
    ``intact``, which is false if the digest differs from the header's.  A
    revisit has one empty chunk, with the length and digest of the payload
    that it refers to.
    """
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    schema = pa.schema(
        [
            pa.field(n, {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}[k])
            for n, k in map(str.split, CHUNKS.split(", "))
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            with opened(path) as raw, gzip.GzipFile(fileobj=raw) as stream:
                rows, size = [], 0
                for row in read_chunks(stream, chunk):
                    rows.append(row)
                    size += len(row[4]) + 500
                    if size >= batch_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], names)

    tasks = max(1, archives.count())
    return archives.repartition(tasks, "path").mapInArrow(read, CHUNKS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page, reads the archives back and lists each page's record.

    A page without HTML has an empty payload.
    """
    prefix = "urn:page:"
    pages = read_table(spark, root, "pages").select(
        F.concat(F.lit(prefix), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("page_id").alias("order"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    archives = write_archives(mark_revisits(pages), new_work_dir(spark, "archives"), datetime(2024, 1, 1))
    number = lambda c: F.try_to_number(F.substring(c, len(prefix) + 1, 20), F.lit("S9999999999999999999")).cast("bigint")
    return chunk_table(archives).where("is_last").select(
        number(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number(F.col("refers_to")).alias("refers_to"),
        "intact",
    )
