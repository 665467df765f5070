"""Web archives in WARC format, compressed record by record with a shared Zstandard dictionary.

Every archive begins with a skippable frame that holds its dictionary, built from its own
first records, as the Zstandard profile of the format lays down. Each record is a frame of
its own, so a reader can start at any record. A payload that was archived before is not
stored again: a revisit record points at the response that has it.

Spark's text writer puts the frames into files, so archives land on any file system that
Spark knows, and its commit protocol holds when tasks are repeated or executors lost. The
writer wants a separator between lines; an empty skippable frame serves as one, which
every decoder passes over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.session import job_dir

#: Magic numbers of the frame that holds a dictionary and of the empty frame between records.
DICTIONARY_FRAME, EMPTY_FRAME = b"\x5d\x2a\x4d\x18", "\x50\x2a\x4d\x18\0\0\0\0"
#: Bytes of a dictionary, of all that it is built from, of one record's part in that, and of the shortest payload that is stored once only.
DICTIONARY_BYTES, SAMPLE_BYTES, TAKEN_BYTES, SHORTEST = 16_384, 1_000_000, 8_192, 1_000

_RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, payload binary"


def _record(page: int | None, url: str | None, payload: bytes, size: int, sha1: str, refers: int | None, date: str) -> bytes:
    """One WARC record. Its HTTP headers give the size of the full payload, also where a revisit leaves it out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%\x7f]", lambda m: m[0] if m[0] == "%" else f"%{ord(m[0]):02X}", url))
    if refers is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _frames(records: Iterator[bytes], level: int) -> Iterator[bytes]:
    """An archive: the dictionary's frame, then one frame for each record."""
    first, held = [], 0
    for r in records:
        first.append(r)
        held += min(len(r), TAKEN_BYTES)
        if held >= SAMPLE_BYTES:
            break
    if not first:
        return
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:TAKEN_BYTES] for r in first])
    except zstandard.ZstdError:  # too few or too even records for one
        trained = None
    if trained:
        data = trained.as_bytes()
        yield DICTIONARY_FRAME + len(data).to_bytes(4, "little") + data
    compress = zstandard.ZstdCompressor(level=level, dict_data=trained).compress
    yield from map(compress, first)
    yield from map(compress, records)


def write_archives(pages: DataFrame, path: str, date: str | None = None, level: int = 3, shortest: int = SHORTEST) -> None:
    """Archive ``page_id, url, html`` under ``path``: a record for each row, an archive for each partition.

    Of pages with the same payload of at least ``shortest`` bytes, the one with the largest
    id is stored as a response and the others refer to it. Page ids name records and
    should be unique; rows that repeat the largest id are all stored. A null text is an
    empty payload, and a row without an id has a record without a number.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    read = pages.select("page_id", "url", body.alias("payload")).withColumn("sha1", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    latest = read.where(F.col("size") >= shortest).groupBy("sha1").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").select("sha1", "latest")
    refers = F.when((F.col("size") >= shortest) & (F.col("latest") != F.coalesce("page_id", F.col("latest") - 1)), F.col("latest"))
    rows = (read.join(latest, "sha1", "left").withColumn("refers", refers)
            .select("page_id", "url", F.when(F.col("refers").isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"), F.col("size").cast("long"), "sha1", "refers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(p, u, data, size, sha1, refers, date)
                   for b in batches for p, u, data, size, sha1, refers in (tuple(v.as_py() for v in row) for row in zip(*b.columns)))
        out, held = [], 0
        for frame in _frames(records, level):
            out.append(frame)
            held += len(frame)
            if held > 8_000_000:
                yield pa.record_batch([pa.array(out, pa.binary())], names=["frame"])
                out, held = [], 0
        if out:
            yield pa.record_batch([pa.array(out, pa.binary())], names=["frame"])

    rows.mapInArrow(run, "frame binary").select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def parse_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, from a binary file object, one record in memory at a time."""
    start = source.read(8)
    trained = None
    if start[:4] == DICTIONARY_FRAME:
        data = source.read(int.from_bytes(start[4:], "little"))
        trained = zstandard.ZstdCompressionDict(data)
    else:
        source.seek(0)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=trained).stream_reader(source, read_across_frames=True), 1 << 20)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {version[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        yield headers, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: page, size and SHA-1 of its full payload, kind, reference, address and payload.

    Digests of stored payloads are computed anew and compared with their headers, so a
    damaged archive raises an error. A revisit has its response's digest and no payload.
    """
    out = to_arrow_schema(StructType.fromDDL(_RECORDS))
    number = lambda urn: int(urn[10:-1]) if urn and urn != "<urn:page:>" else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for headers, block in parse_archive(pa.BufferReader(content.as_buffer())):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    sha1 = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    kind, size = headers["WARC-Type"], int(re.search(rb"Content-Length: (\d+)", http)[1])
                    if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, sha1):
                        raise ValueError(f"payload of record {headers['WARC-Record-ID']} doesn't match its digest")
                    rows.append((number(headers["WARC-Record-ID"]), size, sha1, kind, number(headers.get("WARC-Refers-To")), headers.get("WARC-Target-URI"), payload if kind == "response" else None))
                    held += len(payload)
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInArrow(run, _RECORDS)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every stored page, read the archives back, and tell what each page's record holds."""
    path = job_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    return read_archives(spark, path).drop("url", "payload")
