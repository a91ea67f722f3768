"""WARC archives: a writer that stores repeated payloads once, and a splittable reader.

Every record is a gzip member of its own. The reader divides archives into byte
ranges, one row each. A task looks for gzip magic bytes in its range, checks every
candidate by decoding the start of the member (it must open with a WARC version
line), and owns the records that start inside the range, reading past its end for
the last one. Ranges of one large archive are so read by many tasks.

Files are opened through ``pyarrow.fs``, which takes local paths and the URIs of
object stores and HDFS. Tasks write to names of their own, and only the files of
successful tasks enter the archive's ``manifest``; a task that runs again
leaves at most a file that nobody reads.

Null payloads are stored as empty, null ids and addresses as missing headers.
Among rows with equal payload and equal largest id, all are stored in full.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = ("record_id long, record_type string, refers_to long, target_uri string, payload binary, "
          "payload_bytes long, payload_digest string")
MANIFEST = "path string, length long, records long"

MAGIC = b"\x1f\x8b\x08"
VERSION_LINE = b"WARC/1."
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records carry no capture time of their own, so that archives of equal rows are equal.
RECORD_DATE = "1970-01-01T00:00:00Z"


def open_store(path: str):
    """The pyarrow file system of a path or URI, and the path inside it."""
    from pyarrow import fs
    if re.match(r"file:/(?!//)", path):  # Hadoop writes local URIs with one slash
        path = "file:///" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


# ---------------------------------------------------------------- writing

def with_first_copies(pages: DataFrame, record_id: str, payload: str, min_bytes: int) -> DataFrame:
    """Columns id, uri-independent digest and ``refers_to``: the largest id with the same payload, for the other copies."""
    rows = (pages.withColumn("_data", F.coalesce(F.encode(F.col(payload), "UTF-8"), F.lit(b"")))
            .withColumn("_digest", F.sha1("_data")))
    shared = (pages.select(F.col(record_id).alias("_id"), F.encode(F.col(payload), "UTF-8").alias("_data"))
              .where(F.octet_length("_data") >= min_bytes)
              .groupBy(F.sha1("_data").alias("_digest"))
              .agg(F.max("_id").alias("_kept"), F.count(F.lit(1)).alias("_copies"))
              .where("_copies > 1").drop("_copies"))
    joined = rows.join(shared, "_digest", "left")
    return joined.withColumn("_refers_to", F.when(~F.col("_kept").eqNullSafe(F.col(record_id)), F.col("_kept")))


def record_bytes(record_id, uri, data: bytes, digest: str, refers_to) -> bytes:
    """One WARC record as a gzip member; a revisit has no payload and names the record that has."""
    head = [("WARC-Type", "revisit" if refers_to is not None else "response"), ("WARC-Date", RECORD_DATE)]
    if record_id is not None:
        head.append(("WARC-Record-ID", f"<urn:page:{record_id}>"))
    if uri is not None:
        head.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)))
    head.append(("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()))
    block = HTTP_HEAD + data
    if refers_to is not None:
        block = HTTP_HEAD
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE),
                 ("WARC-Payload-Length", str(len(data)))]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    lines = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in head) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(lines.encode("utf-8", "replace") + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, record_id: str = "page_id", uri: str = "url",
                   payload: str = "html", min_revisit_bytes: int = 1000) -> None:
    """Write one record per row below ``folder``, and the list of archive files to ``folder``/manifest.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one with
    the largest id holds the payload and the others are revisit records.
    """
    rows = with_first_copies(pages.select(F.col(record_id), F.col(uri), F.col(payload)), record_id, payload, min_revisit_bytes)
    rows = rows.select(F.col(record_id).alias("record_id"), F.col(uri).alias("uri"), F.col("_data").alias("data"),
                       F.col("_digest").alias("digest"), F.col("_refers_to").cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = out = None
        name, length, records = f"{folder}/records-{uuid.uuid4().hex}.warc.gz", 0, 0
        for batch in batches:
            for rid, address, data, digest, refers_to in zip(batch["record_id"], batch["uri"], batch["data"],
                                                             batch["digest"], batch["refers_to"]):
                if out is None:
                    store, path = open_store(name)
                    store.create_dir(path.rpartition("/")[0])
                    out = store.open_output_stream(path, compression=None)  # records are compressed already
                record = record_bytes(None if pd.isna(rid) else int(rid), address, bytes(data), digest, refers_to)
                out.write(record)
                length, records = length + len(record), records + 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [name], "length": [length], "records": [records]})

    # Ids travel as nullable text where pandas would turn them into floats.
    rows = rows.withColumn("record_id", F.col("record_id").cast("string"))
    rows.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")


# ---------------------------------------------------------------- reading

class RangeReader:
    """A cursor in an open file that reads ahead in blocks and drops what lies behind it."""

    def __init__(self, file, start: int, block: int = 1 << 20):
        self.file, self.at, self.data, self.cursor, self.block = file, start, b"", 0, block
        file.seek(start)

    def more(self) -> bool:
        part = self.file.read(self.block)
        self.data, self.cursor = self.data[self.cursor:] + part, 0
        return bool(part)

    def skip(self, count: int) -> None:
        self.cursor += count
        self.at += count


def members(file, start: int, end: int) -> Iterator[bytes]:
    """Decoded WARC records whose gzip member starts in [start, end)."""
    reader = RangeReader(file, start)
    while reader.at < end:
        found = reader.data.find(MAGIC, reader.cursor)
        if found < 0:  # keep the last bytes: the magic may go on in the next block
            reader.skip(max(0, len(reader.data) - reader.cursor - len(MAGIC) + 1))
            if not reader.more():
                return
            continue
        reader.skip(found - reader.cursor)
        if reader.at >= end:
            return
        record = decode_member(reader)
        if record is None:
            reader.skip(1)  # magic bytes inside compressed data
        else:
            yield record


def decode_member(reader: RangeReader) -> bytes | None:
    """The record at the cursor, leaving the cursor behind it; None if no whole WARC record starts there."""
    unpacker, record, used = zlib.decompressobj(31), bytearray(), 0
    while not unpacker.eof:
        fresh = reader.data[reader.cursor + used:]
        if not fresh:
            if not reader.more():
                return None
            continue
        used += len(fresh)
        try:
            record += unpacker.decompress(fresh)
        except zlib.error:
            return None
        if not record.startswith(VERSION_LINE[:len(record)]):
            return None
    reader.skip(used - len(unpacker.unused_data))
    return bytes(record) if len(record) > len(VERSION_LINE) else None


def parse_record(record: bytes) -> tuple:
    """A row of ``RECORD`` from one decoded record."""
    lines, _, block = record.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in lines.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    head = {name.lower(): value for name, value in head.items()}
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", head.get(name, ""))) else None
    block = block[:int(head.get("content-length", len(block)))]
    payload = block.partition(b"\r\n\r\n")[2] if "application/http" in head.get("content-type", "") else block
    kind = head.get("warc-type")
    if kind == "revisit":
        digest = base64.b32decode(head.get("warc-payload-digest", "sha1:").partition(":")[2]).hex()
        return page("warc-record-id"), kind, page("warc-refers-to"), head.get("warc-target-uri"), None, \
            int(head.get("warc-payload-length", 0)), digest
    return page("warc-record-id"), kind, None, head.get("warc-target-uri"), payload, len(payload), \
        hashlib.sha1(payload).hexdigest()


def read_archives(spark: SparkSession, files: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """The records of archive ``files`` (columns path and length), columns as in ``RECORD``.

    ``range_bytes`` is the size of the byte ranges that tasks read. Payloads are
    digested anew from the stored bytes; a revisit's digest is the stored one.
    """
    ranges = (files.where("length > 0")
              .select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))
              .select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.split()[0] for part in RECORD.split(", ")]
        for batch in batches:
            for path, start, end in zip(batch["path"], batch["start"], batch["end"]):
                store, inner = open_store(path)
                rows, size = [], 0
                with store.open_input_file(inner) as file:
                    for record in members(file, int(start), int(end)):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > 16 << 20:
                            yield _frame(rows, columns)
                            rows, size = [], 0
                if rows:
                    yield _frame(rows, columns)

    # One range per task: the rows are few and small, the work behind each is large.
    return ranges.repartition(max(1, ranges.count())).mapInPandas(read, RECORD)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns)
    return frame.astype({"record_id": "Int64", "refers_to": "Int64"})


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The archive files that ``write_archives`` left below ``folder``."""
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
