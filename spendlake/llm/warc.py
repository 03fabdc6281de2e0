"""Web pages in WARC archives: writing them, and reading them record by record.

Archives hold one gzip member per record. A payload of at least
``SHORTEST_REVISIT`` bytes is stored once, by the page with the largest id;
other pages with the same payload become revisit records that refer to it.
The reader is sequential: it inflates chunk by chunk, takes each record's
block by its content length and checks the digests, so it holds one record
at a time whatever the size of an archive.

Tasks write and read archives through ``pyarrow.fs``, in a folder that all
executors share. Each task attempt has files of its own, and only the files
that finished attempts report are ever read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.storage import stored
from spendlake.session import run_folder

SHORTEST_REVISIT = 1000
ARCHIVE_BYTES = 64_000_000
CHUNK = 1 << 16
ROWS_AT_ONCE, BYTES_AT_ONCE = 5000, 16_000_000
RECORD_ID = "<urn:page:{}>"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"


class DamagedArchive(ValueError):
    """An archive that ends inside a record or does not match its digests."""


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` it is a revisit without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n") + packer.flush()


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an open archive, in order."""
    packed = archive.read(CHUNK)
    while packed:
        inflate = zlib.decompressobj(31)
        data, need = bytearray(), None
        headers: dict[str, str] = {}
        while True:
            data += inflate.decompress(packed)
            packed = inflate.unused_data
            if need is None and (end := data.find(b"\r\n\r\n")) >= 0:
                lines = data[:end].decode().split("\r\n")
                headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
                if not lines[0].startswith("WARC/") or not headers.get("content-length", "").isdigit():
                    raise DamagedArchive("a record has no valid header")
                need = end + 4 + int(headers["content-length"])
            if inflate.eof:
                break
            packed = archive.read(CHUNK)
            if not packed:
                raise DamagedArchive("the archive ends inside a record")
        if need is None or len(data) != need + 4 or data[need:] != b"\r\n\r\n":
            raise DamagedArchive("a record is not as long as its header says")
        block = bytes(data[end + 4 : need])
        if (stated := headers.get("warc-block-digest")) and stated != _digest(block):
            raise DamagedArchive(f"the block of {headers.get('warc-record-id')} does not match its digest")
        yield headers, block
        packed = packed or archive.read(CHUNK)


def _page(headers: dict[str, str], block: bytes) -> tuple[tuple, bytes | None]:
    """The columns of ``RECORDS`` and the payload of a page's record; a revisit has no payload."""
    number = lambda name: int(found[1]) if (found := re.search(r":(-?\d+)>", headers.get(name, ""))) else None
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    revisit = headers["warc-type"] == "revisit"
    stated = headers["warc-payload-digest"]
    if not revisit and (len(payload) != size or _digest(payload) != stated):
        raise DamagedArchive(f"the payload of {headers.get('warc-record-id')} does not match its digest")
    digest = base64.b32decode(stated.removeprefix("sha1:")).hex()
    row = number("warc-record-id"), headers.get("warc-target-uri"), headers["warc-type"], size, digest, number("warc-refers-to")
    return row, None if revisit else payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record under ``folder``.

    Returns the archives' paths with their number of records. A null html is
    an empty payload. Rows that repeat a page_id each get a record, and a
    null page_id gives a record that names no page.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    long_enough = F.octet_length("payload") >= SHORTEST_REVISIT
    shared = (
        rows.where(long_enough).groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1").select("digest", "first")
    )
    refers_to = F.when(long_enough & (F.col("page_id") != F.col("first")), F.col("first"))
    records = rows.join(shared, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        done, out, size = [], None, 0
        for batch in batches:
            for row in zip(*batch.columns):
                if out is None:
                    path = f"{uuid.uuid4().hex}.warc.gz"
                    out, size, count = files.open_output_stream(f"{root}/{path}", compression=None), 0, 0
                member = write_record(*(value.as_py() for value in row), date)
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    done.append((path, count))
                    out = None
        if out is not None:
            out.close()
            done.append((path, count))
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"{folder}/{p}" for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
            names=["path", "records"],
        )

    return stored(records.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """The records of the archives listed in ``path``, one row per page.

    With ``payload`` the column html holds the text, null for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = FileSystem.from_uri(path)
                with files.open_input_stream(name, compression=None) as archive:
                    for headers, block in read_records(archive):
                        row, body = _page(headers, block)
                        rows.append((*row, body.decode() if body is not None else None) if payload else row)
                        size += len(block) * payload
                        if len(rows) >= ROWS_AT_ONCE or size >= BYTES_AT_ONCE:
                            yield _batch(rows, payload)
                            rows, size = [], 0
        if rows:
            yield _batch(rows, payload)

    paths = archives.select("path")
    return paths.repartition(max(paths.count(), 1), "path").mapInArrow(read, RECORDS + ", html string" * payload)


def _batch(rows: list[tuple], payload: bool) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()] + [pa.string()] * payload
    names = [column.split(" ")[0] for column in RECORDS.split(", ")] + ["html"] * payload
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the shared checkpoint folder."""
    return run_folder(spark, "warc")
