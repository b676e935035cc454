"""Writing web pages to WARC archives and reading archives back.

Every record is a gzip member of its own.  Pages with the same payload are stored once, as the
``response`` record of the largest page id; the others are ``revisit`` records that refer to it.
The reader goes through an archive once from start to end, decompresses a piece at a time, cuts
records by their content length and compares every payload with its digest.

Archives are opened with ``pyarrow.fs`` on the workers, so folders may be local and shared, or
``hdfs://``, ``s3://`` or ``gs://`` addresses.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityframe.llm.tables import read_table, stored
from cityframe.llm.text import text_slices
from cityframe.session import scratch_path

#: An archive ends with the first record that takes it over this size.
ARCHIVE_BYTES = 256 << 20
_CHUNK = 1 << 20


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id, payload_digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {payload_digest}')}>"


def record(page_id, url, payload: bytes, refers_to, is_revisit: bool, date: str) -> bytes:
    """One compressed WARC record of a page."""
    sha = digest(payload)
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if is_revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}",
             f"WARC-Record-ID: {_record_id(page_id, sha)}", f"WARC-Date: {date}",
             "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{sha}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + " ".join(url.split()))
    if page_id is not None:
        lines.append(f"Page-ID: {page_id}")
    if is_revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_record_id(refers_to, sha)}", f"Refers-To-Page-ID: {refers_to}"]
    lines += [f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        path, file, size = None, None, 0
        for batch in text_slices(batches, "html"):
            for row in batch.to_pylist():
                if file is None:
                    # A name of its own for every attempt: only archives of finished tasks are listed.
                    path, size = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
                    file = store.open_output_stream(path, compression=None)
                data = record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"],
                              row["record_type"] == "revisit", date)
                file.write(data)
                size += len(data)
                if size > ARCHIVE_BYTES:
                    file.close()
                    file = None
                    yield pa.RecordBatch.from_arrays([pa.array([path.rsplit("/", 1)[1]])], names=["archive"])
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_arrays([pa.array([path.rsplit("/", 1)[1]])], names=["archive"])

    return write


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to new archives in ``folder``; returns their names.

    Payloads of fewer than ``least_bytes`` are always stored in full.  A null ``html`` is an
    empty payload.  Rows that repeat the largest page id of a payload are all responses; a null
    page id is smaller than any other.
    """
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.sha1(html).alias("sha"))
    repeated = (rows.where(F.octet_length("html") >= least_bytes).groupBy("sha")
                .agg(F.max("page_id").alias("largest"), F.count("*").alias("n")).where("n > 1 and largest is not null"))
    is_revisit = F.col("largest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("largest"))
    typed = rows.join(repeated, "sha", "left").select(
        "page_id", "url", "html", F.when(is_revisit, F.col("largest")).alias("refers_to"),
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"))
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base)
    return stored(typed.mapInArrow(_write(folder, date), "archive string"), "archive-names")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:]) if value}


def records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive, in order."""
    pending, member, held = b"", None, bytearray()
    while True:
        data = pending or file.read(_CHUNK)
        pending = b""
        if not data:
            if member is not None:
                raise ValueError("the archive ends inside a record")
            return
        member = member or zlib.decompressobj(31)
        held += member.decompress(data)
        if not member.eof:
            continue
        pending, member = member.unused_data, None
        end = held.index(b"\r\n\r\n")
        fields = _fields(bytes(held[:end]))
        length = int(fields["content-length"])
        if len(held) != end + 4 + length + 4:
            raise ValueError(f"record {fields.get('warc-record-id')} is not as long as it says")
        yield fields, bytes(held[end + 4:end + 4 + length])
        held.clear()


_ROWS = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long")


def page_row(fields: dict[str, str], block: bytes) -> tuple:
    """A page's columns from its record; the payload of a revisit is null."""
    head, _, payload = block.partition(b"\r\n\r\n")
    sha, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
    length = int(_fields(head)["content-length"])
    if kind == "response" and (digest(payload) != sha or len(payload) != length):
        raise ValueError(f"record {fields.get('warc-record-id')} does not match its digest")
    number = {k: int(fields[k]) if k in fields else None for k in ("page-id", "refers-to-page-id")}
    return (number["page-id"], fields.get("warc-target-uri"), payload if kind == "response" else None, length, sha, kind,
            number["refers-to-page-id"])


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        names, types = zip(*(c.split() for c in _ROWS.split(", ")))
        types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t] for t in types]
        for name in (n for batch in batches for n in batch.column("archive").to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{base}/{name}", compression=None) as file:
                for fields, block in records(file):
                    rows.append(page_row(fields, block))
                    size += len(block)
                    if size > 8 * _CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return read


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Pages of the ``archives`` in ``folder`` (a column of names), one row per record.

    Columns: ``page_id``, ``url``, ``payload`` (null for revisits), ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``record_type`` and ``refers_to``.  A record that does
    not match its length or digest stops the job.
    """
    return archives.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(_read(folder), _ROWS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``pages`` table after a round trip through WARC archives."""
    archives = scratch_path(spark, "archives")
    names = write_archives(read_table(spark, folder, "pages"), archives)
    return read_archives(names, archives).drop("payload")
