"""Write pages to WARC archives and read archives as tables of chunks.

A record's payload is never held whole when reading: it arrives as rows of
record identifier and chunk number, each with the digest and the byte count up
to there, so a record of any size passes through a task of fixed memory.
Repeated payloads are stored once and referred to by revisit records.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from loanlens.session import materialize

#: Bytes of payload a chunk row holds, and bytes read or compressed at once.
CHUNK_BYTES = 1 << 18
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "file string, records long"
_CHUNKS = ("record_id string, record_type string, url string, refers_to string, chunk int, data binary, "
           "bytes_so_far long, digest_so_far string, last boolean")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    return fs.FileSystem.from_uri(folder)


def with_originals(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest id with an equal payload, null for that row itself.

    Payloads under least_bytes and rows without an id refer to nothing. Only ids
    and digests are grouped; payloads move once. A column of pages named
    ``refers_to`` is replaced.
    """
    payload = F.coalesce(payload_col, F.lit("")).cast("binary")
    keys = materialize(pages.where(F.col(id_col).isNotNull() & (F.octet_length(payload) >= least_bytes))
                       .select(F.col(id_col).alias("__id"), F.sha1(payload).alias("__sha1")).distinct(), "digests")
    first = keys.groupBy("__sha1").agg(F.min("__id").alias("__first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = keys.join(first, "__sha1").where("__id != __first")
    rows = pages.withColumn("__payload_sha1", F.sha1(payload))
    return (rows.join(again, (F.col(id_col) == F.col("__id")) & (F.col("__payload_sha1") == F.col("__sha1")), "left")
            .select(*(c for c in pages.columns if c.lower() != "refers_to"), F.col("__first").alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0, date: datetime.datetime | None = None) -> DataFrame:
    """Write one record a page into compressed archives, one file a task.

    folder must be reachable by all executors. Returns the finished files; a
    repeated task writes a file of its own, so only listed files count. A null
    payload is empty, and a null address is left out.
    """
    stamp = (date or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for record_id, url, payload, original in zip(*batch.columns):
                    _write_record(out, record_id.as_py(), url.as_py(), payload, original.as_py(), stamp)
                    records += 1
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})

    rows = with_originals(pages, id_col, payload_col, least_bytes)
    columns = [F.col(id_col).cast("string"), F.col(url_col).cast("string"),
               F.coalesce(payload_col, F.lit("")).cast("binary"), F.col("refers_to").cast("string")]
    return materialize(rows.select(*(c.alias(f"c{i}") for i, c in enumerate(columns))).mapInArrow(write, _FILES), "archives")


def _urn(record_id: str | None) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def _write_record(out, record_id: str | None, url: str | None, payload: pa.Scalar, original: str | None, stamp: str) -> None:
    body = memoryview(payload.as_buffer())
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {_urn(record_id)}",
            f"WARC-Date: {stamp}", "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if original is not None:
        head += [f"WARC-Refers-To: {_urn(original)}", f"WARC-Profile: {_PROFILE}"]
        body = body[:0]
    head.append(f"Content-Length: {len(_HTTP) + len(body)}")
    squeeze = zlib.compressobj(wbits=31)
    out.write(squeeze.compress("\r\n".join(head).encode() + b"\r\n\r\n" + _HTTP))
    for at in range(0, len(body), CHUNK_BYTES):
        out.write(squeeze.compress(body[at:at + CHUNK_BYTES]))
    out.write(squeeze.compress(b"\r\n\r\n") + squeeze.flush())


class _Stream:
    """Decompressed bytes of an archive, read as far as asked."""

    def __init__(self, source):
        self._source, self._raw, self._held = source, b"", bytearray()
        self._open = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        if self._open.eof:
            self._raw, self._open = self._open.unused_data, zlib.decompressobj(wbits=31)
        self._raw = self._raw or self._source.read(CHUNK_BYTES)
        if not self._raw:
            return False
        self._held += self._open.decompress(self._raw, CHUNK_BYTES)
        self._raw = b"" if self._open.eof else self._open.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes | None:
        """The bytes before the next mark, which is skipped; None at the end."""
        while (at := self._held.find(mark)) < 0:
            if not self._more():
                return None
        found = bytes(self._held[:at])
        del self._held[:at + len(mark)]
        return found

    def take(self, most: int) -> bytes:
        """Between 1 and most bytes."""
        while not self._held:
            if not self._more():
                raise EOFError("the archive ends within a record")
        found = bytes(self._held[:most])
        del self._held[:most]
        return found


def read_chunks(files: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read archives as chunk rows; files has one path a row in ``file``.

    Every record has at least one row, and no row more than chunk_bytes of payload. ``bytes_so_far`` and ``digest_so_far``
    (base32 SHA-1) cover the payload up to and with the row; on the row marked
    ``last`` they cover all of it. A revisit has no payload of its own.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = _open(path) if ":/" in path else (fs.LocalFileSystem(), path)
                with system.open_input_stream(name, compression=None) as source:
                    yield from _batches(_records(_Stream(source), chunk_bytes), with_data)

    paths = files.select("file").repartition(max(1, files.count()))
    return paths.mapInArrow(read, _CHUNKS)


def _records(stream: _Stream, chunk_bytes: int) -> Iterator[tuple]:
    while (head := stream.until(b"\r\n\r\n")) is not None:
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        named = lambda field: fields[field][len("<urn:record:"):-1] if field in fields else None
        about = (named("WARC-Record-ID"), fields["WARC-Type"], fields.get("WARC-Target-URI"), named("WARC-Refers-To"))
        left = int(fields["Content-Length"]) - len(stream.until(b"\r\n\r\n")) - 4
        digest, total, number = hashlib.sha1(), 0, 0
        while number == 0 or left:
            data = stream.take(min(left, chunk_bytes)) if left else b""
            digest.update(data)
            left, total = left - len(data), total + len(data)
            yield (*about, number, data, total, base64.b32encode(digest.digest()).decode(), not left)
            number += 1
        stream.until(b"\r\n\r\n")


def _batches(rows: Iterator[tuple], with_data: bool) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "record_type", "url", "refers_to", "chunk", "data", "bytes_so_far", "digest_so_far", "last"]
    kinds = [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    held: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

    for row in rows:
        held.append(row if with_data else (*row[:5], None, *row[6:]))
        size += 256 + (len(row[5]) if with_data else 0)
        if size > 16 * CHUNK_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def summarise(chunks: DataFrame) -> DataFrame:
    """One row a record: size and digest of its full payload, also for revisits."""
    records = materialize(chunks.where("last").drop("data", "chunk", "last"), "records")
    kept = (records.where("record_type = 'response'").groupBy(F.col("record_id").alias("original"))
            .agg(F.first("bytes_so_far").alias("payload_bytes"), F.first("digest_so_far").alias("payload_digest")))
    again = records.where("record_type = 'revisit'").join(kept, F.col("refers_to") == F.col("original"), "left")
    columns = ["record_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    own = records.where("record_type = 'response'").withColumnsRenamed(
        {"bytes_so_far": "payload_bytes", "digest_so_far": "payload_digest"})
    return own.select(*columns).union(again.select(*columns))
