"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Files hold one gzip member per record.  Each member names its own compressed
length in its header (the ``sl`` field), so a reader can take the record's
headers and jump to the next record without unpacking the payload.  Filters on
header columns are applied before a payload is touched, and payloads are only
unpacked when the schema asks for them.  Members without that field, and plain
``.warc`` files, are read too.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

# Column names and the record headers they hold.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = T.StructType(
    [*(T.StructField(name, T.StringType()) for name in HEADERS), T.StructField("payload_length", T.LongType()),
     T.StructField("payload", T.BinaryType())]
)
# Bytes of files that one read task takes together, and of a file before the writer starts the next.
_READ_TOGETHER, _FILE_BYTES = 128 * 2**20, 512 * 2**20


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _member(record: bytes, level: int = 6) -> bytes:
    """A gzip member that tells how long it is, so that readers can skip it."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    head = struct.pack("<4BIBBH2sHII", 31, 139, 8, 4, 0, 0, 255, 12, b"sl", 8, 24 + len(body) + 8, len(record))
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record_bytes(row: dict) -> bytes:
    """One record: its headers, then an HTTP response whose payload a revisit leaves out."""
    payload = row.get("payload") or b""
    length = row.get("payload_length")
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload) if length is None else length}\r\n\r\n".encode()
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if row.get(column) is not None:  # line breaks and other control characters would end a header
            lines.append(f"{header}: {quote(row[column], safe=''.join(map(chr, range(33, 127))) + ' ')}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Every task writes files of its own under names no other attempt uses; only committed ones are listed."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = _filesystem(self.path)
        store.create_dir(root, recursive=True)
        files, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size > _FILE_BYTES:
                    if out:
                        out.close()
                    files.append(f"records-{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{root}/{files[-1]}", compression=None), 0
                size += out.write(_member(record_bytes(row))) or 0
        if out:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _filesystem(self.path)
        store.create_dir(root, recursive=True)
        names = "\n".join(name for m in messages if m for name in m.files)
        with store.open_output_stream(f"{root}/_committed-{uuid.uuid4().hex}") as out:
            out.write(names.encode())

    def abort(self, messages: list[Written | None]) -> None:
        store, root = _filesystem(self.path)
        for name in (name for m in messages if m for name in m.files):
            store.delete_file(f"{root}/{name}")


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema, self.filters = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Files grouped to tasks of similar size; of a folder written by Spark, only committed files."""
        store, root = _filesystem(self.path)
        info = store.get_file_info(root)
        found = store.get_file_info(fs.FileSelector(root)) if info.type == fs.FileType.Directory else [info]
        commits = [f.path for f in found if f.base_name.startswith("_committed-")]
        known = {name for c in commits for name in store.open_input_stream(c).read().decode().split("\n")}
        groups, size = [Files([])], 0
        for f in sorted(found, key=lambda f: f.path):
            if f.base_name.endswith((".warc", ".warc.gz")) and (not commits or f.base_name in known):
                if groups[-1].paths and size + f.size > _READ_TOGETHER:
                    groups.append(Files([]))
                    size = 0
                groups[-1].paths.append(f.path)
                size += f.size
        return groups

    def _wanted(self, headers: dict[str, str]) -> bool:
        for f in self.filters:
            value = headers.get(HEADERS[f.attribute[0]].lower())
            if value is None:
                return False
            if isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value:
                return False
            if isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = _filesystem(self.path)
        names = self.schema.names
        schema = pa.schema([(n, {"payload": pa.binary(), "payload_length": pa.int64()}.get(n, pa.string())) for n in names])
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for headers, length, payload in records(file, "payload" in names, self._wanted):
                    row = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
                    rows.append(row | {"payload_length": length, "payload": payload})
                    size += 200 + len(payload or b"")
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def records(file, with_payload: bool, wanted) -> Iterator[tuple[dict[str, str], int | None, bytes | None]]:
    """Headers, payload length and payload of each wanted record of an open file."""
    at, end = 0, file.size()
    while at < end:
        file.seek(at)
        start = file.read(24)
        packed = start[:2] == b"\x1f\x8b"
        skip = struct.unpack_from("<I", start, 16)[0] if packed and start[3] & 4 and start[12:14] == b"sl" else None
        file.seek(at)
        source = _Unpacked(file, at) if packed else file
        head = _until(source, b"\r\n\r\n")
        headers = _fields(head[0])
        length = int(headers.get("content-length", 0))
        keep = wanted(headers)
        size = payload = None
        if keep:
            http = headers.get("content-type", "").startswith("application/http")
            block = _Joined(head[1], source)
            top, rest = _until(block, b"\r\n\r\n", length) if http else (b"", b"")
            inner = length - len(top)
            declared = _fields(top).get("content-length")
            size = int(declared) if declared else inner
            if with_payload:
                payload = (rest + block.read(max(0, inner - len(rest))))[:inner]
        if skip:
            at += skip
        elif packed:
            at = source.finish()
        else:
            at += len(head[0]) + length + 4
        if keep:
            yield headers, size, payload


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines if name}


def _until(source, mark: bytes, most: int | None = None) -> tuple[bytes, bytes]:
    """What ``source`` holds up to and with ``mark``, and what was read beyond it."""
    data = b""
    while mark not in data and (more := source.read(2048)):
        data += more
    if most is not None and (data.find(mark) < 0 or data.find(mark) + len(mark) > most):
        return b"", data
    cut = data.find(mark) + len(mark) if mark in data else len(data)
    return data[:cut], data[cut:]


class _Joined:
    """Bytes already read, followed by the rest of their source."""

    def __init__(self, first: bytes, source):
        self.first, self.source = io.BytesIO(first), source

    def read(self, n: int) -> bytes:
        data = self.first.read(n)
        return data + self.source.read(n - len(data)) if len(data) < n else data


class _Unpacked:
    """The content of one gzip member, unpacked only as far as it is read."""

    def __init__(self, file, at: int):
        self.file, self.at, self.packer = file, at, zlib.decompressobj(31)

    def read(self, n: int) -> bytes:
        out = b""
        while len(out) < n and not self.packer.eof:
            raw = self.packer.unconsumed_tail or self.file.read(min(max(n, 4096), 2**20))
            if not raw:
                raise EOFError(f"a record of {self.at} is cut off")
            out += self.packer.decompress(raw, n - len(out))
        return out

    def finish(self) -> int:
        """Skip to the end of the member; returns where the next one starts."""
        while not self.packer.eof:
            self.read(2**20)
        return self.file.tell() - len(self.packer.unused_data)


class WarcSource(DataSource):
    """Options: ``path``, a file or folder. A shorter schema leaves out what it does not name."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> T.StructType:
        return SCHEMA

    def reader(self, schema: T.StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: T.StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to, never overwritten")
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format known to the session and let Spark hand filters to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_records(
    pages: DataFrame, id: str = "page_id", uri: str = "url", body: str = "html", least_bytes: int = 100
) -> DataFrame:
    """A record per page; of equal payloads, all but that of the smallest id become revisits.

    Payloads under ``least_bytes`` are always stored, as a revisit would save
    nothing.  A NULL body is an empty payload.  Rows without an id are stored
    under an empty id unless a numbered page holds the same payload.
    """
    col = lambda name: F.col(f"`{name}`")
    name_of = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    rows = pages.select(
        col(id).cast("long").alias("id"),
        col(uri).cast("string").alias("target_uri"),
        F.coalesce(col(body).cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("payload_length", F.length("payload").cast("long"))
    first = rows.where(F.col("payload_length") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"))
    repeats = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    return rows.join(first, "digest", "left").select(
        name_of(F.col("id")).alias("record_id"),
        F.when(repeats, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(repeats, name_of(F.col("first"))).alias("refers_to"),
        "payload_length",
        F.when(~repeats, F.col("payload")).alias("payload"),
    )
