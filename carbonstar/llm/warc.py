"""WARC archives as a Spark data source, and page archives without repeats.

The format "warc" plans partitions from the archives' sizes. Predicates on the
record headers go down to the scan: the option of a header column's name holds
the wanted values, as JSON. (Spark 4.1 keeps filters that it pushes to a Python
source for later queries on the same DataFrame, so they are options here.) Each
record's headers are parsed first; a payload that no one wants is neither
inflated nor decoded. The writer compresses each record by itself and notes its length in
the gzip header, so a reader can jump over it. Archives count only once the
whole write has committed, so repeated or lost tasks leave no double records.

Columns: record_id, record_type, target_uri, refers_to, payload_digest,
payload_bytes and payload. With the option `payload=false`, payloads are null.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from carbonstar.llm.texts import read_table
from carbonstar.operators.skew import join_counted
from carbonstar.sources.workspace import run_dir

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
_HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Length",
}
#: Header columns that the scan can filter.
FILTERS = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")
_ARROW = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.string()) for c in _HEADERS] + [("payload", pa.binary())])
_GZIP = struct.Struct("<4sIBBH2sHI")  # magic and flags, time, level, system, extra length, extra id, its length, member length
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PARTITION_BYTES, BATCH_BYTES, HEAD_BYTES = 64_000_000, 8_000_000, 16_384


def _clean(value: object) -> str:
    """A header value must stay on its line."""
    return "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in str(value))


def record(fields: dict, payload: bytes | None) -> bytes:
    """One compressed WARC record; None as payload leaves the HTTP headers alone."""
    block = _HTTP + (payload or b"")
    lines = ["WARC/1.1", *(f"{name}: {_clean(fields[c])}" for c, name in _HEADERS.items() if fields.get(c) is not None)]
    lines += ["WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    data = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    head = _GZIP.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 8, b"CS", 4, _GZIP.size + len(body) + 8)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) % 2**32)


class _Bytes:
    """A file read in pieces, with a view of what comes next."""

    def __init__(self, file):
        self.file, self.data = file, b""

    def peek(self, n: int) -> bytes:
        while len(self.data) < n and (more := self.file.read(max(n - len(self.data), 1 << 20))):
            self.data += more
        return self.data[:n]

    def skip(self, n: int) -> None:
        if n > len(self.data):
            self.file.seek(n - len(self.data), 1)
            self.data = b""
        else:
            self.data = self.data[n:]


def _head(first: Callable[[int], bytes]) -> bytes:
    """A record's start with all of its headers; `first` returns so many of its bytes."""
    n = HEAD_BYTES
    while len(start := first(n)) == n and start.startswith(b"WARC/") and b"\r\n\r\n" not in start:
        n *= 2
    return start


def _members(source: _Bytes) -> Iterator[tuple[bytes, callable]]:
    """The first bytes of each record, and a function for all of them."""
    while head := source.peek(_GZIP.size):
        if head[:4] == b"\x1f\x8b\x08\x04" and head[12:14] == b"CS":
            size = _GZIP.unpack(head)[-1]
            # Deflated data is never twice as long as what it holds.
            start = _head(lambda n, size=size: zlib.decompressobj(31).decompress(source.peek(min(size, 2 * n)), n))
            yield start, lambda size=size: zlib.decompress(source.peek(size), 31)
            source.skip(size)
        elif head[:2] == b"\x1f\x8b":  # of another writer: only inflating it tells where it ends
            inflate, parts = zlib.decompressobj(31), []
            while not inflate.eof and (some := source.peek(1 << 16)):
                parts.append(inflate.decompress(some))
                source.skip(len(some) - len(inflate.unused_data))
            yield (data := b"".join(parts)), lambda data=data: data
        else:
            start = _head(source.peek)
            fields, at = _fields(start)
            size = at + int(fields.get("content-length", 0)) + 4
            yield start, lambda size=size: source.peek(size)
            source.skip(size)


def _fields(data: bytes) -> tuple[dict[str, str], int]:
    """Header fields by lower-case name, and where the block starts."""
    end = data.find(b"\r\n\r\n")
    if not data.startswith(b"WARC/") or end < 0:
        raise ValueError("not a WARC record, or its headers have no end")
    pairs = (line.partition(":") for line in data[:end].decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, end + 4


def read_records(file, wanted: dict[str, set], payloads: bool) -> Iterator[dict]:
    """Records whose headers have one of the wanted values of each column."""
    for start, whole in _members(_Bytes(file)):
        fields, at = _fields(start)
        row = {c: fields.get(name.lower()) for c, name in _HEADERS.items()}
        if any(row[c] not in values for c, values in wanted.items()):
            continue
        size = int(fields.get("content-length", 0))
        row["payload"] = None
        if payloads or row["payload_bytes"] is None:
            block = whole()[at : at + size]
            payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
            row["payload_bytes"] = int(row["payload_bytes"] or len(payload))
            row["payload"] = payload if payloads else None
        row["payload_bytes"] = int(row["payload_bytes"])
        yield row


@dataclass
class _Files(InputPartition):
    paths: list[str]


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path, self.payloads = options["path"], options.get("payload", "true").lower() != "false"
        self.wanted = {c: set(json.loads(options[c])) for c in FILTERS if c in options}

    def partitions(self):
        store, root = fs.FileSystem.from_uri(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(root)) if f.base_name.endswith((".warc", ".warc.gz"))]
        lists = [f for f in store.get_file_info(fs.FileSelector(root)) if f.base_name.endswith(".committed")]
        if lists:  # written here: only committed archives count
            names = {n for f in lists for n in json.loads(store.open_input_stream(f.path).read())}
            files = [f for f in files if f.base_name in names]
        groups, size = [[]], 0
        for f in sorted(files, key=lambda f: f.path):
            if groups[-1] and size + f.size > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(f.path)
            size += f.size
        return [_Files(g) for g in groups]

    def read(self, partition):
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for row in read_records(file, self.wanted, self.payloads):
                    rows.append(row)
                    size += 500 + len(row["target_uri"] or "") + len(row["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"]

    def write(self, iterator):
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in iterator:
                for start in range(0, batch.num_rows, 100):
                    for row in batch.slice(start, 100).to_pylist():
                        out.write(record(row, None if row["record_type"] == "revisit" else row["payload"]))
        return _Written([name])

    def commit(self, messages):
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root)
        listed = f"{root}/{uuid.uuid4().hex}"
        with store.open_output_stream(f"{listed}.part") as out:
            out.write(json.dumps([n for m in messages if m for n in m.names]).encode())
        store.move(f"{listed}.part", f"{listed}.committed")


class WarcSource(DataSource):
    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema: StructType):
        return WarcReader(dict(self.options))

    def writer(self, schema: StructType, overwrite: bool):
        if overwrite:
            raise ValueError("archives are only ever added; use mode('append')")
        return WarcWriter(dict(self.options))


def read_archives(spark: SparkSession, path: str, payloads: bool = True, **wanted: list[str]) -> DataFrame:
    """Records of the archives in a folder, by wanted values of header columns."""
    unknown = wanted.keys() - set(FILTERS)
    if unknown:
        raise ValueError(f"not a header column: {', '.join(sorted(unknown))}")
    spark.dataSource.register(WarcSource)
    options = {c: json.dumps(list(values)) for c, values in wanted.items()}
    return spark.read.format("warc").options(payload=str(payloads), **options).load(path)


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each row of `pages` (page_id, url, html).

    Of equal payloads with at least `least_bytes` bytes, the one with the
    smallest page_id is a response and the others revisit it; smaller payloads
    are all responses. A null html is an empty payload. Of repeated rows with
    the smallest page_id, and of rows without an id, all are responses.
    """
    pages.sparkSession.dataSource.register(WarcSource)
    content = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", F.sha1(content).alias("sha1"), F.length(content).alias("size"))
    groups = keyed.where(F.col("size") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = join_counted(keyed.select("page_id", "sha1"), groups, "sha1", "n", pages.count()).where("page_id != first")
    revisits = revisits.select("page_id", "sha1", "first").distinct()
    rows = pages.select("page_id", "url", content.alias("payload"), F.sha1(content).alias("sha1")).join(revisits, ["page_id", "sha1"], "left")
    rows.select(
        F.format_string("<urn:page:%s>", "page_id").alias("record_id"),
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(F.col("first").isNotNull(), F.format_string("<urn:page:%s>", "first")).alias("refers_to"),
        F.concat(F.lit("sha1:"), base32(F.col("sha1"))).alias("payload_digest"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def base32(digest: Column) -> Column:
    """A SHA-1 in hexadecimal as upper-case base 32: four groups of 40 bits, eight signs each."""
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    wide = [F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 10).cast("bigint") for i in range(4)]
    signs = [F.substr(letters, (F.shiftright(w, 35 - 5 * j).bitwiseAND(31) + 1).cast("int"), F.lit(1)) for w in wide for j in range(8)]
    return F.concat(*signs)


def _page(record_id: str) -> Column:
    return F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")


def archived_pages_report(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page of the folder's `pages`, and list the records read back."""
    path = run_dir(spark, "warc")
    archive_pages(read_table(spark, root, "pages"), path)
    records = read_archives(spark, path, payloads=False)
    return records.select(
        _page("record_id").alias("page_id"), "payload_bytes", F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type", _page("refers_to").alias("refers_to"),
    )
