"""Web archives (WARC) with a two-level capture index.

An archive is a text file to Spark whose "lines" are gzip members, one per
record, and whose line separator is the gzip member of the blank lines that
end a record.  The file as a whole is a normal ``.warc.gz``; Spark writes and
splits it on any file system.

The index sorts the captures by their URL with the host reversed, so that a
site's captures lie together.  Runs of sorted captures are compressed into
blocks, again as members of a file, and a sparse directory holds one row per
block.  A look-up finds the block in the directory, reads its bytes, searches
in it by bisection, and reads the bytes of the records that it names.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Equal payloads from this size on are stored once.
LEAST_SHARED_BYTES = 100
BLOCK_CAPTURES = 3000

#: A stored (uncompressed) gzip member of the two line ends that close a record; the same bytes everywhere.
_END = b"\r\n\r\n"
_SEPARATOR = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff\x01\x04\x00\xfb\xff" + _END + zlib.crc32(_END).to_bytes(4, "little") + b"\x04\x00\x00\x00"
_MEMBERS = {"lineSep": _SEPARATOR.decode("latin-1"), "encoding": "ISO-8859-1"}

_PARSED = [("url_key", pa.string()), ("page_id", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
           ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string())]
_CAPTURE = [*_PARSED, ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]


def _ddl(fields: list[tuple[str, pa.DataType]]) -> str:
    return ", ".join(f"{name}: {'bigint' if kind == pa.int64() else 'string'}" for name, kind in fields)


def url_key(url: str | None) -> str:
    """Host labels from last to first, then the path: captures of one site and its parts sort together."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return (url or "").lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _record(page_id: str | None, url: str | None, payload: str, digest: str, refers_to: str | None, date: str) -> bytes:
    data = payload.encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>" if page_id is not None else None,
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f-\xa0  \x85]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url) if url is not None else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to is not None else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to is not None else None,
        "Content-Type": "application/http;msgtype=response",
    }
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(data)}\r\n\r\n".encode()
    if refers_to is None:
        body += data
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in head.items() if value is not None), f"Content-Length: {len(body)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + body, 6, mtime=0)


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to gzipped WARC files in ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id is a response (all of them if it occurs repeatedly), and the
    others refer to it.  A null ``html`` is an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )

    @F.arrow_udf("binary")
    def record(*columns: pa.Array) -> pa.Array:
        return pa.array([_record(*values, date) for values in zip(*(c.to_pylist() for c in columns))], pa.binary())

    refers_to = F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")).cast("string")
    joined = rows.join(shared, "digest", "left")
    members = joined.select(record(F.col("page_id").cast("string"), "url", "payload", "digest", refers_to).alias("value"))
    _write_members(members, path)


def _write_members(members: DataFrame, path: str) -> None:
    members.select(F.col("value").cast("string")).write.options(**_MEMBERS).text(path)


def _read_members(spark: SparkSession, path: str) -> DataFrame:
    """All members of the files in ``path`` with what :func:`_with_offsets` needs to place them."""
    return spark.read.options(**_MEMBERS).text(path).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"),
    ).withColumn("length", F.octet_length("value").cast("long"))


def _with_offsets(rows: DataFrame) -> DataFrame:
    """Add each member's place in its file: the sizes of all members and separators before it."""
    before = Window.partitionBy("file").orderBy("block", "number").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.col("length") + len(_SEPARATOR)).over(before), F.lit(0))
    return rows.withColumn("offset", offset).drop("block", "number")


def parse_record(member: bytes) -> dict:
    """Headers and payload of one record."""
    head, _, body = gzip.decompress(member).partition(_END)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body.partition(_END)
    of_page = lambda name: headers[name][len("<urn:page:") : -1] if name in headers else None
    response = headers["WARC-Type"] == "response"
    return {
        "url_key": url_key(headers.get("WARC-Target-URI")), "page_id": of_page("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"),
        "payload_bytes": len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if response else headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "record_type": headers["WARC-Type"], "refers_to": of_page("WARC-Refers-To"), "payload": payload,
    }


def build_index(spark: SparkSession, archives: str, index: str) -> None:
    """Read all archives and write their capture index: ``blocks`` and the sparse ``directory``."""

    @F.arrow_udf(f"struct<{_ddl(_PARSED)}>")
    def parse(members: pa.Array) -> pa.Array:
        return pa.array([{k: v for k, v in parse_record(m).items() if k != "payload"} for m in members.to_pylist()], pa.struct(_PARSED))

    captures = _with_offsets(_read_members(spark, archives).select(parse("value").alias("c"), "file", "block", "number", "length"))
    ordered = captures.select("c.*", "file", "offset", "length").repartitionByRange("url_key", "page_id", "file", "offset").sortWithinPartitions("url_key", "page_id", "file", "offset")
    _write_members(ordered.mapInArrow(_blocks, "value binary"), f"{index}/blocks")

    @F.arrow_udf("struct<first_key: string, last_key: string>")
    def ends(blocks: pa.Array) -> pa.Array:
        kind = pa.struct([("first_key", pa.string()), ("last_key", pa.string())])
        lines = [_entries(b) for b in blocks.to_pylist()]
        return pa.array([{"first_key": x[0]["url_key"], "last_key": x[-1]["url_key"]} for x in lines], kind)

    blocks = _with_offsets(_read_members(spark, f"{index}/blocks").select(ends("value").alias("ends"), "file", "block", "number", "length"))
    blocks.select("ends.*", "file", "offset", "length").write.parquet(f"{index}/directory")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[str] = []
    pack = lambda lines: pa.RecordBatch.from_pydict({"value": pa.array([gzip.compress("\n".join(lines).encode(), 6, mtime=0)], pa.binary())})
    for batch in batches:
        waiting += [json.dumps(row) for row in batch.to_pylist()]
        while len(waiting) >= BLOCK_CAPTURES:
            yield pack(waiting[:BLOCK_CAPTURES])
            waiting = waiting[BLOCK_CAPTURES:]
    if waiting:
        yield pack(waiting)


def _entries(block: bytes) -> list[dict]:
    return [json.loads(line) for line in gzip.decompress(block).split(b"\n")]


def indexed_captures(spark: SparkSession, index: str) -> DataFrame:
    """Every capture in the index, in the types of the pages; ``refers_to`` is the id of the response's page."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pylist(_entries(block), pa.schema(_CAPTURE))

    captures = _read_members(spark, f"{index}/blocks").select("value").mapInArrow(unpack, _ddl(_CAPTURE))
    return captures.withColumns({"page_id": F.col("page_id").cast("long"), "refers_to": F.col("refers_to").cast("long")})


def _read_range(file: str, offset: int, length: int) -> bytes:
    system, path = fs.FileSystem.from_uri(file)
    with system.open_input_file(path) as source:
        return source.read_at(length, offset)


def look_up(spark: SparkSession, index: str, url: str) -> list[dict]:
    """All captures of one URL with their payloads (empty for revisits), read by byte range."""
    key = url_key(url)
    directory = spark.read.parquet(f"{index}/directory").where((F.col("first_key") <= key) & (F.col("last_key") >= key))
    found = []
    for block in directory.orderBy("first_key").toLocalIterator():
        entries = _entries(_read_range(block.file, block.offset, block.length))
        low = bisect.bisect_left(entries, key, key=lambda e: e["url_key"])
        high = bisect.bisect_right(entries, key, key=lambda e: e["url_key"])
        found += [parse_record(_read_range(e["file"], e["offset"], e["length"])) for e in entries[low:high]]
    return found
