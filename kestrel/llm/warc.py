"""Web archives of Zstandard frames: one record in each frame, and a shared dictionary in front.

An archive begins with a skippable frame that holds the dictionary, plain or compressed. Every frame
after it is one WARC record, so a reader decodes records one by one in bounded memory, and any of them can
be fetched by its offset. A page whose payload was archived before is a short ``revisit`` record that names
the first one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.corpus import durable, in_slices
from kestrel.session import ensure_importable

#: First bytes of the frame with the dictionary, of any skippable frame but for the last four bits, and of data.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50
DATA_MAGIC = 0xFD2FB528
VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")

#: Bytes of records from which an archive's dictionary is trained, and the dictionary's size.
SAMPLE_BYTES = 2 << 20
DICTIONARY_BYTES = 32 << 10
#: An archive is closed once it has this size, about.
ARCHIVE_BYTES = 256 << 20
#: Bytes that are read from an archive at a time.
READ_BYTES = 1 << 20
#: Shares of all pages from which on a payload counts as common: at most so many payloads do.
COMMON = 1000

RECORDS = (
    "archive string, offset bigint, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``) below ``folder``: one row per archive, ``path, records``.

    The payload is the html in UTF-8, empty where it is null. Of pages with equal payloads of at least
    ``min_bytes``, that with the smallest ``page_id`` is a ``response`` record and the others are
    ``revisit`` records without the payload. Smaller payloads are always responses. Rows that repeat
    the smallest ``page_id`` are responses too. A page without url has a record without one. No pages
    give no archives.

    ``folder`` must be storage that every executor reaches, such as the shared checkpoint folder. An
    archive whose task was lost is written again under another name, and only the rows returned count.
    """
    ensure_importable(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("string").alias("page"), "page_id", "url", payload.alias("payload"))
    rows = rows.withColumn("key", F.when(F.octet_length("payload") >= min_bytes, F.unhex(F.sha2("payload", 256))))
    marked = _with_first(rows).withColumn("revisit", F.coalesce(F.col("first") != F.col("page_id"), F.col("first").isNotNull()))
    records = marked.select(
        F.when(~F.col("revisit"), F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
        "page", "url", F.when(F.col("revisit"), F.col("first").cast("string")).alias("first"), "sha1", "size",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (_record(*row) for batch in in_slices(batches, 0) for row in zip(*(c.to_pylist() for c in batch.columns)))
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        held = next(encoded, None)
        while held is not None:
            path = f"{root}/{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(path) as out:
                count, held = _write_archive(out, held, encoded, archive_bytes)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rsplit('/', 1)[1]}"], "records": [count]})

    return durable(records.mapInArrow(run, "path string, records bigint"))


def _with_first(rows: DataFrame) -> DataFrame:
    """The rows with ``first``, the smallest ``page_id`` of their payload if several have it, its SHA-1 and size.

    Payloads are shuffled once, without those of common copies.
    """
    groups = durable(rows.where("key IS NOT NULL").groupBy("key").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    is_common = F.col("n") > rows.count() // COMMON
    # Fewer than COMMON payloads have more than that share of all pages.
    common = F.broadcast(groups.where(is_common).select("key", F.col("first").alias("common_first")))
    copy = F.coalesce(F.col("common_first") != F.col("page_id"), F.lit(False))
    rows = rows.select("*", F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("size")).join(common, "key", "left")
    # What is settled gets a key of its own, which spreads it evenly and meets no group.
    rows = rows.withColumn("payload", F.when(~copy, F.col("payload"))).withColumn(
        "key", F.when(F.col("common_first").isNull() & F.col("key").isNotNull(), F.col("key")).otherwise(F.coalesce("page", F.lit("")).cast("binary"))
    )
    rare = groups.where(~is_common).select("key", F.col("first").alias("rare_first"))
    return rows.join(rare, "key", "left").withColumn("first", F.coalesce("common_first", "rare_first"))


def _record(payload: bytes, page: str | None, url: str | None, first: str | None, sha1: str, size: int) -> bytes:
    """A whole record with its headers."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _uri(page or ""),
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%:/?#[]@!$&'()*+,;=~-._")
    if first is not None:
        headers |= {"WARC-Refers-To": _uri(first), "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _uri(page: str) -> str:
    return f"<urn:page:{quote(page, safe='')}>"


def _write_archive(out, record: bytes, more: Iterator[bytes], archive_bytes: int) -> tuple[int, bytes | None]:
    """Write one archive; returns its number of records, and the next archive's first record."""
    sample, size = [record], len(record)
    while size < SAMPLE_BYTES and (record := next(more, None)) is not None:
        sample.append(record)
        size += len(record)
    dictionary = None
    try:
        # The sample's parts are bounded, since a dictionary does not gain from long records.
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[: 64 << 10] for r in sample])
    except zstandard.ZstdError:
        pass  # too few records to train on: the archive goes without
    written = 0
    if dictionary:
        content = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
        written += out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    for count, record in enumerate(sample, 1):
        written += out.write(compressor.compress(record))
    while (record := next(more, None)) is not None and written < archive_bytes:
        written += out.write(compressor.compress(record))
        count += 1
    return count, record


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """The records of all archives (``path``), in the columns of ``RECORDS``.

    Every record is checked: its version, the headers that the standard requires, the length of its
    block, and for responses the payload's length and SHA-1. One that fails, or an archive that ends
    within a frame, raises ``ValueError`` with the archive's path and the record's offset. ``payload_bytes``
    and ``payload_digest`` (SHA-1 in base32) always describe the full payload; ``payload`` is null for
    records without it, or everywhere if not asked for. Each archive is read by one task.
    """
    ensure_importable(archives.sparkSession)
    schema = pa.schema([(f.split()[0], {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[f.split()[1]]) for f in RECORDS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows, size = [], 0
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name) as stream:
                for offset, record in read_frames(stream, path):
                    row = parse_record(record, f"{path} at {offset}")
                    rows.append({"archive": path, "offset": offset, **row, "payload": row["payload"] if payload else None})
                    size += 500 + len(rows[-1]["payload"] or b"")
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(run, RECORDS)


def read_frames(stream, path: str) -> Iterator[tuple[int, bytes]]:
    """The offset and content of every data frame of an archive."""
    held, offset, dictionary = b"", 0, None

    def fill(size: int) -> None:
        nonlocal held
        while len(held) < size:
            more = stream.read(max(READ_BYTES, size - len(held)))
            if not more:
                raise ValueError(f"{path} ends within the frame at {offset}")
            held += more

    while held or (held := stream.read(READ_BYTES)):
        fill(8)
        magic, size = struct.unpack_from("<II", held)
        if magic & ~0xF == SKIPPABLE_MAGIC:
            fill(8 + size)
            if offset == 0 and magic == DICTIONARY_MAGIC:
                content = held[8 : 8 + size]
                if content[:4] == struct.pack("<I", DATA_MAGIC):
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            held, offset = held[8 + size :], offset + 8 + size
            continue
        frame = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        parts, taken = [], 0
        while True:
            try:
                parts.append(frame.decompress(held))
            except zstandard.ZstdError as broken:
                raise ValueError(f"{path} at {offset}: {broken}") from broken
            taken += len(held) - len(frame.unused_data)
            held = frame.unused_data
            if frame.eof:
                break
            fill(1)
        yield offset, b"".join(parts)
        offset += taken


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes, where: str) -> dict:
    """The checked fields of one record."""

    def require(holds: bool, problem: str) -> None:
        if not holds:
            raise ValueError(f"{where}: {problem}")

    head, blank, rest = record.partition(b"\r\n\r\n")
    require(head.startswith(b"WARC/1.") and bool(blank), "no record of WARC 1")
    headers = _headers(head)
    missing = [name for name in REQUIRED if name not in headers]
    require(not missing, f"headers missing: {', '.join(missing)}")
    require(headers["content-length"].isdecimal(), "content length is no number")
    size = int(headers["content-length"])
    require(len(rest) == size + 4 and rest.endswith(b"\r\n\r\n"), f"{len(rest) - 4} bytes in a block of {size}")
    kind, payload, payload_bytes = headers["warc-type"], rest[:size], size
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        payload_bytes = int(_headers(http).get("content-length", len(payload)))
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "revisit":
        payload = None
    else:
        require(len(payload) == payload_bytes, f"{len(payload)} bytes in a payload of {payload_bytes}")
        own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        require(digest in (None, own), "payload does not have its digest")
        digest = own
    return {
        "record_id": headers["warc-record-id"], "record_type": kind, "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": payload_bytes, "payload": payload,
    }


def page_id(record_uri: Column) -> Column:
    """The page that a record id written by ``write_archives`` stands for."""
    return F.url_decode(F.regexp_extract(record_uri, "^<urn:page:(.*)>$", 1))
