"""Web archives compressed with Zstandard: write pages, read records back.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one frame per record, so a reader can start at any record.  Tables
of archives have the columns of Spark's ``binaryFile`` source that matter here,
``path`` and ``content``; archives from elsewhere are read with it.

Pages whose payload another page already has are written as revisits, without
the payload.  The reader checks the version line, the headers, the lengths and
the payload digests, and raises ``BadArchive`` on the first fault.

Defined results: null pages have an empty payload; payloads below
``MIN_SHARED`` bytes are never shared; rows that repeat a page_id are written
one by one; a table too small to train a dictionary gets archives without one.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = 0xFD2FB528
VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_SHARED = 100
#: An archive is closed once it holds this many bytes.
ARCHIVE_BYTES = 8 << 20
READ_BYTES = 1 << 14
#: The dictionary is trained on at most this many pages and characters of each.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 400, 20_000, 32 << 10


class BadArchive(ValueError):
    """An archive or a record that breaks the format."""


def train_dictionary(pages: DataFrame) -> bytes:
    """Dictionary from a bounded sample of ``pages`` (page_id, html), empty if that is too small."""
    chosen = [
        r["page_id"]
        for r in pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES).collect()
    ]
    rows = pages.where(F.col("page_id").isin(chosen)).select(F.substring("html", 1, SAMPLE_CHARS)).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[0].encode() for r in rows if r[0]]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def find_revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, digest, refers_to)`` of pages whose payload an earlier page has."""
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    long_ones = pages.select("page_id", F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("n")).where(
        F.col("n") >= MIN_SHARED
    )
    first = long_ones.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    shared = first.where("refers_to <> last").drop("last")
    return long_ones.join(shared, "digest").where("page_id <> refers_to").select(
        "page_id", "digest", "refers_to"
    ).distinct()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit when it refers to another page."""
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<page:{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha256:{sha256(payload).hexdigest()}"),
    ]
    if url:
        headers.append(("WARC-Target-URI", quote(url, safe="/:?#[]@!$&'()*+,;=%")))
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<page:{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
        payload = b""
    headers.append(("Content-Length", str(len(payload))))
    head = b"\r\n".join([VERSION, *(f"{k}: {v}".encode() for k, v in headers)])
    return head + b"\r\n\r\n" + payload + b"\r\n\r\n"


def write_archives(pages: DataFrame, date: str) -> DataFrame:
    """``(path, content)``: archives of all ``pages`` (page_id, url, html), captured at ``date``."""
    dictionary = train_dictionary(pages)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
        head = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
        frames, size, first = [head], len(head), None

        def archive() -> pa.RecordBatch:
            content = b"".join(frames)
            name = sha256(content).hexdigest() if first is None else first  # no page may have an id
            return pa.RecordBatch.from_arrays(
                [pa.array([f"pages-{name}.warc.zst"]), pa.array([content], pa.binary())], ["path", "content"]
            )

        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                page_id = page_id.as_py()
                first = page_id if first is None else first
                frames.append(compressor.compress(
                    record(page_id, url.as_py(), html.as_py() or b"", refers_to.as_py(), date)
                ))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive()
                    frames, size, first = [head], len(head), None
        if len(frames) > 1:
            yield archive()

    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    revisits = find_revisits(pages).select(F.col("page_id").alias("id"), F.col("digest").alias("of"), "refers_to")
    return (
        pages.select("page_id", "url", body.alias("html"))
        .join(revisits, (F.col("page_id") == F.col("id")) & (F.sha2("html", 256) == F.col("of")), "left")
        .select("page_id", "url", "html", "refers_to")
        .mapInArrow(pack, "path string, content binary")
    )


def read_frames(content: memoryview) -> Iterator[bytes]:
    """The data frames of an archive, one record each."""
    at, decompressor = 0, zstandard.ZstdDecompressor()
    if len(content) >= 8 and struct.unpack_from("<I", content)[0] == DICTIONARY_FRAME:
        length = struct.unpack_from("<I", content, 4)[0]
        stored = bytes(content[8 : 8 + length])
        if len(stored) < length:
            raise BadArchive("the dictionary is cut off")
        if stored[:4] == struct.pack("<I", ZSTD_FRAME):  # the dictionary itself may be compressed
            stored = zstandard.ZstdDecompressor().decompressobj().decompress(stored)
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stored))
        at = 8 + length
    while at < len(content):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            piece = content[at : at + READ_BYTES]
            if not piece:
                raise BadArchive("the last frame is cut off")
            try:
                parts.append(frame.decompress(piece))
            except zstandard.ZstdError as error:
                raise BadArchive(f"no frame at byte {at}: {error}") from error
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers, by lower-case name, and payload of a record."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or not version.startswith(b"WARC/1."):
        raise BadArchive("no record header")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(b":")
        if not colon:
            raise BadArchive(f"bad header line {line[:80]!r}")
        headers[name.decode().lower()] = value.strip().decode()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise BadArchive(f"headers missing: {sorted(missing)}")
    length = headers["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise BadArchive(f"{headers['warc-record-id']}: Content-Length {length} does not fit the record")
    payload = rest[:-4]
    digest = headers.get("warc-payload-digest", "")
    if headers["warc-type"] != "revisit" and digest.startswith("sha256:") and digest[7:] != sha256(payload).hexdigest():
        raise BadArchive(f"{headers['warc-record-id']}: the payload has another digest")
    return headers, payload


def read_archives(archives: DataFrame) -> DataFrame:
    """``(record_id, record_type, refers_to, url, digest, payload)`` of every record.

    Revisits have a null payload; ``digest`` is the hexadecimal SHA-256 of the
    payload they stand for.
    """
    names = ["record_id", "record_type", "refers_to", "url", "digest", "payload"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for frame in read_frames(memoryview(content.as_buffer())):
                    headers, payload = parse(frame)
                    kind = headers["warc-type"]
                    rows.append((
                        headers["warc-record-id"], kind, headers.get("warc-refers-to"),
                        headers.get("warc-target-uri"),
                        headers.get("warc-payload-digest", "").removeprefix("sha256:") or None,
                        None if kind == "revisit" else payload,
                    ))
                    size += len(payload)
                    if size >= ARCHIVE_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if n == "payload" else pa.string()) for n, c in zip(names, columns)], names
        )

    return archives.select("content").mapInArrow(
        unpack, "record_id string, record_type string, refers_to string, url string, digest string, payload binary"
    )
