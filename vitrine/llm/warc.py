"""Web archives: WARC records compressed with Zstandard, one frame per record.

An archive starts with a skippable frame that holds the compression dictionary
of all its records. Pages with equal payloads are stored once; the others are
revisit records that name the stored one. Archives lie in the shared folder,
and every record is checked as it is read: version, lengths and digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from vitrine.session import run_folder
from vitrine.sinks.intermediate import stored

MIN_REVISIT_BYTES = 1000
# An archive is closed once it has taken this many bytes of payload.
ARCHIVE_BYTES = 64 << 20
# The dictionary is trained on the first records of an archive, up to this many bytes.
DICTIONARY_SAMPLE_BYTES = 1 << 20
DICTIONARY_BYTES = 32 << 10
_DICTIONARY_FRAME = 0x184D2A5D
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str, mode: str):
    """A stream of a file in any store that pyarrow knows, named as Spark names it."""
    path = re.sub(r"^file:/+", "/", path)
    store, inside = fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", path))
    if mode == "rb":
        return store.open_input_stream(inside)
    store.create_dir(inside.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inside)


def record_bytes(record_id: str, url: str | None, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP header alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    header = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        header["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to:
        header |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archive(out: BinaryIO, records: list[bytes], more: Iterator[bytes]) -> int:
    """Write an archive of ``records`` and then of ``more``; return the number of records.

    The dictionary is trained on ``records``. Too few of them to train one give an
    archive without a dictionary.
    """
    dictionary = None
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records, level=3)
        out.write(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary.as_bytes())) + dictionary.as_bytes())
    except zstandard.ZstdError:
        pass
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    count = 0
    for part in (records, more):
        for record in part:
            out.write(compressor.compress(record))
            count += 1
    return count


def _frames(archive: BinaryIO) -> Iterator[bytes]:
    """The content of each frame behind the dictionary."""
    dictionary, data = None, archive.read(8)
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == _DICTIONARY_FRAME:
        raw = archive.read(struct.unpack("<I", data[4:])[0])
        if raw[:4] == _FRAME_MAGIC:
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary, data = zstandard.ZstdCompressionDict(raw), b""
    context = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or archive.read(1 << 20):
        frame, parts = context.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := archive.read(1 << 20)):
                raise ValueError("the archive ends inside a record")
        data = frame.unused_data
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """Check one record and return its fields; raises ValueError if it is not sound."""
    head, found, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:-4]
    if not found or not head.startswith(b"WARC/1.") or rest[-4:] != b"\r\n\r\n":
        raise ValueError("not a WARC record")
    if int(fields["content-length"]) != len(block):
        raise ValueError(f"{fields['warc-record-id']}: its length is not the one in its header")
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(_fields(http)["content-length"])
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    whole = fields["warc-type"] == "response"
    if whole and (length != len(payload) or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"{fields['warc-record-id']}: its payload is damaged")
    return {
        "record_id": fields["warc-record-id"].strip("<>"), "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"], "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": length, "payload_digest": digest.hex(), "payload": payload if whole else None,
    }


_RECORD = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("payload", pa.binary())])
_RECORD_DDL = ("record_id string, url string, record_type string, refers_to string, "
               "payload_bytes long, payload_digest string, payload binary")


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Choose what each page refers to, given ``page_id``, ``url`` and ``html``.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with the
    largest id is stored and the others get its id as ``refers_to``; it is null
    for all stored ones. Repeated rows with that id are all stored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= min_bytes, F.sha1("html")))
    stored_as = (rows.where("digest IS NOT NULL").groupBy("digest")
                 .agg(F.max("page_id").alias("largest"), F.min("page_id").alias("smallest"))
                 .where("largest > smallest").select("digest", "largest"))
    refers = F.when(F.coalesce(F.col("page_id") < F.col("largest"), F.col("largest").isNotNull()), F.col("largest"))
    return rows.join(stored_as, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))


def write_archives(pages: DataFrame, date: str, folder: str | None = None) -> DataFrame:
    """Write the records of ``with_revisits`` into archives; returns ``path`` and ``records``.

    Each task writes its rows into archives of bounded size under new names. Only
    those of tasks that ended well are listed, so that a repeated task does no harm.
    """
    folder = folder or run_folder(pages.sparkSession, "archives")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page, url, html, refers_to in zip(*(c for c in batch.columns)):
                    refers_to = None if refers_to.as_py() is None else f"urn:page:{refers_to}"
                    name = "" if page.as_py() is None else page.as_py()
                    yield record_bytes(f"urn:page:{name}", url.as_py(), html.as_py().encode(), date, refers_to)

        def up_to(size: int) -> Iterator[bytes]:
            while size > 0 and (record := next(source, None)) is not None:
                size -= len(record)
                yield record

        source = records()
        while first := list(up_to(DICTIONARY_SAMPLE_BYTES)):
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            with _open(path, "wb") as out:
                count = write_archive(out, first, up_to(ARCHIVE_BYTES))
            yield pa.RecordBatch.from_pylist([{"path": path, "records": count}])

    return stored(pages.mapInArrow(written, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives named in the column ``path``, checked.

    Returns the id, url, type, the id referred to, the size and SHA-1 of the full
    payload, and the payload itself (null for revisits). Damaged archives raise.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with _open(path, "rb") as archive:
                    rows, size = [], 0
                    for frame in _frames(archive):
                        rows.append(parse_record(frame))
                        size += len(frame)
                        if size > DICTIONARY_SAMPLE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)

    # One task per archive; a partition count that is given is not merged into fewer.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, _RECORD_DDL)
