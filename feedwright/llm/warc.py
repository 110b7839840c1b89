"""Web archives (WARC) in Zstandard files with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; every record is a frame
of its own, so a reader can start at any record. Archives are real files: they are written
through Spark's text sink and read back as binary files, wherever the session's storage is.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC, PADDING_MAGIC = 0x184D2A5D, 0x184D2A50
FRAME_MAGIC = 0xFD2FB528
ARCHIVE_BYTES = 8_000_000
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
CHECKED_DIGESTS = ("md5", "sha1", "sha256", "sha512")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("archive string, position long, record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary, error string")


def train_dictionary(pages: DataFrame, text: str, order: str, sample: int = 300, longest: int = 50_000, size: int = 32_768) -> bytes:
    """A compression dictionary from at most ``sample`` payloads of at most ``longest`` characters; empty if they are too few."""
    rows = (pages.filter(F.length(text).between(1, longest)).select(order, text)
            .orderBy(F.xxhash64(order), order).limit(sample).collect())
    try:
        return zstandard.train_dictionary(size, [r[1].encode() for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _record(kind: str, name: str, uri: str | None, digest: str, size: int, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """One record: its headers, then the HTTP response it stands for. A revisit keeps only the HTTP headers."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<{name}>"), ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if uri:
        head.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)))
    if refers_to:
        head += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, dictionary: bytes = b"", captured: datetime | None = None) -> None:
    """Write ``records`` to new archive files of a few MB each in ``folder``.

    Columns: ``name`` (a URI), ``uri``, ``digest``, ``size``, ``refers_to`` (NULL for a
    response, the name of the equal response for a revisit) and ``payload`` (NULL is empty).
    ``captured`` dates the records; by default it is the time of this call.
    """
    date = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)
        start = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        frames, size = [start], 0
        # The text sink ends each row with a line feed; as the content of a last skippable frame it does no harm.
        close = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join([*frames, struct.pack("<II", PADDING_MAGIC, 1)])])], ["archive"])
        for batch in batches:
            for r in batch.to_pylist():
                refers = r["refers_to"]
                body = b"" if refers else (r["payload"] or "").encode()
                frames.append(squeeze.compress(_record("revisit" if refers else "response", r["name"], r["uri"], r["digest"],
                                                       r["size"], refers, body, date)))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    frames, size = [start], 0
        if len(frames) > 1:
            yield close()

    columns = ["name", "uri", "digest", "size", "refers_to", "payload"]
    (records.select(*columns).mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(folder))


def _frames(data: memoryview) -> Iterator[tuple[int, bytes | None, str | None]]:
    """Position and content of each record's frame; a damaged frame ends the archive with an error."""
    at, shared = 0, None
    while at < len(data):
        if len(data) - at < 8:
            yield at, None, "archive is cut off"
            return
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == PADDING_MAGIC:
            if len(data) - at - 8 < size:
                yield at, None, "archive is cut off"
                return
            if magic == DICTIONARY_MAGIC and at == 0 and size:
                held = bytes(data[8:8 + size])
                if held[:4] == struct.pack("<I", FRAME_MAGIC):  # the dictionary may be compressed itself
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                shared = zstandard.ZstdCompressionDict(held)
            at += 8 + size
            continue
        reader, parts, end = zstandard.ZstdDecompressor(dict_data=shared).decompressobj(), [], at
        try:
            while not reader.eof and end < len(data):
                step = data[end:end + 65_536]
                parts.append(reader.decompress(step))
                end += len(step)
        except zstandard.ZstdError as e:
            yield at, None, f"frame cannot be decoded: {e}"
            return
        if not reader.eof:
            yield at, None, "archive is cut off"
            return
        yield at, b"".join(parts), None
        at = end - len(reader.unused_data)


def _headers(block: bytes) -> tuple[str, dict[str, str], bytes] | None:
    head, found, rest = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = [line.partition(":") for line in lines]
    return (first, {k.strip().lower(): v.strip() for k, _, v in pairs}, rest) if found and all(p[1] for p in pairs) else None


def _digest_fits(payload: bytes, digest: str) -> bool:
    """Whether ``algorithm:value``, in hexadecimal or base 32, is the payload's digest; other algorithms are not checked."""
    algorithm, _, value = digest.partition(":")
    if algorithm.lower() not in CHECKED_DIGESTS:
        return True
    found = hashlib.new(algorithm.lower(), payload, usedforsecurity=False)
    return value.lower() == found.hexdigest() or value.upper().rstrip("=") == base64.b32encode(found.digest()).decode().rstrip("=")


def parse_record(content: bytes) -> dict:
    """Fields of one record, or only ``error`` when a required header is missing or its lengths or digest do not fit.

    ``payload_digest`` is the value without its algorithm, NULL where the record names none.
    ``payload_bytes`` of a revisit is what its HTTP headers say, if anything.
    """
    outer = _headers(content)
    if outer is None or not outer[0].startswith("WARC/"):
        return {"error": "record has no valid headers"}
    _, head, rest = outer
    missing = [name for name in REQUIRED_HEADERS if not head.get(name)]
    if missing:
        return {"error": f"record lacks {', '.join(missing)}"}
    if not head["content-length"].isdigit() or len(rest) != int(head["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        return {"error": "content length does not fit"}
    kind, digest = head["warc-type"], head.get("warc-payload-digest")
    out = {"record_type": kind, "record_id": head["warc-record-id"].strip("<>"), "target_uri": head.get("warc-target-uri"),
           "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
           "payload_digest": digest.rpartition(":")[2] if digest else None}
    if kind not in ("response", "revisit") or not head.get("content-type", "").startswith("application/http"):
        return out
    inner = _headers(rest[:-4])
    if inner is None:
        return out if kind == "revisit" else {"error": "HTTP response has no valid headers"}
    size = inner[1].get("content-length")
    if size is not None and not size.isdigit():
        return {"error": "HTTP response has no valid headers"}
    out["payload_bytes"] = int(size) if size else None
    if kind == "response":
        out |= {"payload": inner[2], "payload_bytes": len(inner[2])}
        if int(size or len(inner[2])) != len(inner[2]) or not _digest_fits(inner[2], digest or ""):
            return {"error": "payload does not fit its length or digest"}
    return out


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, with ``RECORD_SCHEMA``'s columns.

    A damaged record is a row with ``error`` set and its fields NULL.
    """
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]])
                        for n, f in zip(names, RECORD_SCHEMA.split(", "), strict=True)])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for at, content, error in _frames(memoryview(data.as_buffer())):
                    rows.append({"archive": path, "position": at, **({"error": error} if error else parse_record(content))})
                    size += len(content or b"")
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(unpack, RECORD_SCHEMA)


def page_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", least: int = 100) -> DataFrame:
    """The records of ``pages`` for ``write_archives``, named ``urn:page:<id>``.

    Of pages with equal payloads of at least ``least`` bytes, the smallest id is the
    response and the others are revisits of it. A NULL payload is empty.
    """
    pages = pages.select(F.col(page_id).alias("id"), F.col(url).alias("uri"), F.coalesce(F.col(html), F.lit("")).alias("payload"))
    pages = pages.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("long")})
    equal = pages.filter(F.col("size") >= least).select("id", "digest")
    first = equal.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    again = equal.join(first, "digest").filter(F.col("id") != F.col("first")).select("id", "first")
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    return pages.join(again, "id", "left").select(name("id").alias("name"), "uri", "digest", "size", name("first").alias("refers_to"), "payload")
