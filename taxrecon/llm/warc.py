"""WARC archives of web pages, compressed with Zstandard frame by frame.

An archive (``.warc.zst``) begins with a skippable frame that holds a dictionary;
each record after it is a frame of its own, so records can be decoded one at a time
and found by their offset.  The reader loads the dictionary, decodes one frame for
each record and checks headers and lengths.  It also reads archives of other writers:
with a compressed dictionary or none, any record ids and any type of record.

Pages with equal payloads are stored once: the one with the smallest id is a response,
the others are revisit records that refer to it and keep the HTTP header only.

Archives are written under names that no other attempt of a task uses, and only those
that a finished task has reported are read.  Files are opened through Arrow's file
systems, so the folder may be local, HDFS or an object store.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from taxrecon.llm.frames import written
from taxrecon.session import run_dir

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
ARCHIVE_BYTES = 256 << 20
LEAST_SHARED_BYTES = 100
READ_BYTES = 32 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(start: str, fields: dict) -> bytes:
    return "\r\n".join([start, *(f"{name}: {value}" for name, value in fields.items() if value is not None), "", ""]).encode()


def _record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def build_record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit of the page ``refers_to``."""
    revisit = refers_to is not None
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    target = None if url is None else "".join(sign if sign.isprintable() else "%" + sign.encode().hex("%") for sign in url)
    block = http if revisit else http + payload
    return _header("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page), "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Refers-To": _record_id(refers_to) if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None, "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}) + block + b"\r\n\r\n"


def _fields(head: bytes, start: bytes) -> dict[str, str]:
    """The fields below a first line that begins with ``start``, by their names in lower case.

    A line that begins with white space continues the field above it.
    """
    first, *lines = re.sub(rb"\r\n[ \t]+", b" ", head).split(b"\r\n")
    if not first.startswith(start):
        raise ValueError(f"a record begins with {first[:40]!r}")
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _matches(payload: bytes, stated: str) -> bool:
    """Whether a payload has the stated digest (``algorithm:value`` in hex or base 32); true for unknown algorithms."""
    algorithm, _, value = stated.partition(":")
    if algorithm.lower() not in ("sha1", "sha256", "md5"):
        return True
    digest = hashlib.new(algorithm.lower(), payload)
    return value.lower() in (digest.hexdigest(), base64.b32encode(digest.digest()).decode().lower())


def _page(record_id: str | None) -> int | None:
    """The page of a record id that :func:`build_record` gave; null for any other id."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def parse_record(record: bytes) -> dict:
    """The fields of RECORD; ValueError if a header is missing or a length or digest is wrong.

    The payload of an HTTP response or request is what follows its header, that of other
    records the whole block.  A stated digest isn't compared where the transfer was encoded or cut.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head, b"WARC/1.")
    lacking = {"warc-type", "warc-record-id", "content-length"} - warc.keys()
    if lacking:
        raise ValueError(f"a record lacks {', '.join(sorted(lacking))}")
    name, kind, size = warc["warc-record-id"], warc["warc-type"].lower(), int(warc["content-length"])
    if rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {name} is not {size} bytes long")
    payload, http, digest = rest[:size], {}, warc.get("warc-payload-digest", "")
    if warc.get("content-type", "").startswith("application/http") and payload:
        top, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(top, b"" if kind == "request" else b"HTTP/")
    fields = {"page_id": _page(name), "record_id": name, "url": warc.get("warc-target-uri"), "record_type": kind,
              "refers_to": _page(warc.get("warc-refers-to")), "refers_to_id": warc.get("warc-refers-to")}
    if kind == "revisit":
        length = http.get("content-length", "")
        return fields | {"payload_bytes": int(length) if length.isdigit() else None, "payload_digest": digest.removeprefix("sha256:") or None, "payload": None}
    if digest and not {"transfer-encoding", "warc-truncated"} & (http.keys() | warc.keys()) and not _matches(payload, digest):
        raise ValueError(f"the payload of {name} doesn't match its digest")
    return fields | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(), "payload": payload}


def train_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary of the samples; empty if they are too few or too alike to make one."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(out, records: Iterator[bytes], most: int = ARCHIVE_BYTES) -> int:
    """Write records to an open file until it holds ``most`` bytes; the dictionary is trained on the first ones."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary = train_dictionary(first)
    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    count, at = 0, 0
    for record in chain(first, records):
        frame = packer.compress(record)
        out.write(frame)
        count, at = count + 1, at + len(frame)
        if at >= most and count >= len(first):
            break
    return count


def _dictionary(stream) -> tuple[bytes, bytes]:
    """The dictionary at the start of an archive (empty if it has none), and bytes read beyond it."""
    start = stream.read(8)
    if start[:4] != struct.pack("<I", DICTIONARY_MAGIC):
        return b"", start
    size = struct.unpack("<I", start[4:])[0] if len(start) == 8 else -1
    dictionary = stream.read(max(size, 0))
    if len(dictionary) != size:
        raise ValueError("the archive ends within its dictionary")
    compressed = dictionary.startswith(zstandard.FRAME_HEADER)
    return (zstandard.ZstdDecompressor().decompressobj().decompress(dictionary) if compressed else dictionary), b""


def read_archive(stream) -> Iterator[bytes]:
    """The records of an open archive, one frame at a time; ValueError if it is damaged or cut."""
    try:
        dictionary, data = _dictionary(stream)
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        data = data or stream.read(READ_BYTES)
        while data:
            frame, parts = unpacker.decompressobj(), []
            while True:
                parts.append(frame.decompress(data))
                if frame.eof:
                    data = frame.unused_data or stream.read(READ_BYTES)
                    break
                data = stream.read(READ_BYTES)
                if not data:
                    raise ValueError("the archive ends within a record")
            if record := b"".join(parts):
                yield record
    except zstandard.ZstdError as failure:
        raise ValueError(f"the archive is damaged: {failure}") from failure


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file named as Spark does."""
    return (fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")) if folder.startswith(("/", "file:")) else fs.FileSystem.from_uri(folder)


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload`` (binary), its ``digest`` and the page it ``refers_to``.

    Only payloads that occur more than once enter the join; few as a rule, they are
    broadcast then, and the pages stay where they are.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = written(rows.filter(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
                     .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "shared-payloads")
    return rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", F.when(
        F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))


def write_warcs(pages: DataFrame) -> DataFrame:
    """Write a record for each page and return the archives: ``path`` and ``records``.

    The payload is the page's HTML in UTF-8 (null: empty).  Of pages with equal
    payloads of at least 100 bytes, that with the smallest id keeps it; rows that
    share this id all do, and so do pages without an id.  Columns other than
    ``page_id``, ``url`` and ``html`` play no part.  An empty table gives no archive.
    """
    folder = run_dir(pages.sparkSession, "warc")

    def write(batches):
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        records = (build_record(*(column[k].as_py() for column in batch.columns)) for batch in batches for k in range(len(batch)))
        for first in records:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                count = write_archive(out, chain([first], records))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], names=["path", "records"])

    rows = with_revisits(pages).select("page_id", "url", "payload", "digest", "refers_to")
    return written(rows.mapInArrow(write, "path string, records bigint"), "warc-list")


RECORD = ("page_id bigint, record_id string, url string, record_type string, payload_bytes bigint, payload_digest string, "
          "refers_to bigint, refers_to_id string, payload binary")


def read_warcs(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the archives named in ``path``, one row each, with the columns of RECORD.

    A revisit has no payload; its size and digest are those of the page it refers to,
    null where it doesn't state them.  ``page_id`` and ``refers_to`` are null for records
    of other writers, which ``record_id`` and ``refers_to_id`` tell apart.
    Every archive is read in one task, a record at a time.  A damaged archive raises
    an error.  Without ``with_payload`` that column is null.
    """
    schema = T.StructType.fromDDL(RECORD)
    arrow = to_arrow_schema(schema)

    def read(batches):
        for path in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
            store, name = _store(path)
            with store.open_input_stream(name, compression=None) as stream:
                rows, size = [], 0
                for record in read_archive(stream):
                    rows.append(parse_record(record) | ({} if with_payload else {"payload": None}))
                    size += len(record)
                    if size >= SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, schema)
