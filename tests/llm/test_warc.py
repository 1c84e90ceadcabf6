"""WARC archives of other writers, and damaged ones.  All records are made up for the tests."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from taxrecon.llm import warc

PAGE = b"<p>" + b"a page of another archive " * 20


def record(kind: str, block: bytes, *fields: str) -> bytes:
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"warc-record-id:<urn:uuid:{kind}>", *fields, f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(payload: bytes = PAGE, digest: bytes | None = None) -> bytes:
    digest = base64.b32encode(digest or hashlib.sha1(payload).digest()).decode()
    return record("response", b"HTTP/1.1 200 OK\r\nX-Note: one\r\n two\r\n\r\n" + payload, "Content-Type: application/http;msgtype=response",
                  f"WARC-Payload-Digest: sha1:{digest}", "WARC-Target-URI: https://example.org/a:%20b")


RECORDS = [record("warcinfo", b"software: none\r\n", "Content-Type: application/warc-fields"), response(),
           record("request", b"GET / HTTP/1.1\r\nHost: example.org\r\n\r\n", "Content-Type: application/http; msgtype=request"),
           record("revisit", b"", "WARC-Refers-To: <urn:uuid:response>"), record("metadata", b"")]


def archive(dictionary: str) -> bytes:
    plain = warc.train_dictionary([RECORDS[at % 5] + str(at).encode() * 50 for at in range(400)])
    assert plain
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(plain) if dictionary != "none" else None)
    stored = {"none": None, "plain": plain, "compressed": zstandard.compress(plain)}[dictionary]
    head = b"" if stored is None else struct.pack("<II", warc.DICTIONARY_MAGIC, len(stored)) + stored
    trailer = struct.pack("<II", 0x184D2A5E, 3) + b"end"
    return head + b"".join(map(packer.compress, RECORDS)) + trailer


@pytest.mark.parametrize("dictionary", ["none", "plain", "compressed"])
def test_archives_of_other_writers(dictionary, spark, tmp_path):
    (tmp_path / "other.warc.zst").write_bytes(archive(dictionary))
    found = warc.read_warcs(spark.createDataFrame([(str(tmp_path / "other.warc.zst"),)], "path string")).collect()
    assert [row.record_type for row in found] == ["warcinfo", "response", "request", "revisit", "metadata"]
    page, revisit = found[1], found[3]
    assert bytes(page.payload) == PAGE and page.payload_digest == hashlib.sha256(PAGE).hexdigest() and page.url == "https://example.org/a:%20b"
    assert (page.page_id, page.record_id, revisit.refers_to, revisit.refers_to_id) == (None, "<urn:uuid:response>", None, page.record_id)
    assert (revisit.payload, revisit.payload_bytes, revisit.payload_digest) == (None, None, None)
    assert bytes(found[0].payload) == b"software: none\r\n" and found[4].payload_bytes == 0


def test_damaged_archives_raise_a_clear_error():
    whole = archive("plain")
    read = lambda data: [warc.parse_record(one) for one in warc.read_archive(io.BytesIO(data))]
    assert len(read(whole)) == 5 and read(b"") == []
    for data, message in [(whole[:500], "within its dictionary"), (whole[:6], "within its dictionary"), (whole[:-20], "within a record"),
                          (b"not an archive", "damaged")]:
        with pytest.raises(ValueError, match=message):
            read(data)


def test_damaged_records_raise_a_clear_error():
    for one, message in [(response(digest=b"0" * 20), "doesn't match its digest"), (RECORDS[1][:-5], "bytes long"), (RECORDS[1] + b"x", "bytes long"),
                         (b"HTTP/1.1 200 OK\r\n\r\n", "begins with"), (b"WARC/1.0\r\nWARC-Type: response\r\n\r\n", "lacks content-length, warc-record-id")]:
        with pytest.raises(ValueError, match=message):
            warc.parse_record(one)
