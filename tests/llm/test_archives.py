"""Conversion of small hand-written ARC files in both versions."""

import gzip
import hashlib

from geoevents.llm import archives


def record(version: str, url: str, capture: int, payload: bytes) -> bytes:
    block = f"HTTP/1.0 200 OK\r\nX-Capture-Number: {capture}\r\n\r\n".encode() + payload
    more = " 200 - - 0 x.arc" if version == "2" else ""
    return f"{url} 192.0.2.7 19990102030405 text/html{more} {len(block)}\n".encode() + block + b"\n"


def head(version: str) -> bytes:
    about = f"{version} 0 Test\n{' '.join(archives.ARC_FIELDS[version])}\n\n"
    return f"filedesc://x.arc 0.0.0.0 19990102030405 text/plain {len(about)}\n{about}\n".encode()


def test_both_versions_convert(spark, tmp_path):
    long, short = b"long payload\r\n\r\n" * 10, b"short"
    first, second = tmp_path / "one.arc", tmp_path / "two.arc.gz"
    first.write_bytes(head("1") + record("1", "http://a.example/x y", 7, long) + record("1", "http://a.example/", 3, short))
    second.write_bytes(gzip.compress(head("2")) + gzip.compress(record("2", "http://b.example/", 5, long))
                       + gzip.compress(record("2", "http://b.example/e", 9, short) + record("2", "http://b.example/0", 11, b"")))
    listing = spark.createDataFrame([(first.as_uri(),), (second.as_uri(),)], "path string")
    found = {row.capture: tuple(row)[1:] for row in archives.archived_captures(listing).collect()}
    digest = lambda payload: hashlib.sha256(payload).hexdigest()
    assert found == {
        3: ("http://a.example/", 5, digest(short), "response", None), 5: ("http://b.example/", len(long), digest(long), "response", None),
        7: ("http://a.example/x y", len(long), digest(long), "revisit", 5), 9: ("http://b.example/e", 5, digest(short), "response", None),
        11: ("http://b.example/0", 0, digest(b""), "response", None)}
    fields, _ = next(archives.warc_records(archives.convert_archives(listing).first().path))
    assert fields["warc-date"] == "1999-01-02T03:04:05Z" and fields["warc-record-id"].startswith("<urn:uuid:")
    assert archives.archived_captures(listing.limit(0)).count() == 0
