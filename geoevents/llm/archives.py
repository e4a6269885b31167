"""Conversion of legacy ARC archives to WARC.

An ARC file begins with a version block that names the fields of its record
headers: five in version 1, ten in version 2.  Each record is one header line,
whose last field is the length of what follows, and that many bytes.  WARC needs
more than ARC has: the converter derives record ids from what a record holds,
dates from the ARC ones, digests from the payloads, and types by looking for equal
payloads.  Of captures with equal payloads, the first is a response and the others
are revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from geoevents.llm.storage import as_uri, input_file, output_file, written
from geoevents.session import run_folder

LEAST_REVISITED_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}


def arc_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of every record after the version block, compressed or not."""
    with input_file(path) as file:
        packed = file.read(2) == b"\x1f\x8b"
        file.seek(0)
        stream = gzip.GzipFile(fileobj=file) if packed else io.BufferedReader(file)
        first = stream.readline()
        version = stream.read(int(first.rsplit(b" ", 1)[-1])).decode("latin-1").split("\n")
        fields = ARC_FIELDS.get(version[0][:1]) or version[1].split(" ")
        while line := stream.readline():
            if line := line.rstrip(b"\r\n"):
                header = dict(zip(fields, line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)))
                block = stream.read(int(header["Archive-length"]))
                if len(block) != int(header["Archive-length"]):
                    raise ValueError(f"{path} ends within a record of {header['URL']}")
                yield header, block


def http_parts(block: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """The head of an HTTP response, its fields by lower-case name, and the payload; no head if there is none."""
    if not block.startswith(b"HTTP/"):
        return b"", {}, block
    head, gap, payload = block.partition(b"\r\n\r\n")
    lines = [line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:]]
    return head + gap, {name.strip().lower(): value.strip() for name, _, value in lines}, payload


def record_id(header: dict[str, str], capture: int) -> str:
    """The same id whenever the same capture is converted."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{header['Archive-date']} {capture} {header['URL']}')}"


def iso_date(date: str) -> str:
    date = date.ljust(14, "0")
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def index(capture_field: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = []
                for place, (header, block) in enumerate(arc_records(path)):
                    _, fields, payload = http_parts(block)
                    capture = int(fields.get(capture_field.lower(), place))
                    rows.append((path, place, capture, record_id(header, capture), hashlib.sha256(payload).hexdigest(), len(payload)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["path", "place", "capture", "id", "digest", "bytes"])
    return run


def write_warc(folder: str, capture_field: str) -> Callable:
    """ARC files, each with the places of its revisits and the ids they refer to, to WARC files."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, revisits in zip(batch["path"].to_pylist(), batch["revisits"].to_pylist()):
                refers = {x["place"]: x["refers_to"] for x in revisits or []}
                path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                with output_file(path) as file:
                    for place, (header, block) in enumerate(arc_records(source)):
                        head, fields, payload = http_parts(block)
                        capture = int(fields.get(capture_field.lower(), place))
                        digest = base64.b32encode(hashlib.sha256(payload).digest()).decode().rstrip("=")
                        lines = {
                            "WARC-Type": "revisit" if place in refers else "response" if head else "resource",
                            "WARC-Record-ID": f"<{record_id(header, capture)}>", "WARC-Date": iso_date(header["Archive-date"]),
                            "WARC-Target-URI": header["URL"], "WARC-IP-Address": header["IP-address"],
                            "WARC-Payload-Digest": f"sha256:{digest}",
                            "Content-Type": "application/http; msgtype=response" if head else header["Content-type"],
                        }
                        if place in refers:
                            lines |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{refers[place]}>", "WARC-Payload-Length": str(len(payload))}
                            block = head
                        lines["Content-Length"] = str(len(block))
                        text = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines.items()) + "\r\n"
                        file.write(gzip.compress(text.encode() + block + b"\r\n\r\n", 1, mtime=0))
                yield pa.RecordBatch.from_pydict({"path": [path]})
    return run


def convert_archives(archives: DataFrame, capture_field: str = "X-Capture-Number") -> DataFrame:
    """Converts the ARC files listed under path; returns the WARC files' paths.

    capture_field names an HTTP header that numbers the captures; without it,
    their places in the file do.  Payloads of under 100 bytes are never revisits.
    """
    folder = as_uri(run_folder(archives.sparkSession, "warc"))
    records = written(archives.select("path").mapInArrow(
        index(capture_field), "path string, place long, capture long, id string, digest string, bytes long"), "archive-index")
    long_ones = records.where(F.col("bytes") >= LEAST_REVISITED_BYTES)
    firsts = long_ones.groupBy("digest").agg(F.min(F.struct("capture", "id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = (long_ones.join(firsts.drop("n"), "digest").where("capture != first.capture")
                .groupBy("path").agg(F.collect_list(F.struct("place", F.col("first.id").alias("refers_to"))).alias("revisits")))
    jobs = archives.select("path").join(revisits, "path", "left").repartition(archives.sparkSession.sparkContext.defaultParallelism * 2, "path")
    return written(jobs.mapInArrow(write_warc(folder, capture_field), "path string"), "warc-list")


def warc_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields (by lower-case name) and the block of every record of a compressed WARC file."""
    with input_file(path) as file, gzip.GzipFile(fileobj=file) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            yield fields, stream.read(int(fields["content-length"]))


def read_archives(files: DataFrame, capture_field: str = "X-Capture-Number") -> DataFrame:
    """The records of WARC files, their payload digests checked and in hexadecimal; payload_bytes of revisits is the full payload's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = []
                for fields, block in warc_records(path):
                    _, http, payload = http_parts(block)
                    code = fields["warc-payload-digest"].removeprefix("sha256:")
                    digest = base64.b32decode(code + "=" * (-len(code) % 8)).hex()
                    revisit = fields["warc-type"] == "revisit"
                    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload of {fields['warc-target-uri']} in {path}")
                    rows.append((fields["warc-record-id"], int(http.get(capture_field.lower(), -1)), fields["warc-type"], fields["warc-target-uri"],
                                 int(fields["warc-payload-length"]) if revisit else len(payload), digest, fields.get("warc-refers-to")))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), (
                        pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()))],
                        ["record_id", "capture", "record_type", "uri", "payload_bytes", "payload_digest", "refers_to"])

    return files.repartition(files.sparkSession.sparkContext.defaultParallelism * 2, "path").mapInArrow(
        run, "record_id string, capture long, record_type string, uri string, payload_bytes long, payload_digest string, refers_to string")


def archived_captures(archives: DataFrame, capture_field: str = "X-Capture-Number") -> DataFrame:
    """Converts ARC files and reads the WARC files back: each capture with its digest, type and the capture it revisits."""
    records = written(read_archives(convert_archives(archives, capture_field), capture_field), "warc-records")
    first = records.where("record_type != 'revisit'").select(F.col("record_id").alias("refers_to"), F.col("capture").alias("first_capture"))
    revisited = records.where("record_type = 'revisit'").select("refers_to").distinct()
    return records.join(first.join(revisited, "refers_to").dropDuplicates(["refers_to"]), "refers_to", "left").select(
        "capture", "uri", "payload_bytes", "payload_digest", "record_type", F.col("first_capture").alias("refers_to"))
