"""Web captures in ZIP packages: writing them, and reading records in place.

A package holds ``archive/data.warc.gz``, in which every WARC record is a gzip
member of its own, and ``indexes/index.cdxj`` with the place of each record.
Both are stored in the ZIP file without further compression.  A reader parses
the package's directory (ZIP64 included), finds where these members lie, and
fetches single records by their range of bytes.  Nothing is unpacked.

Files are opened with pyarrow's file systems, so packages may lie on shared
disks, HDFS or object stores.  Every attempt of a task writes files of its own
names, and only those in the list that ``write_packages`` returns belong to
the result.  A lost executor therefore leaves at most some unlisted files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pooltrace.llm.common import small_batches, stored

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 64 << 20
PACKAGE_RECORDS = 50_000
READ_BYTES = 4 << 20
COMPRESSION = 5
UNDATED = "1970-01-01T00:00:00Z"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")

RECORDS = (
    "record_id string, record_type string, url string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)
PLACES = "package string, start long, length long"


# --- writing ------------------------------------------------------------------


def with_revisits(captures: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``digest, size, refers_to`` to ``captures(id, url, payload)``.

    Of captures with equal payloads of at least ``min_bytes`` bytes, all but
    that with the smallest ``id`` refer to it.  A null payload counts as
    empty.  Captures without an id refer to none and none refers to them.
    """
    payload = F.coalesce("payload", F.lit(b""))
    digested = captures.select(
        "id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.length(payload).alias("size")
    )
    small = digested.filter((F.col("size") >= min_bytes) & F.col("id").isNotNull()).select("id", "digest")
    firsts = small.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    repeated = stored(firsts.filter("first != last").drop("last"), "repeated-payloads")
    revisits = (
        small.join(repeated, "digest").filter("id != first").select("id", "digest", F.col("first").alias("refers_to")).distinct()
    )
    return digested.join(revisits, ["id", "digest"], "left")


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]
    return "\r\n".join(lines).encode("utf-8", "replace")


def _record(row) -> bytes:
    digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
    revisit = row.refers_to is not None
    http = {"Content-Type": "text/html; charset=utf-8", "Content-Length": row.size}
    block = _headers("HTTP/1.1 200 OK", http) + (b"" if revisit else row.payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:capture:{row.id or ''}>",
        "WARC-Date": UNDATED,
        "WARC-Target-URI": row.url and UNSAFE.sub(lambda m: quote(m[0]), row.url),
        "WARC-Refers-To": f"<urn:capture:{row.refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(_headers("WARC/1.1", fields) + block + b"\r\n\r\n", COMPRESSION, mtime=0)


class _Package:
    """One package being written."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = store.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.archive = self.zip.open(ARCHIVE, "w", force_zip64=True)
        self.size, self.index = 0, []

    def add(self, row) -> None:
        record = _record(row)
        place = {"url": row.url, "offset": self.size, "length": len(record), "filename": ARCHIVE}
        self.index.append(json.dumps(place))
        self.archive.write(record)
        self.size += len(record)

    @property
    def full(self) -> bool:
        return self.size >= PACKAGE_BYTES or len(self.index) >= PACKAGE_RECORDS

    def close(self) -> tuple[str, int]:
        self.archive.close()
        self.zip.writestr(INDEX, "".join(f"{line}\n" for line in self.index))
        self.zip.close()
        self.file.close()
        return self.path, len(self.index)


def write_packages(captures: DataFrame, folder: str) -> DataFrame:
    """Write ``captures(id, url, payload, digest, size, refers_to)`` as packages.

    Returns ``package, n_records``, the list of what belongs to this run.
    Captures that refer to another are written without their payload.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        package = None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                package = package or _Package(folder)
                package.add(row)
                if package.full:
                    done.append(package.close())
                    package = None
            yield pd.DataFrame(done, columns=["package", "n_records"])
        if package:
            yield pd.DataFrame([package.close()], columns=["package", "n_records"])

    small_batches(captures.sparkSession)
    rows = captures.select(
        F.col("id").cast("string"), "url", "payload", "digest", "size", F.col("refers_to").cast("string")
    )
    return stored(rows.mapInPandas(write, "package string, n_records long"), "packages")


# --- reading ------------------------------------------------------------------


def _at(file: NativeFile, start: int, length: int) -> bytes:
    file.seek(start)
    data = file.read(length)
    if len(data) != length:
        raise ValueError("the package ends too early")
    return data


def _directory(file: NativeFile) -> tuple[int, int]:
    """Start and length of the central directory of a ZIP file."""
    size = file.size()
    tail_start = max(0, size - 65_557)  # the end record and the longest comment
    tail = _at(file, tail_start, size - tail_start)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack("<II", tail[end + 12 : end + 20])
    if 0xFFFFFFFF in (length, start) or tail[end + 10 : end + 12] == b"\xff\xff":
        signature, _, place = struct.unpack("<4sIQ", _at(file, tail_start + end - 20, 16))
        if signature != b"PK\6\7":
            raise ValueError("the ZIP64 locator is missing")
        length, start = struct.unpack("<QQ", _at(file, place + 40, 16))
    return start, length


def stored_members(file: NativeFile) -> dict[str, tuple[int, int]]:
    """Start and length of the data of every uncompressed member of a ZIP file."""
    members, data, at = {}, _at(file, *_directory(file)), 0
    while data[at : at + 4] == b"PK\1\2":
        method, packed, size = struct.unpack("<10xH8xII", data[at : at + 28])
        name, extra, comment = struct.unpack("<HHH", data[at + 28 : at + 34])
        start = struct.unpack("<I", data[at + 42 : at + 46])[0]
        fields, field = data[at + 46 + name : at + 46 + name + extra], 0
        while field + 4 <= len(fields):
            kind, length = struct.unpack("<HH", fields[field : field + 4])
            if kind == 1:  # 64-bit values of those that don't fit above, in this order
                large = iter(struct.unpack(f"<{length // 8}Q", fields[field + 4 : field + 4 + length // 8 * 8]))
                size, packed, start = (next(large) if x == 0xFFFFFFFF else x for x in (size, packed, start))
            field += 4 + length
        if method == zipfile.ZIP_STORED:
            local = struct.unpack("<HH", _at(file, start + 26, 4))  # its name and extra fields
            members[data[at + 46 : at + 46 + name].decode()] = (start + 30 + sum(local), packed)
        at += 46 + name + extra + comment
    return members


def _opened(package: str) -> NativeFile:
    store, path = fs.FileSystem.from_uri(package)
    return store.open_input_file(path)


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for package in batch["package"]:
            with _opened(package) as file:
                members = stored_members(file)
                lines = _at(file, *members[INDEX]).splitlines()
            found = []
            for place in map(json.loads, lines):
                found.append((package, members[place["filename"]][0] + place["offset"], place["length"]))
            yield pd.DataFrame(found, columns=["package", "start", "length"])


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def _id(value: str | None) -> str | None:
    return value.removeprefix("<urn:capture:").removesuffix(">") or None if value else None


def _parsed(data: bytes) -> tuple:
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    digest, size = warc["warc-payload-digest"].removeprefix("sha1:"), int(_fields(http)["content-length"])
    if warc["warc-type"] == "revisit":
        payload = None
    elif len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of record {warc['warc-record-id']} is damaged")
    ids = _id(warc["warc-record-id"]), _id(warc.get("warc-refers-to"))
    return ids[0], warc["warc-type"], warc.get("warc-target-uri"), ids[1], size, digest, payload


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    opened, file = None, None
    for batch in batches:
        found = []
        for package, start, length in batch.itertuples(index=False):
            if package != opened:
                if file:
                    file.close()
                opened, file = package, _opened(package)
            found.append(_parsed(_at(file, start, length)))
        yield pd.DataFrame(found, columns=[part.split()[0] for part in RECORDS.split(", ")])
    if file:
        file.close()


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages named in column ``package``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base 32) describe the
    whole payload, also for a ``revisit``, whose ``payload`` is null and lies
    in the record it ``refers_to``.  A damaged payload is an error.  Records
    are dealt out by their place, so one large package keeps many tasks busy.
    """
    small_batches(packages.sparkSession)
    places = stored(packages.select("package").mapInPandas(_places, PLACES), "record-places")
    # Places are small, so Spark is told how many tasks their records are worth.
    size = places.agg(F.sum("length")).first()[0] or 0
    spread = places.repartitionByRange(size // READ_BYTES + 1, "package", "start").sortWithinPartitions("package", "start")
    return spread.mapInPandas(_records, RECORDS)
