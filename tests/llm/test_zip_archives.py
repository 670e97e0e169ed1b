"""Captures survive the way into packages and back."""

import base64
import gzip
import hashlib
import zipfile

import pytest
from pyarrow import fs

from pooltrace.llm import zip_archives
from pooltrace.llm.zip_archives import ARCHIVE, INDEX, read_packages, stored_members, with_revisits, write_packages

CAPTURES = [  # made up for the test
    (5, "https://example.com/ä b\nc", b"<p>one</p>"),
    (3, "https://example.com/2", b"<p>one</p>"),
    (9, None, b"\r\n\r\nWARC/1.1\r\n\r\n"),
    (1, "https://example.com/3", None),
    (2, "https://example.com/4", b""),
    (7, "https://example.com/5", bytes(range(256)) * 40_000),
    (None, "https://example.com/6", b"<p>one</p>"),
]
SCHEMA = "id long, url string, payload binary"


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zip_archives, "PACKAGE_RECORDS", 2)
    captures = spark.createDataFrame(CAPTURES, SCHEMA).coalesce(1)
    packages = write_packages(with_revisits(captures), f"file://{tmp_path}")
    rows = {r.record_id and int(r.record_id): r for r in read_packages(packages).collect()}
    assert len(rows) == 7
    first = {3: None, 5: "3", 9: None, 1: None, 2: "1", 7: None, None: None}
    for i, url, payload in CAPTURES:
        payload, row = payload or b"", rows[i]
        assert (row.refers_to, row.record_type) == (first[i], "revisit" if first[i] else "response")
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload == (None if first[i] else payload)
        assert (row.url is None) == (url is None)
    for row in packages.collect():
        with zipfile.ZipFile(row.package.removeprefix("file://")) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read(ARCHIVE)).count(b"WARC-Record-ID") >= row.n_records


def test_small_payloads_are_never_revisits(spark):
    rows = with_revisits(spark.createDataFrame(CAPTURES, SCHEMA), min_bytes=1).collect()
    assert {r.id for r in rows if r.refers_to is not None} == {5}


def test_no_captures(spark, tmp_path):
    nothing = spark.createDataFrame([], SCHEMA)
    assert read_packages(write_packages(with_revisits(nothing), f"file://{tmp_path}")).count() == 0


def test_directory_with_64_bit_entries(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = tmp_path / "large.zip"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("skipped", b"x" * 99, zipfile.ZIP_DEFLATED)
        package.writestr("a/b", b"stored" * 9)
        package.writestr(INDEX, b"index")
        package.comment = b"a comment PK"
    with fs.LocalFileSystem().open_input_file(str(path)) as file:
        found = {name: path.read_bytes()[a : a + n] for name, (a, n) in stored_members(file).items()}
    assert found == {"a/b": b"stored" * 9, INDEX: b"index"}


def test_damage_is_an_error():
    row = type("Row", (), {"id": "1", "url": "u", "payload": b"abc", "digest": "00" * 20, "size": 3, "refers_to": None})
    with pytest.raises(ValueError, match="damaged"):
        zip_archives._parsed(zip_archives._record(row))
