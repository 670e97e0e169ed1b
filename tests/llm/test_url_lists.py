"""List entries in force at the time of a capture, against a plain search."""

import datetime as dt
import random

from pooltrace.llm.url_lists import covering_addresses, listed_captures
from pyspark.sql import functions as F

DAY = dt.date(2024, 1, 1)
ENTRIES = "list string, address string, dated date, listed boolean"


def test_addresses(spark):
    urls = {
        "https://u:p@A.b.Example.com:80/x/y/?q#f": {"a.b.example.com", "b.example.com", "example.com", "com"}
        | {"a.b.example.com/x/y"},
        "example.com.": {"example.com", "com"},
        "http://": None,
        "": None,
        None: None,
        "http://" + "a." * 200 + "com/": {"a." * n + "com" for n in range(201)},
    }
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    for row in rows.select("url", covering_addresses(F.col("url")).alias("found")).collect():
        assert (row.found and set(row.found)) == urls[row.url]


def test_captures_meet_entries_in_force(spark):
    rng = random.Random(1)
    hosts = ["a.com", "x.a.com", "b.org", "x.a.com/page"]
    entries = [
        (rng.choice(["ads", "spam"]), rng.choice(hosts), DAY + dt.timedelta(rng.randrange(60)), rng.random() < 0.6)
        for _ in range(80)
    ]
    captures = [
        (i, f"http://{rng.choice(hosts)}?{i % 9}", DAY + dt.timedelta(rng.randrange(70)), "own") for i in range(400)
    ]
    table = spark.createDataFrame(captures, "id long, url string, fetched_at date, matches string")
    found = listed_captures(table, spark.createDataFrame(entries, ENTRIES)).collect()
    assert len(found) == 400
    for row in found:
        address, expected = row.capture.url[7:].partition("?")[0], set()
        for name in ("ads", "spam"):
            for host in hosts:
                dates = [e[2] for e in entries if e[:2] == (name, host) and e[2] <= row.capture.fetched_at]
                covered = host == address or address.split("/")[0] == host or address.split("/")[0].endswith(f".{host}")
                if dates and covered and any(e[3] for e in entries if e[:3] == (name, host, max(dates))):
                    expected.add((name, host))
        assert {(m.list, m.address) for m in row.matches} == expected


def test_nulls_and_empty_tables(spark):
    captures = spark.createDataFrame(
        [(None, DAY), ("http://a.com", None), ("", DAY), ("http://a.com", DAY), ("http://a.com", DAY)],
        "url string, fetched_at date",
    )
    entries = spark.createDataFrame(
        [("ads", "a.com", DAY, True), (None, "a.com", DAY, True), ("ads", None, DAY, True), ("ads", "a.com", None, True)],
        ENTRIES,
    )
    assert sorted(len(r.matches) for r in listed_captures(captures, entries).collect()) == [0, 0, 0, 1, 1]
    assert {len(r.matches) for r in listed_captures(captures, entries.limit(0)).collect()} == {0}
    assert listed_captures(captures.limit(0), entries).count() == 0
