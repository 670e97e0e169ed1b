"""Column functions on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pooltrace import functions as fx
from pooltrace.session import prepare


def _one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_decode_hex_long(spark):
    values = ["0x0", "0x5208", "0x0004", "0x7fffffffffffffff", None, "0x", "0X1", "12", "0xzz",
              " 0x1", "0x1_0", "0x8000000000000000", "0x10000000000000000", "0xABCdef", "0x1\n"]
    want = [0, 21000, 4, 9223372036854775807, None, None, None, None, None,
            None, None, None, None, 0xABCDEF, None]
    assert _one_col(spark, values, fx.decode_hex_long) == want


def test_decode_hex_long_keeps_leading_zero_padding(spark):
    assert _one_col(spark, ["0x" + "0" * 30 + "ff"], fx.decode_hex_long) == [255]


def test_decode_hex_int(spark):
    values = ["0x4", "0x04", "0x2", None, "0x", "0x7fffffff", "0x80000000"]
    assert _one_col(spark, values, fx.decode_hex_int) == [4, 4, 2, None, None, 2147483647, None]


def test_coerce_count(spark):
    prepare(spark)
    texts = ['{"c":12}', '{"c":"12"}', '{"c":3.9}', '{"c":true}', '{"c":"3.9"}', '{"c":"0x10"}',
             '{"c":null}', "{}", '{"c":-3.9}', '{"c":[1]}']
    got = _one_col(spark, texts, lambda c: fx.coerce_count(fx.variant_field(F.parse_json(c), "$.c")))
    assert got == [12, 12, 3, 1, 0, 0, 0, 0, -3, 0]


def test_strict_json_object(spark):
    prepare(spark)
    texts = ['{"a":1}', '{"a":1} junk', "{'a':1}", "[1]", '{"a":', '{"a":1}{"b":2}',
             '{"a":1}, {"b":2}', '{"a":1,"a":2}', '"s"', "", '{"a":1}, null']
    got = _one_col(spark, texts, lambda c: F.to_json(fx.strict_json_object(c)))
    assert got == ['{"a":1}', None, None, None, None, None, None, '{"a":2}', None, None, None]


def test_date_from_file_name(spark):
    paths = ["/d/2025-05-04.log", "/d/2025-05-04.log.gz", "/d/2025-05-04.log.1.gz",
             "/d/manual-capture-2025-05-04.log", "/d/2025-02-30.log", "/d/dump-2025-05-04.log",
             "/d/2025-5-4.log", "2025-05-04"]
    want = ["2025-05-04", "2025-05-04", "2025-05-04", "unknown_date", "unknown_date",
            "unknown_date", "2025-5-4", "2025-05-04"]
    assert _one_col(spark, paths, fx.date_from_file_name) == want


def test_year_from_path(spark):
    paths = ["/logs/2024-12-31/geth-2025-01-01.log", "/logs/geth.log", "/x/geth-2023-07-09.log.gz"]
    assert _one_col(spark, paths, fx.year_from_path) == ["2024", "2025", "2023"]


def test_strip_white_space_matches_python(spark):
    # Made-up lines with assorted Unicode spacing around and inside them.
    values = ["  a b  ", "\t　x ", " \u0085y\x1c", "", "   ", "z"]
    assert _one_col(spark, values, fx.strip_white_space) == [v.strip() for v in values]
    assert _one_col(spark, values, fx.strip_long_text) == [v.strip() for v in values]


def test_base_name_keeps_text(spark):
    paths = ["/a/b/geth.log.1.gz", "/a/b/memstats%2B.log", "noslash", "/a/b/with space+x"]
    assert _one_col(spark, paths, fx.base_name) == ["geth.log.1.gz", "memstats%2B.log", "noslash", "with space+x"]


def test_utc_date_and_instants(spark):
    got = _one_col(spark, ["2025-05-04T01:00:00+02:00", "2025-05-04T23:30:00-01:00", "bad", None],
                   lambda c: fx.utc_date(fx.iso_instant(c)))
    assert got == [dt.date(2025, 5, 3), dt.date(2025, 5, 5), None, None]


def test_minute_label_instant_drops_impossible_dates(spark):
    got = _one_col(spark, ["2025-05-04 10:00", "2025-02-29 10:00", "2024-02-29 23:59"],
                   fx.minute_label_instant)
    assert got[0] == dt.datetime(2025, 5, 4, 10, 0)
    assert got[1] is None
    assert got[2] == dt.datetime(2024, 2, 29, 23, 59)
