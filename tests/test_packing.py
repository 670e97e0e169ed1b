"""Packing of small files: every row once at any time, and few files in the end."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pooltrace.sinks import packing

SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("snapshot_date", T.DateType())]
)


def _append(spark, path, first, n, days=3):
    """Rows of several dates and of none; each id is there twice."""
    day = F.when(F.col("id") % days > 0, F.date_add(F.lit(dt.date(2025, 5, 1)), (F.col("id") % days).cast("int")))
    ids = spark.range(first, first + n, numPartitions=2)
    rows = ids.unionByName(ids).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), day.alias("snapshot_date"))
    rows.write.mode("append").partitionBy("snapshot_date").parquet(path)


def _ids(df):
    return Counter(r.id for r in df.select("id").collect())


def _sizes(spark, path):
    """Sizes of the files that readers see, by partition."""
    rows = packing._current_files(spark, path).groupBy("folder").agg(F.collect_list("bytes").alias("sizes")).collect()
    return {r.folder: r.sizes for r in rows}


def test_small_files_are_packed_by_size(spark, tmp_path):
    path, target = str(tmp_path / "table"), 20_000
    for i in range(6):
        _append(spark, path, 200 * i, 200)
    _append(spark, path, 2000, 3000)
    before = _ids(spark.read.parquet(path))
    assert packing.pack_small_files(spark, path, SCHEMA, target) > 0
    sizes = _sizes(spark, path)
    assert len(sizes) == 3 and all(sum(s < target / 2 for s in of_day) <= 1 for of_day in sizes.values())
    assert _ids(packing.read_packed(spark, path, SCHEMA)) == before == _ids(spark.read.parquet(path))
    assert packing.pack_small_files(spark, path, SCHEMA, target) == 0

    _append(spark, path, 9000, 30)
    grown = _ids(spark.read.parquet(path))
    assert _ids(packing.read_packed(spark, path, SCHEMA)) == grown
    packing.pack_small_files(spark, path, SCHEMA)
    assert all(len(of_day) == 1 for of_day in _sizes(spark, path).values())
    files = packing.read_packed(spark, path, SCHEMA, "file").groupBy("snapshot_date").agg(F.count_distinct("file").alias("n"))
    assert [r.n for r in files.collect()] == [1, 1, 1]
    assert _ids(packing.read_packed(spark, path, SCHEMA)) == grown


def test_a_broken_packing_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    for i in range(3):
        _append(spark, path, 100 * i, 100)
    before = _ids(spark.read.parquet(path))
    frame = type(spark.range(1))
    coalesce = frame.coalesce

    def fail_at_the_list(self, n):
        if self.columns == ["file_path"]:
            raise RuntimeError("lost")
        return coalesce(self, n)

    with monkeypatch.context() as patch:
        patch.setattr(frame, "coalesce", fail_at_the_list)
        with pytest.raises(RuntimeError, match="lost"):
            packing.pack_small_files(spark, path, SCHEMA)
    assert (tmp_path / "table-packed" / "files").exists()
    assert _ids(packing.read_packed(spark, path, SCHEMA)) == before
    packing.pack_small_files(spark, path, SCHEMA)
    assert _ids(packing.read_packed(spark, path, SCHEMA)) == before
    assert all(len(of_day) == 1 for of_day in _sizes(spark, path).values())
