"""Streams over small landed tables, with restarts, against results known by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pooltrace.operators.transactions import type_transactions
from pooltrace.plans.mempool import build_mempool_tables, read_mempool_table
from pooltrace.schemas import LINES, SHREDDED_SUMMARY, SHREDDED_TX
from pooltrace.session import prepare
from pooltrace.streaming import mempool

NOW = {"availableNow": True}


def _found(spark, tmp_path):
    return sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect()))


def _shredded(spark, rows):
    """``(time text, type, authorizations)`` as shredded transactions."""
    columns = "_snapshot_timestamp string, type string, n int, hash string"
    df = spark.createDataFrame([(*r, f"0x{i}") for i, r in enumerate(rows)], columns)
    tuple_type = SHREDDED_TX["authorizationList"].dataType.elementType
    fields = {f.name: F.lit("0x1").alias(f.name) for f in tuple_type.fields}
    df = df.withColumn("authorizationList", F.array_repeat(F.struct(*fields.values()), F.col("n")))
    return df.select(
        *[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SHREDDED_TX]
    )


def _memory_lines(spark, first_line, days):
    body = '{"Alloc":1,"Sys":2,"NumGC":3}'
    rows = [("/n/memstats.log", first_line + i, f"2025-{d:%m-%d}T00:00:00+00:00 {body}") for i, d in enumerate(days)]
    return spark.createDataFrame(rows, LINES)


def test_a_rerun_day_keeps_no_old_authorizations(spark, tmp_path):
    prepare(spark)
    summaries = spark.createDataFrame([], SHREDDED_SUMMARY)
    days = ["2025-05-04T10:00:00+00:00", "2025-05-05T10:00:00+00:00"]
    build_mempool_tables(_shredded(spark, [(d, "0x4", 2) for d in days]), summaries, str(tmp_path))
    again = _shredded(spark, [(days[0], "0x4", 0)])
    assert type_transactions(again).first().authorization_count == 0
    build_mempool_tables(again, summaries, str(tmp_path))
    left = read_mempool_table(spark, str(tmp_path), "authorizations")
    assert [tuple(r) for r in left.groupBy(F.col("snapshot_date").cast("string")).count().collect()] == [("2025-05-05", 2)]
    assert read_mempool_table(spark, str(tmp_path), "transactions").count() == 2


def test_lines_of_one_file_are_parsed_by_several_tasks(spark, tmp_path):
    prepare(spark)
    lines = spark.range(40).selectExpr("'/n/mempool_2025-05-04.json' file_path", "id line_no", """'{"timestamp":"2025-05-04T10:00:00+00:00","snapshot":{}}' line""")
    mempool.process_batch(lines.coalesce(1), 0, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/snapshots").count() == 40
    assert len(list(tmp_path.glob("_shredded/kind=summaries/*.parquet"))) > 1
