"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrace.session import work_path

MAX_ROWS_PER_BATCH = 256
MAX_BYTES_PER_BATCH = 16 << 20


def small_batches(spark: SparkSession) -> None:
    """Hand Python workers texts in small batches, so that long documents fit in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", MAX_ROWS_PER_BATCH)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", MAX_BYTES_PER_BATCH)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def balanced_sample(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column, max_rows_per_class: int
) -> DataFrame:
    """``text, label`` of at most ``max_rows_per_class`` labelled rows of each class.

    ``learn`` says, on ``doc_id``, which rows may be learnt from.  Rows are
    taken in the order of a hash of their id, so every run takes the same.
    """
    usable = labels.filter(learn & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    ids = None
    for value in (0, 1):
        part = (
            usable.filter(F.col(label) == value)
            .select("doc_id", F.col(label).alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_rows_per_class)
        )
        ids = part if ids is None else ids.unionByName(part)
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull())
    return texts.join(F.broadcast(ids), "doc_id").select("doc_id", "text", "label")
