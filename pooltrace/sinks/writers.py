"""Table writers.

Every writer raises on failure.  Row counts are gathered with
``DataFrame.observe`` during the write itself, so reporting costs no extra
pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from pooltrace.schemas import DATE_PARTITION


def _observed(df: DataFrame, name: str, extra=None) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("n_rows")]
    metrics += [c.alias(k) for k, c in (extra or {}).items()]
    return df.observe(obs, *metrics), obs


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str = DATE_PARTITION,
    overwrite: str = "dynamic",
    observed_metrics: dict | None = None,
) -> int | dict:
    """Write Snappy Parquet partitioned by ``partition_col``; return rows written.

    With ``dynamic`` overwrite only the partitions present in ``df`` are
    replaced, so a run for one day never erases other days, and an empty
    ``df`` changes nothing.  ``static`` replaces the whole table, except that
    an empty input is skipped and the table is left as it was.  With
    ``observed_metrics`` (name -> aggregate column) a dict of those metrics and
    ``n_rows`` is returned instead, gathered during the same write.
    """
    if overwrite == "static" and df.isEmpty():
        return {"n_rows": 0} if observed_metrics else 0
    observed, obs = _observed(df, "write_partitioned", observed_metrics)
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite)
        .option("compression", "snappy")
        .partitionBy(partition_col)
        .parquet(path)
    )
    if observed_metrics:
        return {k: v if isinstance(v, list) else int(v or 0) for k, v in obs.get.items()}
    return int(obs.get.get("n_rows", 0))


def write_once(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Write a table unless an earlier run completed it.

    A marker table beside it is written last, so that a broken write counts as none.
    """
    spark, marker = df.sparkSession, f"{path}-complete"
    try:
        spark.read.parquet(marker)
    except AnalysisException:
        df.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
        spark.range(1).write.mode("overwrite").parquet(marker)


def clear_partitions(
    spark: SparkSession, path: str, dates: set, schema: T.StructType, partition_col: str = DATE_PARTITION
) -> None:
    """Overwrite the partitions of some dates, as far as they exist, with no rows."""
    table = read_table(spark, path, schema, partition_col=partition_col)
    filled = {r[0] for r in table.select(partition_col).distinct().collect()}
    columns = T.StructType([f for f in schema.fields if f.name != partition_col])
    for date in dates & filled:
        name = "__HIVE_DEFAULT_PARTITION__" if date is None else date.isoformat()
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path}/{partition_col}={name}")


def replace_table(df: DataFrame, path: str, view: str | None = None) -> int:
    """Rebuild a table from scratch; nothing of earlier runs survives.

    When ``view`` is given the result is registered under that name for SQL.
    """
    observed, obs = _observed(df, "replace_table")
    observed.write.mode("overwrite").option("compression", "snappy").parquet(path)
    if view:
        df.sparkSession.read.parquet(path).createOrReplaceTempView(view)
    return int(obs.get.get("n_rows", 0))


def write_clustered(
    df: DataFrame, path: str, keys: Sequence[str], n_files: int | None = None
) -> int:
    """Write files sorted by ``keys`` whose key ranges do not overlap.

    Range partitioning gives each file a disjoint slice of the key space and
    the sort inside each file makes Parquet's per-file and per-row-group
    min/max statistics tight, so a lookup of one minute or one metric skips
    most files and row groups.  Bloom filters on the keys make point lookups
    on the second key cheap as well.
    """
    keys = list(keys)
    laid_out = (
        df.repartitionByRange(n_files, *keys) if n_files else df.repartitionByRange(*keys)
    ).sortWithinPartitions(*keys)
    observed, obs = _observed(laid_out, "write_clustered")
    writer = observed.write.mode("overwrite").option("compression", "snappy")
    for key in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
    writer.parquet(path)
    return int(obs.get.get("n_rows", 0))


def write_json_lines(
    df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "overwrite"
) -> None:
    """Write one ``value`` text column as gzip JSON lines under partition folders."""
    (
        df.write.mode(mode)
        .option("compression", "gzip")
        .partitionBy(*partition_cols)
        .text(path)
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_column: bool = True,
    partition_col: str = DATE_PARTITION,
) -> DataFrame:
    """Read every partition of a written table with its fixed schema.

    The partition column comes last; it is dropped when not wanted.  A missing
    or empty table reads as zero rows with the same columns.
    """
    ordered = T.StructType(
        [f for f in schema.fields if f.name != partition_col]
        + [f for f in schema.fields if f.name == partition_col]
    )
    try:
        df = spark.read.schema(ordered).parquet(path)
        df.schema  # resolves the path now, so a missing table is caught here
    except AnalysisException:
        df = spark.createDataFrame([], ordered)
    if not partition_column and partition_col in df.columns:
        df = df.drop(partition_col)
    return df
