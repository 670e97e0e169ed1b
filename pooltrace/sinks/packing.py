"""Pack the small files that streams append to a partitioned table, while others read it.

No file of the table is changed or removed.  Larger copies of its small files are
written beside the table, and a list of the files that they replace is written last,
as one file.  Readers that go through ``read_packed`` leave out what is on a complete
list, so they see every row once before, during and after a packing, and also when
one breaks off.  A plain reader of the table still sees all rows, in the small files.

Files on the lists (``replaced_files``) can be removed by the table's owner once no
older reader is left.  The table may grow at any time, but a partition that has been
packed must not be overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pooltrace.schemas import DATE_PARTITION

TARGET_BYTES = 128 * 1024 * 1024

_FILE = "_metadata.file_path"


def replaced_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, run``: files whose rows a complete packing has written anew."""
    columns = "file_path string, run string"
    try:
        return spark.read.schema(columns).parquet(f"{path}-packed/replaced")
    except AnalysisException:
        return spark.createDataFrame([], columns)


def read_packed(spark: SparkSession, path: str, schema: T.StructType, file_column: str | None = None) -> DataFrame:
    """Every row of the table once, from as few files as there are.

    ``file_column`` adds the file that a row comes from.  The names of replaced
    files go through Spark's driver, as its own list of a table's files does;
    files are left out when they are listed, not when their rows are read.
    """
    log = replaced_files(spark, path).collect()
    replaced, runs = [r.file_path for r in log], sorted({r.run for r in log})
    files = [F.col(_FILE).alias(file_column)] if file_column else []
    table = spark.read.schema(schema).parquet(path)
    if not log:
        return table.select(*schema.fieldNames(), *files)
    packed = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())]))
    parts = [table, packed.parquet(f"{path}-packed/files").filter(F.col("run").isin(runs))]
    now = [part.filter(~F.col(_FILE).isin(replaced)).select(*schema.fieldNames(), *files) for part in parts]
    return now[0].unionByName(now[1])


def _current_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, folder, bytes`` of the files that ``read_packed`` reads, without opening them."""
    log = replaced_files(spark, path)

    def listed(root: str) -> DataFrame:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
        folder = F.regexp_extract(_FILE, "([^/]*)/[^/]*$", 1)
        return files.load(root).select(F.col(_FILE).alias("file_path"), folder.alias("folder"), F.col("length").alias("bytes"))

    files = listed(path)
    if not log.isEmpty():
        run = F.regexp_extract("file_path", "/run=([^/]*)/[^/]*/[^/]*$", 1)
        packed = listed(f"{path}-packed/files").withColumn("run", run)
        files = files.unionByName(packed.join(log.select("run").distinct(), "run", "left_semi").drop("run"))
    return files.join(log, "file_path", "left_anti")


def _plan(files: DataFrame, target_bytes: int) -> DataFrame:
    """``file_path, part``: which small files go together, numbered from 0 over all partitions.

    Only partitions with two small files or more take part.  Each gets as many
    parts as its small files fill, but one at least.
    """
    folder = Window.partitionBy("folder")
    small = (
        files.filter(F.col("bytes") < target_bytes / 2)
        .withColumn("n_small", F.count(F.lit(1)).over(folder))
        .filter("n_small > 1")
        .withColumn("total", F.sum("bytes").over(folder))
    )
    n_parts = F.greatest(F.lit(1), F.floor(F.col("total") / target_bytes))
    middle = F.sum("bytes").over(folder.orderBy("file_path")) - F.col("bytes") / 2
    own = F.least(n_parts - 1, F.floor(middle * n_parts / F.col("total")))
    folders = small.groupBy("folder").agg(F.first(n_parts).alias("n_parts"))
    # One row for each partition of the table.
    before = F.sum("n_parts").over(Window.orderBy("folder")) - F.col("n_parts")
    first = folders.select("folder", before.alias("first"))
    return small.withColumn("own", own).join(first, "folder").select("file_path", (F.col("first") + F.col("own")).cast("int").alias("part"))


def pack_small_files(
    spark: SparkSession, path: str, schema: T.StructType, target_bytes: int = TARGET_BYTES, partition_col: str = DATE_PARTITION
) -> int:
    """Pack until each partition has at most one file below half of ``target_bytes``.

    Larger files are left as they are.  Returns the number of files replaced,
    0 if there was nothing to do.  One packing of a table may run at a time.
    """
    # An empty list at the start, so that there is always one to read.
    spark.createDataFrame([], "file_path string").write.mode("ignore").parquet(f"{path}-packed/replaced/run=none")
    n_replaced = 0
    while True:
        run = uuid.uuid4().hex
        # Written down first: the table may grow meanwhile.
        plan_path = f"{path}-packed/plans/run={run}"
        _plan(_current_files(spark, path), target_bytes).coalesce(1).write.parquet(plan_path)
        plan = spark.read.schema("file_path string, part int").parquet(plan_path)
        names = [r.file_path for r in plan.select("file_path").collect()]
        if not names:
            return n_replaced
        n_parts = plan.agg(F.max("part")).first()[0] + 1
        rows = read_packed(spark, path, schema, "file_path").filter(F.col("file_path").isin(names))
        together = rows.join(plan, "file_path").repartitionById(n_parts, F.col("part"))
        together.select(*schema.fieldNames()).write.partitionBy(partition_col).parquet(f"{path}-packed/files/run={run}")
        plan.select("file_path").coalesce(1).write.parquet(f"{path}-packed/replaced/run={run}")
        n_replaced += len(names)
