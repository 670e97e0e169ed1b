"""Very long dump lines are read in a process with little memory."""

import subprocess
import sys
from pathlib import Path

SCRIPT = """
from pyspark.sql import SparkSession, functions as F
from pooltrace.operators import envelopes as env

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.driver.memory", "1400m").getOrCreate()
head = '{"timestamp":"2025-05-04T10:00:00+00:00","snapshot":{"pending":{"0xa":{"1":{"hash":"0x1"}}},"padding":"'
line = F.concat(F.lit(head), F.repeat(F.lit("x"), F.lit(150_000_000) + F.col("id").cast("int")), F.lit('"}}'))
lines = spark.range(1).select(F.lit("/n/dump.json").alias("file_path"), F.lit(1).alias("line_no"), line.alias("line"))
txs = env.shred_dumps(env.flatten_pool(env.parsed_envelopes(env.read_dump_lines(lines))))
assert [r.hash for r in txs.collect()] == ["0x1"]
"""


def test_padding_of_a_snapshot_takes_little_memory():
    root = Path(__file__).resolve().parents[1]
    done = subprocess.run([sys.executable, "-c", SCRIPT], cwd=root, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
