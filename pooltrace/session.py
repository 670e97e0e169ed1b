"""Session settings and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Dump envelopes written by hand can repeat a member; the last value wins.
_SESSION_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the parsers rely on; safe to call repeatedly."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage, so it is read from the session.
    Only when nothing is configured (a local test session) is a private
    folder created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="pooltrace-")
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/pooltrace/{name}-{uuid.uuid4().hex[:12]}"
