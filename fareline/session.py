"""Session settings the jobs rely on, and where jobs keep the data they write."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job needs: wall-clock times are read and shown in UTC, and AQE
# re-plans joins and shuffle partition counts from runtime sizes.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "fareline", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the job settings; for local runs and tests."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings a job needs to a session it was handed."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage-cutting tables.

    A cluster names it in ``spark.checkpoint.dir``; only a local session without
    one (a test or a laptop run) gets a fresh local folder. A cluster session
    without it is refused: executors on other machines cannot share a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster "
                             "(for example on HDFS or object storage)")
        configured = tempfile.mkdtemp(prefix="fareline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, where lineage-cutting copies are written."""
    return ensure_checkpoint_dir(spark)


def warehouse_root(spark: SparkSession) -> str:
    """Root of the tables jobs write: ``spark.fareline.warehouse`` or Spark's warehouse dir."""
    root = spark.conf.get("spark.fareline.warehouse", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def dataset_tag(tables_dir: str) -> str:
    """Short stable tag naming the input data set, so warehouses of different inputs never mix."""
    return hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:10]
