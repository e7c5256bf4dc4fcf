"""Reading input tables by name and keeping the tables a job writes.

Inputs are Parquet tables in one folder (``<folder>/<name>.parquet``). Outputs live
in a :class:`Workspace`: a folder per job and data set under the warehouse root,
each table an external Parquet table registered in the session catalog.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fareline.session import checkpoint_root, dataset_tag, warehouse_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a folder, read as written (schema from the Parquet footer)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class Workspace:
    """Named tables of one job over one input data set.

    ``root`` defaults to ``<warehouse>/fareline/<job>_<tag>`` where the tag names the
    input folder, so re-running a job over the same inputs replaces (or appends to)
    the same tables while jobs over other inputs never see them. A workspace given
    its own ``root`` is tagged by that folder instead.
    """

    def __init__(self, spark: SparkSession, job: str, tables_dir: str | None = None,
                 root: str | None = None):
        self.spark = spark
        tag = dataset_tag(tables_dir or root or "default")
        self.database = f"{job}_{tag}"
        self.root = (root or f"{warehouse_root(spark)}/fareline/{self.database}").rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def location(self, table: str, new: bool = False) -> str:
        """Folder of the table's latest complete version, or with ``new`` the one to write next.

        A rebuild goes to the other of two folders, which Spark marks as complete at its end.
        Until then, and if the rebuild fails, the version before it stays the table.
        """
        folders = [f"{self.path(table)}/{version}" for version in ("a", "b")]
        latest = max(folders, key=lambda folder: modified(self.spark, f"{folder}/_SUCCESS"))
        complete = modified(self.spark, f"{latest}/_SUCCESS") > 0
        return next(f for f in folders if f != latest) if new and complete else latest

    def exists(self, table: str) -> bool:
        """Whether the table is stored. The catalog may forget tables when a process ends, so
        a folder with data counts, and is named in the catalog again."""
        if self.spark.catalog.tableExists(f"{self.database}.{table}"):
            return True
        if not path_exists(self.spark, f"{self.location(table)}/_SUCCESS"):
            return False
        self.register(table)
        return True

    def table(self, table: str) -> DataFrame:
        if not self.exists(table):
            self.register(table)
        return self.spark.table(self.name(table))

    def register(self, table: str) -> None:
        """Name the latest version of ``table`` in the catalog (files stay in place)."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.spark.catalog.createTable(
            f"{self.database}.{table}", path=self.location(table), source="parquet")
        if any(c.isPartition for c in self.spark.catalog.listColumns(f"{self.database}.{table}")):
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)}")

    def refresh(self, table: str) -> None:
        self.spark.catalog.refreshTable(f"{self.database}.{table}")


@contextmanager
def staged_copy(df: DataFrame, purpose: str = "staged") -> Iterator[DataFrame]:
    """``df`` written once to a fresh folder in the shared checkpoint folder and read back.

    Used before a job overwrites data its own plan reads, and to keep iterative
    plans flat: the copy has no lineage, is computed exactly once, and survives the
    loss of any executor. The folder is created by this call and removed when the
    block ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        remove_own_folder(spark, path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a scratch folder this process created (never a caller's or data path)."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hp, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hp))


def modified(spark: SparkSession, path: str) -> int:
    """When a file was last written, in epoch milliseconds; 0 if there is none."""
    hp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(hp).getModificationTime() if files.exists(hp) else 0


def inputs_stamp(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> str:
    """Names, sizes and times of the files of some input tables: it changes when they do."""
    rows = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
            .load([table_path(tables_dir, name) for name in names])
            .select("path", "length", "modificationTime").orderBy("path").collect())
    return hashlib.sha256(repr([tuple(r) for r in rows]).encode()).hexdigest()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run's files."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
