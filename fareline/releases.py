"""Tables that are changed together, checked, and only then shown to readers.

Every table consists of parts, such as months, and each part of the files of one write. A release
lists which write each part comes from. New files lie beside the old ones until a new release
names them, so readers see all tables before a change or all after it, a failed check or a run
that breaks off leaves the last release as it was, and unchanged parts keep their files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.operators.materialize import open_files
from fareline.tables import path_exists, remove_own_folder

PART = "part"


class Release:
    """The tables under ``root`` as last published, and the changes made to them since.

    Readers take a new ``Release`` and read its tables. A writer stores parts, may read them back
    through the same object, and ends with ``publish`` or ``discard``. There may be one writer
    at a time. A release is one small JSON text: each table's schema, and the write of each part.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.number, self.tables = 0, {}
        if path_exists(spark, f"{self.root}/releases"):
            last = (spark.read.schema("value string, release int").text(f"{self.root}/releases")
                    .agg(F.max("release"), F.max_by("value", "release")).first())
            if last[0] is not None:
                self.number, self.tables = last[0], json.loads(last[1])
        self.draft = f"writes/{uuid.uuid4().hex}"

    def table(self, name: str, parts: Sequence[str] | None = None) -> DataFrame:
        """A table, or some of its parts."""
        stored = self.tables[name]
        schema = StructType.fromJson(stored["schema"])
        folders = [f"{self.root}/{write}/{name}/{PART}={part}" for part, write in sorted(stored["parts"].items())
                   if parts is None or part in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def store(self, name: str, rows: DataFrame, part: Column, replacing: Sequence[str] | None = None,
              gathered: bool = False) -> None:
        """Puts ``rows``, split by ``part``, in place of the parts ``replacing``, by default of all.
        ``gathered`` rows come from a table with the same parts and are written without a shuffle.

        A table is stored once per release."""
        folder = f"{self.root}/{self.draft}/{name}"
        split = rows.withColumn(PART, part)
        with open_files(self.spark) if gathered else nullcontext():
            (split if gathered else split.hint("rebalance", PART)).write.partitionBy(PART).parquet(folder)
        written = self.spark.read.schema(f"{PART} string").parquet(folder).select(PART).distinct().collect()
        kept = {} if replacing is None else {p: w for p, w in self.tables[name]["parts"].items() if p not in replacing}
        self.tables[name] = {"schema": rows.schema.jsonValue(), "parts": kept | {r[0]: self.draft for r in written}}

    def publish(self) -> None:
        """Makes the stored parts what readers get from now on."""
        self.number += 1
        (self.spark.createDataFrame([(json.dumps(self.tables),)], "value string").coalesce(1)
         .write.text(f"{self.root}/releases/release={self.number}"))

    def discard(self) -> None:
        """Deletes what was stored since the last release."""
        remove_own_folder(self.spark, f"{self.root}/{self.draft}")
