"""Landing-folder ingest: monthly trip files appended to the raw table as they arrive.

Each service's folder is read as a file stream under the service's declared schema;
new files are renamed to the raw-table columns, tagged, and appended by a Parquet
sink. The checkpoint records which files were processed and the sink's commit log
which output files belong to the table, so across stops and restarts every landed
file's rows are appended exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareline.plans.incremental import RAW_COLUMNS, raw_rows
from fareline.sources.files import SERVICE_SCHEMAS
from fareline.streaming.rides import EVERY, trigger_of


def landing_stream(spark: SparkSession, folder: str, service: str, files_per_batch: int = 1) -> DataFrame:
    """New files of one service's landing folder (one sub-folder per landed file set)."""
    return (spark.readStream.schema(SERVICE_SCHEMAS[service])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{folder.rstrip('/')}/*"))


def start_ingest(spark: SparkSession, landing: dict[str, str], raw_root: str, checkpoint_root: str,
                 trigger: str = EVERY) -> list[StreamingQuery]:
    """One append stream per service into ``raw_root/<service>``."""
    queries = []
    for service, folder in landing.items():
        rows = raw_rows(landing_stream(spark, folder, service), service)
        writer = (rows.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{service}"))
        writer = trigger_of(writer, trigger)
        queries.append(writer.start(f"{raw_root.rstrip('/')}/{service}"))
    return queries


def read_raw(spark: SparkSession, raw_root: str, services: Iterable[str]) -> DataFrame:
    """The raw table: committed output of every service's sink."""
    parts = [spark.read.parquet(f"{raw_root.rstrip('/')}/{s}").select(*RAW_COLUMNS) for s in services]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
