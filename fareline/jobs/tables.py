"""Lake and table maintenance jobs over the raw trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.operators.materialize import (
    delete_insert, merge_upsert, replace_table, truncate_insert,
)
from fareline.operators.relational import scalar
from fareline.plans import lake, warehouse as wh
from fareline.session import prepare
from fareline.sources.files import SERVICE_SCHEMAS, external_table, scan_parquet
from fareline.tables import Workspace, read_table, table_path

MONTHS_TARGET = ["2023-01", "2023-02", "2023-03", "2023-04"]
MONTHS_INCOMING = ["2023-04", "2023-05", "2023-06"]


def trip_merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts the yellow trips of files 04-06 into a trip table built from files 01-04."""
    prepare(spark)
    ws = Workspace(spark, "merge", tables_dir)
    yellow = read_table(spark, tables_dir, "yellow_trips")

    def keyed(months):
        return lake.yellow_keyed(yellow, months).withColumn("pickup_date", F.to_date("pickup_datetime"))
    replace_table(ws, keyed(MONTHS_TARGET), "trips", partition_by=["pickup_date"])
    merge_upsert(ws, keyed(MONTHS_INCOMING), "trips",
                 ["vendor_id", "pickup_datetime", "pickup_location_id"], partition_col="pickup_date")
    return ws.table("trips").select("vendor_id", "pickup_datetime", "pickup_location_id",
                                    "dropoff_datetime", "fare_amount", "total_amount", "source_month")


def trip_delete_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces whole source files of a file-partitioned trip table with an incoming batch."""
    prepare(spark)
    ws = Workspace(spark, "delete_insert", tables_dir)
    yellow = read_table(spark, tables_dir, "yellow_trips")
    replace_table(ws, lake.yellow_file_rows(yellow, MONTHS_TARGET), "trips", partition_by=["filename"])
    delete_insert(ws, lake.yellow_file_rows(yellow, MONTHS_INCOMING), "trips", "filename",
                  key_is_partition=True)
    return ws.table("trips").select("filename", "pickup_datetime", "dropoff_datetime",
                                    "pickup_location_id", "fare_amount", "total_amount")


def ensure_staged_table(ws: Workspace, table: str, schema: StructType) -> None:
    """Defines the staged trip table (schema, location, properties) if it does not exist."""
    if not ws.exists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        ws.spark.sql(f"CREATE TABLE {ws.name(table)} ({columns}) USING parquet "
                     f"LOCATION '{ws.location(table)}' TBLPROPERTIES ('layer' = 'staging')")


def table_truncate_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces all rows of the staged table with the staged green trips, keeping its definition."""
    prepare(spark)
    ws = Workspace(spark, "truncate", tables_dir)
    staged = wh.stage_green(read_table(spark, tables_dir, "green_trips"))
    ensure_staged_table(ws, "staged_trips", staged.schema)
    truncate_insert(ws, staged, "staged_trips")
    return ws.table("staged_trips").select("vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                                           "dropoff_location_id", "total_amount", "service_type")


def partitioned_trips_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips partitioned by drop-off date, sorted by vendor within each partition."""
    prepare(spark)
    ws = Workspace(spark, "partitioned", tables_dir)
    yellow = read_table(spark, tables_dir, "yellow_trips").withColumn(
        "dropoff_date", F.to_date("tpep_dropoff_datetime"))
    replace_table(ws, yellow, "yellow_by_dropoff", partition_by=["dropoff_date"], sort_within=["VendorID"])
    return (ws.table("yellow_by_dropoff").groupBy("dropoff_date")
            .agg(F.count(F.lit(1)).alias("row_count")))


def external_table_distinct_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pickup zones on an external table over the files and on a stored copy."""
    prepare(spark)
    ws = Workspace(spark, "external", tables_dir)
    external = external_table(spark, ws.name("yellow_external"), table_path(tables_dir, "yellow_trips"))
    replace_table(ws, external, "yellow_copy")
    parts = [(kind, t.agg(F.count_distinct("PULocationID").alias("distinct_pickup_zones")))
             for kind, t in (("external", spark.table(ws.name("yellow_external"))),
                             ("materialized", ws.table("yellow_copy")))]
    out = None
    for kind, agg in parts:
        row = agg.select(F.lit(kind).alias("table_kind"), "distinct_pickup_zones")
        out = row if out is None else out.unionByName(row)
    return out


def even_file_write(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Writes yellow trips as ``n`` evenly sized files; returns each file's rows and bytes."""
    prepare(spark)
    ws = Workspace(spark, "even_files", tables_dir)
    path = ws.path("yellow_even")
    lake.write_even_files(read_table(spark, tables_dir, "yellow_trips"), path, n)
    return lake.file_stats(spark, path)


def fhv_typed_conversion(spark: SparkSession, tables_dir: str, rows_per_file: int = 2_000_000) -> DataFrame:
    """For-hire trips in the declared typed schema, written as evenly sized files and read back."""
    prepare(spark)
    ws = Workspace(spark, "fhv_typed", tables_dir)
    fhv = read_table(spark, tables_dir, "fhv_trips")
    rows = scalar(fhv, F.count(F.lit(1))) or 0
    path = ws.path("fhv_trips")
    lake.write_even_files(lake.fhv_typed(fhv), path, lake.files_for(rows, rows_per_file))
    return spark.read.parquet(path)


def _land(spark: SparkSession, tables_dir: str, ws: Workspace) -> tuple[str, dict[str, DataFrame]]:
    """Reads each service under its declared schema and lands it in the lake folder."""
    root = ws.path("lake")
    sources = {}
    for service, schema in SERVICE_SCHEMAS.items():
        rows = lake.lake_rows(scan_parquet(spark, table_path(tables_dir, f"{service}_trips"), schema), service)
        lake.write_lake(rows, root)
        sources[service] = rows
    return root, sources


def _landed(spark: SparkSession, root: str, service: str) -> DataFrame:
    return spark.read.option("basePath", root).parquet(f"{root}/service={service}")


def lake_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converts every monthly file into the service/year/month partitioned lake; per-partition counts."""
    prepare(spark)
    ws = Workspace(spark, "lake", tables_dir)
    root, _ = _land(spark, tables_dir, ws)
    parts = [lake.lake_summary(_landed(spark, root, s)) for s in SERVICE_SCHEMAS]
    return parts[0].unionByName(parts[1])


def lake_publish_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands each service-month and confirms by reading it back that every row arrived.

    Raises when any service-month is not confirmed.
    """
    prepare(spark)
    ws = Workspace(spark, "lake_publish", tables_dir)
    root, sources = _land(spark, tables_dir, ws)
    parts = [lake.verify_landing(sources[s], _landed(spark, root, s)) for s in SERVICE_SCHEMAS]
    result = parts[0].unionByName(parts[1])
    bad = result.where(~F.col("confirmed")).limit(1).count()
    if bad:
        raise RuntimeError("landed rows differ from source rows for some service-month")
    return result
