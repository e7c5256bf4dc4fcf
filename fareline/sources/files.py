"""File sources: Parquet with a declared schema, external tables over a file set, and the
rows of monthly trip files within a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def _fields(spec: str) -> StructType:
    kinds = {"int": IntegerType(), "long": LongType(), "double": DoubleType(),
             "string": StringType(), "ts": TimestampNTZType(), "bool": BooleanType()}
    return StructType([StructField(n, kinds[t]) for n, t in
                       (part.strip().split(" ") for part in spec.split(","))])


# Declared schemas of the raw monthly files of each service, in file column order.
YELLOW_SCHEMA = _fields(
    "VendorID int, tpep_pickup_datetime ts, tpep_dropoff_datetime ts, passenger_count double, "
    "trip_distance double, RatecodeID double, store_and_fwd_flag string, PULocationID int, "
    "DOLocationID int, payment_type long, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double, filename string")

GREEN_SCHEMA = _fields(
    "VendorID int, lpep_pickup_datetime ts, lpep_dropoff_datetime ts, store_and_fwd_flag string, "
    "RatecodeID double, PULocationID int, DOLocationID int, passenger_count double, "
    "trip_distance double, fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, ehail_fee double, improvement_surcharge double, total_amount double, "
    "payment_type double, trip_type double, congestion_surcharge double, filename string")

# The 24 columns of high-volume for-hire trips, in declared order and type.
FHV_SCHEMA = _fields(
    "hvfhs_license_num string, dispatching_base_num string, originating_base_num string, "
    "request_datetime ts, on_scene_datetime ts, pickup_datetime ts, dropoff_datetime ts, "
    "PULocationID int, DOLocationID int, trip_miles double, trip_time int, "
    "base_passenger_fare double, tolls double, bcf double, sales_tax double, "
    "congestion_surcharge double, airport_fee double, tips double, driver_pay double, "
    "shared_request_flag string, shared_match_flag string, access_a_ride_flag string, "
    "wav_request_flag string, wav_match_flag string")

SERVICE_SCHEMAS = {"yellow": YELLOW_SCHEMA, "green": GREEN_SCHEMA}


def scan_parquet(spark: SparkSession, paths: Sequence[str] | str, schema: StructType | None = None,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet files, optionally under a declared schema and pruned to some columns."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(*([paths] if isinstance(paths, str) else list(paths)))
    return df.select(*columns) if columns else df


def external_table(spark: SparkSession, name: str, path: str, source: str = "parquet") -> DataFrame:
    """Names a file set as a table without copying it; queries read the files in place."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path=path, source=source)


def files_of_months(df: DataFrame, months: Sequence[str], column: str = "filename") -> list[str]:
    """Names of the files whose ``yyyy-MM`` is in ``months``.

    Reads only the file-name column (one distinct scan, bounded by the number of
    files); filtering on the returned names with ``isin`` reaches the Parquet scan
    and skips other files' row groups.
    """
    ym = F.regexp_extract(F.col(column), r"(\d{4}-\d{2})", 1)
    return sorted(r[0] for r in df.select(column).distinct().where(ym.isin(list(months))).collect())


def rows_of_months(df: DataFrame, months: Sequence[str], column: str = "filename") -> DataFrame:
    """Rows of the files whose ``yyyy-MM`` is in ``months``, selected by exact file name."""
    names = files_of_months(df, months, column)
    return df.where(F.col(column).isin(names)) if names else df.where(F.lit(False))
