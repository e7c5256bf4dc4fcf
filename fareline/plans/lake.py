"""Lake landing and table maintenance over raw trips: partitioned conversion with a
read-back check, evenly sized files, a drop-off-date partitioned table, upserts and
key-scoped replacement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.scalars import yn_to_boolean
from fareline.operators.materialize import open_files, session_setting
from fareline.operators.relational import dedup_keep_first, scalar, union_all
from fareline.sources.files import rows_of_months
from fareline.tables import remove_own_folder, scratch_path

LAKE_PARTITIONS = ["service", "year", "month"]
FILE_TURN = "_file"


def lake_rows(raw: DataFrame, service: str) -> DataFrame:
    """Raw rows of one service with partition columns from the file name and a boolean flag.

    Year and month come from the ``yyyy-MM`` in ``filename``, not the pickup time, so
    rows picked up outside their file's month stay in their file's partition.
    """
    ym = F.regexp_extract("filename", r"(\d{4})-(\d{2})", 0)
    return (raw.withColumn("store_and_fwd_flag", yn_to_boolean("store_and_fwd_flag"))
               .withColumn("service", F.lit(service))
               .withColumn("year", F.substring(ym, 1, 4).cast("int"))
               .withColumn("month", F.substring(ym, 6, 2).cast("int")))


def write_lake(df: DataFrame, path: str) -> None:
    """Parquet partitioned by service, year and month; existing service-months are replaced.

    A hot service-month is split over several writers by AQE's rebalance.
    """
    (df.hint("rebalance", *LAKE_PARTITIONS).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*LAKE_PARTITIONS).parquet(path))


def lake_summary(lake: DataFrame) -> DataFrame:
    """Per landed service-month: rows and counts of true, false and NULL flags."""
    return lake.groupBy(*LAKE_PARTITIONS).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("store_and_fwd_flag")).alias("flag_true"),
        F.count_if(~F.col("store_and_fwd_flag")).alias("flag_false"),
        F.count_if(F.col("store_and_fwd_flag").isNull()).alias("flag_null"))


def verify_landing(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Source rows against rows read back, per service-month; ``confirmed`` when equal."""
    written = source.groupBy(*LAKE_PARTITIONS).agg(F.count(F.lit(1)).alias("rows_written"))
    read = landed.groupBy(*LAKE_PARTITIONS).agg(F.count(F.lit(1)).alias("rows_read_back"))
    both = written.join(read, LAKE_PARTITIONS, "full")
    return both.select(*LAKE_PARTITIONS,
                       F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
                       F.coalesce("rows_read_back", F.lit(0)).alias("rows_read_back"),
                       (F.coalesce("rows_written", F.lit(0))
                        == F.coalesce("rows_read_back", F.lit(0))).alias("confirmed"))


def write_even_files(df: DataFrame, path: str, n: int) -> None:
    """Exactly ``n`` files of nearly equal row counts.

    Rows are dealt in turn to ``n`` parts of a compressed copy, so that the task that writes a
    file reads little more than the file's size."""
    spark = df.sparkSession
    turn = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(n)).cast("int")
    copy = scratch_path(spark, "even-files")
    parts = df.withColumn(FILE_TURN, turn)
    try:
        with open_files(spark, n):
            parts.write.partitionBy(FILE_TURN).parquet(copy)
        dealt = spark.read.schema(parts.schema).parquet(copy)
        files = [dealt.where(F.col(FILE_TURN) == i).drop(FILE_TURN).coalesce(1) for i in range(n)]
        with session_setting(spark, "spark.sql.unionOutputPartitioning", "false"):
            union_all(files).write.mode("overwrite").parquet(path)
    finally:
        remove_own_folder(spark, copy)


def file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Rows and bytes of each data file of a Parquet folder, plus the mean file size."""
    files = (spark.read.parquet(path)
             .select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_size").alias("file_bytes"))
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("file_rows"),
                                       F.first("file_bytes").alias("file_bytes")))
    mean = scalar(files, F.avg("file_bytes"))
    return files.select("file_name", "file_rows", F.col("file_bytes").cast("bigint").alias("file_bytes"),
                        F.lit(mean).cast("double").alias("mean_file_bytes"))


def files_for(rows: int, rows_per_file: int) -> int:
    return max(1, -(-rows // rows_per_file))


def fhv_typed(fhv: DataFrame) -> DataFrame:
    """For-hire trips in the declared 24-column order; zone ids and trip time as int."""
    from fareline.sources.files import FHV_SCHEMA
    return fhv.select([F.col(f.name).cast(f.dataType).alias(f.name) if f.name in
                       ("PULocationID", "DOLocationID", "trip_time") else F.col(f.name)
                       for f in FHV_SCHEMA.fields])


def yellow_keyed(yellow: DataFrame, months: list[str]) -> DataFrame:
    """Yellow rows with a vendor from the given file months, one row per trip key.

    The key is vendor, pickup second and pickup zone; the earliest drop-off wins and
    the remaining columns break ties.
    """
    rows = (rows_of_months(yellow, months).where(F.col("VendorID").isNotNull())
            .select(F.col("VendorID").cast("int").alias("vendor_id"),
                    F.col("tpep_pickup_datetime").cast("timestamp").alias("pickup_datetime"),
                    F.col("PULocationID").cast("int").alias("pickup_location_id"),
                    F.col("tpep_dropoff_datetime").cast("timestamp").alias("dropoff_datetime"),
                    F.col("fare_amount").cast("double").alias("fare_amount"),
                    F.col("total_amount").cast("double").alias("total_amount"),
                    F.regexp_extract("filename", r"(\d{4}-\d{2})", 1).alias("source_month")))
    order = [F.col("dropoff_datetime").asc_nulls_first(), F.col("fare_amount").asc_nulls_first(),
             F.col("total_amount").asc_nulls_first(), F.col("source_month").asc_nulls_first()]
    return dedup_keep_first(rows, ["vendor_id", "pickup_datetime", "pickup_location_id"], order)


def yellow_file_rows(yellow: DataFrame, months: list[str]) -> DataFrame:
    """Yellow rows of the given file months, keyed by file name."""
    return (rows_of_months(yellow, months)
            .select("filename",
                    F.col("tpep_pickup_datetime").cast("timestamp").alias("pickup_datetime"),
                    F.col("tpep_dropoff_datetime").cast("timestamp").alias("dropoff_datetime"),
                    F.col("PULocationID").cast("int").alias("pickup_location_id"),
                    F.col("fare_amount").cast("double").alias("fare_amount"),
                    F.col("total_amount").cast("double").alias("total_amount")))


LAKE_CONVERSION_SQL = """
SELECT service, CAST(substr(ym, 1, 4) AS INTEGER) AS year, CAST(substr(ym, 6, 2) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS BIGINT) AS flag_true,
  CAST(count(*) FILTER (WHERE store_and_fwd_flag = 'N') AS BIGINT) AS flag_false,
  CAST(count(*) FILTER (WHERE store_and_fwd_flag IS NULL OR store_and_fwd_flag NOT IN ('Y', 'N')) AS BIGINT) AS flag_null
FROM (SELECT 'yellow' AS service, regexp_extract(filename, '(\\d{4}-\\d{2})', 1) AS ym, store_and_fwd_flag FROM yellow_trips
      UNION ALL
      SELECT 'green', regexp_extract(filename, '(\\d{4}-\\d{2})', 1), store_and_fwd_flag FROM green_trips)
GROUP BY ALL
"""

LAKE_PUBLISH_VERIFY_SQL = """
SELECT service, CAST(substr(ym, 1, 4) AS INTEGER) AS year, CAST(substr(ym, 6, 2) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read_back, true AS confirmed
FROM (SELECT 'yellow' AS service, regexp_extract(filename, '(\\d{4}-\\d{2})', 1) AS ym FROM yellow_trips
      UNION ALL SELECT 'green', regexp_extract(filename, '(\\d{4}-\\d{2})', 1) FROM green_trips)
GROUP BY ALL
"""

PARTITIONED_TRIPS_TABLE_SQL = """
SELECT CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date, CAST(count(*) AS BIGINT) AS row_count
FROM yellow_trips GROUP BY 1
"""

EXTERNAL_TABLE_DISTINCT_ZONES_SQL = """
SELECT 'external' AS table_kind, CAST(count(DISTINCT PULocationID) AS BIGINT) AS distinct_pickup_zones FROM yellow_trips
UNION ALL
SELECT 'materialized', CAST(count(DISTINCT PULocationID) AS BIGINT) FROM yellow_trips
"""

FHV_TYPED_CONVERSION_SQL = """
SELECT hvfhs_license_num, dispatching_base_num, originating_base_num, request_datetime, on_scene_datetime,
  pickup_datetime, dropoff_datetime, CAST(PULocationID AS INTEGER) AS PULocationID,
  CAST(DOLocationID AS INTEGER) AS DOLocationID, trip_miles, CAST(trip_time AS INTEGER) AS trip_time,
  base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay,
  shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag
FROM fhv_trips
"""

TRIP_DELETE_INSERT_SQL = """
SELECT filename, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
  PULocationID AS pickup_location_id, fare_amount, total_amount
FROM yellow_trips
WHERE regexp_extract(filename, '(\\d{4}-\\d{2})', 1) IN ('2023-01','2023-02','2023-03','2023-04','2023-05','2023-06')
"""

TRIP_MERGE_UPSERT_KEYS_SQL = """
WITH t AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, PULocationID FROM yellow_trips
           WHERE VendorID IS NOT NULL AND regexp_extract(filename, '(\\d{4}-\\d{2})', 1)
                 IN ('2023-01','2023-02','2023-03','2023-04','2023-05','2023-06'))
SELECT CAST(count(*) AS BIGINT) AS n FROM t
"""


_KEYED_YELLOW = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor_id, pickup_datetime, pickup_location_id
    ORDER BY dropoff_datetime NULLS FIRST, fare_amount NULLS FIRST, total_amount NULLS FIRST,
             source_month NULLS FIRST) AS rn
  FROM (SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, PULocationID AS pickup_location_id,
               tpep_dropoff_datetime AS dropoff_datetime, fare_amount, total_amount,
               regexp_extract(filename, '(\\d{{4}}-\\d{{2}})', 1) AS source_month
        FROM yellow_trips WHERE VendorID IS NOT NULL)
  WHERE source_month IN ({months}))
WHERE rn = 1
"""

TRIP_MERGE_UPSERT_SQL = f"""
WITH t AS ({_KEYED_YELLOW.format(months="'2023-01','2023-02','2023-03','2023-04'")}),
i AS ({_KEYED_YELLOW.format(months="'2023-04','2023-05','2023-06'")})
SELECT vendor_id, pickup_datetime, pickup_location_id, dropoff_datetime, fare_amount, total_amount, source_month FROM i
UNION ALL
SELECT vendor_id, pickup_datetime, pickup_location_id, dropoff_datetime, fare_amount, total_amount, source_month FROM t
WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.vendor_id IS NOT DISTINCT FROM t.vendor_id
  AND i.pickup_datetime IS NOT DISTINCT FROM t.pickup_datetime
  AND i.pickup_location_id IS NOT DISTINCT FROM t.pickup_location_id)
"""
