"""Reports over the raw monthly feeds: rows outside their file's month, suspect trips,
cross-service duplicates, zone volumes across services, the shared-column union and
approximate summaries.

Everything groups on low-cardinality keys (service, file, month, zone) with partial
aggregation before the shuffle, so a hot zone or file costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.scalars import file_month, month_start
from fareline.operators.relational import common_columns, lookup, quantile, running_counts, scalar, union_by_name

# Pickup and drop-off column names of each raw feed.
FEED_TIMES = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropoff_datetime"),
}


def _with_times(raw: DataFrame, service: str) -> DataFrame:
    pickup, dropoff = FEED_TIMES[service]
    return (raw.withColumn("_pickup", F.col(pickup).cast("timestamp"))
               .withColumn("_dropoff", F.col(dropoff).cast("timestamp")))


def late_file_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per (service, file): rows before, inside and after the file's month (NULL pickups in none)."""
    parts = []
    for service, raw in feeds.items():
        t = _with_times(raw, service)
        start = F.to_timestamp(file_month("filename"))
        end = F.to_timestamp(F.add_months(file_month("filename"), 1))
        parts.append(t.groupBy(F.lit(service).alias("service"), "filename").agg(
            F.count(F.lit(1)).alias("rows_total"),
            F.count_if(F.col("_pickup") < start).alias("rows_before"),
            F.count_if((F.col("_pickup") >= start) & (F.col("_pickup") < end)).alias("rows_in_month"),
            F.count_if(F.col("_pickup") >= end).alias("rows_after")))
    return union_by_name(parts)


def _seconds(start: str, end: str):
    return (F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))) / F.lit(1e6)


def route_travel_times(feeds: dict[str, DataFrame]) -> DataFrame:
    """Median and 90th percentile duration per route and pickup hour, over trips that end after they start."""
    keys = ["PULocationID", "DOLocationID", "pickup_hour"]
    trips = union_by_name([_with_times(raw, service).select(
        F.col("PULocationID").cast("int"), F.col("DOLocationID").cast("int"), F.hour("_pickup").alias("pickup_hour"),
        _seconds("_pickup", "_dropoff").alias("seconds")) for service, raw in feeds.items()])
    counts = trips.where("seconds > 0").groupBy(*keys, "seconds").agg(F.count(F.lit(1)).alias("n"))
    return running_counts(counts, keys, "seconds", "n").groupBy(*keys).agg(
        F.sum("n").alias("trip_count"), quantile("seconds", 5).alias("median_seconds"), quantile("seconds", 9).alias("p90_seconds"))


def fhv_service_report(fhv: DataFrame) -> DataFrame:
    """Per licensee and pickup month: trips, waits from request to pickup, the drivers' share of
    the fares, and the fraction of wheelchair requests that were met."""
    keys = ["hvfhs_license_num", "pickup_month"]
    wanted = F.col("wav_request_flag") == "Y"
    counts = (fhv.withColumn("pickup_month", month_start("pickup_datetime"))
              .groupBy(*keys, _seconds("request_datetime", "pickup_datetime").alias("wait"))
              .agg(F.count(F.lit(1)).alias("n"), F.count("request_datetime").alias("n_waits"),
                   F.sum(F.when(F.col("base_passenger_fare").isNotNull(), F.col("driver_pay"))).alias("pay"),
                   F.sum(F.when(F.col("driver_pay").isNotNull(), F.col("base_passenger_fare"))).alias("fare"),
                   F.count_if(wanted).alias("wanted"), F.count_if(wanted & (F.col("wav_match_flag") == "Y")).alias("met")))
    return running_counts(counts, keys, "wait", "n_waits").groupBy(*keys).agg(
        F.sum("n").alias("trip_count"), quantile("wait", 5).alias("median_wait"), quantile("wait", 9).alias("p90_wait"),
        F.try_divide(F.sum("pay"), F.sum("fare")).alias("driver_share"),
        F.try_divide(F.sum("met"), F.sum("wanted")).cast("double").alias("wheelchair_met"))


def trip_anomalies(feeds: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Per (service, file): counts of suspect trips. NULLs count only as missing passengers."""
    ids = lookup(zones.select(F.col("LocationID").cast("int").alias("_zid")).distinct())
    parts = []
    for service, raw in feeds.items():
        t = _with_times(raw, service)
        pu = ids.select(F.col("_zid").alias("_pu_known"))
        do = ids.select(F.col("_zid").alias("_do_known"))
        t = (t.join(pu, t["PULocationID"] == pu["_pu_known"], "left")
              .join(do, t["DOLocationID"] == do["_do_known"], "left"))
        unknown = ((F.col("PULocationID").isNotNull() & F.col("_pu_known").isNull())
                   | (F.col("DOLocationID").isNotNull() & F.col("_do_known").isNull()))
        parts.append(t.groupBy(F.lit(service).alias("service"), "filename").agg(
            F.count_if(F.col("fare_amount") < 0).alias("negative_fare"),
            F.count_if(F.col("trip_distance") == 0).alias("zero_distance"),
            F.count_if(F.col("_dropoff") < F.col("_pickup")).alias("reversed_times"),
            F.count_if(F.col("trip_distance") >= 100).alias("distance_over_100"),
            F.count_if(F.col("passenger_count").isNull()).alias("null_passengers"),
            F.count_if(unknown).alias("unknown_zone")))
    return union_by_name(parts)


def zone_monthly_volume(feeds: dict[str, DataFrame]) -> DataFrame:
    """Pickups per (month, zone id, service) and each service's share of that month and zone."""
    parts = []
    for service, raw in feeds.items():
        t = _with_times(raw, service)
        parts.append(t.groupBy(month_start("_pickup").alias("pickup_month"),
                               F.col("PULocationID").cast("int").alias("PULocationID"),
                               F.lit(service).alias("service"))
                     .agg(F.count(F.lit(1)).alias("trip_count")))
    counts = union_by_name(parts)
    # The window is partitioned by (month, zone): one shuffle of the aggregated counts.
    per_zone = Window.partitionBy("pickup_month", "PULocationID")
    return counts.withColumn("share", F.col("trip_count") / F.sum("trip_count").over(per_zone))


TRIP_IDENTITY = ["pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount"]


def cross_service_duplicates(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Trips present in both feeds with identical times, zones and fare, with their copy counts.

    Each feed is first reduced to one row per trip identity with its count, so the
    join sees distinct keys only; NULL parts never match.
    """
    def counted(raw: DataFrame, service: str, name: str) -> DataFrame:
        t = _with_times(raw, service)
        return (t.select(F.col("_pickup").alias("pickup_datetime"),
                         F.col("_dropoff").alias("dropoff_datetime"),
                         F.col("PULocationID").cast("int").alias("PULocationID"),
                         F.col("DOLocationID").cast("int").alias("DOLocationID"),
                         F.col("fare_amount").cast("double").alias("fare_amount"))
                .groupBy(*TRIP_IDENTITY).agg(F.count(F.lit(1)).alias(name)))
    return counted(yellow, "yellow", "yellow_rows").join(
        counted(green, "green", "green_rows"), TRIP_IDENTITY, "inner")


def combined_service_counts(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Both feeds on their shared columns (green's order) with a service tag; trips per service."""
    g = (green.withColumnRenamed("lpep_pickup_datetime", "pickup_datetime")
              .withColumnRenamed("lpep_dropoff_datetime", "dropoff_datetime"))
    y = (yellow.withColumnRenamed("tpep_pickup_datetime", "pickup_datetime")
               .withColumnRenamed("tpep_dropoff_datetime", "dropoff_datetime"))
    shared = common_columns(g, y)
    both = (g.select(*shared, F.lit("green").alias("service_type"))
            .unionByName(y.select(*[F.col(c).cast(g.schema[c].dataType) for c in shared],
                                  F.lit("yellow").alias("service_type"))))
    return (both.groupBy("service_type").agg(F.count(F.lit(1)).alias("trip_count"))
            .withColumn("column_count", F.lit(len(shared) + 1)))


def approx_distinct_routes_by_month(yellow: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL (pickup, drop-off) pairs per pickup month."""
    t = _with_times(yellow, "yellow")
    route = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
                   F.struct("PULocationID", "DOLocationID"))
    return (t.groupBy(month_start("_pickup").alias("pickup_month"))
            .agg(F.approx_count_distinct(route, rsd).cast("bigint").alias("approx_routes")))


def approx_fare_quantiles(feeds: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per service and file.

    Greenwald-Khanna summaries with rank error at most ``1/accuracy`` of the group
    size, merged across tasks; a group with no fare gives NULLs.
    """
    parts = []
    for service, raw in feeds.items():
        q = F.percentile_approx(F.col("fare_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
        parts.append(raw.groupBy(F.lit(service).alias("service"), "filename")
                     .agg(q.alias("_q"))
                     .select("service", "filename", F.col("_q")[0].alias("p50"),
                             F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))
    return union_by_name(parts)


def heavy_pickup_zones(yellow: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Pickup zone ids holding at least ``min_share`` of all rows, with their counts.

    Zone ids form a small domain, so per-zone counts are exact (partial counts per
    task, merged after one shuffle of at most one row per zone per task).
    """
    counts = yellow.groupBy(F.col("PULocationID").cast("int").alias("PULocationID")).agg(
        F.count(F.lit(1)).alias("approx_count"))
    total = scalar(yellow, F.count(F.lit(1))) or 0
    return counts.where(F.col("approx_count") >= F.lit(min_share * total))


# DuckDB statements of the same reports.
_MONTH = "CAST(strptime(regexp_extract(filename, '(\\d{4}-\\d{2})', 1) || '-01', '%Y-%m-%d') AS TIMESTAMP)"

LATE_FILE_ROWS_REPORT_SQL = f"""
SELECT service, filename, CAST(count(*) AS BIGINT) AS rows_total,
  CAST(count(*) FILTER (WHERE p < m) AS BIGINT) AS rows_before,
  CAST(count(*) FILTER (WHERE p >= m AND p < m + INTERVAL 1 MONTH) AS BIGINT) AS rows_in_month,
  CAST(count(*) FILTER (WHERE p >= m + INTERVAL 1 MONTH) AS BIGINT) AS rows_after
FROM (SELECT 'yellow' AS service, filename, tpep_pickup_datetime AS p, {_MONTH} AS m FROM yellow_trips
      UNION ALL
      SELECT 'green', filename, lpep_pickup_datetime, {_MONTH} FROM green_trips)
GROUP BY service, filename
"""

TRIP_ANOMALY_REPORT_SQL = """
WITH t AS (
  SELECT 'yellow' AS service, filename, fare_amount, trip_distance, tpep_pickup_datetime AS p,
         tpep_dropoff_datetime AS d, passenger_count, PULocationID, DOLocationID FROM yellow_trips
  UNION ALL
  SELECT 'green', filename, fare_amount, trip_distance, lpep_pickup_datetime, lpep_dropoff_datetime,
         passenger_count, PULocationID, DOLocationID FROM green_trips)
SELECT service, filename,
  CAST(count(*) FILTER (WHERE fare_amount < 0) AS BIGINT) AS negative_fare,
  CAST(count(*) FILTER (WHERE trip_distance = 0) AS BIGINT) AS zero_distance,
  CAST(count(*) FILTER (WHERE d < p) AS BIGINT) AS reversed_times,
  CAST(count(*) FILTER (WHERE trip_distance >= 100) AS BIGINT) AS distance_over_100,
  CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS null_passengers,
  CAST(count(*) FILTER (WHERE (PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM taxi_zones))
                          OR (DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM taxi_zones)))
       AS BIGINT) AS unknown_zone
FROM t GROUP BY service, filename
"""

ZONE_MONTHLY_VOLUME_ALL_SERVICES_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', p) AS DATE) AS pickup_month, CAST(z AS INTEGER) AS PULocationID, service,
         CAST(count(*) AS BIGINT) AS trip_count
  FROM (SELECT tpep_pickup_datetime AS p, PULocationID AS z, 'yellow' AS service FROM yellow_trips
        UNION ALL SELECT lpep_pickup_datetime, PULocationID, 'green' FROM green_trips
        UNION ALL SELECT pickup_datetime, PULocationID, 'fhv' FROM fhv_trips)
  GROUP BY 1, 2, 3)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY pickup_month, PULocationID) AS share FROM c
"""

CROSS_SERVICE_DUPLICATE_TRIPS_SQL = """
WITH y AS (SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
                  PULocationID, DOLocationID, fare_amount, CAST(count(*) AS BIGINT) AS yellow_rows
           FROM yellow_trips GROUP BY ALL),
     g AS (SELECT lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
                  PULocationID, DOLocationID, fare_amount, CAST(count(*) AS BIGINT) AS green_rows
           FROM green_trips GROUP BY ALL)
SELECT y.pickup_datetime, y.dropoff_datetime, y.PULocationID, y.DOLocationID, y.fare_amount,
       y.yellow_rows, g.green_rows
FROM y JOIN g ON y.pickup_datetime = g.pickup_datetime AND y.dropoff_datetime = g.dropoff_datetime
  AND y.PULocationID = g.PULocationID AND y.DOLocationID = g.DOLocationID AND y.fare_amount = g.fare_amount
"""

ROUTE_TRAVEL_TIMES_SQL = """
WITH t AS (
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM yellow_trips
  UNION ALL SELECT PULocationID, DOLocationID, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
  UNION ALL SELECT PULocationID, DOLocationID, pickup_datetime, dropoff_datetime FROM fhv_trips),
s AS (SELECT *, (epoch_us(d) - epoch_us(p)) / 1e6 AS seconds FROM t WHERE d > p)
SELECT CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
  CAST(hour(p) AS INTEGER) AS pickup_hour, count(*) AS trip_count,
  quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.9) AS p90_seconds
FROM s GROUP BY 1, 2, 3
"""

FHV_SERVICE_REPORT_SQL = """
WITH t AS (SELECT *, (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait FROM fhv_trips)
SELECT hvfhs_license_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*) AS trip_count,
  quantile_disc(wait, 0.5) AS median_wait, quantile_disc(wait, 0.9) AS p90_wait,
  sum(driver_pay) FILTER (WHERE base_passenger_fare IS NOT NULL)
    / nullif(sum(base_passenger_fare) FILTER (WHERE driver_pay IS NOT NULL), 0) AS driver_share,
  count(*) FILTER (WHERE wav_request_flag = 'Y' AND wav_match_flag = 'Y')
    / nullif(count(*) FILTER (WHERE wav_request_flag = 'Y'), 0) AS wheelchair_met
FROM t GROUP BY 1, 2
"""
