"""Analytical questions over raw trip feeds: counts in ranges, longest and top items, distinct
values and per-licensee extracts.

Each function takes the raw feed (and lookups) and the parameters the question varies.
Aggregates are partial per task before any shuffle; every "top" answer keeps all ties
through a one-row maximum joined back, never a global sort of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.scalars import MONEY, duration_hours, trip_category
from fareline.operators.relational import keep_max, lookup


def _ts(s: str):
    return F.to_timestamp(F.lit(s))


def short_trip_count(trips: DataFrame, pickup: str, lo: str, hi: str,
                     max_miles: float = 1.0) -> DataFrame:
    """Trips picked up in the closed range ``[lo, hi]`` with distance at most ``max_miles``."""
    return (trips.where(F.col(pickup).between(_ts(lo), _ts(hi))
                        & (F.col("trip_distance") <= max_miles))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def longest_trip_day(trips: DataFrame, pickup: str, cap: float = 100.0) -> DataFrame:
    """Pickup day(s) with the longest trip, dropping whole days holding a trip of ``cap`` or more."""
    days = (trips.groupBy(F.to_date(F.col(pickup)).alias("date_pickup"))
            .agg(F.max("trip_distance").alias("max_distance"))
            .where(F.col("max_distance") < cap))
    return keep_max(days, "max_distance")


def top_revenue_zone_on_day(trips: DataFrame, zones: DataFrame, pickup: str, day: str) -> DataFrame:
    """Pickup zone name(s) with the highest total amount on ``day`` (00:00:00 to 23:59:59).

    Zones sharing a name merge; trips without a zone drop out. The exact decimal sum
    is ranked and shown rounded to cents.
    """
    z = lookup(zones.select(F.col("LocationID").alias("_id"), "Zone"))
    day_trips = trips.where(F.col(pickup).between(_ts(f"{day} 00:00:00"), _ts(f"{day} 23:59:59")))
    sums = (day_trips.join(z, day_trips["PULocationID"] == z["_id"], "inner")
            .groupBy("Zone").agg(F.sum(F.col("total_amount").cast(MONEY)).alias("_sum")))
    return keep_max(sums, "_sum").select(
        "Zone", F.round(F.col("_sum"), 2).cast("decimal(38,2)").alias("zone_total"))


def top_tip_dropoff_zone(trips: DataFrame, zones: DataFrame, pickup: str, lo: str, hi: str,
                         pickup_zone_id: int) -> DataFrame:
    """Drop-off zone(s) with the largest single tip among trips from one pickup zone name.

    The pickup zone name is that of ``pickup_zone_id``; every id with that name counts.
    """
    z = lookup(zones.select(F.col("LocationID").alias("_id"), F.col("Zone").alias("_zone")))
    name = z.where(F.col("_id") == pickup_zone_id).select(F.col("_zone").alias("_pname"))
    pickup_ids = lookup(z.join(name, z["_zone"] == name["_pname"], "inner")
                         .select(F.col("_id").alias("_pu")))
    dz = z.select(F.col("_id").alias("_do"), F.col("_zone").alias("Zone"))
    window = trips.where(F.col(pickup).between(_ts(lo), _ts(hi)))
    from_zone = window.join(pickup_ids, window["PULocationID"] == pickup_ids["_pu"], "inner")
    tips = (from_zone.join(dz, from_zone["DOLocationID"] == dz["_do"], "inner")
            .groupBy("Zone").agg(F.max("tip_amount").alias("max_amount")))
    return keep_max(tips, "max_amount")


def rows_by_source_file(yellow: DataFrame, green: DataFrame, patterns: list[tuple[str, str]]) -> DataFrame:
    """Row counts per (feed, pattern); a pattern with ``%`` is a LIKE (``_`` any one character), else an exact name.

    All patterns of one feed are counted in a single pass over it.
    """
    feeds = {"yellow": yellow, "green": green}
    parts = []
    for feed_name, feed in feeds.items():
        mine = [p for f, p in patterns if f == feed_name]
        if not mine:
            continue
        conds = [F.col("filename").like(p) if "%" in p else F.col("filename") == p for p in mine]
        agg = feed.agg(*[F.count_if(c).alias(f"c{i}") for i, c in enumerate(conds)])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(p).alias("pattern"), F.col(f"c{i}").cast("bigint").alias("row_count"))
            for i, p in enumerate(mine)])).alias("s")).select("s.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_count(trips: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Exact number of distinct non-NULL values of ``column``."""
    return trips.agg(F.count_distinct(column).alias(name))


def distinct_routes(trips: DataFrame) -> DataFrame:
    """Distinct (pickup, drop-off) zone id pairs; a NULL side is a value of its own."""
    return trips.select("PULocationID", "DOLocationID").distinct()


def zero_fare_count(trips: DataFrame) -> DataFrame:
    """Trips with a fare of exactly zero."""
    return trips.where(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("trip_count"))


def trips_on_day(trips: DataFrame, pickup: str, day: str) -> DataFrame:
    """Pickups in the half-open day ``[day, day + 1)``."""
    start = F.to_timestamp(F.lit(day))
    return (trips.where((F.col(pickup) >= start) & (F.col(pickup) < start + F.expr("INTERVAL 1 DAY")))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def longest_trip_hours(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Largest duration in fractional hours."""
    return trips.agg(F.max(duration_hours(F.col(pickup).cast("timestamp"),
                                          F.col(dropoff).cast("timestamp"))).alias("longest_trip_hours"))


def least_frequent_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """An id with the fewest pickups among ids that have a zone row, with its name and count.

    Counted by id first, then named, so same-named zones stay separate; the lowest
    id breaks ties.
    """
    counts = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("pickup_count"))
    z = lookup(zones.select(F.col("LocationID").alias("_id"), "Zone"))
    named = counts.join(z, counts["PULocationID"] == z["_id"], "inner")
    return (named.orderBy(F.col("pickup_count").asc(), F.col("PULocationID").asc())
            .limit(1).select("Zone", "pickup_count"))


def trips_for_licensee(fhv: DataFrame, licence: str) -> DataFrame:
    """Times and zone ids of one for-hire licensee's trips."""
    return fhv.where(F.col("hvfhs_license_num") == licence).select(
        F.col("pickup_datetime").cast("timestamp").alias("pickup_datetime"),
        F.col("dropoff_datetime").cast("timestamp").alias("dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"))


def fhv_trip_categories(fhv: DataFrame) -> DataFrame:
    """Each for-hire trip with its length class."""
    return fhv.select(
        "hvfhs_license_num",
        F.col("pickup_datetime").cast("timestamp").alias("pickup_datetime"),
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("trip_time").cast("bigint").alias("trip_time"),
        trip_category("trip_time").alias("trip_category"))


# DuckDB statements of the same questions with the parameters the jobs use.
SHORT_TRIP_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trip_count FROM green_trips
WHERE lpep_pickup_datetime BETWEEN TIMESTAMP '2023-03-01 00:00:00' AND TIMESTAMP '2023-03-31 23:59:59'
  AND trip_distance <= 1
"""

LONGEST_TRIP_DAY_SQL = """
WITH d AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS date_pickup, max(trip_distance) AS max_distance
           FROM green_trips GROUP BY 1 HAVING max(trip_distance) < 100)
SELECT * FROM d WHERE max_distance = (SELECT max(max_distance) FROM d)
"""

TOP_REVENUE_ZONE_ON_DAY_SQL = """
WITH s AS (
  SELECT z.Zone, sum(CAST(t.total_amount AS DECIMAL(38,9))) AS total
  FROM green_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
  WHERE t.lpep_pickup_datetime BETWEEN TIMESTAMP '2023-03-14 00:00:00' AND TIMESTAMP '2023-03-14 23:59:59'
  GROUP BY z.Zone)
SELECT Zone, CAST(round(total, 2) AS DECIMAL(38,2)) AS zone_total FROM s
WHERE total = (SELECT max(total) FROM s)
"""

TOP_TIP_DROPOFF_ZONE_SQL = """
WITH m AS (
  SELECT dz.Zone, max(t.tip_amount) AS max_amount
  FROM green_trips t
  JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
  JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
  WHERE pz.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 74)
    AND t.lpep_pickup_datetime BETWEEN TIMESTAMP '2023-03-01 00:00:00' AND TIMESTAMP '2023-03-31 23:59:59'
  GROUP BY dz.Zone)
SELECT * FROM m WHERE max_amount = (SELECT max(max_amount) FROM m)
"""

ROWS_BY_SOURCE_FILE_SQL = """
SELECT 'yellow_tripdata_2023%' AS pattern, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips
  WHERE filename LIKE 'yellow_tripdata_2023%'
UNION ALL
SELECT 'green_tripdata_2023%', CAST(count(*) AS BIGINT) FROM green_trips WHERE filename LIKE 'green_tripdata_2023%'
UNION ALL
SELECT 'yellow_tripdata_2023-03.parquet', CAST(count(*) AS BIGINT) FROM yellow_trips
  WHERE filename = 'yellow_tripdata_2023-03.parquet'
"""

DISTINCT_PICKUP_ZONES_SQL = "SELECT CAST(count(DISTINCT PULocationID) AS BIGINT) AS n FROM yellow_trips"

DISTINCT_ROUTES_SQL = "SELECT DISTINCT PULocationID, DOLocationID FROM yellow_trips"

ZERO_FARE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS trip_count FROM yellow_trips WHERE fare_amount = 0"

TRIPS_ON_DAY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trip_count FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-03-15' AND tpep_pickup_datetime < TIMESTAMP '2023-03-16'
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT max((epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 3600.0)
  AS longest_trip_hours FROM yellow_trips
"""

TRIPS_FOR_LICENSEE_SQL = """
SELECT pickup_datetime, dropoff_datetime, CAST(PULocationID AS INTEGER) AS PULocationID,
  CAST(DOLocationID AS INTEGER) AS DOLocationID
FROM fhv_trips WHERE hvfhs_license_num = 'HV0103'
"""

FHV_TRIP_CATEGORIES_SQL = """
SELECT hvfhs_license_num, pickup_datetime, CAST(PULocationID AS INTEGER) AS PULocationID, trip_time,
  CASE WHEN trip_time IS NULL THEN 'unknown' WHEN trip_time < 300 THEN 'short'
       WHEN trip_time < 1800 THEN 'medium' WHEN trip_time < 3600 THEN 'long' ELSE 'very long' END AS trip_category
FROM fhv_trips
"""
