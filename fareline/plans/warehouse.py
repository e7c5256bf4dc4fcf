"""Trip warehouse: staging, union, dedup with payment names, dimensions, fact and monthly revenue.

One lazy plan from raw trips to the report: two shuffles (the dedup window and the
report aggregate) and broadcast joins to the zone and payment lookups. No row goes
through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.scalars import (
    MONEY, duration_minutes, month_start, surrogate_key, vendor_name,
)
from fareline.operators.relational import dedup_keep_first, keep_max, lookup, union_by_name

# Money columns of the staged schema, in order.
MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "ehail_fee", "improvement_surcharge", "total_amount"]

# Staged trip schema shared by both services, in column order.
STAGED_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", *MONEY_COLUMNS, "payment_type", "service_type",
]

DEDUP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]


def _stage(raw: DataFrame, pickup: str, dropoff: str, service: str,
           trip_type, ehail_fee, keep: tuple[str, ...]) -> DataFrame:
    """Renames and casts one feed onto the staged schema; drops rows without a vendor."""
    return (raw.where(F.col("VendorID").isNotNull())
            .select(
                F.col("VendorID").cast("int").alias("vendor_id"),
                F.col("RatecodeID").cast("int").alias("rate_code_id"),
                F.col("PULocationID").cast("int").alias("pickup_location_id"),
                F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
                F.col(pickup).cast("timestamp").alias("pickup_datetime"),
                F.col(dropoff).cast("timestamp").alias("dropoff_datetime"),
                F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
                F.col("passenger_count").cast("int").alias("passenger_count"),
                F.col("trip_distance").cast("double").alias("trip_distance"),
                trip_type.cast("int").alias("trip_type"),
                F.col("fare_amount").cast(MONEY).alias("fare_amount"),
                F.col("extra").cast(MONEY).alias("extra"),
                F.col("mta_tax").cast(MONEY).alias("mta_tax"),
                F.col("tip_amount").cast(MONEY).alias("tip_amount"),
                F.col("tolls_amount").cast(MONEY).alias("tolls_amount"),
                ehail_fee.cast(MONEY).alias("ehail_fee"),
                F.col("improvement_surcharge").cast(MONEY).alias("improvement_surcharge"),
                F.col("total_amount").cast(MONEY).alias("total_amount"),
                F.col("payment_type").cast("int").alias("payment_type"),
                F.lit(service).alias("service_type"),
                *keep,
            ))


def stage_green(raw: DataFrame, *keep: str) -> DataFrame:
    """Green trips on the staged schema, tagged ``Green``, and raw columns to ``keep``."""
    return _stage(raw, "lpep_pickup_datetime", "lpep_dropoff_datetime", "Green",
                  F.col("trip_type"), F.col("ehail_fee"), keep)


def stage_yellow(raw: DataFrame, *keep: str) -> DataFrame:
    """Yellow trips on the staged schema, tagged ``Yellow``, and raw columns to ``keep``; trip type 1, e-hail fee 0."""
    return _stage(raw, "tpep_pickup_datetime", "tpep_dropoff_datetime", "Yellow",
                  F.lit(1), F.lit(0), keep)


def trips_unioned(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Both staged feeds, every row kept."""
    return union_by_name([green, yellow], allow_missing=False)


def trips_with_payment(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Trip id and payment label added; one row per vendor, pickup, pickup zone and service.

    The earliest drop-off (NULL first) survives; the remaining columns break ties
    so reruns keep the same row. A NULL payment code reads as 0; a code with no
    lookup row keeps its code and is labelled ``Unknown``.
    """
    order = [F.col("dropoff_datetime").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in STAGED_COLUMNS
        if c not in DEDUP_KEY and c != "dropoff_datetime"]
    deduped = dedup_keep_first(trips, DEDUP_KEY, order)
    pay = lookup(payments.select(F.col("payment_type").cast("int").alias("_code"),
                                 F.col("description").alias("_description")))
    with_code = deduped.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    joined = with_code.join(pay, with_code["payment_type"] == pay["_code"], "left")
    return joined.select(
        surrogate_key(*DEDUP_KEY).alias("trip_id"),
        "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
        "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
        "passenger_count", "trip_distance", "trip_type", *MONEY_COLUMNS, "payment_type",
        F.coalesce(F.col("_description"), F.lit("Unknown")).alias("payment_type_description"),
    )


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension, values unchanged."""
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def dim_vendors(trips: DataFrame) -> DataFrame:
    """Distinct vendor ids of the unioned trips with their names."""
    ids = trips.select("vendor_id").distinct()
    return ids.select("vendor_id", vendor_name("vendor_id").alias("vendor_name"))


def fact_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Deduplicated trips with borough and zone of both ends and the duration in minutes.

    Every trip is kept: both zone joins are left joins to the broadcast lookup.
    """
    z = lookup(dim_zones(zones).select("location_id", "borough", "zone"))
    pz = z.select(F.col("location_id").alias("_pu_id"), F.col("borough").alias("pickup_borough"),
                  F.col("zone").alias("pickup_zone"))
    dz = z.select(F.col("location_id").alias("_do_id"), F.col("borough").alias("dropoff_borough"),
                  F.col("zone").alias("dropoff_zone"))
    joined = (trips.join(pz, trips["pickup_location_id"] == pz["_pu_id"], "left")
                   .join(dz, trips["dropoff_location_id"] == dz["_do_id"], "left"))
    return joined.select(
        "trip_id", "vendor_id", "service_type", "rate_code_id",
        "pickup_location_id", "pickup_borough", "pickup_zone",
        "dropoff_location_id", "dropoff_borough", "dropoff_zone",
        "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
        "trip_distance", "trip_type",
        duration_minutes("pickup_datetime", "dropoff_datetime").alias("trip_duration_minutes"),
        *MONEY_COLUMNS, "payment_type", "payment_type_description",
    )


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, month and service.

    Zones sharing a name merge; a trip without a zone counts under ``Unknown Zone``.
    Money sums stay exact decimals; means skip NULLs.
    """
    named = (fact.withColumn("_zone", F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")))
                 .withColumn("_month", month_start("pickup_datetime")))
    sums = [F.sum(c).cast(MONEY).alias(
        "revenue_monthly_fare" if c == "fare_amount" else f"revenue_monthly_{c}")
        for c in MONEY_COLUMNS]
    return (named.groupBy(F.col("_zone").alias("pickup_zone"),
                          F.col("_month").alias("revenue_month"), "service_type")
            .agg(*sums,
                 F.count(F.lit(1)).alias("total_monthly_trips"),
                 F.avg("passenger_count").alias("avg_monthly_passenger_count"),
                 F.avg("trip_distance").alias("avg_monthly_trip_distance")))


def best_zone_of_year(report: DataFrame, year: int, service: str) -> DataFrame:
    """Zone(s) with the highest yearly total amount for one service."""
    yearly = (report.where((F.col("service_type") == service)
                           & (F.year("revenue_month") == year))
              .groupBy("pickup_zone")
              .agg(F.sum("revenue_monthly_total_amount").cast(MONEY).alias("yearly_revenue")))
    return keep_max(yearly, "yearly_revenue")


def service_month_trips(report: DataFrame, month: str, service: str) -> DataFrame:
    """Total trips of one service in one month."""
    return (report.where((F.col("revenue_month") == F.to_date(F.lit(month)))
                         & (F.col("service_type") == service))
            .agg(F.coalesce(F.sum("total_monthly_trips"), F.lit(0)).cast("bigint")
                 .alias("total_trips")))


def report_row_count(report: DataFrame) -> DataFrame:
    return report.agg(F.count(F.lit(1)).alias("row_count"))


def row_audit(feeds: dict[str, DataFrame], trips: DataFrame, fact: DataFrame, report: DataFrame) -> DataFrame:
    """Where the raw rows of each service and pickup month went.

    ``trips`` are the deduplicated trips. Every source is cut to one row per service and
    month before they meet; ``balanced`` is false where rows were lost or made on the way.
    """
    def part(df: DataFrame, service, month, **counts) -> DataFrame:
        names = ("raw_rows", "without_vendor", "kept", "fact_rows", "report_trips")
        return df.groupBy(service.alias("service_type"), month.alias("revenue_month")).agg(
            *(counts.get(n, F.lit(0)).cast("bigint").alias(n) for n in names))

    rows, own = F.count(F.lit(1)), F.col("service_type")
    parts = [part(feed, F.lit(service), month_start("lpep_pickup_datetime" if service == "Green" else "tpep_pickup_datetime"),
                  raw_rows=rows, without_vendor=F.count_if(F.col("VendorID").isNull())) for service, feed in feeds.items()]
    parts += [part(trips, own, month_start("pickup_datetime"), kept=rows),
              part(fact, own, month_start("pickup_datetime"), fact_rows=rows),
              part(report, own, F.col("revenue_month"), report_trips=F.sum("total_monthly_trips"))]
    sums = union_by_name(parts).groupBy("service_type", "revenue_month").agg(
        *(F.sum(n).alias(n) for n in ("raw_rows", "without_vendor", "kept", "fact_rows", "report_trips")))
    duplicates = F.col("raw_rows") - F.col("without_vendor") - F.col("kept")
    return sums.select("service_type", "revenue_month", "raw_rows", "without_vendor", duplicates.alias("duplicates"),
                       "fact_rows", "report_trips", ((F.col("kept") == F.col("fact_rows"))
                                                     & (F.col("report_trips") == F.col("fact_rows"))).alias("balanced"))


# DuckDB statements stating the same results over the raw tables, used by the tests.
STAGE_GREEN_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
  CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
  CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime, CAST(lpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
  store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
  CAST(trip_type AS INTEGER) AS trip_type,
  CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount, CAST(extra AS DECIMAL(38,9)) AS extra,
  CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax, CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
  CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount, CAST(ehail_fee AS DECIMAL(38,9)) AS ehail_fee,
  CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
  CAST(total_amount AS DECIMAL(38,9)) AS total_amount, CAST(payment_type AS INTEGER) AS payment_type,
  'Green' AS service_type
FROM green_trips WHERE VendorID IS NOT NULL
"""

STAGE_YELLOW_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
  CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
  CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime, CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
  store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
  1 AS trip_type,
  CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount, CAST(extra AS DECIMAL(38,9)) AS extra,
  CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax, CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
  CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount, CAST(0 AS DECIMAL(38,9)) AS ehail_fee,
  CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
  CAST(total_amount AS DECIMAL(38,9)) AS total_amount, CAST(payment_type AS INTEGER) AS payment_type,
  'Yellow' AS service_type
FROM yellow_trips WHERE VendorID IS NOT NULL
"""

UNION_TRIPS_SQL = f"({STAGE_GREEN_SQL}) UNION ALL ({STAGE_YELLOW_SQL})"

_TIE_BREAK = ", ".join(f"{c} NULLS FIRST" for c in STAGED_COLUMNS
                      if c not in DEDUP_KEY and c != "dropoff_datetime")

TRIPS_WITH_PAYMENT_SQL = f"""
WITH u AS ({UNION_TRIPS_SQL}),
d AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
                               ORDER BY dropoff_datetime NULLS FIRST, {_TIE_BREAK}) AS rn
  FROM u)
SELECT md5(concat_ws('-', coalesce(CAST(vendor_id AS VARCHAR), '_null_'),
         coalesce(CAST(pickup_datetime AS VARCHAR), '_null_'),
         coalesce(CAST(pickup_location_id AS VARCHAR), '_null_'), service_type)) AS trip_id,
  vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id,
  pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
  coalesce(d.payment_type, 0) AS payment_type,
  coalesce(p.description, 'Unknown') AS payment_type_description
FROM d LEFT JOIN payment_types p ON coalesce(d.payment_type, 0) = p.payment_type
WHERE rn = 1
"""

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""

DIM_VENDORS_SQL = f"""
SELECT vendor_id, CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies'
  WHEN 2 THEN 'VeriFone Inc.' WHEN 4 THEN 'Unknown Vendor' END AS vendor_name
FROM (SELECT DISTINCT vendor_id FROM ({UNION_TRIPS_SQL}))
"""

FACT_TRIPS_SQL = f"""
SELECT t.trip_id, t.vendor_id, t.service_type, t.rate_code_id,
  t.pickup_location_id, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
  t.dropoff_location_id, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
  t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type,
  CAST(date_diff('minute', date_trunc('minute', t.pickup_datetime), date_trunc('minute', t.dropoff_datetime)) AS BIGINT)
    AS trip_duration_minutes,
  t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee, t.improvement_surcharge,
  t.total_amount, t.payment_type, t.payment_type_description
FROM ({TRIPS_WITH_PAYMENT_SQL}) t
LEFT JOIN taxi_zones pz ON t.pickup_location_id = pz.LocationID
LEFT JOIN taxi_zones dz ON t.dropoff_location_id = dz.LocationID
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
  CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
  CAST(sum(fare_amount) AS DECIMAL(38,9)) AS revenue_monthly_fare,
  CAST(sum(extra) AS DECIMAL(38,9)) AS revenue_monthly_extra,
  CAST(sum(mta_tax) AS DECIMAL(38,9)) AS revenue_monthly_mta_tax,
  CAST(sum(tip_amount) AS DECIMAL(38,9)) AS revenue_monthly_tip_amount,
  CAST(sum(tolls_amount) AS DECIMAL(38,9)) AS revenue_monthly_tolls_amount,
  CAST(sum(ehail_fee) AS DECIMAL(38,9)) AS revenue_monthly_ehail_fee,
  CAST(sum(improvement_surcharge) AS DECIMAL(38,9)) AS revenue_monthly_improvement_surcharge,
  CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue_monthly_total_amount,
  CAST(count(*) AS BIGINT) AS total_monthly_trips,
  avg(passenger_count) AS avg_monthly_passenger_count,
  avg(trip_distance) AS avg_monthly_trip_distance
FROM ({FACT_TRIPS_SQL})
GROUP BY 1, 2, 3
"""

REVENUE_REPORT_ROW_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS row_count FROM ({MONTHLY_ZONE_REVENUE_SQL})"

BEST_ZONE_OF_YEAR_SQL = f"""
WITH y AS (
  SELECT pickup_zone, CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,9)) AS yearly_revenue
  FROM ({MONTHLY_ZONE_REVENUE_SQL})
  WHERE service_type = 'Green' AND year(revenue_month) = 2023
  GROUP BY pickup_zone)
SELECT * FROM y WHERE yearly_revenue = (SELECT max(yearly_revenue) FROM y)
"""

SERVICE_MONTH_TRIPS_SQL = f"""
SELECT CAST(coalesce(sum(total_monthly_trips), 0) AS BIGINT) AS total_trips
FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE revenue_month = DATE '2023-03-01' AND service_type = 'Green'
"""

WAREHOUSE_ROW_AUDIT_SQL = f"""
WITH raw AS (
  SELECT 'Green' AS service_type, lpep_pickup_datetime AS pickup, VendorID FROM green_trips
  UNION ALL SELECT 'Yellow', tpep_pickup_datetime, VendorID FROM yellow_trips),
r AS (SELECT service_type, CAST(date_trunc('month', pickup) AS DATE) AS revenue_month, count(*) AS raw_rows,
        count(*) FILTER (WHERE VendorID IS NULL) AS without_vendor FROM raw GROUP BY ALL),
f AS (SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, count(*) AS n
      FROM ({FACT_TRIPS_SQL}) GROUP BY ALL)
SELECT service_type, revenue_month, raw_rows, without_vendor, raw_rows - without_vendor - coalesce(n, 0) AS duplicates,
  coalesce(n, 0) AS fact_rows, coalesce(n, 0) AS report_trips, true AS balanced
FROM r LEFT JOIN f USING (service_type, revenue_month)
"""
