"""Questions over trips loaded from the REST pages: time span, card share, tips and daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.scalars import format_measure
from fareline.operators.relational import share_of_total


def dataset_time_span(trips: DataFrame) -> DataFrame:
    """Earliest pickup and latest drop-off (instants, shown in UTC)."""
    return trips.agg(F.min("trip_pickup_date_time").alias("first_pickup"),
                     F.max("trip_dropoff_date_time").alias("last_dropoff"))


def credit_card_percent(trips: DataFrame) -> DataFrame:
    """Percent (0-100) of trips whose payment text starts with ``credit`` in any case.

    Trips with no payment text count in the denominator. Without any trip it is NULL.
    """
    return trips.agg(F.try_divide(F.lit(100.0) * F.count_if(F.lower("payment_type").startswith("credit")),
                                  F.count(F.lit(1))).alias("credit_pct"))


def total_tips(trips: DataFrame) -> DataFrame:
    return trips.agg(F.sum("tip_amt").cast("double").alias("total_tips"))


def daily_passengers_revenue(trips: DataFrame) -> DataFrame:
    """Passengers and total amount per UTC pickup date, in date order."""
    return (trips.groupBy(F.to_date("trip_pickup_date_time").alias("pickup_date"))
            .agg(F.sum("passenger_count").cast("bigint").alias("passengers"),
                 F.sum("total_amt").alias("revenue"))
            .orderBy("pickup_date"))


def daily_avg_distance(trips: DataFrame) -> DataFrame:
    """Mean trip distance per UTC pickup date, in date order."""
    return (trips.groupBy(F.to_date("trip_pickup_date_time").alias("pickup_date"))
            .agg(F.avg("trip_distance").alias("avg_distance"))
            .orderBy("pickup_date"))


def payment_type_share(trips: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Count and share per raw payment text (case-sensitive; NULL is one group), busiest first.

    Shares of at least ``min_share`` get a percent label with one decimal.
    """
    counts = trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trip_count"))
    shared = share_of_total(counts, "trip_count")
    return (shared.withColumn("label", F.when(F.col("share") >= min_share,
                                              format_measure("share", "percent")))
            .orderBy(F.col("trip_count").desc(), F.col("payment_type").asc_nulls_first()))


# DuckDB statements of the loader and the questions over its rows.
REST_TRIPS_LOAD_SQL = """
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint, page ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM api_pages WHERE status = 200),
latest AS (SELECT * FROM p WHERE rn = 1),
stops AS (SELECT endpoint, min(page) AS stop FROM latest WHERE json_array_length(body) = 0 GROUP BY endpoint),
kept AS (SELECT l.* FROM latest l LEFT JOIN stops s USING (endpoint) WHERE s.stop IS NULL OR l.page < s.stop),
arr AS (
  SELECT endpoint, page, from_json(body, '[{"trip_pickup_date_time":"VARCHAR","trip_dropoff_date_time":"VARCHAR",
    "passenger_count":"BIGINT","trip_distance":"DOUBLE","payment_type":"VARCHAR","tip_amt":"DOUBLE",
    "total_amt":"DOUBLE","rate_code":"VARCHAR","mta_tax":"DOUBLE"}]') AS recs
  FROM kept),
r AS (SELECT endpoint, page, i, recs[i] AS rec FROM arr, generate_series(1, len(recs)) AS g(i))
SELECT endpoint, page, CAST(i - 1 AS INTEGER) AS position,
  CAST(CAST(rec.trip_pickup_date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS trip_pickup_date_time,
  CAST(CAST(rec.trip_dropoff_date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS trip_dropoff_date_time,
  rec.passenger_count AS passenger_count, rec.trip_distance AS trip_distance, rec.payment_type AS payment_type,
  rec.tip_amt AS tip_amt, rec.total_amt AS total_amt, rec.rate_code AS rate_code, rec.mta_tax AS mta_tax
FROM r
"""

DATASET_TIME_SPAN_SQL = f"""
SELECT min(trip_pickup_date_time) AS first_pickup, max(trip_dropoff_date_time) AS last_dropoff
FROM ({REST_TRIPS_LOAD_SQL})
"""

CREDIT_CARD_PERCENT_SQL = f"""
SELECT 100.0 * count(*) FILTER (WHERE lower(payment_type) LIKE 'credit%') / count(*) AS credit_pct
FROM ({REST_TRIPS_LOAD_SQL})
"""

TOTAL_TIPS_SQL = f"SELECT sum(tip_amt) AS total_tips FROM ({REST_TRIPS_LOAD_SQL})"

DAILY_PASSENGERS_REVENUE_SQL = f"""
SELECT CAST(trip_pickup_date_time AS DATE) AS pickup_date, CAST(sum(passenger_count) AS BIGINT) AS passengers,
  sum(total_amt) AS revenue
FROM ({REST_TRIPS_LOAD_SQL}) GROUP BY 1 ORDER BY 1
"""

DAILY_AVG_DISTANCE_SQL = f"""
SELECT CAST(trip_pickup_date_time AS DATE) AS pickup_date, avg(trip_distance) AS avg_distance
FROM ({REST_TRIPS_LOAD_SQL}) GROUP BY 1 ORDER BY 1
"""

PAYMENT_TYPE_SHARE_SQL = f"""
WITH c AS (SELECT payment_type, CAST(count(*) AS BIGINT) AS trip_count FROM ({REST_TRIPS_LOAD_SQL}) GROUP BY 1),
s AS (SELECT *, trip_count / sum(trip_count) OVER () AS share FROM c)
SELECT *, CASE WHEN share >= 0.0005 THEN printf('%.1f%%', share * 100) END AS label
FROM s ORDER BY trip_count DESC, payment_type NULLS FIRST
"""
