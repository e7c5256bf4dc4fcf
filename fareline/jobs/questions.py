"""Question and report jobs over the raw feeds, with the parameters they are asked with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.plans import feeds, questions as q, traffic
from fareline.session import prepare
from fareline.tables import read_table


def _feeds(spark: SparkSession, tables_dir: str, names=("yellow", "green")) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, f"{n}_trips") for n in names}


def short_trip_count(spark: SparkSession, tables_dir: str, lo: str = "2023-03-01 00:00:00",
                     hi: str = "2023-03-31 23:59:59", max_miles: float = 1.0) -> DataFrame:
    prepare(spark)
    return q.short_trip_count(read_table(spark, tables_dir, "green_trips"),
                              "lpep_pickup_datetime", lo, hi, max_miles)


def longest_trip_day(spark: SparkSession, tables_dir: str, cap: float = 100.0) -> DataFrame:
    prepare(spark)
    return q.longest_trip_day(read_table(spark, tables_dir, "green_trips"), "lpep_pickup_datetime", cap)


def top_revenue_zone_on_day(spark: SparkSession, tables_dir: str, day: str = "2023-03-14") -> DataFrame:
    prepare(spark)
    return q.top_revenue_zone_on_day(read_table(spark, tables_dir, "green_trips"),
                                     read_table(spark, tables_dir, "taxi_zones"),
                                     "lpep_pickup_datetime", day)


def top_tip_dropoff_zone(spark: SparkSession, tables_dir: str, pickup_zone_id: int = 74,
                         lo: str = "2023-03-01 00:00:00", hi: str = "2023-03-31 23:59:59") -> DataFrame:
    prepare(spark)
    return q.top_tip_dropoff_zone(read_table(spark, tables_dir, "green_trips"),
                                  read_table(spark, tables_dir, "taxi_zones"),
                                  "lpep_pickup_datetime", lo, hi, pickup_zone_id)


def rows_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    f = _feeds(spark, tables_dir)
    return q.rows_by_source_file(f["yellow"], f["green"], [
        ("yellow", "yellow_tripdata_2023%"), ("green", "green_tripdata_2023%"),
        ("yellow", "yellow_tripdata_2023-03.parquet")])


def distinct_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return q.distinct_count(read_table(spark, tables_dir, "yellow_trips"), "PULocationID", "n")


def distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return q.distinct_routes(read_table(spark, tables_dir, "yellow_trips"))


def zero_fare_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return q.zero_fare_count(read_table(spark, tables_dir, "yellow_trips"))


def trips_on_day(spark: SparkSession, tables_dir: str, day: str = "2023-03-15") -> DataFrame:
    prepare(spark)
    return q.trips_on_day(read_table(spark, tables_dir, "yellow_trips"), "tpep_pickup_datetime", day)


def longest_trip_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return q.longest_trip_hours(read_table(spark, tables_dir, "yellow_trips"),
                                "tpep_pickup_datetime", "tpep_dropoff_datetime")


def least_frequent_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return q.least_frequent_pickup_zone(read_table(spark, tables_dir, "yellow_trips"),
                                        read_table(spark, tables_dir, "taxi_zones"))


def trips_for_licensee(spark: SparkSession, tables_dir: str, licence: str = "HV0103") -> DataFrame:
    prepare(spark)
    return q.trips_for_licensee(read_table(spark, tables_dir, "fhv_trips"), licence)


def fhv_trip_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return q.fhv_trip_categories(read_table(spark, tables_dir, "fhv_trips"))


def late_file_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return feeds.late_file_rows(_feeds(spark, tables_dir))


def trip_anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return feeds.trip_anomalies(_feeds(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"))


def zone_monthly_volume_all_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return feeds.zone_monthly_volume(_feeds(spark, tables_dir, ("yellow", "green", "fhv")))


def cross_service_duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    f = _feeds(spark, tables_dir)
    return feeds.cross_service_duplicates(f["yellow"], f["green"])


def combined_service_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    f = _feeds(spark, tables_dir)
    return feeds.combined_service_counts(f["green"], f["yellow"])


def approx_distinct_routes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return feeds.approx_distinct_routes_by_month(read_table(spark, tables_dir, "yellow_trips"))


def approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return feeds.approx_fare_quantiles(_feeds(spark, tables_dir))


def approx_top_pickup_zones(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    prepare(spark)
    return feeds.heavy_pickup_zones(read_table(spark, tables_dir, "yellow_trips"), min_share)


def route_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return feeds.route_travel_times(_feeds(spark, tables_dir, ("yellow", "green", "fhv")))


def fhv_service_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return feeds.fhv_service_report(read_table(spark, tables_dir, "fhv_trips"))


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return traffic.trips_under_way(traffic.distinct_trips(_feeds(spark, tables_dir, ("yellow", "green", "fhv"))))


def shared_ride_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return traffic.shared_ride_potential(_feeds(spark, tables_dir))
