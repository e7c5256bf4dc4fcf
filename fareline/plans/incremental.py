"""Incremental trip pipeline for one run window: append raw monthly files, restage the
window, check it, and rebuild the report's days.

The staged table is partitioned by pickup date and the report by trip date, so a run
reads and rewrites only the days that its window or its new files touch. Rerunning a window leaves both tables
unchanged; running adjacent windows one after another equals one run over their union.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.scalars import file_month
from fareline.operators.materialize import append_table, replace_partitions, replace_table
from fareline.operators.quality import Check, raise_on_failure, require_rows, run_checks
from fareline.operators.relational import dedup_keep_first, lookup
from fareline.plans.feeds import FEED_TIMES
from fareline.tables import Workspace, staged_copy

log = logging.getLogger(__name__)

RAW_COLUMNS = ["taxi_type", "filename", "pickup_datetime", "dropoff_datetime",
               "pickup_location_id", "dropoff_location_id", "fare_amount", "payment_type",
               "passenger_count", "trip_distance", "total_amount"]

STAGED_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id",
              "dropoff_location_id", "fare_amount"]

STAGED_COLUMNS = [*STAGED_KEY, "taxi_type", "payment_type_name"]


def raw_rows(feed: DataFrame, service: str) -> DataFrame:
    """A raw feed renamed to the raw-table columns, tagged with its lower-case service."""
    pickup, dropoff = FEED_TIMES[service]
    return feed.select(
        F.lit(service.lower()).alias("taxi_type"), F.col("filename"),
        F.col(pickup).cast("timestamp").alias("pickup_datetime"),
        F.col(dropoff).cast("timestamp").alias("dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("payment_type").cast("int").alias("payment_type"),
        F.col("passenger_count").cast("double").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("total_amount").cast("double").alias("total_amount"))


def month_starts(start: str, end: str) -> list[dt.date]:
    """First days of months lying in the closed range ``[start, end]``."""
    lo = dt.date.fromisoformat(start[:10])
    hi = dt.date.fromisoformat(end[:10])
    months, y, m = [], lo.year, lo.month
    if lo.day != 1:
        m += 1
        if m > 12:
            y, m = y + 1, 1
    while dt.date(y, m, 1) <= hi:
        months.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def files_in_window(feeds: dict[str, DataFrame], services: Sequence[str],
                    start: str, end: str) -> tuple[DataFrame | None, list[tuple[str, str]]]:
    """Raw rows of the files whose month's first day lies in ``[start, end]``.

    Returns the rows (``None`` if no service is chosen) and the requested
    ``(service, month)`` pairs that have no file.
    """
    wanted = month_starts(start, end)
    parts, missing = [], []
    for service in services:
        feed = feeds[service]
        # File names of the window's months: a one-column scan bounded by the file count.
        names = [r[0] for r in feed.select("filename").distinct()
                 .where(file_month("filename").isin(wanted)).collect()]
        present = {dt.date.fromisoformat(m + "-01") for m in
                   (re.search(r"\d{4}-\d{2}", n).group(0) for n in names)}
        missing += [(service, m.isoformat()[:7]) for m in wanted if m not in present]
        # Exact names push down to the Parquet scan and skip row groups of other files.
        in_window = feed.where(F.col("filename").isin(names)) if names else feed.where(F.lit(False))
        parts.append(raw_rows(in_window, service))
    if not parts:
        return None, missing
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows, missing


def append_raw(ws: Workspace, feeds: dict[str, DataFrame], services: Sequence[str],
               start: str, end: str, table: str = "raw_trips") -> tuple[DataFrame, list]:
    """Appends the qualifying files' rows to the raw table; returns the rows and missing months.

    The raw table is partitioned by pickup date, so a later run reads only the days
    of its window however long the table's history grows. A run with nothing to
    load appends nothing and returns an empty frame.
    """
    rows, missing = files_in_window(feeds, services, start, end)
    if rows is None:
        rows = ws.spark.createDataFrame([], _raw_schema())
    append_table(ws, rows.withColumn("pickup_date", F.to_date("pickup_datetime")), table,
                 partition_by=["pickup_date"])
    return rows, missing


def report_missing(ws: Workspace, missing: list[tuple[str, str]], table: str = "missing_months") -> None:
    """Logs the requested months that had no file and records them in a small table."""
    if missing:
        log.warning("no file for requested months: %s", ", ".join(f"{s} {m}" for s, m in missing))
    replace_table(ws, ws.spark.createDataFrame(missing, "service string, month string"), table)


def _raw_schema() -> str:
    return ("taxi_type string, filename string, pickup_datetime timestamp, dropoff_datetime timestamp, "
            "pickup_location_id int, dropoff_location_id int, fare_amount double, payment_type int, "
            "passenger_count double, trip_distance double, total_amount double")


def stage_window(raw: DataFrame, payments: DataFrame, start: str, end: str) -> DataFrame:
    """Raw trips picked up in ``[start, end)``, staged."""
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    return stage_trips(raw.where((F.col("pickup_datetime") >= lo) & (F.col("pickup_datetime") < hi)), payments)


def stage_trips(raw: DataFrame, payments: DataFrame) -> DataFrame:
    """Raw trips with payment names, one row per trip identity.

    The identity is pickup and drop-off time, both zone ids and fare, NULLs equal; a
    trip reported by two services keeps one row (the first by service, then name).
    """
    pay = lookup(payments.select(F.col("payment_type_id").alias("_code"), "payment_type_name"))
    named = raw.join(pay, raw["payment_type"] == pay["_code"], "left")
    order = [F.col("taxi_type").asc_nulls_first(), F.col("payment_type_name").asc_nulls_first()]
    return dedup_keep_first(named, STAGED_KEY, order).select(*STAGED_COLUMNS)


def _days(spark: SparkSession, start: str, end: str, name: str) -> DataFrame:
    """Calendar days overlapping ``[start, end)``, one row each."""
    return spark.sql(
        f"SELECT explode(sequence(to_date(TIMESTAMP'{start}'), "
        f"to_date(TIMESTAMP'{end}' - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS {name}")


def replace_staged_window(ws: Workspace, staged: DataFrame, start: str, end: str,
                          table: str = "staged_trips") -> None:
    """Deletes staged rows picked up in the window, then inserts ``staged``.

    Only the pickup-date partitions the window overlaps are read and rewritten.
    """
    spark = ws.spark
    touched = _days(spark, start, end, "pickup_date")
    new = staged.withColumn("pickup_date", F.to_date("pickup_datetime"))
    if ws.exists(table):
        lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
        old = ws.table(table)
        survivors = (old.join(F.broadcast(touched), "pickup_date", "left_semi")
                     .where(~((F.col("pickup_datetime") >= lo) & (F.col("pickup_datetime") < hi))))
        new = survivors.unionByName(new)
    replace_partitions(ws, new, table, "pickup_date", touched)


STAGED_CHECKS = [Check("not_null", "pickup_datetime")]


def report_days(staged: DataFrame, start: str, end: str) -> DataFrame:
    """Trips, total and mean fare per (date, taxi type, payment name) over the window's whole days."""
    lo = F.to_date(F.lit(start[:10]))
    hi = F.date_add(F.to_date(F.to_timestamp(F.lit(end)) - F.expr("INTERVAL 1 MICROSECOND")), 1)
    days = staged.where((F.to_date("pickup_datetime") >= lo) & (F.to_date("pickup_datetime") < hi))
    return daily_report(days)


def daily_report(staged: DataFrame) -> DataFrame:
    return (staged.groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type",
                         F.col("payment_type_name").alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum("fare_amount").alias("total_fare"),
                 F.avg("fare_amount").alias("avg_fare")))


REPORT_CHECKS = [Check("non_negative", "trip_count"),
                 Check("primary_key", "trip_date,taxi_type,payment_type")]


def replace_report_days(ws: Workspace, report: DataFrame, start: str, end: str,
                        table: str = "trips_report") -> None:
    """Rewrites the report's rows for every whole day the window overlaps.

    ``report`` is computed from the staged table, never from the report itself.
    """
    whole_start = f"{start[:10]} 00:00:00"
    touched = _days(ws.spark, whole_start, end, "trip_date")
    replace_partitions(ws, report, table, "trip_date", touched, reads_target=False)


def covered(windows: Sequence[tuple[str, str]]) -> Column:
    """Whether a pickup lies in any of the windows; windows that touch are merged first."""
    merged: list[tuple[str, str]] = []
    for start, end in sorted(windows):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    pickup, at = F.col("pickup_datetime"), lambda text: F.to_timestamp(F.lit(text))
    return reduce(Column.__or__, [(pickup >= at(start)) & (pickup < at(end)) for start, end in merged])


def run_window(ws: Workspace, feeds: dict[str, DataFrame], payments: DataFrame,
               services: Sequence[str], start: str, end: str) -> DataFrame:
    """One incremental run: append raw files, restage the window, check, rebuild report days.

    New files may hold late trips of windows that ran before; their days are restaged and
    reported too, so windows run one after another equal one run over all of them. Raises
    :class:`~fareline.operators.quality.CheckFailed` (and writes no report) when a new row
    has no pickup time or nothing is staged. Returns the report rows of the window's days.
    """
    spark = ws.spark
    new, _ = append_raw(ws, feeds, services, start, end)
    raise_on_failure(run_checks(new, STAGED_CHECKS))
    earlier = [tuple(r) for r in ws.table("run_windows").distinct().collect()] if ws.exists("run_windows") else []
    inside = covered([*earlier, (start, end)])
    # Calendar days, so the list is short whatever the number of trips.
    touched = (_days(spark, start, end, "pickup_date")
               .union(new.where(inside).select(F.to_date("pickup_datetime"))).distinct())
    days = [r[0] for r in touched.collect()]
    touched = spark.createDataFrame([(d,) for d in days], "pickup_date date")
    raw = ws.table("raw_trips").where(F.col("pickup_date").isin(days) & inside)
    replace_partitions(ws, stage_trips(raw, payments).withColumn("pickup_date", F.to_date("pickup_datetime")),
                       "staged_trips", "pickup_date", touched)
    staged = ws.table("staged_trips")
    require_rows(staged, "staged_trips")
    with staged_copy(daily_report(staged.where(F.col("pickup_date").isin(days))), "report") as report:
        raise_on_failure(run_checks(report, REPORT_CHECKS))
        replace_partitions(ws, report, "trips_report", "trip_date",
                           touched.withColumnRenamed("pickup_date", "trip_date"), reads_target=False)
    append_table(ws, spark.createDataFrame([(start, end)], "start string, end string"), "run_windows")
    return report_rows(ws.table("trips_report"), start, end)


def report_rows(report: DataFrame, start: str, end: str) -> DataFrame:
    lo = F.to_date(F.lit(start[:10]))
    hi = F.date_add(F.to_date(F.to_timestamp(F.lit(end)) - F.expr("INTERVAL 1 MICROSECOND")), 1)
    return (report.where((F.col("trip_date") >= lo) & (F.col("trip_date") < hi))
            .select("trip_date", "taxi_type", "payment_type", "trip_count", "total_fare", "avg_fare"))


# DuckDB statements of the raw append, the staged window and the report.
RAW_TRIPS_APPEND_SQL = """
SELECT 'yellow' AS taxi_type, filename, tpep_pickup_datetime AS pickup_datetime,
  tpep_dropoff_datetime AS dropoff_datetime, PULocationID AS pickup_location_id,
  DOLocationID AS dropoff_location_id, fare_amount, CAST(payment_type AS INTEGER) AS payment_type,
  passenger_count, trip_distance, total_amount
FROM yellow_trips WHERE regexp_extract(filename, '(\\d{4}-\\d{2})', 1) BETWEEN '2023-02' AND '2023-03'
UNION ALL
SELECT 'green', filename, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
  fare_amount, CAST(payment_type AS INTEGER), passenger_count, trip_distance, total_amount
FROM green_trips WHERE regexp_extract(filename, '(\\d{4}-\\d{2})', 1) BETWEEN '2023-02' AND '2023-03'
"""

_ALL_RAW = """
SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
  PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, fare_amount,
  CAST(payment_type AS INTEGER) AS payment_type FROM yellow_trips
UNION ALL
SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount,
  CAST(payment_type AS INTEGER) FROM green_trips
"""

STAGE_TRIPS_WINDOW_KEYS_SQL = f"""
SELECT DISTINCT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
FROM ({_ALL_RAW})
WHERE pickup_datetime >= TIMESTAMP '2023-03-01 00:00:00' AND pickup_datetime < TIMESTAMP '2023-04-01 00:00:00'
"""

STAGE_TRIPS_WINDOW_SQL = f"""
WITH w AS (
  SELECT r.*, p.description AS payment_type_name FROM ({_ALL_RAW}) r
  LEFT JOIN payment_types p ON r.payment_type = p.payment_type
  WHERE pickup_datetime >= TIMESTAMP '2023-03-01 00:00:00' AND pickup_datetime < TIMESTAMP '2023-04-01 00:00:00'),
d AS (SELECT *, row_number() OVER (
        PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
        ORDER BY taxi_type NULLS FIRST, payment_type_name NULLS FIRST) AS rn FROM w)
SELECT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount, taxi_type,
  payment_type_name FROM d WHERE rn = 1
"""

DAILY_TRIPS_REPORT_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name AS payment_type,
  CAST(count(*) AS BIGINT) AS trip_count, sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare
FROM ({STAGE_TRIPS_WINDOW_SQL})
GROUP BY 1, 2, 3
"""
