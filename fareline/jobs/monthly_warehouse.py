"""A trip warehouse that takes in new monthly files without being rebuilt.

Trips, facts and the revenue report are stored by pickup month. Arriving trips are compared
with the stored ones of the months they fall in. Only those that are new, or that win over a
stored trip with the same key, go on: their months are rewritten in the trip and fact tables, and
the report's rows of these months are summed anew, which takes out what a displaced trip
had added. Other months' files are neither read nor written, and applying the same files
again changes nothing. A file whose contents were corrected needs a rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.scalars import month_start
from fareline.jobs.warehouse import typed_payment_lookup, typed_zone_lookup
from fareline.operators.materialize import (append_table, merge_upsert, overwrite_partitions, replace_partitions,
                                            replace_table, run_together)
from fareline.operators.quality import Check, raise_on_failure, run_checks
from fareline.operators.relational import among
from fareline.plans import warehouse as wh
from fareline.session import prepare
from fareline.tables import Workspace, read_table, staged_copy

FILE_MONTH = "file_month"
PICKUP_MONTH = "pickup_month"
SERVICES = {"green": wh.stage_green, "yellow": wh.stage_yellow}
TRIP_CHECKS = [Check("not_null", "trip_id"), Check("unique", "trip_id")]


def staged_months(feeds: dict[str, DataFrame], months: Sequence[str]) -> dict[str, DataFrame]:
    """Staged trips of each service's files of these months (``yyyy-MM``), tagged with the month."""
    return {service: reduce(DataFrame.unionByName, [
        SERVICES[service](feed.where(F.col("filename").contains(f"_{month}."))).withColumn(FILE_MONTH, F.lit(month))
        for month in months]) for service, feed in feeds.items()}


def by_pickup_month(trips: DataFrame) -> DataFrame:
    return trips.withColumn(PICKUP_MONTH, month_start("pickup_datetime"))


def payments_of(ws: Workspace) -> DataFrame:
    return ws.table("payment_lookup").toDF("payment_type", "description")


def build(ws: Workspace, feeds: dict[str, DataFrame], months: Sequence[str], payments: DataFrame, zones: DataFrame) -> None:
    """Every table from the files of these months."""
    staged = staged_months(feeds, months)
    run_together(
        lambda: replace_table(ws, typed_payment_lookup(payments), "payment_lookup"),
        lambda: replace_table(ws, typed_zone_lookup(zones), "zone_lookup"),
        lambda: replace_table(ws, wh.dim_zones(zones), "dim_zones"),
        *(lambda s=service, rows=rows: replace_table(ws, rows, f"stage_{s}_trips", [FILE_MONTH]) for service, rows in staged.items()))
    replace_table(ws, wh.trips_unioned(ws.table("stage_green_trips"), ws.table("stage_yellow_trips")), "union_trips", [FILE_MONTH], gathered=True)
    trips = by_pickup_month(wh.trips_with_payment(ws.table("union_trips"), payments_of(ws)))
    run_together(lambda: replace_table(ws, trips, "trips_with_payment", [PICKUP_MONTH]),
                 lambda: replace_table(ws, wh.dim_vendors(ws.table("union_trips")), "dim_vendors"))
    replace_table(ws, by_pickup_month(wh.fact_trips(ws.table("trips_with_payment"), ws.table("zone_lookup"))), "fact_trips", [PICKUP_MONTH],
                  gathered=True)
    raise_on_failure(run_checks(ws.table("fact_trips"), TRIP_CHECKS))
    replace_table(ws, wh.monthly_zone_revenue(ws.table("fact_trips")), "monthly_zone_revenue", ["revenue_month"])


def winning_trips(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Arrived trips that are not stored, or that come before the stored trip with their key in
    the order in which duplicates are chosen (the earliest drop-off first)."""
    rank = F.struct("dropoff_datetime", *(c for c in wh.STAGED_COLUMNS if c not in wh.DEDUP_KEY and c != "dropoff_datetime"))
    known = stored.select("trip_id", rank.alias("stored"))
    return (arrived.withColumn("arrived", rank).join(known, "trip_id", "left")
            .where(F.col("stored").isNull() | (F.col("arrived") < F.col("stored"))).drop("arrived", "stored"))


def add_months(ws: Workspace, feeds: dict[str, DataFrame], months: Sequence[str]) -> list:
    """Takes in the files of these months; returns the pickup months that changed.

    The run fails if a stored trip id is missing or repeated afterwards, before the report
    is touched."""
    staged = staged_months(feeds, months)
    run_together(*(lambda s=service, rows=rows: overwrite_partitions(ws, rows, f"stage_{s}_trips", FILE_MONTH)
                   for service, rows in staged.items()))
    files = F.col(FILE_MONTH).isin(list(months))
    union = wh.trips_unioned(ws.table("stage_green_trips").where(files), ws.table("stage_yellow_trips").where(files))
    overwrite_partitions(ws, union, "union_trips", FILE_MONTH)
    arriving = ws.table("union_trips").where(files)
    vendors = wh.dim_vendors(arriving).join(ws.table("dim_vendors").select("vendor_id"), "vendor_id", "left_anti")
    with staged_copy(vendors, "new-vendors") as new:
        append_table(ws, new, "dim_vendors")

    arrived = by_pickup_month(wh.trips_with_payment(arriving, payments_of(ws)))
    touched = [r[0] for r in arriving.select(month_start("pickup_datetime")).distinct().collect()]
    stored = ws.table("trips_with_payment").where(among(PICKUP_MONTH, touched))
    with staged_copy(winning_trips(arrived, stored), "winning-trips") as winners:
        changed = [r[0] for r in winners.select(PICKUP_MONTH).distinct().collect()]
        if not changed:
            return []
        merge_upsert(ws, winners, "trips_with_payment", ["trip_id"], PICKUP_MONTH)
        merge_upsert(ws, by_pickup_month(wh.fact_trips(winners, ws.table("zone_lookup"))), "fact_trips", ["trip_id"], PICKUP_MONTH)
    facts = ws.table("fact_trips").where(among(PICKUP_MONTH, changed))
    raise_on_failure(run_checks(facts, TRIP_CHECKS))
    replace_partitions(ws, wh.monthly_zone_revenue(facts), "monthly_zone_revenue", "revenue_month",
                       facts.select(F.col(PICKUP_MONTH).alias("revenue_month")).distinct(), reads_target=False)
    return changed


def warehouse_month_increment(spark: SparkSession, tables_dir: str, arriving: Sequence[str] = ("2023-06",)) -> DataFrame:
    """The revenue report after the files of the ``arriving`` months joined a warehouse that was
    built from all earlier ones."""
    prepare(spark)
    ws = Workspace(spark, "monthly_warehouse", tables_dir)
    feeds = {service: read_table(spark, tables_dir, f"{service}_trips") for service in SERVICES}
    names = reduce(DataFrame.union, [feed.select("filename") for feed in feeds.values()]).distinct()
    months = [r[0] for r in names.select(F.regexp_extract("filename", r"(\d{4}-\d{2})", 1)).distinct().collect()]
    build(ws, feeds, sorted(m for m in months if m < min(arriving)), read_table(spark, tables_dir, "payment_types"),
          read_table(spark, tables_dir, "taxi_zones"))
    add_months(ws, feeds, arriving)
    report = ws.table("monthly_zone_revenue")
    return report.select("pickup_zone", "revenue_month", *(c for c in report.columns if c not in ("pickup_zone", "revenue_month")))
