"""A trip warehouse in which a reissued monthly file replaces the one of the same name.

All tables change together, once they pass their checks (see :mod:`fareline.releases`). Only
pickup months in which the two versions of the file differ are computed anew, from all trips of
these months, so a trip that was dropped as the duplicate of a withdrawn row comes back.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.jobs.monthly_warehouse import SERVICES, TRIP_CHECKS
from fareline.jobs.warehouse import typed_payment_lookup, typed_zone_lookup
from fareline.operators.materialize import run_together
from fareline.operators.quality import Check, CheckFailed, raise_on_failure, run_checks
from fareline.plans import warehouse as wh
from fareline.releases import Release

WHOLE = "all"
STAGED_CHECKS = [Check("not_null", "pickup_datetime")]


def month_of(column: str) -> Column:
    return F.date_format(column, "yyyy-MM")


def in_months(column: str, months: list[str]) -> Column:
    """Whether a time lies in one of the months, as ranges that a Parquet scan can skip files by."""
    start = lambda m: F.to_timestamp(F.lit(f"{m}-01"))
    return reduce(or_, [(F.col(column) >= start(m)) & (F.col(column) < F.add_months(start(m), 1).cast("timestamp")) for m in months])


def _store_models(release: Release, trips: DataFrame, months: list[str] | None) -> None:
    """Stores what is computed from trips, for all months or for some of which ``trips`` holds every row."""
    payments = release.table("payment_lookup").toDF("payment_type", "description")
    part = month_of("pickup_datetime")
    run_together(lambda: release.store("trips_with_payment", wh.trips_with_payment(trips, payments), part, months),
                 lambda: release.store("dim_vendors", wh.dim_vendors(release.table("union_trips")), F.lit(WHOLE)))
    paid = release.table("trips_with_payment", months)
    release.store("fact_trips", wh.fact_trips(paid, release.table("zone_lookup")), part, months, gathered=True)
    facts = release.table("fact_trips", months)
    raise_on_failure(run_checks(facts, TRIP_CHECKS))
    release.store("monthly_zone_revenue", wh.monthly_zone_revenue(facts), month_of("revenue_month"), months)


def build(spark: SparkSession, root: str, feeds: dict[str, DataFrame], payments: DataFrame, zones: DataFrame) -> None:
    """Publishes every warehouse table, from all files of the feeds."""
    release = Release(spark, root)
    try:
        run_together(
            lambda: release.store("payment_lookup", typed_payment_lookup(payments), F.lit(WHOLE)),
            lambda: release.store("zone_lookup", typed_zone_lookup(zones), F.lit(WHOLE)),
            lambda: release.store("dim_zones", wh.dim_zones(zones), F.lit(WHOLE)),
            *(lambda s=s: release.store(f"stage_{s}_trips", SERVICES[s](feeds[s], "filename"), F.col("filename")) for s in SERVICES))
        release.store("union_trips", wh.trips_unioned(*(release.table(f"stage_{s}_trips") for s in SERVICES)), F.col("filename"), gathered=True)
        trips = release.table("union_trips")
        raise_on_failure(run_checks(trips, STAGED_CHECKS))
        _store_models(release, trips, None)
        release.publish()
    except BaseException:
        release.discard()
        raise


def replace_file(spark: SparkSession, root: str, service: str, filename: str, rows: DataFrame) -> list[str]:
    """Publishes the warehouse with ``rows`` in place of the stored file of that name; returns the
    pickup months that changed, none if the file is the same as before.

    If a check fails, :class:`CheckFailed` is raised and readers keep the tables that they have."""
    release = Release(spark, root)
    stage = f"stage_{service}_trips"
    before = release.table(stage, [filename])
    try:
        reissued = SERVICES[service](rows.withColumn("filename", F.lit(filename)), "filename").select(*before.columns)
        release.store(stage, reissued, F.col("filename"), [filename])
        after = release.table(stage, [filename])
        raise_on_failure(run_checks(after, STAGED_CHECKS))
        differing = before.exceptAll(after).unionByName(after.exceptAll(before))
        months = sorted(r[0] for r in differing.select(month_of("pickup_datetime")).distinct().collect())
        if not months:
            release.discard()
            return []
        release.store("union_trips", after, F.col("filename"), [filename], gathered=True)
        _store_models(release, release.table("union_trips").where(in_months("pickup_datetime", months)), months)
        release.publish()
        return months
    except BaseException:
        release.discard()
        raise


def take_files(spark: SparkSession, root: str, files: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Replaces files, given as service, name and rows, in turn; returns what became of each.

    A file that fails a check is reported with the reason, and the next one is taken."""
    outcomes = []
    for service, filename, rows in files:
        try:
            months, reason = replace_file(spark, root, service, filename, rows), None
        except CheckFailed as error:
            months, reason = [], str(error)
        outcomes.append((filename, reason is None, months, reason))
    report = spark.createDataFrame(outcomes, "filename string, accepted boolean, changed_months array<string>, reason string")
    report.coalesce(1).write.mode("append").parquet(f"{root}/file_reports")
    return report
