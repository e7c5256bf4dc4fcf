"""Warehouse jobs: each model on its own, the report and the full rebuild."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.materialize import replace_table, run_together
from fareline.operators.quality import Check, run_checks, raise_on_failure
from fareline.plans import warehouse as wh
from fareline.session import prepare
from fareline.tables import Workspace, inputs_stamp, read_table


def _staged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    green = wh.stage_green(read_table(spark, tables_dir, "green_trips"))
    yellow = wh.stage_yellow(read_table(spark, tables_dir, "yellow_trips"))
    return green, yellow


def stage_green_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return wh.stage_green(read_table(spark, tables_dir, "green_trips"))


def stage_yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return wh.stage_yellow(read_table(spark, tables_dir, "yellow_trips"))


def union_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return wh.trips_unioned(*_staged(spark, tables_dir))


def trips_with_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    trips = wh.trips_unioned(*_staged(spark, tables_dir))
    return wh.trips_with_payment(trips, read_table(spark, tables_dir, "payment_types"))


def dim_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return wh.dim_zones(read_table(spark, tables_dir, "taxi_zones"))


def dim_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return wh.dim_vendors(wh.trips_unioned(*_staged(spark, tables_dir)))


def fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return wh.fact_trips(trips_with_payment(spark, tables_dir),
                         read_table(spark, tables_dir, "taxi_zones"))


REPORT_INPUTS = ["green_trips", "yellow_trips", "payment_types", "taxi_zones"]


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report, written as a table (replacing earlier contents) and read back.

    The state of the input files is stored beside it, to tell later whether it still holds."""
    ws = Workspace(spark, "revenue_report", tables_dir)
    inputs = inputs_stamp(spark, tables_dir, REPORT_INPUTS)
    replace_table(ws, wh.monthly_zone_revenue(fact_trips(spark, tables_dir)), "monthly_zone_revenue")
    replace_table(ws, spark.createDataFrame([(inputs,)], "inputs string"), "report_inputs")
    return ws.table("monthly_zone_revenue")


def monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return _report(spark, tables_dir)


def _stored_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as last built by :func:`monthly_zone_revenue`; built now if it never was, or
    if an input file has changed since."""
    ws = Workspace(spark, "revenue_report", tables_dir)
    built_from = ws.table("report_inputs").first()[0] if ws.exists("report_inputs") else None
    if built_from == inputs_stamp(spark, tables_dir, REPORT_INPUTS):
        return ws.table("monthly_zone_revenue")
    return _report(spark, tables_dir)


def revenue_report_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return wh.report_row_count(_stored_report(spark, tables_dir))


def best_zone_of_year(spark: SparkSession, tables_dir: str, year: int = 2023,
                      service: str = "Green") -> DataFrame:
    prepare(spark)
    return wh.best_zone_of_year(_stored_report(spark, tables_dir), year, service)


def service_month_trips(spark: SparkSession, tables_dir: str, month: str = "2023-03-01",
                        service: str = "Green") -> DataFrame:
    prepare(spark)
    return wh.service_month_trips(_stored_report(spark, tables_dir), month, service)


def typed_payment_lookup(payments: DataFrame) -> DataFrame:
    """Payment lookup with the typed key and name columns."""
    return payments.select(F.col("payment_type").cast("int").alias("payment_type_id"),
                           F.col("description").cast("string").alias("payment_type_name"))


def typed_zone_lookup(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("LocationID").cast("int").alias("LocationID"),
                        F.col("Borough").cast("string").alias("Borough"),
                        F.col("Zone").cast("string").alias("Zone"),
                        F.col("service_zone").cast("string").alias("service_zone"))


def warehouse_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds every warehouse table from the raw trips and lookups.

    Each model reads its upstream table, not the upstream plan, so no step is
    computed twice. Models that do not depend on each other are written as
    concurrent Spark jobs, in waves that follow the dependencies. The fact table's
    ``trip_id`` must be present and unique, or the run stops before the report.
    Returns each written table's row count.
    """
    prepare(spark)
    ws = Workspace(spark, "warehouse", tables_dir)
    counts: dict[str, int] = {}

    def build(name: str, df: DataFrame) -> Callable[[], DataFrame]:
        def step() -> DataFrame:
            counts[name] = replace_table(ws, df, name)
            return ws.table(name)
        return step

    payments, zones, green, yellow = run_together(
        build("payment_lookup", typed_payment_lookup(read_table(spark, tables_dir, "payment_types"))),
        build("zone_lookup", typed_zone_lookup(read_table(spark, tables_dir, "taxi_zones"))),
        build("stage_green_trips", wh.stage_green(read_table(spark, tables_dir, "green_trips"))),
        build("stage_yellow_trips", wh.stage_yellow(read_table(spark, tables_dir, "yellow_trips"))))
    unioned, _ = run_together(build("union_trips", wh.trips_unioned(green, yellow)),
                              build("dim_zones", wh.dim_zones(zones)))
    with_payment, _ = run_together(
        build("trips_with_payment", wh.trips_with_payment(
            unioned, payments.select(F.col("payment_type_id").alias("payment_type"),
                                     F.col("payment_type_name").alias("description")))),
        build("dim_vendors", wh.dim_vendors(unioned)))
    fact = build("fact_trips", wh.fact_trips(with_payment, zones))()
    raise_on_failure(run_checks(fact, [Check("not_null", "trip_id"), Check("unique", "trip_id")]))
    build("monthly_zone_revenue", wh.monthly_zone_revenue(fact))()
    return spark.createDataFrame([(name, counts[name]) for name in WAREHOUSE_TABLES],
                                 "table_name string, row_count bigint")


# Tables the full refresh writes, in dependency order.
WAREHOUSE_TABLES = ["payment_lookup", "zone_lookup", "stage_green_trips", "stage_yellow_trips",
                    "union_trips", "trips_with_payment", "dim_zones", "dim_vendors", "fact_trips",
                    "monthly_zone_revenue"]


# Checks on the fact table: trip ids must be present and unique (blocking); the
# others describe the data and are reported without stopping the run.
FACT_CHECKS = [
    Check("not_null", "trip_id"),
    Check("unique", "trip_id"),
    Check("not_null", "pickup_datetime", blocking=False),
    Check("positive", "trip_distance", blocking=False),
    Check("non_negative", "total_amount", blocking=False),
    Check("accepted_values", "service_type", values=("Green", "Yellow"), blocking=False),
    Check("primary_key", "vendor_id,pickup_datetime,pickup_location_id,service_type", blocking=False),
]


def trip_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materializes the fact table, checks it in one pass,
    and fails when a blocking check fails. Returns one row per check."""
    prepare(spark)
    ws = Workspace(spark, "quality", tables_dir)
    replace_table(ws, fact_trips(spark, tables_dir), "fact_trips")
    results = run_checks(ws.table("fact_trips"), FACT_CHECKS)
    rows = raise_on_failure(results, FACT_CHECKS)
    return spark.createDataFrame(rows, "check string, column string, violations bigint, passed boolean")


def warehouse_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts for every raw trip per service and month: without vendor, duplicate or reported."""
    prepare(spark)
    ws = Workspace(spark, "audit", tables_dir)
    feeds = {s: read_table(spark, tables_dir, f"{s.lower()}_trips") for s in ("Green", "Yellow")}
    replace_table(ws, trips_with_payment(spark, tables_dir), "trips_with_payment")
    replace_table(ws, wh.fact_trips(ws.table("trips_with_payment"), read_table(spark, tables_dir, "taxi_zones")), "fact_trips")
    return wh.row_audit(feeds, ws.table("trips_with_payment"), ws.table("fact_trips"), wh.monthly_zone_revenue(ws.table("fact_trips")))
