"""Incremental pipeline jobs for one run window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.jobs.warehouse import typed_payment_lookup
from fareline.operators.quality import raise_on_failure, require_rows, run_checks
from fareline.plans import incremental as inc
from fareline.session import prepare
from fareline.tables import Workspace, read_table, staged_copy

SERVICES = ("yellow", "green")


def _feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {s: read_table(spark, tables_dir, f"{s}_trips") for s in SERVICES}


def _all_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = _feeds(spark, tables_dir)
    rows = [inc.raw_rows(feeds[s], s) for s in SERVICES]
    return rows[0].unionByName(rows[1])


def raw_trips_append(spark: SparkSession, tables_dir: str, start: str = "2023-02-01",
                     end: str = "2023-03-31", services=SERVICES) -> DataFrame:
    """Appends the files whose month starts in ``[start, end]``; returns the appended rows."""
    prepare(spark)
    ws = Workspace(spark, "raw_ingest", tables_dir)
    rows, missing = inc.append_raw(ws, _feeds(spark, tables_dir), services, start, end)
    inc.report_missing(ws, missing)
    return rows


def _stage(spark: SparkSession, tables_dir: str, ws: Workspace, start: str, end: str) -> DataFrame:
    payments = typed_payment_lookup(read_table(spark, tables_dir, "payment_types"))
    raw = _all_raw(spark, tables_dir)
    raise_on_failure(run_checks(raw, inc.STAGED_CHECKS))
    inc.replace_staged_window(ws, inc.stage_window(raw, payments, start, end), start, end)
    table = ws.table("staged_trips")
    require_rows(table, "staged_trips")
    return table


def stage_trips_window(spark: SparkSession, tables_dir: str, start: str = "2023-03-01 00:00:00",
                       end: str = "2023-04-01 00:00:00") -> DataFrame:
    """Replaces the staged trips of ``[start, end)``; returns the staged rows of the window."""
    prepare(spark)
    ws = Workspace(spark, "staging", tables_dir)
    table = _stage(spark, tables_dir, ws, start, end)
    return (table.where((F.col("pickup_datetime") >= F.to_timestamp(F.lit(start)))
                        & (F.col("pickup_datetime") < F.to_timestamp(F.lit(end))))
            .select(*inc.STAGED_COLUMNS))


def daily_trips_report(spark: SparkSession, tables_dir: str, start: str = "2023-03-01 00:00:00",
                       end: str = "2023-04-01 00:00:00") -> DataFrame:
    """Restages the window, then replaces the report rows of its whole days."""
    prepare(spark)
    ws = Workspace(spark, "staging", tables_dir)
    staged = _stage(spark, tables_dir, ws, start, end)
    with staged_copy(inc.report_days(staged, start, end), "report") as report:
        raise_on_failure(run_checks(report, inc.REPORT_CHECKS))
        inc.replace_report_days(ws, report, start, end)
    return inc.report_rows(ws.table("trips_report"), start, end)


def incremental_trips_refresh(spark: SparkSession, tables_dir: str, start: str = "2023-03-01 00:00:00",
                              end: str = "2023-04-01 00:00:00", services=SERVICES) -> DataFrame:
    """One run of the whole incremental pipeline over ``[start, end)``."""
    prepare(spark)
    ws = Workspace(spark, "incremental", tables_dir)
    payments = typed_payment_lookup(read_table(spark, tables_dir, "payment_types"))
    return inc.run_window(ws, _feeds(spark, tables_dir), payments, services, start, end)
