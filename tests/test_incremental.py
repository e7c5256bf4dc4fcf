"""Incremental pipeline: window staging, report days, reruns and adjacent windows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from fareline.jobs import incremental as jobs
from fareline.jobs.warehouse import typed_payment_lookup
from fareline.operators.quality import CheckFailed
from fareline.plans import incremental as inc
from fareline.tables import Workspace, read_table
from tests.oracle import assert_same


def test_raw_append(spark, sf001):
    assert_same(jobs.raw_trips_append(spark, sf001), inc.RAW_TRIPS_APPEND_SQL, sf001)


def test_window_that_loads_nothing(spark, sf001):
    rows = jobs.raw_trips_append(spark, sf001, start="2023-01-15", end="2023-01-20")
    assert rows.count() == 0


def test_stage_and_report(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(jobs.stage_trips_window(spark, folder), inc.STAGE_TRIPS_WINDOW_SQL, folder)
        assert_same(jobs.daily_trips_report(spark, folder), inc.DAILY_TRIPS_REPORT_SQL, folder)


def test_refresh_equals_report_and_reruns_are_stable(spark, sf001):
    first = jobs.incremental_trips_refresh(spark, sf001)
    assert_same(first, inc.DAILY_TRIPS_REPORT_SQL, sf001)
    again = jobs.incremental_trips_refresh(spark, sf001)
    assert_same(again, inc.DAILY_TRIPS_REPORT_SQL, sf001)


@pytest.mark.parametrize("cut", ["2023-03-10 12:00:00", "2023-03-30 00:00:00"])
def test_adjacent_windows_equal_one_run(spark, sf001, cut):
    feeds = {s: read_table(spark, sf001, f"{s}_trips") for s in ("yellow", "green")}
    payments = typed_payment_lookup(read_table(spark, sf001, "payment_types"))
    split = Workspace(spark, "split", root=tempfile.mkdtemp(prefix="fareline-split-"))
    whole = Workspace(spark, "whole", root=tempfile.mkdtemp(prefix="fareline-whole-"))
    inc.run_window(split, feeds, payments, ["yellow", "green"], "2023-03-01 00:00:00", cut)
    inc.run_window(split, feeds, payments, ["yellow", "green"], cut, "2023-04-01 00:00:00")
    inc.run_window(whole, feeds, payments, ["yellow", "green"], "2023-03-01 00:00:00", "2023-04-01 00:00:00")
    a = split.table("staged_trips").drop("pickup_date")
    b = whole.table("staged_trips").drop("pickup_date")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # Sums of doubles may differ in the last bits with the order of addition.
    ra, rb = (t.table("trips_report").withColumn("total_fare", F.round("total_fare", 6))
              .withColumn("avg_fare", F.round("avg_fare", 6)) for t in (split, whole))
    assert ra.exceptAll(rb).count() == 0 and rb.exceptAll(ra).count() == 0


def test_window_with_no_rows_empties_it(spark, sf001):
    feeds = {s: read_table(spark, sf001, f"{s}_trips") for s in ("yellow", "green")}
    payments = typed_payment_lookup(read_table(spark, sf001, "payment_types"))
    ws = Workspace(spark, "empty", root=tempfile.mkdtemp(prefix="fareline-empty-"))
    inc.run_window(ws, feeds, payments, ["yellow", "green"], "2023-03-01 00:00:00", "2023-04-01 00:00:00")
    before = ws.table("staged_trips").where(F.to_date("pickup_datetime") == "2023-03-05").count()
    assert before > 0
    # Restage 5 March from a raw table holding none of its trips: the day must become empty.
    empty_raw = ws.table("raw_trips").where(F.lit(False))
    inc.replace_staged_window(ws, inc.stage_window(empty_raw, payments, "2023-03-05 00:00:00",
                                                   "2023-03-06 00:00:00"),
                              "2023-03-05 00:00:00", "2023-03-06 00:00:00")
    assert ws.table("staged_trips").where(F.to_date("pickup_datetime") == "2023-03-05").count() == 0
    assert ws.table("staged_trips").where(F.to_date("pickup_datetime") == "2023-03-06").count() > 0


def test_missing_pickup_time_stops_the_run(spark, sf001):
    feeds = {"green": read_table(spark, sf001, "green_trips")}
    payments = typed_payment_lookup(read_table(spark, sf001, "payment_types"))
    ws = Workspace(spark, "stopped", root=tempfile.mkdtemp(prefix="fareline-stopped-"))
    window = ("2023-03-01 00:00:00", "2023-04-01 00:00:00")
    before = inc.run_window(ws, feeds, payments, ["green"], *window).count()
    # Made up: files whose trips lack a pickup time.
    broken = {"green": feeds["green"].withColumn("lpep_pickup_datetime", F.lit(None).cast("timestamp"))}
    with pytest.raises(CheckFailed):
        inc.run_window(ws, broken, payments, ["green"], *window)
    assert inc.report_rows(ws.table("trips_report"), *window).count() == before > 0
