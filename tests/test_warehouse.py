"""Warehouse models against DuckDB statements of the same results."""

from pyspark.sql import functions as F

from fareline.jobs import warehouse as jobs
from fareline.plans import warehouse as wh
from tests.oracle import assert_same, duck


def test_stage_green(spark, sf001):
    assert_same(jobs.stage_green_trips(spark, sf001), wh.STAGE_GREEN_SQL, sf001)


def test_stage_yellow(spark, sf001):
    assert_same(jobs.stage_yellow_trips(spark, sf001), wh.STAGE_YELLOW_SQL, sf001)


def test_union(spark, sf001):
    assert_same(jobs.union_trips(spark, sf001), wh.UNION_TRIPS_SQL, sf001)


def test_trips_with_payment_and_fact(spark, sf001, odd):
    for folder in (sf001, odd):
        df = jobs.trips_with_payment(spark, folder)
        assert_same(df, wh.TRIPS_WITH_PAYMENT_SQL, folder)
        assert df.select("trip_id").distinct().count() == df.count()
        assert_same(jobs.fact_trips(spark, folder), wh.FACT_TRIPS_SQL, folder)


def test_dim_vendors(spark, sf001):
    assert_same(jobs.dim_vendors(spark, sf001), wh.DIM_VENDORS_SQL, sf001)


def test_dim_zones(spark, sf001):
    assert_same(jobs.dim_zones(spark, sf001), wh.DIM_ZONES_SQL, sf001)


def test_monthly_zone_revenue(spark, sf001):
    df = jobs.monthly_zone_revenue(spark, sf001)
    assert_same(df, wh.MONTHLY_ZONE_REVENUE_SQL, sf001)
    fact_rows = jobs.fact_trips(spark, sf001).count()
    assert df.agg(F.sum("total_monthly_trips")).first()[0] == fact_rows


def test_report_questions(spark, sf001):
    assert_same(jobs.best_zone_of_year(spark, sf001), wh.BEST_ZONE_OF_YEAR_SQL, sf001)
    assert_same(jobs.service_month_trips(spark, sf001), wh.SERVICE_MONTH_TRIPS_SQL, sf001)
    assert_same(jobs.revenue_report_row_count(spark, sf001), wh.REVENUE_REPORT_ROW_COUNT_SQL, sf001)


def test_full_refresh_counts(spark, sf001):
    first = {r["table_name"]: r["row_count"] for r in jobs.warehouse_full_refresh(spark, sf001).collect()}
    second = {r["table_name"]: r["row_count"] for r in jobs.warehouse_full_refresh(spark, sf001).collect()}
    assert first == second
    con = duck(sf001)
    assert first["payment_lookup"] == 7 and first["zone_lookup"] == 265
    assert first["fact_trips"] == con.execute(f"SELECT count(*) FROM ({wh.FACT_TRIPS_SQL})").fetchone()[0]
    assert first["monthly_zone_revenue"] == con.execute(
        f"SELECT count(*) FROM ({wh.MONTHLY_ZONE_REVENUE_SQL})").fetchone()[0]


def test_trip_quality_checks(spark, sf001):
    rows = {(r["check"], r["column"]): r for r in jobs.trip_quality_checks(spark, sf001).collect()}
    assert len(rows) == 7
    assert rows[("not_null", "trip_id")]["passed"] and rows[("unique", "trip_id")]["passed"]
    assert rows[("primary_key", "vendor_id,pickup_datetime,pickup_location_id,service_type")]["violations"] == 0
    con = duck(sf001)
    zero_or_less = con.execute(f"SELECT count(*) FROM ({wh.FACT_TRIPS_SQL}) WHERE trip_distance <= 0").fetchone()[0]
    negative = con.execute(f"SELECT count(*) FROM ({wh.FACT_TRIPS_SQL}) WHERE total_amount < 0").fetchone()[0]
    assert rows[("positive", "trip_distance")]["violations"] == zero_or_less
    assert rows[("non_negative", "total_amount")]["violations"] == negative


def test_checks_on_made_up_rows(spark):
    from fareline.operators.quality import Check, run_checks
    df = spark.createDataFrame([(1, "Green"), (None, "Blue"), (1, None)], "id int, s string")
    got = {(r["check"], r["column"]): r["violations"] for r in run_checks(df, [
        Check("not_null", "id"), Check("unique", "id"), Check("accepted_values", "s", values=("Green",)),
        Check("primary_key", "id")]).collect()}
    assert got == {("not_null", "id"): 1, ("unique", "id"): 1, ("accepted_values", "s"): 1,
                   ("primary_key", "id"): 2}


def test_row_audit(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(jobs.warehouse_row_audit(spark, folder), wh.WAREHOUSE_ROW_AUDIT_SQL, folder)


def test_report_questions_follow_their_inputs(spark, sf0001, tmp_path):
    for name in ("green_trips", "yellow_trips", "payment_types", "taxi_zones"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    answers = lambda: [job(spark, folder).collect() for job in (
        jobs.revenue_report_row_count, jobs.best_zone_of_year, jobs.service_month_trips)]
    before = answers()
    assert before == answers()
    spark.read.parquet(f"{sf0001}/green_trips.parquet").limit(5).write.mode("overwrite").parquet(f"{folder}/green_trips.parquet")
    after = answers()
    assert all(a != b for a, b in zip(before, after))
    assert after[0][0][0] == wh.monthly_zone_revenue(jobs.fact_trips(spark, folder)).count()
