"""Questions and feed reports against DuckDB statements, plus bounds for the approximate ones."""

from fareline.jobs import questions as jobs
from fareline.plans import feeds, questions as q
from tests.oracle import assert_same, duck

CASES = [
    (jobs.short_trip_count, q.SHORT_TRIP_COUNT_SQL),
    (jobs.longest_trip_day, q.LONGEST_TRIP_DAY_SQL),
    (jobs.top_revenue_zone_on_day, q.TOP_REVENUE_ZONE_ON_DAY_SQL),
    (jobs.top_tip_dropoff_zone, q.TOP_TIP_DROPOFF_ZONE_SQL),
    (jobs.rows_by_source_file, q.ROWS_BY_SOURCE_FILE_SQL),
    (jobs.distinct_pickup_zones, q.DISTINCT_PICKUP_ZONES_SQL),
    (jobs.distinct_routes, q.DISTINCT_ROUTES_SQL),
    (jobs.zero_fare_count, q.ZERO_FARE_COUNT_SQL),
    (jobs.trips_on_day, q.TRIPS_ON_DAY_SQL),
    (jobs.longest_trip_hours, q.LONGEST_TRIP_HOURS_SQL),
    (jobs.trips_for_licensee, q.TRIPS_FOR_LICENSEE_SQL),
    (jobs.fhv_trip_categories, q.FHV_TRIP_CATEGORIES_SQL),
    (jobs.late_file_rows_report, feeds.LATE_FILE_ROWS_REPORT_SQL),
    (jobs.trip_anomaly_report, feeds.TRIP_ANOMALY_REPORT_SQL),
    (jobs.zone_monthly_volume_all_services, feeds.ZONE_MONTHLY_VOLUME_ALL_SERVICES_SQL),
    (jobs.cross_service_duplicate_trips, feeds.CROSS_SERVICE_DUPLICATE_TRIPS_SQL),
]


def test_against_duckdb(spark, sf001, odd):
    for folder in (sf001, odd):
        for job, sql in CASES:
            assert_same(job(spark, folder), sql, folder)


def test_least_frequent_zone(spark, sf001):
    row = jobs.least_frequent_pickup_zone(spark, sf001).collect()
    con = duck(sf001)
    counts = dict(con.execute(
        "SELECT z.Zone || '#' || z.LocationID, count(*) FROM yellow_trips t JOIN taxi_zones z "
        "ON t.PULocationID = z.LocationID GROUP BY 1").fetchall())
    low = min(counts.values())
    assert len(row) == 1 and row[0]["pickup_count"] == low
    assert any(k.split("#")[0] == row[0]["Zone"] and v == low for k, v in counts.items())


def test_combined_service_counts(spark, sf001):
    rows = {r["service_type"]: r for r in jobs.combined_service_counts(spark, sf001).collect()}
    con = duck(sf001)
    assert rows["green"]["trip_count"] == con.execute("SELECT count(*) FROM green_trips").fetchone()[0]
    assert rows["yellow"]["trip_count"] == con.execute("SELECT count(*) FROM yellow_trips").fetchone()[0]
    # Green's 21 columns less e-hail fee and trip type are shared with yellow, plus the tag.
    assert rows["green"]["column_count"] == 20


def test_approximations_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(
        "SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE), count(DISTINCT (PULocationID, DOLocationID)) "
        "FROM yellow_trips GROUP BY 1").fetchall())
    got = {r["pickup_month"]: r["approx_routes"] for r in jobs.approx_distinct_routes_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    total = con.execute("SELECT count(*) FROM yellow_trips").fetchone()[0]
    zone_counts = dict(con.execute("SELECT PULocationID, count(*) FROM yellow_trips GROUP BY 1").fetchall())
    heavy = {r["PULocationID"]: r["approx_count"] for r in jobs.approx_top_pickup_zones(spark, sf001).collect()}
    assert {z for z, c in zone_counts.items() if c >= 0.05 * total} <= set(heavy)
    assert all(zone_counts[z] >= 0.04 * total and abs(c - zone_counts[z]) <= 0.01 * total for z, c in heavy.items())

    quant = jobs.approx_fare_quantiles(spark, sf001).collect()
    for r in quant:
        table = f"{r['service']}_trips"
        fares = sorted(x[0] for x in con.execute(
            f"SELECT fare_amount FROM {table} WHERE filename = ? AND fare_amount IS NOT NULL",
            [r["filename"]]).fetchall())
        n = len(fares)
        for qv, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo_rank = max(0, int(qv * n - 0.01 * n) - 1)
            hi_rank = min(n - 1, int(qv * n + 0.01 * n) + 1)
            assert fares[lo_rank] <= r[name] <= fares[hi_rank]


def test_exact_quantile_reports(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(jobs.route_travel_times(spark, folder), feeds.ROUTE_TRAVEL_TIMES_SQL, folder)
        assert_same(jobs.fhv_service_report(spark, folder), feeds.FHV_SERVICE_REPORT_SQL, folder)
