"""Trips under way against a DuckDB statement, shared rides against pairing trips one by one."""

import datetime as dt
from collections import defaultdict

from fareline.jobs import questions as jobs
from fareline.plans import traffic
from tests.oracle import assert_same, duck


def test_trips_under_way(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(jobs.trips_under_way(spark, folder), traffic.TRIPS_UNDER_WAY_SQL, folder)


def test_peak_carried_over_midnight(spark):
    # Made-up trips: two are under way at midnight, one ends as the next begins.
    rows = [("2023-03-01 23:00:00", "2023-03-02 01:00:00"), ("2023-03-01 23:30:00", "2023-03-02 00:30:00"),
            ("2023-03-02 01:00:00", "2023-03-02 02:00:00"), ("2023-03-04 05:00:00", "2023-03-04 05:00:00")]
    trips = spark.createDataFrame([("green", *r) for r in rows], "service string, pickup string, dropoff string").selectExpr(
        "service", "timestamp(pickup) AS pickup", "timestamp(dropoff) AS dropoff")
    got = {(r["service"], str(r["day"]), r["peak_trips"], str(r["peak_start"])) for r in traffic.trips_under_way(trips).collect()}
    assert got == {(s, day, 2, start) for s in ("green", "all")
                   for day, start in (("2023-03-01", "2023-03-01 23:30:00"), ("2023-03-02", "2023-03-02 00:00:00"))}


def test_repeated_for_hire_rows_count_once(spark):
    # Made-up trips of equal times: one repeated whole, one that has the same value in another column.
    times = dt.datetime(2023, 3, 1, 8), dt.datetime(2023, 3, 1, 9)
    rows = [(*times, "a", None), (*times, "a", None), (*times, None, "a")]
    trips = traffic.distinct_trips({"fhv": spark.createDataFrame(
        rows, "pickup_datetime timestamp, dropoff_datetime timestamp, originating_base_num string, shared_match_flag string")})
    assert trips.count() == 2
    groups = [line for line in trips._jdf.queryExecution().executedPlan().toString().splitlines() if "HashAggregate(keys" in line]
    assert groups and not any("shared_match_flag#" in line for line in groups)


def paired(times: list) -> int:
    """Pairs formed by walking through the sorted pickups once."""
    pairs, i = 0, 0
    while i < len(times) - 1:
        near = times[i + 1] - times[i] <= dt.timedelta(minutes=10)
        pairs, i = pairs + near, i + 1 + near
    return pairs


def test_shared_rides(spark, sf001, odd):
    for folder in (sf001, odd):
        routes = defaultdict(list)
        for pickup_zone, dropoff_zone, time in duck(folder).execute("""
                SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS p FROM yellow_trips WHERE passenger_count IN (1, 2)
                UNION SELECT PULocationID, DOLocationID, lpep_pickup_datetime FROM green_trips WHERE passenger_count IN (1, 2)
                ORDER BY p""").fetchall():
            routes[pickup_zone, dropoff_zone].append(time)
        got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.shared_ride_potential(spark, folder).collect()}
        assert got == {route: (len(times), paired(times)) for route, times in routes.items()}


def test_chain_over_midnight(spark):
    times = ["2023-03-01 23:44:00", "2023-03-01 23:52:00", "2023-03-02 00:00:00", "2023-03-02 00:08:00", "2023-03-02 00:18:01"]
    feed = spark.createDataFrame([(1, 2, t, t, 1.0) for t in times * 2],
                                 "PULocationID int, DOLocationID int, lpep_pickup_datetime string, lpep_dropoff_datetime string, passenger_count double")
    assert [tuple(r) for r in traffic.shared_ride_potential({"green": feed}).collect()] == [(1, 2, 5, 2)]
