"""Fare model accuracy on the held-out month, the demand forecast, and route components
checked against a brute-force union-find."""

import datetime as dt

from pyspark.sql import functions as F

from fareline.jobs import models as jobs
from fareline.operators.graph import connected_components, undirected_edges
from fareline.plans import models
from tests.oracle import duck


def test_fare_model(spark, sf001):
    rows = {r["metric"]: r["value"] for r in jobs.fare_amount_model(spark, sf001).collect()}
    assert rows["mae"] <= 1.0
    assert rows["rows"] == duck(sf001).execute(models.FARE_MODEL_ROWS_SQL).fetchone()[0]


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_components_match_union_find(spark, sf001, odd):
    for folder in (sf001, odd):
        got = {r["location_id"]: r["component_id"] for r in jobs.zone_route_components(spark, folder).collect()}
        pairs = duck(folder).execute(
            "SELECT PULocationID, DOLocationID FROM yellow_trips WHERE PULocationID IS NOT NULL "
            "AND DOLocationID IS NOT NULL").fetchall()
        assert got == _union_find(pairs)


def test_components_on_a_long_chain(spark):
    # A made-up path graph 1-2-...-40 plus a separate pair and a self-loop.
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7), (200, 200)]
    df = spark.createDataFrame(pairs, "PULocationID int, DOLocationID int")
    got = {r["vertex"]: r["component"] for r in connected_components(
        undirected_edges(df, "PULocationID", "DOLocationID")).collect()}
    assert got == _union_find(pairs)


def test_forecast(spark, sf001):
    fc = jobs.hourly_demand_forecast(spark, sf001)
    hours = fc.agg(F.min("forecast_hour"), F.max("forecast_hour")).first()
    assert hours[0] >= dt.datetime(2023, 7, 1) and hours[1] < dt.datetime(2023, 7, 8)
    assert fc.where(F.col("expected_pickups") <= 0).count() == 0
    # Weeks before the forecast weigh half as much every two weeks; the first trips are 26 weeks back.
    total = duck(sf001).execute(
        "SELECT sum(pow(0.5, week / 2)) FROM (SELECT "
        "floor(date_diff('second', tpep_pickup_datetime, TIMESTAMP '2023-07-01') / 604800.0) AS week FROM yellow_trips "
        "WHERE regexp_extract(filename, '(\\d{4}-\\d{2})', 1) = strftime(tpep_pickup_datetime, '%Y-%m'))").fetchone()[0]
    weights = sum(0.5 ** (week / 2) for week in range(26))
    assert abs(fc.agg(F.sum("expected_pickups")).first()[0] * weights / total - 1) < 1e-3


def test_components_against_duckdb(spark, sf001):
    from tests.oracle import assert_same
    assert_same(jobs.zone_route_components(spark, sf001), models.ZONE_ROUTE_COMPONENTS_SQL, sf001)
