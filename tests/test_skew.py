"""Plans stay exact when one key holds a third of all rows, and cut hot keys before shuffling.

The rows are made up for the test: one hot key (or trip identity, or zone) carries a
third of the input next to many ordinary keys and a few NULL parts.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from fareline.operators.relational import dedup_keep_first
from fareline.plans import feeds, warehouse as wh

N = 9_000
BASE = dt.datetime(2023, 3, 1, 8, 0, 0)


def _yellow_rows(n: int = N, vary_dropoff: bool = True) -> list[tuple]:
    """Raw yellow rows; every third row repeats one (vendor, pickup, zone).

    With ``vary_dropoff`` each hot row has its own drop-off; without it the hot rows
    are one trip identity (times, zones and fare) repeated.
    """
    rows = []
    for i in range(n):
        if i % 3 == 0:
            vendor, pickup, zone, to_zone = 2, BASE, 138, 1
            dropoff = BASE + dt.timedelta(minutes=5 + ((i // 3) % 500 if vary_dropoff else 0))
        else:
            vendor, pickup, zone = 1 + i % 2, BASE + dt.timedelta(seconds=i), 1 + i % 263
            to_zone = 1 + (i * 7) % 263
            dropoff = pickup + dt.timedelta(minutes=7)
        if i % 101 == 1:
            dropoff = None
        rows.append((vendor, pickup, dropoff, 1, 2.5, 1, "N", zone, to_zone, 1 + i % 4,
                     10.0, 1.0, 0.5, float(i % 5), 0.0, 0.3, 11.8 + i % 5, "yellow_tripdata_2023-03.parquet"))
    return rows


YELLOW_SCHEMA = (
    "VendorID long, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
    "passenger_count long, trip_distance double, RatecodeID long, store_and_fwd_flag string, "
    "PULocationID long, DOLocationID long, payment_type long, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, filename string")


def test_dedup_with_a_hot_key_is_exact_and_cut_before_the_shuffle(spark, capsys):
    staged = wh.stage_yellow(spark.createDataFrame(_yellow_rows(), YELLOW_SCHEMA))
    order = [F.col("dropoff_datetime").asc_nulls_first(), F.col("tip_amount").asc_nulls_first()]
    kept = dedup_keep_first(staged, wh.DEDUP_KEY, order)

    pdf = staged.toPandas()
    expected_keys = pdf.groupby(wh.DEDUP_KEY, dropna=False).ngroups
    assert kept.count() == expected_keys

    hot = kept.where((F.col("vendor_id") == 2) & (F.col("pickup_location_id") == 138)
                     & (F.col("pickup_datetime") == F.lit(BASE))).collect()
    assert len(hot) == 1
    hot_rows = pdf[(pdf.vendor_id == 2) & (pdf.pickup_location_id == 138) & (pdf.pickup_datetime == BASE)]
    # NULL drop-offs sort first, so the survivor is a NULL drop-off when the group has one.
    assert hot_rows.dropoff_datetime.isna().any()
    assert hot[0]["dropoff_datetime"] is None

    kept.explain()
    plan = capsys.readouterr().out
    exchange = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[exchange:], "no per-key limit below the shuffle"


def test_cross_service_duplicates_with_a_hot_identity(spark):
    yellow = spark.createDataFrame(_yellow_rows(vary_dropoff=False), YELLOW_SCHEMA)
    hot = _yellow_rows(3)[0]
    green_rows = [(hot[1], hot[2], hot[7], hot[8], hot[10], "green_tripdata_2023-03.parquet")] * 4
    green_rows += [(BASE + dt.timedelta(seconds=s), BASE + dt.timedelta(seconds=s, minutes=7),
                    1 + s % 263, 1 + (s * 7) % 263, 10.0, "green_tripdata_2023-03.parquet")
                   for s in range(1, 60)]
    green = spark.createDataFrame(green_rows, "lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, "
                                              "PULocationID long, DOLocationID long, fare_amount double, "
                                              "filename string")
    got = feeds.cross_service_duplicates(yellow, green).toPandas()

    y = yellow.select(F.col("tpep_pickup_datetime").alias("p"), F.col("tpep_dropoff_datetime").alias("d"),
                      F.col("PULocationID").alias("pu"), F.col("DOLocationID").alias("do"),
                      F.col("fare_amount").alias("f")).toPandas().dropna()
    g = green.select(F.col("lpep_pickup_datetime").alias("p"), F.col("lpep_dropoff_datetime").alias("d"),
                     F.col("PULocationID").alias("pu"), F.col("DOLocationID").alias("do"),
                     F.col("fare_amount").alias("f")).toPandas().dropna()
    keys = ["p", "d", "pu", "do", "f"]
    expected = (y.groupby(keys).size().rename("yellow_rows").reset_index()
                .merge(g.groupby(keys).size().rename("green_rows").reset_index(), on=keys))
    assert len(got) == len(expected)
    assert sorted(zip(got.yellow_rows, got.green_rows)) == sorted(zip(expected.yellow_rows, expected.green_rows))
    assert int(got.green_rows.max()) == 4
    assert int(got.yellow_rows.max()) >= N // 3 - N // 100


def test_monthly_volume_with_a_hot_zone(spark):
    yellow = spark.createDataFrame(_yellow_rows(), YELLOW_SCHEMA)
    got = feeds.zone_monthly_volume({"yellow": yellow}).toPandas()
    pdf = pd.DataFrame(_yellow_rows(), columns=[c.split()[0] for c in YELLOW_SCHEMA.split(", ")])
    expected = pdf.groupby("PULocationID").size()
    assert got.trip_count.sum() == N
    assert int(got.set_index("PULocationID").trip_count[138]) == int(expected[138])
    assert (got.share == 1.0).all()
