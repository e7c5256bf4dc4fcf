"""How busy the roads are: trips under way at once, and trips that could have shared a car."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.relational import union_by_name
from fareline.plans.feeds import FEED_TIMES, _with_times

# Longest wait, in minutes, between the pickups of two trips that share a car.
SHARE_WITHIN = 10


def distinct_trips(feeds: dict[str, DataFrame]) -> DataFrame:
    """Service, pickup and drop-off of each trip: taxi trips with a vendor, once per vendor, pickup
    time and zone, with their earliest drop-off; for-hire rows repeated whole, once.

    For-hire rows are told apart by their times and a 128-bit checksum of all their columns, so that
    tasks need not hold whole rows."""
    parts = []
    for service, raw in feeds.items():
        if service == "fhv":
            marks = [mark for c in raw.columns for mark in (F.isnull(c), F.col(c))]
            trips = _with_times(raw, service).select("_pickup", "_dropoff", F.xxhash64(*marks), F.xxhash64(F.lit(service), *marks)).distinct()
        else:
            trips = (_with_times(raw.where("VendorID IS NOT NULL"), service)
                     .groupBy("VendorID", "_pickup", "PULocationID").agg(F.min("_dropoff").alias("_dropoff")))
        parts.append(trips.select(F.lit(service).alias("service"), F.col("_pickup").alias("pickup"), F.col("_dropoff").alias("dropoff")))
    return union_by_name(parts)


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Per service, and for ``all`` together, each day's greatest number of trips under way at once
    and when it was first reached. A trip counts from its pickup until just before its drop-off.

    Pickups and drop-offs are first summed per moment. Each day's moments are then added up on
    their own, from the number of trips under way when the day began, so no task gets more
    than the moments of one day.
    """
    def change(moment, by: int, starts: int):
        return F.struct(moment.alias("moment"), F.lit(by).alias("by"), F.lit(starts).alias("starts"))

    pickup = F.col("pickup")
    # Midnight counts as a moment of every day that has a pickup, even if nothing happens then.
    changes = F.array(change(pickup, 1, 1), change(F.col("dropoff"), -1, 0), change(F.date_trunc("day", pickup), 0, 0))
    moments = (trips.where("dropoff > pickup").select("service", F.explode(changes).alias("c"))
               .groupBy("service", "c.moment").agg(F.sum("c.by").alias("by"), F.sum("c.starts").alias("starts"))
               .select(F.explode(F.array("service", F.lit("all"))).alias("service"), F.to_date("moment").alias("day"), "moment", "by", "starts")
               .groupBy("service", "day", "moment").agg(F.sum("by").alias("by"), F.sum("starts").alias("starts")))
    earlier = Window.partitionBy("service").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy("service", "day").agg(F.sum("by").alias("by"), F.sum("starts").alias("starts"))
            .select("service", "day", "starts", F.coalesce(F.sum("by").over(earlier), F.lit(0)).alias("before")).where("starts > 0"))
    so_far = Window.partitionBy("service", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    levels = moments.select("service", "day", "moment", F.sum("by").over(so_far).alias("level"))
    peak = levels.groupBy("service", "day").agg(F.max("level").alias("peak"), F.min_by("moment", F.struct(-F.col("level"), "moment")).alias("peak_start"))
    return peak.join(days, ["service", "day"]).select("service", "day", (F.col("peak") + F.col("before")).alias("peak_trips"), "peak_start")


def _chains(rows: DataFrame, by: list[str]) -> DataFrame:
    """Joins neighbouring rows whose pickups follow each other closely enough to share a car."""
    order = Window.partitionBy(*by).orderBy("first")
    apart = F.col("first") > F.lag("last").over(order) + F.expr(f"INTERVAL {SHARE_WITHIN} MINUTES")
    return (rows.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("chain", F.sum("begins").over(order))
            .groupBy(*by, "chain").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))
            .drop("chain"))


def shared_ride_potential(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per route, the trips of one or two passengers and the most pairs of them that could share a car.

    Trips of a route form chains in which each follows the one before within ``SHARE_WITHIN``
    minutes. Pairing neighbours from the start of a chain leaves at most one trip over, so a
    chain of n trips gives n / 2 pairs, rounded down. Chains are built per day first and then
    joined over midnight, so a busy route is spread over as many tasks as it has days.
    """
    route = ["PULocationID", "DOLocationID"]
    trips = union_by_name([_with_times(raw, service).where("passenger_count IN (1, 2)")
                           .select(*(F.col(c).cast("int") for c in route), F.col("_pickup").alias("first"))
                           for service, raw in feeds.items()]).distinct()
    single = trips.select(*route, F.to_date("first").alias("day"), "first", F.col("first").alias("last"), F.lit(1).alias("trips"))
    chains = _chains(_chains(single, [*route, "day"]), route)
    return chains.groupBy(*route).agg(F.sum("trips").alias("trip_count"), F.sum(F.expr("trips DIV 2")).alias("shared_pairs"))


_TAXI = ", ".join(FEED_TIMES["yellow"]), ", ".join(FEED_TIMES["green"])

TRIPS_UNDER_WAY_SQL = f"""
WITH t(service, pickup, dropoff) AS (
  SELECT 'yellow', p, min(d) FROM (SELECT VendorID, PULocationID, {_TAXI[0]} FROM yellow_trips) y(v, z, p, d) WHERE v IS NOT NULL GROUP BY v, z, p
  UNION ALL
  SELECT 'green', p, min(d) FROM (SELECT VendorID, PULocationID, {_TAXI[1]} FROM green_trips) g(v, z, p, d) WHERE v IS NOT NULL GROUP BY v, z, p
  UNION ALL SELECT 'fhv', pickup_datetime, dropoff_datetime FROM (SELECT DISTINCT * FROM fhv_trips)),
s AS (SELECT * FROM t WHERE dropoff > pickup UNION ALL SELECT 'all', pickup, dropoff FROM t WHERE dropoff > pickup),
c AS (SELECT service, pickup AS moment, 1 AS change FROM s UNION ALL SELECT service, dropoff, -1 FROM s
      UNION ALL SELECT DISTINCT service, date_trunc('day', pickup), 0 FROM s),
l AS (SELECT DISTINCT service, moment, sum(change) OVER (PARTITION BY service ORDER BY moment) AS level FROM c)
SELECT l.service, CAST(moment AS DATE) AS day, CAST(max(level) AS BIGINT) AS peak_trips, arg_min(moment, (-level, moment)) AS peak_start
FROM l JOIN (SELECT DISTINCT service, CAST(pickup AS DATE) AS day FROM s) d ON l.service = d.service AND CAST(moment AS DATE) = d.day
GROUP BY 1, 2
"""
