"""Learned and statistical models over yellow trips: a fare model scored on a held-out
month, hourly demand forecasts per zone, and zones connected by trip routes."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.scalars import file_month
from fareline.operators.graph import connected_components, undirected_edges
from fareline.operators.relational import scalar
from fareline.sources.files import rows_of_months

FARE_FEATURES = ["trip_distance", "duration_minutes"]


def ordinary_trips(yellow: DataFrame) -> DataFrame:
    """Trips with a positive fare, 0-80 miles and 1-180 minutes, with their duration."""
    minutes = (F.unix_micros(F.col("tpep_dropoff_datetime").cast("timestamp"))
               - F.unix_micros(F.col("tpep_pickup_datetime").cast("timestamp"))) / F.lit(60_000_000.0)
    return (yellow.withColumn("duration_minutes", minutes)
            .where((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
                   & (F.col("trip_distance") < 80) & F.col("duration_minutes").between(1, 180)))


def fare_model(yellow: DataFrame, train_months: list[str], test_file: str) -> DataFrame:
    """Linear fare model on distance and duration: trained on files of ``train_months``,
    scored on ``test_file``; returns its mean absolute error and the rows scored.

    The normal-equation solver needs one aggregation pass over the training rows.
    """
    trips = ordinary_trips(yellow)
    assembler = VectorAssembler(inputCols=FARE_FEATURES, outputCol="features")
    train = assembler.transform(ordinary_trips(rows_of_months(yellow, train_months)))
    test = assembler.transform(trips.where(F.col("filename") == test_file))
    model = LinearRegression(featuresCol="features", labelCol="fare_amount", solver="normal",
                             regParam=0.0).fit(train)
    scored = model.transform(test)
    metrics = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("fare_amount"))).alias("mae"),
                         F.count(F.lit(1)).cast("double").alias("rows"))
    return metrics.select(F.explode(F.array(
        F.struct(F.lit(test_file).alias("filename"), F.lit("mae").alias("metric"), F.col("mae").alias("value")),
        F.struct(F.lit(test_file).alias("filename"), F.lit("rows").alias("metric"), F.col("rows").alias("value")),
    )).alias("m")).select("m.*")


def hourly_demand_forecast(yellow: DataFrame, half_life: float = 2.0) -> DataFrame:
    """Expected pickups per zone for each hour of the week after the data.

    The forecast week starts where the last monthly file's month ends. Each hour's
    forecast is the weighted mean count of the same hour of the week over all weeks since
    the first trip (weeks without a pickup count as zero); a week weighs half as much as
    one ``half_life`` weeks later. Only trips picked up inside their own file's month are
    used. Zone-hours that never had a pickup are forecast as zero and not listed.
    """
    pickup = F.col("tpep_pickup_datetime").cast("timestamp")
    start_month = file_month("filename")
    in_month = yellow.where((F.to_date(pickup) >= start_month)
                            & (F.to_date(pickup) < F.add_months(start_month, 1)))
    last_month = scalar(yellow, F.max(file_month("filename")))
    if last_month is None:
        return yellow.sparkSession.createDataFrame(
            [], "PULocationID int, forecast_hour timestamp, expected_pickups double")
    origin = F.to_timestamp(F.add_months(F.lit(last_month), 1))
    hour_ms = F.lit(3_600_000)
    hours_before = F.floor((F.unix_millis(origin) - F.unix_millis(pickup)) / hour_ms)
    week = F.floor(hours_before / 168)
    weeks = (scalar(in_month, F.max(week)) or 0) + 1
    total = sum(0.5 ** (w / half_life) for w in range(int(weeks)))
    slot = F.pmod(F.floor((F.unix_millis(pickup) - F.unix_millis(origin)) / hour_ms), F.lit(168))
    return (in_month.where(pickup < origin).groupBy(F.col("PULocationID").cast("int").alias("PULocationID"), slot.alias("slot"))
            .agg((F.sum(F.pow(F.lit(0.5), week / half_life)) / F.lit(total)).alias("expected_pickups"))
            .select("PULocationID",
                    F.timestamp_millis(F.unix_millis(origin) + F.col("slot") * hour_ms).alias("forecast_hour"),
                    "expected_pickups"))


def zone_route_components(yellow: DataFrame) -> DataFrame:
    """Zone ids grouped into connected components of the route graph (smallest id names it)."""
    edges = undirected_edges(yellow, "PULocationID", "DOLocationID")
    return connected_components(edges).select(
        F.col("vertex").cast("int").alias("location_id"), F.col("component").cast("int").alias("component_id"))


FARE_MODEL_ROWS_SQL = """
SELECT count(*) FROM yellow_trips
WHERE filename = 'yellow_tripdata_2023-06.parquet' AND fare_amount > 0 AND trip_distance > 0 AND trip_distance < 80
  AND (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0 BETWEEN 1 AND 180
"""

ZONE_ROUTE_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT PULocationID AS a, DOLocationID AS b FROM yellow_trips
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  UNION SELECT DOLocationID, PULocationID FROM yellow_trips
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
r(v, c) AS (SELECT a, a FROM e UNION SELECT e.b, r.c FROM r JOIN e ON r.v = e.a)
SELECT CAST(v AS INTEGER) AS location_id, CAST(min(c) AS INTEGER) AS component_id FROM r GROUP BY v
"""
