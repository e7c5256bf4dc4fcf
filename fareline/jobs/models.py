"""Model jobs over yellow trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.plans import models
from fareline.session import prepare
from fareline.tables import read_table


def fare_amount_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare from distance and duration: train on files 01-05, score file 2023-06."""
    prepare(spark)
    return models.fare_model(read_table(spark, tables_dir, "yellow_trips"),
                             ["2023-01", "2023-02", "2023-03", "2023-04", "2023-05"],
                             "yellow_tripdata_2023-06.parquet")


def hourly_demand_forecast(spark: SparkSession, tables_dir: str, half_life: float = 2.0) -> DataFrame:
    prepare(spark)
    return models.hourly_demand_forecast(read_table(spark, tables_dir, "yellow_trips"), half_life)


def zone_route_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return models.zone_route_components(read_table(spark, tables_dir, "yellow_trips"))
