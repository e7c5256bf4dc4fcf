"""Column functions on made-up edge values, and their SQL twins."""

import datetime as dt

from pyspark.sql import functions as F

from fareline.functions import (
    duration_minutes, format_measure, surrogate_key, trip_category, vendor_name, yn_to_boolean,
)
from fareline.functions.sql import register_sql_functions


def test_trip_category_edges(spark):
    secs = [None, -1, 299, 300, 1799, 1800, 3599, 3600]
    df = spark.createDataFrame([(s,) for s in secs], "s bigint")
    got = [r[0] for r in df.select(trip_category("s")).collect()]
    assert got == ["unknown", "short", "short", "medium", "medium", "long", "long", "very long"]


def test_python_udf_twin_agrees(spark):
    # The row-at-a-time UDF exists only to show the native expression gives the same labels.
    def label(s):
        if s is None:
            return "unknown"
        return "short" if s < 300 else "medium" if s < 1800 else "long" if s < 3600 else "very long"
    twin = F.udf(label, "string")
    df = spark.range(-5, 4000, 37).select(F.col("id").alias("s"))
    assert df.where(trip_category("s") != twin("s")).count() == 0


def test_flags_vendors_and_minutes(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("y",), (None,)], "f string")
    assert [r[0] for r in df.select(yn_to_boolean("f")).collect()] == [True, False, None, None]
    v = spark.createDataFrame([(1,), (2,), (4,), (5,), (None,)], "v int")
    assert [r[0] for r in v.select(vendor_name("v")).collect()] == [
        "Creative Mobile Technologies", "VeriFone Inc.", "Unknown Vendor", None, None]
    t = spark.createDataFrame([(dt.datetime(2023, 1, 1, 10, 0, 50), dt.datetime(2023, 1, 1, 10, 1, 10)),
                               (dt.datetime(2023, 1, 1, 10, 5), dt.datetime(2023, 1, 1, 10, 1))], "a timestamp, b timestamp")
    assert [r[0] for r in t.select(duration_minutes("a", "b")).collect()] == [1, -4]


def test_labels_and_keys(spark):
    df = spark.createDataFrame([(0.125,), (0.0004,)], "s double")
    assert [r[0] for r in df.select(format_measure("s", "percent")).collect()] == ["12.5%", "0.0%"]
    k = spark.createDataFrame([(1, None), (None, 1), (1, None)], "a int, b int").select(surrogate_key("a", "b").alias("k"))
    ids = [r[0] for r in k.collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1]


def test_sql_twins(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT vendor_name(2) AS v, trip_category(1800) AS c, yn_to_boolean('N') AS f, "
                    "duration_minutes(TIMESTAMP'2023-01-01 10:00:50', TIMESTAMP'2023-01-01 10:01:10') AS m").first()
    assert (row["v"], row["c"], row["f"], row["m"]) == ("VeriFone Inc.", "long", False, 1)


def test_defaults_replace_null_and_nan(spark):
    from fareline.functions.scalars import fill_default
    df = spark.createDataFrame([(1.5,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(fill_default("x", 0.0)).collect()] == [1.5, 0.0, 0.0]
