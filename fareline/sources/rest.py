"""Paginated REST trips: fetched pages to one typed row per trip record.

An endpoint's pages run 1..n followed by an empty page ``[]``; pages after the
first empty one are stale and ignored. Only successful fetches count and a page
fetched more than once counts once (its latest successful fetch). Each page body is
a JSON array parsed on the executors; records keep their 0-based position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, LongType, StringType, StructField, StructType,
)

from fareline.operators.relational import dedup_keep_first

# Fields of one trip record. ``rate_code`` and ``mta_tax`` are declared even though a
# page may hold no value (or no key) for them, so the columns always exist.
TRIP_RECORD = StructType([
    StructField("vendor_name", StringType()),
    StructField("trip_pickup_date_time", StringType()),
    StructField("trip_dropoff_date_time", StringType()),
    StructField("passenger_count", LongType()),
    StructField("trip_distance", DoubleType()),
    StructField("rate_code", StringType()),
    StructField("store_and_forward", StringType()),
    StructField("payment_type", StringType()),
    StructField("fare_amt", DoubleType()),
    StructField("surcharge", DoubleType()),
    StructField("mta_tax", DoubleType()),
    StructField("tip_amt", DoubleType()),
    StructField("tolls_amt", DoubleType()),
    StructField("total_amt", DoubleType()),
])

PAGE_SCHEMA = "page_id long, endpoint string, page int, status int, fetched_at timestamp, body string"


def usable_pages(pages: DataFrame) -> DataFrame:
    """Successful pages of each endpoint below its first empty page, one fetch per page."""
    ok = pages.where(F.col("status") == 200)
    latest = dedup_keep_first(ok, ["endpoint", "page"],
                              [F.col("fetched_at").desc(), F.col("page_id").desc()])
    stops = (latest.where(F.json_array_length("body") == 0)
             .groupBy("endpoint").agg(F.min("page").alias("_stop")))
    return (latest.join(stops, "endpoint", "left")
            .where(F.col("_stop").isNull() | (F.col("page") < F.col("_stop")))
            .drop("_stop"))


def trips_from_pages(pages: DataFrame, record: StructType = TRIP_RECORD) -> DataFrame:
    """One row per trip record with its endpoint, page and position; times as UTC instants."""
    records = usable_pages(pages).select(
        "endpoint", "page",
        F.posexplode(F.from_json("body", ArrayType(record))).alias("position", "r"))
    return records.select(
        "endpoint", "page", F.col("position").cast("int").alias("position"),
        F.try_to_timestamp(F.col("r.trip_pickup_date_time")).alias("trip_pickup_date_time"),
        F.try_to_timestamp(F.col("r.trip_dropoff_date_time")).alias("trip_dropoff_date_time"),
        F.col("r.passenger_count").alias("passenger_count"),
        F.col("r.trip_distance").alias("trip_distance"),
        F.col("r.payment_type").alias("payment_type"),
        F.col("r.tip_amt").alias("tip_amt"),
        F.col("r.total_amt").alias("total_amt"),
        F.col("r.rate_code").alias("rate_code"),
        F.col("r.mta_tax").alias("mta_tax"),
    )


class FetchFailed(RuntimeError):
    """Requests that kept failing; names some of them."""


def fetch_pages(requests: DataFrame, fetch: Callable[[str, int], tuple[int, str | None]],
                attempts: int = 3) -> DataFrame:
    """Fetches ``(endpoint, page)`` requests on the executors, retrying failed fetches.

    ``fetch(endpoint, page)`` returns ``(status, body)``. A fetch that raises or
    returns a non-200 status is retried up to ``attempts`` times; the last outcome
    is kept. Returns rows in :data:`PAGE_SCHEMA`, ready for :func:`trips_from_pages`.
    Callers fetch bounded waves of page numbers and stop once every endpoint has
    returned an empty page.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                status, body = 0, None
                for _ in range(attempts):
                    try:
                        status, body = fetch(row.endpoint, int(row.page))
                    except Exception:
                        status, body = 0, None
                    if status == 200:
                        break
                out.append({"page_id": int(row.page_id), "endpoint": row.endpoint,
                            "page": int(row.page), "status": int(status),
                            "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                            "body": body})
            yield pd.DataFrame(out, columns=["page_id", "endpoint", "page", "status",
                                             "fetched_at", "body"])
    keyed = requests.select(F.xxhash64("endpoint", "page").alias("page_id"), "endpoint",
                            F.col("page").cast("int").alias("page"))
    return keyed.mapInPandas(run, PAGE_SCHEMA)


def paginate(spark: SparkSession, endpoints: DataFrame, fetch: Callable[[str, int], tuple[int, str | None]],
             stage_path: str, wave: int = 16, attempts: int = 3) -> DataFrame:
    """Fetches every endpoint's pages in waves of ``wave`` page numbers until each has
    returned an empty page, landing each wave once under ``stage_path``.

    The page count is unknown up front, so each wave asks the still-open endpoints
    for their next ``wave`` pages in parallel; an endpoint closes once one of its
    pages is an empty array. Only the set of open endpoints (one row per endpoint)
    passes through the driver. Returns all fetched pages, ready for
    :func:`trips_from_pages`, which ignores pages after the first empty one. A page that
    still fails after ``attempts`` tries ends the load with an error that names it, unless
    its endpoint has ended before that page.
    """
    open_endpoints = [r[0] for r in endpoints.select("endpoint").distinct().collect()]
    first, wave_no = 1, 0
    while open_endpoints:
        requests = (spark.createDataFrame([(e,) for e in open_endpoints], "endpoint string")
                    .select("endpoint", F.explode(F.sequence(F.lit(first), F.lit(first + wave - 1))).alias("page")))
        fetched = fetch_pages(requests, fetch, attempts)
        fetched.write.mode("overwrite").parquet(f"{stage_path}/wave={wave_no}")
        landed = spark.read.parquet(f"{stage_path}/wave={wave_no}")
        ends = (landed.where((F.col("status") == 200) & (F.json_array_length("body") == 0))
                .groupBy("endpoint").agg(F.min("page").alias("end")))
        lost = (landed.where("status != 200").join(ends, "endpoint", "left")
                .where(F.col("end").isNull() | (F.col("page") < F.col("end"))).select("endpoint", "page"))
        if failed := lost.take(10):
            raise FetchFailed(", ".join(f"{r['endpoint']} page {r['page']}" for r in failed))
        closed = {r["endpoint"] for r in ends.collect()}
        open_endpoints = [e for e in open_endpoints if e not in closed]
        first += wave
        wave_no += 1
    return spark.read.parquet(stage_path).drop("wave")
