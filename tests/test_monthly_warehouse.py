"""Taking in a month of files gives what a rebuild from all files gives."""

from pyspark.sql import functions as F

from fareline.jobs import monthly_warehouse as mw
from fareline.jobs import warehouse as jobs
from fareline.plans import warehouse as wh
from fareline.operators.materialize import replace_table
from fareline.tables import Workspace, read_table
from tests.oracle import assert_same


def rows(df, columns) -> list:
    return sorted(map(repr, df.select(*columns).collect()))


def files(ws: Workspace, table: str) -> set:
    return {r[0] for r in ws.table(table).select("_metadata.file_path").distinct().collect()}


def test_added_month_equals_rebuild(spark, odd):
    assert_same(mw.warehouse_month_increment(spark, odd), wh.MONTHLY_ZONE_REVENUE_SQL, odd)
    ws = Workspace(spark, "monthly_warehouse", odd)
    rebuilt = {"trips_with_payment": jobs.trips_with_payment, "fact_trips": jobs.fact_trips, "union_trips": jobs.union_trips,
               "dim_vendors": jobs.dim_vendors}
    for table, rebuild in rebuilt.items():
        want = rebuild(spark, odd)
        assert rows(ws.table(table), want.columns) == rows(want, want.columns)
    before = {t: files(ws, t) for t in ("trips_with_payment", "fact_trips", "monthly_zone_revenue")}
    feeds = {s: read_table(spark, odd, f"{s}_trips") for s in mw.SERVICES}
    assert mw.add_months(ws, feeds, ["2023-06"]) == []
    assert before == {t: files(ws, t) for t in before}


def test_one_earlier_trip_changes_its_month_alone(spark, sf0001, tmp_path):
    feeds = {s: read_table(spark, sf0001, f"{s}_trips") for s in mw.SERVICES}
    ws = Workspace(spark, "one_trip", root=str(tmp_path / "warehouse"))
    mw.build(ws, feeds, ["2023-02", "2023-03"], *(read_table(spark, sf0001, n) for n in ("payment_types", "taxi_zones")))
    month = F.col(mw.PICKUP_MONTH) == "2023-03-01"
    stored = ws.table("fact_trips").where(month & F.col("total_amount").isNotNull()).orderBy("trip_id").first()
    others = files(ws, "monthly_zone_revenue")
    # Made up: a stored trip arrives again in a later file, with an earlier drop-off and a fare of 500.
    pickup, dropoff = (("lpep_pickup_datetime", "lpep_dropoff_datetime") if stored["service_type"] == "Green"
                       else ("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    service = stored["service_type"].lower()
    same = (F.col(pickup).cast("timestamp") == F.lit(stored["pickup_datetime"])) & (F.col("VendorID") == stored["vendor_id"]) \
        & (F.col("PULocationID") == stored["pickup_location_id"])
    again = (feeds[service].where(same).limit(1).withColumn(dropoff, F.lit("2001-01-01").cast(feeds[service].schema[dropoff].dataType))
             .withColumn("total_amount", F.lit(500.0)).withColumn("filename", F.lit(f"{service}_tripdata_2023-07.parquet")))
    total = lambda: ws.table("monthly_zone_revenue").agg(F.sum("revenue_monthly_total_amount"), F.sum("total_monthly_trips")).first()
    before = total()
    assert [str(m) for m in mw.add_months(ws, feeds | {service: again}, ["2023-07"])] == ["2023-03-01"]
    after = total()
    assert after[0] - before[0] == 500 - stored["total_amount"] and after[1] == before[1]
    kept = {f for f in others if "revenue_month=2023-03-01" not in f}
    assert kept <= files(ws, "monthly_zone_revenue")


def test_gathered_table_is_written_without_a_shuffle(spark, tmp_path, monkeypatch):
    ws = Workspace(spark, "gathered", root=str(tmp_path / "gathered"))
    rows = spark.createDataFrame([("1", 1), ("2", 2), ("1", 3)], "month string, n int")
    shuffles = []
    monkeypatch.setattr(type(rows), "hint", lambda df, *args: shuffles.append(args) or df)
    assert replace_table(ws, rows, "a", ["month"], gathered=True) == 3 and not shuffles
    assert sorted(r["n"] for r in ws.table("a").collect()) == [1, 2, 3]
