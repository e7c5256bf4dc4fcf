"""Lake landing, file layouts and table maintenance."""

from pyspark.sql import functions as F

from fareline.jobs import tables as jobs
from fareline.plans import lake
from tests.oracle import assert_same, duck


def test_lake(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(jobs.lake_conversion(spark, folder), lake.LAKE_CONVERSION_SQL, folder)
        assert_same(jobs.lake_publish_verify(spark, folder), lake.LAKE_PUBLISH_VERIFY_SQL, folder)


def test_partitioned_table_and_pruning(spark, sf001):
    assert_same(jobs.partitioned_trips_table(spark, sf001), lake.PARTITIONED_TRIPS_TABLE_SQL, sf001)
    from fareline.tables import Workspace
    ws = Workspace(spark, "partitioned", sf001)
    plan = ws.table("yellow_by_dropoff").where(F.col("dropoff_date") == "2023-03-05")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan


def test_external_and_copy(spark, sf001):
    assert_same(jobs.external_table_distinct_zones(spark, sf001), lake.EXTERNAL_TABLE_DISTINCT_ZONES_SQL, sf001)


def test_even_files(spark, sf001):
    rows = jobs.even_file_write(spark, sf001).collect()
    total = duck(sf001).execute("SELECT count(*) FROM yellow_trips").fetchone()[0]
    assert len(rows) == 4 and sum(r["file_rows"] for r in rows) == total
    assert all(abs(r["file_rows"] - total / 4) <= 0.01 * total / 4 for r in rows)
    assert abs(rows[0]["mean_file_bytes"] - sum(r["file_bytes"] for r in rows) / 4) < 1e-6


def test_even_files_are_written_from_a_compressed_copy(spark, tmp_path, monkeypatch):
    rows = spark.range(0, 1000, 1, 5)
    shuffles = []
    monkeypatch.setattr(type(rows), "repartition", lambda df, *args: shuffles.append(args) or df)
    lake.write_even_files(rows, str(tmp_path / "even"), 3)
    written = lake.file_stats(spark, str(tmp_path / "even")).collect()
    assert not shuffles and len(written) == 3 and all(abs(r["file_rows"] - 1000 / 3) <= 5 for r in written)
    assert sorted(r["id"] for r in spark.read.parquet(str(tmp_path / "even")).collect()) == list(range(1000))


def test_fhv_typed(spark, sf001):
    assert_same(jobs.fhv_typed_conversion(spark, sf001), lake.FHV_TYPED_CONVERSION_SQL, sf001)


def test_delete_insert(spark, sf001):
    assert_same(jobs.trip_delete_insert(spark, sf001), lake.TRIP_DELETE_INSERT_SQL, sf001)


def test_merge_upsert_is_idempotent(spark, sf001):
    first = jobs.trip_merge_upsert(spark, sf001)
    n = first.count()
    keys = first.select("vendor_id", "pickup_datetime", "pickup_location_id").distinct().count()
    assert n == keys == duck(sf001).execute(lake.TRIP_MERGE_UPSERT_KEYS_SQL).fetchone()[0]
    from fareline.tables import Workspace
    from fareline.operators.materialize import merge_upsert
    from fareline.tables import read_table
    ws = Workspace(spark, "merge", sf001)
    before = ws.table("trips").drop("pickup_date").collect()
    incoming = lake.yellow_keyed(read_table(spark, sf001, "yellow_trips"), jobs.MONTHS_INCOMING) \
        .withColumn("pickup_date", F.to_date("pickup_datetime"))
    merge_upsert(ws, incoming, "trips", ["vendor_id", "pickup_datetime", "pickup_location_id"], "pickup_date")
    after = ws.table("trips").drop("pickup_date").collect()
    assert sorted(map(repr, before)) == sorted(map(repr, after))
    # Incoming rows win over target rows with the same key.
    months = {r["source_month"] for r in ws.table("trips").where(F.col("source_month") == "2023-04").collect()}
    assert months == {"2023-04"}


def test_truncate_insert_keeps_definition(spark, sf001):
    from fareline.tables import Workspace
    ws = Workspace(spark, "truncate", sf001)
    out = jobs.table_truncate_insert(spark, sf001)
    props = spark.sql(f"SHOW TBLPROPERTIES {ws.name('staged_trips')}").collect()
    assert any(r["key"] == "layer" and r["value"] == "staging" for r in props)
    green = duck(sf001).execute("SELECT count(*) FROM green_trips WHERE VendorID IS NOT NULL").fetchone()[0]
    assert out.count() == green
    again = jobs.table_truncate_insert(spark, sf001)
    assert again.count() == green
    assert [f.dataType.simpleString() for f in again.schema.fields][5] == "decimal(38,9)"


def test_failed_rebuild_leaves_the_old_table(spark, tmp_path):
    from pytest import raises
    from fareline.operators.materialize import replace_table
    from fareline.tables import Workspace
    ws = Workspace(spark, "rebuilt", root=str(tmp_path / "tables"))
    for n in (3, 5, 4):
        replace_table(ws, spark.range(n), "numbers")
        assert ws.table("numbers").count() == n
    with raises(Exception):
        replace_table(ws, spark.range(9).withColumn("id", F.raise_error(F.lit("broken row")).cast("long")), "numbers")
    assert ws.table("numbers").count() == 4
    spark.sql(f"DROP TABLE {ws.name('numbers')}")
    assert ws.exists("numbers") and ws.table("numbers").count() == 4


def test_upsert_into_the_partition_without_a_day(spark, tmp_path):
    from fareline.operators.materialize import merge_upsert
    from fareline.tables import Workspace
    ws = Workspace(spark, "undated", root=str(tmp_path / "tables"))
    rows = lambda *values: spark.createDataFrame(list(values), "key int, value string, day string").withColumn("day", F.to_date("day"))
    merge_upsert(ws, rows((1, "a", None), (2, "a", "2023-01-01"), (3, "a", "2023-01-02")), "trips", ["key"], "day")
    merge_upsert(ws, rows((1, "b", None), (4, "b", None), (2, "b", "2023-01-01")), "trips", ["key"], "day")
    assert {(r["key"], r["value"], str(r["day"])) for r in ws.table("trips").collect()} == {
        (1, "b", "None"), (4, "b", "None"), (2, "b", "2023-01-01"), (3, "a", "2023-01-02")}
