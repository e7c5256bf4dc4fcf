"""Readers get all of a change or nothing of it, and unchanged parts keep their files."""

import os

import pytest
from pyspark.sql import functions as F

from fareline.jobs import corrected_warehouse as cw
from fareline.releases import Release
from fareline.tables import read_table


def values(release: Release, name: str) -> list:
    return sorted(tuple(r) for r in release.table(name).collect())


def test_gathered_rows_are_stored_without_a_shuffle(spark, tmp_path, monkeypatch):
    release = Release(spark, str(tmp_path / "tables"))
    rows = spark.createDataFrame([("1", 1), ("2", 2), ("1", 3)], "month string, n int")
    shuffles = []
    monkeypatch.setattr(type(rows), "hint", lambda df, *args: shuffles.append(args) or df)
    release.store("a", rows, F.col("month"), gathered=True)
    assert not shuffles and values(release, "a") == [("1", 1), ("1", 3), ("2", 2)]
    assert sorted(release.tables["a"]["parts"]) == ["1", "2"]


def test_changes_show_together(spark, tmp_path):
    root = str(tmp_path / "tables")
    rows = lambda *r: spark.createDataFrame(list(r), "month string, n int")
    first = Release(spark, root)
    first.store("a", rows(("1", 1), ("2", 2)), F.col("month"))
    first.store("b", rows(("1", 10)), F.col("month"))
    with pytest.raises(KeyError):
        Release(spark, root).table("a")
    first.publish()
    change = Release(spark, root)
    change.store("a", rows(("1", 5)), F.col("month"), ["1"])
    change.store("b", rows(), F.col("month"), ["1"])
    assert values(change, "a") == [("1", 5), ("2", 2)] and values(change, "b") == []
    reader = Release(spark, root)
    assert values(reader, "a") == [("1", 1), ("2", 2)] and values(reader, "b") == [("1", 10)]
    change.publish()
    now = Release(spark, root)
    assert values(now, "a") == [("1", 5), ("2", 2)] and values(now, "b") == []
    assert now.tables["a"]["parts"]["2"] == reader.tables["a"]["parts"]["2"]
    # A reader that began before the change still finds its files.
    assert values(reader, "a") == [("1", 1), ("2", 2)]


def test_reissued_files(spark, sf0001, tmp_path):
    root, name = str(tmp_path / "warehouse"), "green_tripdata_2023-03.parquet"
    feeds = {s: read_table(spark, sf0001, f"{s}_trips") for s in cw.SERVICES}
    cw.build(spark, root, feeds, *(read_table(spark, sf0001, n) for n in ("payment_types", "taxi_zones")))
    built = Release(spark, root)
    march = feeds["green"].where(F.col("filename") == name)
    kept = march.where("NOT (lpep_pickup_datetime >= '2023-03-10' AND lpep_pickup_datetime < '2023-03-20')")
    # Made up: one file without some days of March, one without pickup times.
    broken = march.withColumn("lpep_pickup_datetime", F.lit(None).cast(march.schema["lpep_pickup_datetime"].dataType))
    report = {r["accepted"]: r for r in cw.take_files(spark, root, [("green", name, kept), ("green", name, broken)]).collect()}
    assert report[True]["changed_months"] == ["2023-03"] and "not_null(pickup_datetime)" in report[False]["reason"]
    corrected = Release(spark, root)
    for table in ("trips_with_payment", "fact_trips", "monthly_zone_revenue"):
        before, after = built.tables[table]["parts"], corrected.tables[table]["parts"]
        assert {m for m in before.keys() | after.keys() if before.get(m) != after.get(m)} == {"2023-03"}
    fact_ids = lambda release: {r[0] for r in release.table("fact_trips").select("trip_id").collect()}
    assert fact_ids(corrected) < fact_ids(built)
    assert cw.replace_file(spark, root, "green", name, kept) == []
    assert Release(spark, root).tables == corrected.tables and len(os.listdir(f"{root}/writes")) == 2
    assert cw.replace_file(spark, root, "green", name, march) == ["2023-03"]
    assert fact_ids(Release(spark, root)) == fact_ids(built)
