"""Monthly files: no value changes, no column is lost, and a bad file costs only itself."""

import datetime as dt
import gzip

from fareline.jobs.monthly_files import LAKE_COLUMNS, convert_csv_files, load_monthly_files, monthly_files

MONTHS = [dt.date(2023, m, 1) for m in (1, 2, 3, 4)]
HEADER = "VendorID,fare_amount,lpep_pickup_datetime,store_and_fwd_flag,passenger_count"


def states(report) -> dict:
    return {r["month"].month: r["state"] for r in report.collect()}


def test_columns_take_the_wider_type_and_bad_files_are_reported(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([(1, 2)], "VendorID int, fee long").write.parquet(f"{root}/yellow_tripdata_2023-01.parquet")
    spark.createDataFrame([(1, 2.75, 3.0)], "VendorID int, fee double, airport_fee double").write.parquet(
        f"{root}/yellow_tripdata_2023-02.parquet")
    (tmp_path / "yellow_tripdata_2023-04.parquet").write_bytes(b"PAR1 made up, no Parquet file")
    for _ in range(2):
        rows, report = load_monthly_files(spark, monthly_files(root, ["yellow"], MONTHS), f"{root}/raw")
        assert states(report) == {1: "loaded", 2: "loaded", 3: "missing", 4: "unreadable"}
        assert dict(rows.dtypes)["fee"] == "double"
        assert sorted((r["filename"], r["fee"], r["airport_fee"]) for r in rows.collect()) == [
            ("yellow_tripdata_2023-01.parquet", 2.0, None), ("yellow_tripdata_2023-02.parquet", 2.75, 3.0)]


def test_no_files_give_no_rows(spark, tmp_path):
    files = monthly_files(str(tmp_path), ["yellow", "green"], MONTHS)
    for load in (load_monthly_files, convert_csv_files):
        rows, report = load(spark, files, f"{tmp_path}/target")
        assert rows.count() == 0 and set(states(report).values()) == {"missing"}


def test_csv_files_convert_whole_or_not_at_all(spark, tmp_path):
    # Made-up trips; one file has its columns in another order, one a fare that is no number, one ends early.
    def write(month: int, lines: list[str], share: float = 1.0) -> None:
        data = gzip.compress("\n".join(lines).encode() + b"\n")
        (tmp_path / f"green_tripdata_2023-0{month}.csv.gz").write_bytes(data[:int(len(data) * share)])

    write(1, [HEADER, "2,10.5,2023-01-05 10:00:00,Y,1.0", ",,,,"])
    write(2, ["passenger_count,store_and_fwd_flag,lpep_pickup_datetime,fare_amount,VendorID", "3.0,N,2023-02-05 10:00:00,7,1"])
    write(3, [HEADER, "2,10.5,2023-03-05 10:00:00,Y,1.0", "2,ten,2023-03-05 10:00:00,Y,1.0"])
    write(4, [HEADER, *(f"{i},{i * 37 % 1009}.25,2023-04-05 10:00:00,Y,1.0" for i in range(20_000))], share=0.5)
    for _ in range(2):
        rows, report = convert_csv_files(spark, monthly_files(str(tmp_path), ["green"], MONTHS, "csv.gz"), f"{tmp_path}/lake")
        assert states(report) == {1: "loaded", 2: "loaded", 3: "unreadable", 4: "unreadable"}
        assert rows.columns == ["service", "year", "month", *LAKE_COLUMNS]
        got = [(r["month"], r["VendorID"], r["fare_amount"], r["store_and_fwd_flag"], r["passenger_count"], r["tip_amount"]) for r in rows.collect()]
        assert sorted(got, key=repr) == [(1, 2, 10.5, True, 1, None), (1, None, None, None, None, None), (2, 1, 7.0, False, 3, None)]
