"""Monthly trip files read from their paths, each committed on its own.

A requested file that is missing, cannot be read to its end or holds a value that does not
fit its type costs only itself: it leaves no row, is reported with the reason, and the others
go on. Every file has its own folder in the target, which is replaced when it is loaded again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.scalars import yn_to_boolean
from fareline.sources.files import GREEN_SCHEMA, YELLOW_SCHEMA
from fareline.tables import path_exists

REPORT = "service string, month date, path string, state string, reason string"
AT_ONCE = 8

# Columns of both services' files with their types in the lake; whole codes are stored as doubles in the files.
WHOLE = ["VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "payment_type", "trip_type"]
LAKE_COLUMNS = {f.name: "int" if f.name in WHOLE else "boolean" if f.name == "store_and_fwd_flag"
                else "timestamp" if isinstance(f.dataType, T.TimestampNTZType) else f.dataType.simpleString()
                for f in [*YELLOW_SCHEMA, *GREEN_SCHEMA] if f.name != "filename"}


@dataclass(frozen=True)
class MonthlyFile:
    service: str
    month: dt.date
    path: str

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]


def monthly_files(root: str, services: Sequence[str], months: Sequence[dt.date], ending: str = "parquet") -> list[MonthlyFile]:
    """The file of each service and month, whether it exists or not."""
    return [MonthlyFile(s, m, f"{root.rstrip('/')}/{s}_tripdata_{m:%Y-%m}.{ending}") for s in services for m in months]


def each_file(spark: SparkSession, files: Sequence[MonthlyFile], load: Callable[[MonthlyFile], None]) -> tuple[list[MonthlyFile], DataFrame]:
    """Loads files side by side. Returns those that were loaded, and a row for each: ``loaded``,
    ``missing`` or ``unreadable``."""
    def outcome(file: MonthlyFile) -> tuple[str, str | None]:
        if not path_exists(spark, file.path):
            return "missing", None
        try:
            load(file)
        except (PySparkException, Py4JJavaError) as error:
            return "unreadable", str(error)
        return "loaded", None

    with ThreadPoolExecutor(AT_ONCE) as pool:
        outcomes = list(pool.map(outcome, files))
    report = [(f.service, f.month, f.path, *o) for f, o in zip(files, outcomes)]
    return [f for f, o in zip(files, outcomes) if o[0] == "loaded"], spark.createDataFrame(report, REPORT)


def conformed(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """The rows of Parquet folders below ``root`` with every column that any of them has.

    A column of several types takes the one that holds them all (whole and fractional
    numbers: double). Folders of equal schemas are read in one scan.
    """
    with ThreadPoolExecutor(AT_ONCE) as pool:
        schemas = list(pool.map(lambda folder: spark.read.parquet(folder).schema.json(), folders))
    alike: dict[str, list[str]] = {}
    for schema, folder in zip(schemas, folders):
        alike.setdefault(schema, []).append(folder)
    scans = [spark.read.option("basePath", root).parquet(*paths) for paths in alike.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)


def load_monthly_files(spark: SparkSession, files: Sequence[MonthlyFile], table: str) -> tuple[DataFrame, DataFrame]:
    """Adds the files' rows, as they are, to the raw table in the folder ``table``.

    Returns the rows of these files, tagged with ``taxi_type`` and ``filename``, and the report.
    """
    folder = lambda file: f"{table}/taxi_type={file.service}/filename={file.name}"
    loaded, report = each_file(spark, files, lambda f: spark.read.option("ignoreCorruptFiles", False).parquet(f.path)
                               .write.mode("overwrite").parquet(folder(f)))
    if not loaded:
        return spark.createDataFrame([], "taxi_type string, filename string"), report
    rows = conformed(spark, table, [folder(f) for f in loaded])
    return rows.select("taxi_type", "filename", *(c for c in rows.columns if c not in ("taxi_type", "filename"))), report


def exactly(column: str, kind: str) -> Column:
    """The text of a CSV column as this type; a text that does not fit it fails the file."""
    text = F.col(f"`{column}`")
    if kind == "boolean":
        return yn_to_boolean(column)
    value = F.expr(f"try_cast(`{column}` AS {'double' if kind == 'int' else kind})")
    fits = (value == F.floor(value)) & (F.abs(value) < 2 ** 31) if kind == "int" else value.isNotNull()
    wrong = F.raise_error(F.concat(F.lit(f"{column} is no {kind}: "), text))
    return F.when(text.isNull(), F.lit(None)).when(F.coalesce(fits, F.lit(False)), value).otherwise(wrong).cast(kind)


def convert_csv_files(spark: SparkSession, files: Sequence[MonthlyFile], lake: str) -> tuple[DataFrame, DataFrame]:
    """Converts headered CSV files, compressed or not, to a lake by service, year and month.

    Columns are found by their names in the header. A compressed file is read by one task, so
    files are converted side by side. Returns the lake's rows of these files, and the report.
    """
    folder = lambda file: f"{lake}/service={file.service}/year={file.month.year}/month={file.month.month}"

    def convert(file: MonthlyFile) -> None:
        rows = (spark.read.option("header", True).option("mode", "FAILFAST").option("ignoreCorruptFiles", False).csv(file.path))
        rows.select(*((exactly(name, kind) if name in rows.columns else F.lit(None).cast(kind)).alias(name)
                      for name, kind in LAKE_COLUMNS.items())).write.mode("overwrite").parquet(folder(file))

    converted, report = each_file(spark, files, convert)
    schema = ", ".join(f"{name} {kind}" for name, kind in {**LAKE_COLUMNS, "service": "string", "year": "int", "month": "int"}.items())
    rows = (spark.read.schema(schema).option("basePath", lake).parquet(*map(folder, converted)) if converted
            else spark.createDataFrame([], schema))
    return rows.select("service", "year", "month", *LAKE_COLUMNS), report
