"""The same column functions callable from SQL, as temporary SQL functions of a session.

Built from the constants the Python functions use, so both forms always agree.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from fareline.functions.scalars import TRIP_CATEGORY_BOUNDS, VENDOR_NAMES


def _vendor_case() -> str:
    branches = " ".join(f"WHEN {k} THEN '{v}'" for k, v in VENDOR_NAMES.items())
    return f"CASE vendor_id {branches} END"


def _category_case() -> str:
    branches = " ".join(f"WHEN seconds < {b} THEN '{label}'" for b, label in TRIP_CATEGORY_BOUNDS)
    return f"CASE WHEN seconds IS NULL THEN 'unknown' {branches} ELSE 'very long' END"


SQL_FUNCTIONS = {
    "vendor_name": f"(vendor_id INT) RETURNS STRING RETURN {_vendor_case()}",
    "trip_category": f"(seconds BIGINT) RETURNS STRING RETURN {_category_case()}",
    "duration_minutes": ("(start_ts TIMESTAMP, end_ts TIMESTAMP) RETURNS BIGINT RETURN "
                         "timestampdiff(MINUTE, date_trunc('minute', start_ts), date_trunc('minute', end_ts))"),
    "yn_to_boolean": "(flag STRING) RETURNS BOOLEAN RETURN CASE flag WHEN 'Y' THEN true WHEN 'N' THEN false END",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Creates (or replaces) the temporary SQL functions; returns their names."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)
