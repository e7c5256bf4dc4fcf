"""Data-quality checks, one result row ``(check, column, violations, passed)`` per check.

All checks of a table, those of keys included, are computed in one pass over it. Only
``not_null`` counts NULLs as violations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = "check string, column string, violations bigint, passed boolean"


class CheckFailed(RuntimeError):
    """A blocking check found violations."""


@dataclass(frozen=True)
class Check:
    """One declared check.

    ``kind`` is ``not_null``, ``unique``, ``positive``, ``non_negative``,
    ``accepted_values`` (with ``values``), ``primary_key`` (``column`` is a
    comma-joined list) or ``custom`` (``query`` is SQL returning one value that
    must equal ``expected``; ``column`` is its description).
    """
    kind: str
    column: str
    values: tuple = field(default=())
    query: str | None = None
    expected: object = None
    blocking: bool = True


def _violates(check: Check) -> Column:
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "positive":
        return c <= 0
    if check.kind == "non_negative":
        return c < 0
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(check.values))
    raise ValueError(f"not a check of single rows: {check.kind}")


def _count_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """``(check, column, v)`` of all checks from one scan, grouped by every key that is checked.

    A repeated ``unique`` value counts once less than it occurs; ``primary_key`` counts all
    rows of a repeated key (NULL parts compare equal).
    """
    keys = {c: [name.strip() for name in c.column.split(",")] for c in checks if c.kind in ("unique", "primary_key")}
    columns = list(dict.fromkeys(name for names in keys.values() for name in names))
    set_id = lambda names: sum(1 << i for i, name in enumerate(reversed(columns)) if name not in names)
    sets = {set_id(names): names for names in keys.values()}
    sums = [F.count(F.lit(1)).alias("_rows"), *(F.count_if(_violates(c)).alias(f"_v{i}")
                                               for i, c in enumerate(checks) if c not in keys)]
    if sets:
        groups = df.groupingSets(list(sets.values()), *columns).agg(F.grouping_id().alias("_set"), *sums)
    else:
        groups = df.agg(F.lit(0).alias("_set"), *sums)

    def violations(i: int, c: Check) -> Column:
        if c not in keys:
            return F.when(F.col("_set") == next(iter(sets), 0), F.col(f"_v{i}"))
        own = F.col("_set") == set_id(keys[c])
        if c.kind == "unique":
            return F.when(own & F.col(c.column).isNotNull(), F.col("_rows") - 1)
        return F.when(own & (F.col("_rows") > 1), F.col("_rows"))

    totals = groups.agg(*(F.coalesce(F.sum(violations(i, c)), F.lit(0)).alias(f"v{i}") for i, c in enumerate(checks)))
    return totals.select(F.explode(F.array(*(
        F.struct(F.lit(c.kind).alias("check"), F.lit(c.column).alias("column"), F.col(f"v{i}").alias("v"))
        for i, c in enumerate(checks)))).alias("s")).select("s.*")


def _custom_violation(spark: SparkSession, check: Check) -> DataFrame:
    """0 when the query's single value equals the expected one (true counts as 1), else 1."""
    result = spark.sql(check.query)
    value = result.select(result.columns[0]).first()
    actual = None if value is None else value[0]
    if isinstance(actual, bool):
        actual = int(actual)
    expected = int(check.expected) if isinstance(check.expected, bool) else check.expected
    ok = actual is not None and expected is not None and float(actual) == float(expected)
    return spark.createDataFrame([(0 if ok else 1,)], "v bigint")


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Results of ``checks`` on ``df``, all but the custom queries from one pass over it."""
    counted = [c for c in checks if c.kind != "custom"]
    parts = [_count_violations(df, counted)] if counted else []
    for c in (c for c in checks if c.kind == "custom"):
        parts.append(_custom_violation(df.sparkSession, c).select(
            F.lit(c.kind).alias("check"), F.lit(c.column).alias("column"), "v"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.select("check", "column", F.col("v").cast("bigint").alias("violations"),
                       (F.col("v") == 0).alias("passed"))


def raise_on_failure(results: DataFrame, blocking: Sequence[Check] | None = None) -> list:
    """Collects the (few) check results and raises if any failed."""
    rows = results.collect()
    names = None if blocking is None else {(c.kind, c.column) for c in blocking if c.blocking}
    failed = [r for r in rows if not r["passed"]
              and (names is None or (r["check"], r["column"]) in names)]
    if failed:
        detail = ", ".join(f"{r['check']}({r['column']})={r['violations']}" for r in failed)
        raise CheckFailed(f"checks failed: {detail}")
    return rows


def require_rows(df: DataFrame, name: str) -> None:
    if df.isEmpty():
        raise CheckFailed(f"{name} is empty")
