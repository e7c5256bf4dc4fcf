"""Joins, deduplication, ranking, top-k and unions expressed as plain DataFrame plans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup(df: DataFrame) -> DataFrame:
    """A lookup side of a join, left to Spark's size-checked join choice.

    The planner broadcasts it when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold``, and AQE switches a planned shuffle
    join to a broadcast once the measured size turns out small; a lookup too large
    for either is joined by shuffling both sides. No hint forces a broadcast.
    """
    return df


def among(column: str, values: Sequence) -> Column:
    """Whether the column has one of a few values, which may include NULL."""
    known = F.col(column).isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(None in values))


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULL parts equal), the first in ``order``.

    Filtering ``row_number() == 1`` lets Spark insert a partial group limit before
    the shuffle, so a key with many copies is cut down on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def total_order(df: DataFrame, first: Sequence[Column], exclude: Iterable[str] = ()) -> list[Column]:
    """``first`` followed by every other column ascending, NULLs first: a repeatable order."""
    skip = set(exclude)
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in skip]
    return list(first) + rest


def keep_max(df: DataFrame, measure: str) -> DataFrame:
    """Rows whose ``measure`` equals its greatest value (all ties kept).

    The maximum is a one-row global aggregate (partial per task, then merged) joined
    back on equality, so no single task ever sees all rows.
    """
    top = df.agg(F.max(measure).alias("_top"))
    return (df.join(F.broadcast(top), F.col(measure) == F.col("_top"), "inner")
              .drop("_top"))


def keep_min(df: DataFrame, measure: str) -> DataFrame:
    """Rows whose ``measure`` equals its smallest value (all ties kept)."""
    low = df.agg(F.min(measure).alias("_low"))
    return (df.join(F.broadcast(low), F.col(measure) == F.col("_low"), "inner")
              .drop("_low"))


def running_counts(df: DataFrame, keys: Sequence[str], value: str, count: str) -> DataFrame:
    """Adds what exact quantiles need to rows counted per ``keys`` and ``value``: ``_upto``, the
    count up to this value, and ``_all``, that of the group. Counting first keeps a frequent
    group as small as its number of different values."""
    group = Window.partitionBy(*keys)
    ordered = group.orderBy(F.col(value).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_upto", F.sum(count).over(ordered)).withColumn("_all", F.sum(count).over(group))


def quantile(value: str, tenths: int) -> Column:
    """Aggregate over :func:`running_counts`: the smallest value that this many tenths do not exceed."""
    return F.min(F.when(F.col("_upto") * 10 >= F.col("_all") * tenths, F.col(value)))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order`` (each task keeps its own top ``k`` before merging)."""
    return df.orderBy(*order).limit(k)


def scalar(df: DataFrame, expr: Column):
    """Value of a single global aggregate, fetched to the driver as one number."""
    return df.agg(expr.alias("v")).first()["v"]


def share_of_total(df: DataFrame, count_col: str, name: str = "share") -> DataFrame:
    """Adds ``count_col`` over its grand total, a fraction from 0 to 1."""
    total = scalar(df, F.sum(count_col))
    if not total:
        return df.withColumn(name, F.lit(None).cast("double"))
    return df.withColumn(name, F.col(count_col).cast("double") / F.lit(float(total)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by position; names come from the first input."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def union_by_name(frames: Sequence[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Bag union by column name; a column missing from an input becomes NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=allow_missing)
    return out


def common_columns(first: DataFrame, second: DataFrame) -> list[str]:
    """Names present in both inputs, in the first input's order."""
    other = set(second.columns)
    return [c for c in first.columns if c in other]


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Selects the keys of ``mapping`` and renames each to its value."""
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])
