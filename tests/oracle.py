"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, bool):
        return int(v)
    return v


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _rows(rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in rows), key=_sort_key)


def _same(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def assert_same(df, sql: str, tables_dir: str, columns=None, ordered: bool = False):
    """Spark rows of ``df`` equal DuckDB rows of ``sql`` (as bags unless ``ordered``)."""
    con = duck(tables_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = [dict(zip(names, r)) for r in rel.fetchall()]
    actual = [r.asDict() for r in df.collect()]
    cols = list(columns or df.columns)
    assert [c for c in df.columns] == names or columns is not None, (df.columns, names)
    if ordered:
        got = [tuple(_norm(r[c]) for c in cols) for r in actual]
        want = [tuple(_norm(r[c]) for c in cols) for r in expected]
    else:
        got, want = _rows(actual, cols), _rows(expected, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(a, b) for a, b in zip(got, want) if not _same(a, b)]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
