"""Nested JSON documents of unknown shape as flat, linked tables.

A response is one JSON object whose values are the documents, by key. Documents become rows of
a root table. Each list in them, at any depth, becomes a child table named after its parent table
and field, with a row per entry; objects inside a row become columns named ``outer__inner``.
No field needs to be declared.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.materialize import replace_table, run_together
from fareline.tables import Workspace, staged_copy

# One row of some table: where it lies in its document, and its columns. ``row_path`` holds the
# list positions that lead to it. ``error`` is set instead for a response that can't be read.
ROWS = """response_id bigint, document string, table_name string, row_path string, names array<string>,
  kinds array<string>, texts array<string>, error string"""

SEPARATOR = "__"
LINKS = ["document", "row_path", "parent_path"]


class Number(str):
    """A number as its document writes it."""


def _no_number(text: str):
    raise ValueError(f"{text} is not JSON")


def kind_of(value) -> str:
    """The narrowest column type that keeps the value."""
    if isinstance(value, bool):
        return "boolean"
    if not isinstance(value, Number):
        return "string"
    if re.fullmatch(r"-?\d+", value):
        return "bigint" if -2 ** 63 <= int(value) < 2 ** 63 else "string"
    return "double"


def rows_of(document, table: str, path: str = "") -> Iterator[tuple[str, str, dict]]:
    """Table, path and columns of every row that ``document`` gives, its own first."""
    columns, lists = {}, []
    waiting = [("", document if isinstance(document, dict) else {"value": document})]
    while waiting:
        prefix, fields = waiting.pop()
        for field, value in fields.items():
            if isinstance(value, dict):
                waiting.append((f"{prefix}{field}{SEPARATOR}", value))
            elif isinstance(value, list):
                lists.append((prefix + field, value))
            elif value is not None:
                columns[prefix + field] = value
    yield table, path, columns
    for field, entries in lists:
        for i, entry in enumerate(entries):
            yield from rows_of(entry, f"{table}{SEPARATOR}{field}", f"{path}.{i}" if path else str(i))


def flat_rows(responses: DataFrame, root: str) -> DataFrame:
    """Rows of all tables, in :data:`ROWS`, from ``response_id`` and ``body``."""
    def read(response_id: int, body: str | None) -> list[tuple]:
        try:
            documents = json.loads(body or "", parse_int=Number, parse_float=Number, parse_constant=_no_number)
            if not isinstance(documents, dict):
                raise ValueError("not an object")
            rows = [(key, *row) for key, document in documents.items() for row in rows_of(document, root)]
        except (ValueError, RecursionError) as error:
            return [(response_id, *[None] * 6, str(error))]
        return [(response_id, key, table, path, list(columns), [kind_of(v) for v in columns.values()],
                 [json.dumps(v) if isinstance(v, bool) else str(v) for v in columns.values()], None)
                for key, table, path, columns in rows]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in ROWS.split(",")]
        for batch in batches:
            for response_id, body in zip(batch["response_id"], batch["body"]):
                yield pd.DataFrame(read(response_id, body), columns=names)

    return responses.select("response_id", "body").mapInPandas(run, ROWS)


def latest_documents(rows: DataFrame) -> DataFrame:
    """The rows of each document as in the response with the greatest id that holds it."""
    latest = rows.where("row_path = ''").groupBy("document").agg(F.max("response_id").alias("response_id"))
    return rows.join(latest, ["document", "response_id"], "left_semi")


def distinct_names(names: Iterable[str], taken: Iterable[str] = ()) -> dict[str, str]:
    """A storable name for each: letters, digits and underscores, unique whatever their case."""
    used, result = set(taken), {}
    for name in sorted(names):
        plain = re.sub(r"\W", "_", name) or "_"
        new, n = plain, 1
        while new.lower() in used:
            n += 1
            new = f"{plain}_{n}"
        used.add(new.lower())
        result[name] = new
    return result


def _column_type(kinds: set) -> str:
    if len(kinds) == 1:
        return next(iter(kinds))
    return "double" if kinds == {"bigint", "double"} else "string"


def load_documents(ws: Workspace, responses: DataFrame, root: str) -> dict[str, str]:
    """Replaces the tables of ``ws`` by those of the responses' documents; returns their names by
    table of the documents.

    Each table has the columns ``document``, ``row_path`` and ``parent_path``, the path of its
    row in the parent table, then its fields, typed by their values. ``cells`` holds the same
    values as the documents write them, a row each, and ``unreadable`` the responses that
    could not be read. A table of an earlier load that has no rows now is emptied.
    """
    with staged_copy(flat_rows(responses, root), "nested-documents") as read:
        rows = latest_documents(read.where("error IS NULL"))
        cell = F.explode(F.arrays_zip("names", "kinds", "texts"))
        # As many rows as the documents have different fields.
        fields = rows.select("table_name", F.explode_outer(F.arrays_zip("names", "kinds")).alias("c")).distinct().collect()
        shapes: dict[str, dict[str, set]] = {}
        for table, column in fields:
            kinds = shapes.setdefault(table, {})
            if column is not None:
                kinds.setdefault(column["names"], set()).add(column["kinds"])
        stored = distinct_names(shapes, ["cells", "unreadable", "loaded"])

        def store(table: str) -> None:
            by_name = F.map_from_arrays("names", "texts")
            columns = distinct_names(shapes[table], LINKS)
            replace_table(ws, rows.where(F.col("table_name") == table).withColumn("cells", by_name).select(
                "document", "row_path", F.regexp_replace("row_path", r"\.?\d+$", "").alias("parent_path"),
                *(F.col("cells")[name].cast(_column_type(shapes[table][name])).alias(column) for name, column in columns.items())),
                stored[table])

        earlier = [r[0] for r in ws.table("loaded").collect()] if ws.exists("loaded") else []
        gone = [name for name in earlier if name not in stored.values()]
        run_together(
            *(lambda t=table: store(t) for table in shapes),
            *(lambda n=name: replace_table(ws, ws.table(n).limit(0), n) for name in gone),
            lambda: replace_table(ws, rows.select("table_name", "document", "row_path", cell.alias("c")).select(
                "table_name", "document", "row_path", F.col("c.names").alias("column_name"), F.col("c.texts").alias("value")), "cells"),
            lambda: replace_table(ws, read.where("error IS NOT NULL").select("response_id", "error"), "unreadable"))
        replace_table(ws, ws.spark.createDataFrame([(n,) for n in sorted({*earlier, *stored.values()})], "name string"), "loaded")
    return stored


# DuckDB statement of all cells of the documents' own fields and of lists of objects in them,
# for documents no deeper than that.
BOOK_CELLS_SQL = """
WITH e AS (SELECT response_id, unnest(json_keys(body)) AS book_key, body FROM book_responses),
b AS (SELECT book_key, arg_max(json_extract(body, '$."' || book_key || '"'), response_id) AS book FROM e GROUP BY book_key),
f AS (SELECT book_key, unnest(json_keys(book)) AS field, book FROM b),
v AS (SELECT book_key, field, json_extract(book, '$."' || field || '"') AS v FROM f),
l AS (SELECT book_key, field, i, json_extract(v, '$[' || i || ']') AS entry
      FROM v, range(CAST(json_array_length(v) AS BIGINT)) AS r(i) WHERE json_type(v) = 'ARRAY'),
k AS (SELECT *, unnest(json_keys(entry)) AS inner_field FROM l)
SELECT 'books' AS table_name, book_key, '' AS row_path, field AS column_name, v ->> '$' AS value
FROM v WHERE json_type(v) NOT IN ('ARRAY', 'NULL')
UNION ALL
SELECT 'books__' || field, book_key, CAST(i AS VARCHAR), inner_field, json_extract_string(entry, '$."' || inner_field || '"')
FROM k WHERE json_extract_string(entry, '$."' || inner_field || '"') IS NOT NULL
"""
