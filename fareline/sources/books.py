"""Keyed book responses: one JSON object per response, keyed by book id, to a parent
table of books and a child table of their authors.

Each value of a response's top-level object is one book. A book returned by several
responses is kept once (from its latest response). The authors array becomes child
rows ``(book_key, position, name, url)``; a book with no or an empty array has none.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, LongType, MapType, StringType, StructField, StructType,
)

from fareline.operators.relational import dedup_keep_first

AUTHOR = StructType([StructField("name", StringType()), StructField("url", StringType())])

BOOK = StructType([
    StructField("title", StringType()),
    StructField("publish_date", StringType()),
    StructField("number_of_pages", LongType()),
    StructField("subjects", ArrayType(StructType([StructField("name", StringType())]))),
    StructField("authors", ArrayType(AUTHOR)),
])


def explode_keyed_object(body, value_type=BOOK):
    """One ``(key, value)`` row per entry of a JSON object column."""
    return F.explode(F.from_json(body, MapType(StringType(), value_type)))


def books(responses: DataFrame) -> DataFrame:
    """Distinct books: one row per book key, from the latest response that returned it."""
    entries = responses.select("response_id", "fetched_at",
                               explode_keyed_object("body").alias("book_key", "book"))
    return dedup_keep_first(entries, ["book_key"],
                            [F.col("fetched_at").desc(), F.col("response_id").desc()])


def book_table(distinct_books: DataFrame) -> DataFrame:
    """Parent table: key, title, publish date and page count."""
    return distinct_books.select("book_key", F.col("book.title").alias("title"),
                                 F.col("book.publish_date").alias("publish_date"),
                                 F.col("book.number_of_pages").alias("number_of_pages"))


def author_table(distinct_books: DataFrame) -> DataFrame:
    """Child table: one row per entry of a book's authors array, 0-based position."""
    return distinct_books.select(
        "book_key", F.posexplode(F.col("book.authors")).alias("position", "a")).select(
        "book_key", F.col("position").cast("int").alias("position"),
        F.col("a.name").alias("name"), F.col("a.url").alias("url"))


def top_authors(authors: DataFrame, k: int = 10) -> DataFrame:
    """Authors on the most distinct books, names compared exactly; name breaks ties."""
    counts = authors.groupBy("name").agg(F.count_distinct("book_key").alias("book_count"))
    return counts.orderBy(F.col("book_count").desc(), F.col("name").asc_nulls_first()).limit(k)


def merged_authors(authors: DataFrame) -> DataFrame:
    """One row per author whatever the spelling, with the number of spellings and of books.

    ``author_key`` is the name in composed form and lower case, its words separated by one space.
    """
    def key(names: pd.Series) -> pd.Series:
        return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name).lower().split()))

    author_key = F.pandas_udf(key, StringType())
    rows = authors.where("name IS NOT NULL").select("name", "book_key").distinct()
    return rows.groupBy(author_key("name").alias("author_key")).agg(
        F.min("name").alias("name"), F.count_distinct("name").alias("spellings"), F.count_distinct("book_key").alias("book_count"))


# DuckDB statement of the child table, used by the tests.
BOOKS_AUTHORS_LOAD_SQL = """
WITH e AS (SELECT response_id, fetched_at, unnest(json_keys(body)) AS book_key, body FROM book_responses),
v AS (SELECT response_id, fetched_at, book_key,
             json_extract(body, '$."' || book_key || '"') AS book FROM e),
d AS (SELECT *, row_number() OVER (PARTITION BY book_key ORDER BY fetched_at DESC, response_id DESC) AS rn FROM v),
b AS (SELECT book_key, from_json(json_extract(book, '$.authors'), '[{"name":"VARCHAR","url":"VARCHAR"}]') AS authors
      FROM d WHERE rn = 1)
SELECT book_key, CAST(i - 1 AS INTEGER) AS position, authors[i].name AS name, authors[i].url AS url
FROM b, generate_series(1, len(authors)) AS g(i)
"""


def fetch_keyed(ids: DataFrame, fetch, batch_size: int = 20, attempts: int = 3) -> DataFrame:
    """Requests ids in comma-joined batches on the executors; one response row per request.

    ``fetch(ids_text)`` returns the JSON body of an object keyed by id. Batches are
    formed within each partition, so no id list passes through the driver. Failed
    requests are retried up to ``attempts`` times; a request that never succeeds ends the
    load with its own error, so no ids go missing unnoticed.
    """
    import pandas as pd

    def run(batches):
        for batch in batches:
            keys = batch["id"].astype(str).tolist()
            out = []
            for i in range(0, len(keys), batch_size):
                text = ",".join(keys[i:i + batch_size])
                body = None
                for attempt in range(attempts):
                    try:
                        body = fetch(text)
                        break
                    except Exception:
                        if attempt == attempts - 1:
                            raise
                out.append({"requested_ids": text, "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                            "body": body})
            yield pd.DataFrame(out, columns=["requested_ids", "fetched_at", "body"])
    fetched = ids.select(F.col(ids.columns[0]).cast("string").alias("id")).mapInPandas(
        run, "requested_ids string, fetched_at timestamp, body string")
    return fetched.withColumn("response_id", F.xxhash64("requested_ids", "fetched_at"))

AUTHORS_MERGED_SQL = f"""
SELECT trim(regexp_replace(lower(nfc_normalize(name)), '\\s+', ' ', 'g')) AS author_key, min(name) AS name,
  count(DISTINCT name) AS spellings, count(DISTINCT book_key) AS book_count
FROM ({BOOKS_AUTHORS_LOAD_SQL}) WHERE name IS NOT NULL GROUP BY 1
"""
