"""How document filters interact: what each removes in every order they can run in.

Five filters read whole texts. A document is described by the set of filters it fails, so
the corpus comes down to counts per source and set. Orders are ranked alphabetically. All
orders that begin alike are neighbours in that ranking, and a filter removes a document in
exactly the orders that begin with filters it passes, then that one. So each set adds its
count at the ends of a few intervals, and one running sum over the ranks gives the removals
of every order.

A NULL text is an empty one, and fails ``A`` alone unless an earlier text is empty too. A
document without an id comes after all others; rows that repeat an id and text are judged
alike. A NULL source counts as the empty one. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fareline.llm.texts import Texts, table_of, text_function

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT = 65
MOST_CAPITALS = 5
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
CAPITALS = np.isin(np.arange(256), list(range(0x41, 0x5B)))
COPY = 1 << FILTERS.index("E")
LAST_ID = (1 << 63) - 1
PARTS_AT_ONCE = 64
EFFECTS = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
           "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def _failures(texts: Texts) -> dict:
    words = texts.words()
    code = words.code ^ (words.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    distinct = np.bincount(words.text[np.unique(code, return_index=True)[1]], minlength=len(texts))
    characters = texts.sums((texts.data & 0xC0) != 0x80)
    failed = [words.counts < LEAST_WORDS,
              100 * distinct < LEAST_DISTINCT * words.counts,
              100 * texts.sums(CAPITALS[texts.data]) > MOST_CAPITALS * characters,
              texts.sums(SYMBOLS[texts.data]) > 0]
    return {"failed": sum(f.astype(np.int32) << i for i, f in enumerate(failed))}


failures = text_function(_failures, "failed int")


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, n, good, toxic)``: the documents of each source that fail exactly the
    filters in the bits of ``failed``, and how many of them are labelled good or toxic."""
    known = labels.groupBy("doc_id").agg(F.max(F.expr("quality = 1")).alias("good"), F.max(F.expr("toxic = 1")).alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    rows = (documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failures("text")["failed"].alias("failed"),
                             F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_code"))
            .join(known, "doc_id", "left")
            .groupBy("doc_id", "text_code", *kind).agg(F.count("*").alias("n")))
    # Copies are counted before they meet, so a text in a third of all documents is a few rows.
    alike = rows.groupBy("text_code", *kind).agg(
        F.sum("n").alias("n"), F.min(F.struct(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), "n")).alias("least"))
    earliest = F.min("least.doc_id").over(Window.partitionBy("text_code"))
    first = F.when(F.col("least.doc_id") == earliest, F.col("least.n")).otherwise(0)
    counted = alike.withColumn("first", first).select(
        *kind, F.explode(F.array(F.struct(F.lit(0).alias("copy"), F.col("first").alias("n")),
                                 F.struct(F.lit(COPY).alias("copy"), (F.col("n") - F.col("first")).alias("n")))).alias("c"))
    labelled = lambda column: F.sum(F.when(F.col(column), F.col("c.n")).otherwise(0)).alias(column)
    return (counted.groupBy("part", F.col("failed").bitwiseOR(F.col("c.copy")).alias("failed"))
            .agg(F.sum("c.n").alias("n"), labelled("good"), labelled("toxic")))


def removal_intervals(n_filters: int) -> np.ndarray:
    """Rows ``(failed, step, begin, end)``: a document failing the filters in ``failed`` is
    removed at ``step`` (from 0) by the orders ranked from ``begin`` to before ``end``."""
    found = []

    def extend(prefix: tuple[int, ...], rank: int) -> None:
        left = [f for f in range(n_filters) if f not in prefix]
        block = factorial(len(left) - 1) if left else 0
        for place, last in enumerate(left):
            begin = rank + place * block
            others = [f for f in left if f != last]
            for chosen in range(1 << len(others)):
                failed = 1 << last | sum(1 << f for i, f in enumerate(others) if chosen >> i & 1)
                found.append((failed, len(prefix), begin, begin + block))
            extend((*prefix, last), begin)

    extend((), 0)
    return np.array(found)


def removals(counts: np.ndarray, intervals: np.ndarray, n_filters: int) -> np.ndarray:
    """Documents removed per order and step, given the counts of each set (the last axis of
    ``counts``): an array of shape (counts, orders, steps)."""
    failed, step, begin, end = intervals.T
    change = np.zeros((factorial(n_filters) + 1, n_filters, len(counts)), dtype=np.int64)
    np.add.at(change, (begin, step), counts.T[failed])
    np.subtract.at(change, (end, step), counts.T[failed])
    return np.moveaxis(np.cumsum(change, axis=0)[:-1], 2, 0)


def order_effects(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Per source, order of the filters and step: documents ``kept`` after it and ``removed``
    by it; ``redundant`` ones that its filter would remove had they been left; those only it
    rejects; good and toxic ones lost; and its filter's removals over all orders."""
    sets = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))

    def effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(filters)
        intervals = removal_intervals(n)
        orders = np.array(list(permutations(range(n))))
        names = ["".join(filters[f] for f in order) for order in orders]
        fails = np.arange(1 << n)[:, None] >> np.arange(n) & 1
        for batch in (b.slice(at, PARTS_AT_ONCE) for b in batches for at in range(0, len(b), PARTS_AT_ONCE)):
            lists = batch.column("sets")
            part = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            value = lambda name: lists.flatten().field(name).to_numpy()
            of = {name: np.zeros((len(batch), 1 << n), dtype=np.int64) for name in ("n", "good", "toxic")}
            for name, table in of.items():
                table[part, value("failed")] = value(name)
            removed = removals(of["n"], intervals, n)
            by_filter = np.stack([removed[:, orders == f].sum(axis=1) for f in range(n)], axis=1)
            columns = [of["n"].sum(axis=1)[:, None, None] - removed.cumsum(axis=2), removed,
                       (of["n"] @ fails)[:, orders] - removed, of["n"][:, 1 << orders],
                       removals(of["good"], intervals, n), removals(of["toxic"], intervals, n), by_filter[:, orders]]
            rows = len(orders) * n
            yield pa.RecordBatch.from_arrays([
                batch.column("part").take(pa.array(np.repeat(np.arange(len(batch)), rows))),
                pa.array(np.repeat(names, n).tolist() * len(batch)),
                pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders) * len(batch))),
                *(pa.array(c.reshape(-1)) for c in columns)], names=[f.split()[0] for f in EFFECTS.split(", ")])

    return sets.mapInArrow(effects, EFFECTS)


def document_filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effects of all orders of the five filters on each source's documents."""
    return order_effects(failure_counts(table_of(spark, tables_dir), table_of(spark, tables_dir, "labels")))
