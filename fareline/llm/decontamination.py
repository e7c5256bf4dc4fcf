"""Benchmark decontamination by winnowing.

A passage counts as leaked when ``WINDOW`` consecutive words of a benchmark item stand in
a document (a shorter item counts as one window). Both sides are winnowed: of every
``WINDOW`` words, the smallest code among its sequences of ``GRAM`` words is the
fingerprint, so two equal windows always share it. Documents look their fingerprints up
among the benchmark's, and each hit is extended: the windows behind it are compared whole.

The benchmark reaches the tasks in blocks of ``BLOCK_CHARS`` characters, so memory stays
bounded however large it is; with more than one block the results of the passes are
merged per document. Words are letters, digits and all characters beyond ASCII, A-Z in
lower case. NULL and empty texts have no words and leak nothing; an item without words is
ignored, one without an id is reported with an empty id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.texts import ALPHANUMERIC, Texts, Words, nested, slices, stored, table_of, text_function

WINDOW = 10
GRAM = 5
BLOCK_CHARS = 8_000_000


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows, and the fingerprint of each."""
    at = words.windows(WINDOW)
    grams = words.grams(GRAM)
    least = np.full(max(0, len(words) - WINDOW + 1), ~np.uint64(0))
    for i in range(WINDOW - GRAM + 1):
        np.minimum(least, grams[i:i + len(least)], out=least)
    return at, least[at]


class Lookup:
    """Sorted codes with the items that hold each."""

    def __init__(self, codes: np.ndarray, items: np.ndarray):
        pairs = np.unique(np.stack([codes, items.astype(np.uint64)], axis=1), axis=0) if len(codes) else \
            np.zeros((0, 2), dtype=np.uint64)
        self.codes, self.first = np.unique(pairs[:, 0], return_index=True)
        self.items = pairs[:, 1].astype(np.int64)
        self.last = np.append(self.first[1:], len(pairs))

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Place of each code, or -1."""
        if not len(self.codes):
            return np.full(len(codes), -1)
        place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[place] == codes, place, -1)


class Benchmark:
    """Fingerprints and windows of a block of items."""

    def __init__(self, ids: list[str], texts: pa.Array):
        self.ids = ids
        prints, codes, items = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        short: dict[int, list[tuple[int, int]]] = {}
        for part in slices(texts):
            words = part.words(ALPHANUMERIC, lower=True)
            at, own = fingerprints(words)
            prints.append(own)
            codes.append(words.grams(WINDOW, at))
            items.append(words.text[at] + part.rows.start)
            for i in np.flatnonzero((words.counts > 0) & (words.counts < WINDOW)):
                size = int(words.counts[i])
                code = words.grams(size, words.first[i:i + 1])[0]
                short.setdefault(size, []).append((code, i + part.rows.start))
        self.fingerprints = np.unique(np.concatenate(prints))
        self.windows = Lookup(np.concatenate(codes), np.concatenate(items))
        self.short = {size: Lookup(np.array([c for c, _ in found], np.uint64), np.array([i for _, i in found]))
                      for size, found in short.items()}

    def hits(self, words: Words) -> list[tuple[np.ndarray, int, np.ndarray, Lookup]]:
        """Starts of the leaked windows, their size, and where the lookup has them."""
        at, own = fingerprints(words)
        changed = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, np.int64)
        known = np.isin(own[changed], self.fingerprints, kind="sort")
        candidates = at[np.repeat(known, np.diff(np.append(changed, len(own))))]
        found = [(candidates, WINDOW, self.windows.find(words.grams(WINDOW, candidates)), self.windows)]
        for size, lookup in self.short.items():
            starts = words.windows(size)
            found.append((starts, size, lookup.find(words.grams(size, starts)), lookup))
        return [(starts[place >= 0], size, place[place >= 0], lookup) for starts, size, place, lookup in found]


def leaks(spark: SparkSession, benchmark: Benchmark):
    """Column function from a text to its word count, leaked word spans and items."""
    shared = spark.sparkContext.broadcast(benchmark)

    def find(texts: Texts) -> dict:
        benchmark, words = shared.value, texts.words(ALPHANUMERIC, lower=True)
        change = np.zeros(len(words) + 1, dtype=np.int64)
        items: dict[int, set[str]] = {}
        for starts, size, places, lookup in benchmark.hits(words):
            np.add.at(change, starts, 1)
            np.add.at(change, starts + size, -1)
            for text, place in np.unique(np.stack([words.text[starts], places], axis=1), axis=0):
                items.setdefault(int(text), set()).update(
                    benchmark.ids[i] for i in lookup.items[lookup.first[place]:lookup.last[place]])
        hit = np.cumsum(change[:-1]) > 0
        edge = np.zeros(len(words) + 1, dtype=bool)
        edge[words.first] = True
        before, after = np.append(False, hit[:-1]), np.append(hit[1:], False)
        start = np.flatnonzero(hit & (~before | edge[:-1]))
        end = np.flatnonzero(hit & (~after | edge[1:])) + 1
        text = words.text[start]
        spans = pa.StructArray.from_arrays([pa.array(start - words.first[text]), pa.array(end - words.first[text])],
                                           ["start", "end"])
        return {"n_words": words.counts,
                "spans": nested(spans, np.bincount(text, minlength=len(texts)), spans.type),
                "items": pa.array([sorted(items.get(i, ())) for i in range(len(texts))], pa.list_(pa.string()))}

    return text_function(find, "n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>")


def blocks_of(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``block_chars`` characters, at least one."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        yield Benchmark(own["item_id"].tolist(), pa.array(own["text"], pa.string()))


def leaked_passages(documents: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per document: ``doc_id``, ``key`` (of id and text), ``n_words``, leaked word ``spans`` and ``items``."""
    passes = [documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"),
                               leaks(documents.sparkSession, block)("text").alias("m")).select("doc_id", "key", "m.*")
              for block in blocks_of(benchmark, block_chars)]
    if len(passes) == 1:
        return passes[0]
    found = reduce(DataFrame.unionByName, (p.where(F.size("items") > 0).dropDuplicates(["key"]) for p in passes))
    found = found.groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans"),
                                     F.flatten(F.collect_list("items")).alias("items"))
    nothing = lambda c: F.coalesce(c, F.array().cast(found.schema[c].dataType))
    return (passes[0].select("doc_id", "key", "n_words").join(found, "key", "left")
            .select("doc_id", "key", "n_words", nothing("spans").alias("spans"),
                    F.array_sort(F.array_distinct(nothing("items"))).alias("items")))


def without_leaks(documents: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    for i, block in enumerate(blocks_of(benchmark, block_chars)):
        documents = stored(documents, "leak-free") if i else documents
        documents = (documents.select(F.struct("*").alias("row"), leaks(documents.sparkSession, block)("text").alias("m"))
                     .where(F.size("m.items") == 0).select("row.*"))
    return documents


def span_words(spans):
    """Words that at least one of the spans covers."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(spans), start, lambda done, s: F.struct(
        F.greatest(done["end"], s["end"]).alias("end"),
        (done["n"] + F.greatest(s["end"] - F.greatest(done["end"], s["start"]), F.lit(0))).alias("n")))["n"]


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many words, and of which items."""
    found = leaked_passages(table_of(spark, tables_dir, "documents"), table_of(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", span_words(F.col("spans")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("items") > 0).alias("contaminated"))
