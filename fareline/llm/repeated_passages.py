"""Removal of long passages that repeat across documents.

Passages are the windows of ``PASSAGE`` words of all texts, compared by hash in two steps:

1. Windows are grouped by a short sample of their words (the smallest
   code among the sequences of ``SAMPLE`` words there). Equal passages have equal samples,
   and neighbouring windows mostly share theirs, so a text contributes few rows. Groups
   with windows of one text only go no further.
2. The windows of the other groups are grouped by the hash of all their words. Each hash
   keeps the smallest document id that has it; counts and minima are gathered in
   every task before rows move, so a passage in a third of all documents is no large group.

A word goes when a passage that covers it also starts in a document with a smaller id, so
the first document keeps it. Overlapping passages join into the maximal repeated spans.
Whole copies of a text enter once; later copies of texts with a full passage lose it all.

NULL and empty texts have no words. Rows with equal ids do not remove each other's
passages; a NULL id counts as larger than any other. Words are separated by ASCII blanks.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.texts import Texts, Words, nested, stored, table_of, text_function

PASSAGE = 50
SAMPLE = 12
LAST_ID = (1 << 63) - 1


def samples(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all passages, and the sample of each."""
    at = words.windows(PASSAGE)
    grams, size = words.grams(SAMPLE), 1
    span = PASSAGE - SAMPLE + 1
    while 2 * size <= span:
        grams, size = np.minimum(grams[:-size], grams[size:]), 2 * size
    rest = span - size
    return at, np.minimum(grams[at], grams[at + rest])


def _samples(texts: Texts) -> dict:
    words = texts.words()
    at, sample = samples(words)
    text = words.text[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (sample[1:] != sample[:-1]) | (text[1:] != text[:-1])
    return {"samples": nested(sample[new], np.bincount(text[new], minlength=len(texts)))}


def _passages(texts: Texts, wanted: pa.Array) -> dict:
    words = texts.words()
    at, sample = samples(words)
    text = words.text[at]
    changed = np.flatnonzero(np.append(True, (sample[1:] != sample[:-1]) | (text[1:] != text[:-1]))) if len(at) else at
    known = np.zeros(len(changed), dtype=bool)
    edges = np.searchsorted(text[changed], np.arange(len(texts) + 1))
    for i, codes in enumerate(wanted):
        own = slice(edges[i], edges[i + 1])
        known[own] = np.isin(sample[changed[own]].view(np.int64), codes.values.to_numpy(), kind="sort")
    chosen = np.repeat(known, np.diff(np.append(changed, len(at))))
    at, text = at[chosen], text[chosen]
    rows = pa.StructArray.from_arrays([pa.array((at - words.first[text]).astype(np.int32)),
                                       pa.array(words.grams(PASSAGE, at).view(np.int64))], ["at", "passage"])
    return {"passages": nested(rows, np.bincount(text, minlength=len(texts)), rows.type)}


passage_samples = text_function(_samples, "samples array<bigint>")
passages_with = text_function(_passages, "passages array<struct<at:int,passage:bigint>>")


def repeated_starts(documents: DataFrame) -> DataFrame:
    """``(text_code, first_id, starts)`` of every text that repeats a passage of an earlier
    document or is copied: the id it first appears under, and the words (from 0) at which
    passages of documents with smaller ids start."""
    texts = documents.select(F.xxhash64("text").alias("text_code"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), "text")
    sampled = stored(texts.select("text_code", "doc_id", passage_samples("text")["samples"].alias("samples"))
                     .where(F.size("samples") > 0), "passage-samples")
    first = sampled.groupBy("text_code").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
                                             F.first("samples").alias("samples"))
    first = stored(first, "distinct-texts")
    rows = first.select("text_code", F.explode(F.array_distinct("samples")).alias("sample"))
    shared = rows.groupBy("sample").agg(F.count("*").alias("n")).where("n > 1").select("sample")
    wanted = rows.join(shared, "sample").groupBy("text_code").agg(F.collect_list("sample").alias("wanted"))
    suffixes = stored(texts.select("text_code", "text").join(wanted, "text_code").dropDuplicates(["text_code"])
                      .select("text_code", F.explode(passages_with("text", "wanted")["passages"]).alias("p"))
                      .select("text_code", "p.*").join(first.select("text_code", "first_id"), "text_code"), "suffixes")
    nodes = (suffixes.groupBy("passage").agg(F.min("first_id").alias("earliest"), F.max("first_id").alias("latest"))
             .where("earliest < latest").select("passage", "earliest"))
    starts = (suffixes.join(nodes, "passage").where("earliest < first_id")
              .groupBy("text_code").agg(F.collect_list("at").alias("starts")))
    return (first.select("text_code", "first_id", "copies").join(starts, "text_code", "left")
            .where("copies > 1 OR starts IS NOT NULL")
            .select("text_code", "first_id", F.coalesce("starts", F.array().cast("array<int>")).alias("starts")))


def _kept(texts: Texts, starts: pa.Array) -> dict:
    n_words, n_removed, kept = [], [], []
    for i, found in enumerate(starts):
        words = texts.bytes(i).split()
        n_words.append(len(words))
        if found.is_valid:
            change = np.zeros(len(words) + PASSAGE + 1, dtype=np.int64)
            at = found.values.to_numpy()
            at = np.arange(max(0, len(words) - PASSAGE + 1)) if len(at) and at[0] < 0 else at
            np.add.at(change, at, 1)
            np.add.at(change, at + PASSAGE, -1)
            words = list(compress(words, np.cumsum(change)[:len(words)] == 0))
        n_removed.append(n_words[-1] - len(words))
        kept.append(b" ".join(words).decode())
    return {"n_words": n_words, "n_removed": n_removed, "text": kept}


without_passages = text_function(_kept, "n_words bigint, n_removed bigint, text string")


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` left of each document, its
    words joined by one blank."""
    repeats = repeated_starts(documents)
    later = F.coalesce("doc_id", F.lit(LAST_ID)) > F.col("first_id")
    return (documents.select("doc_id", "text", F.xxhash64("text").alias("text_code")).join(repeats, "text_code", "left")
            .withColumn("starts", F.when(later, F.array(F.lit(-1))).otherwise(F.col("starts")))
            .select("doc_id", without_passages("text", "starts").alias("m")).select("doc_id", "m.*"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    return without_repeats(table_of(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
